"""Streaming jobs give the batch results, also when stopped and restarted on their checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from grantlens.operators import activity, probes
from grantlens.streaming import activity as activity_stream
from grantlens.streaming import probes as probe_stream
from tests.builders import df

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)
S1, S2, S3 = dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 2), dt.datetime(2025, 12, 3)


def _probe(worker, seq, kind, start):
    return dict(run_id="r1", cluster_id="c1", worker_id=worker, seq=seq, ts=T0 + dt.timedelta(seconds=5 * seq),
                kind=kind, server_start_ts=start, detail=None, received_ts=T0 + dt.timedelta(seconds=5 * seq + 1))


def _bag(frame, cols):
    return Counter(tuple(r[c] for c in cols) for r in frame.collect())


def _run(start):
    query = start()
    query.awaitTermination()
    query.stop()


def test_restart_stream_matches_batch_across_a_restart(spark):
    first = [_probe(1, 1, "start_read", S1), _probe(1, 2, "check_ok", S1), _probe(1, 3, "check_ok", S2),
             _probe(2, 1, "start_read", S1), _probe(2, 3, "check_ok", S3)]
    # Worker 2's seq 2 arrives only with the second file; the copy of (1, 3) repeats a row.
    second = [_probe(2, 2, "check_ok", S2), _probe(1, 3, "check_ok", S2), _probe(1, 4, "start_read", S3),
              _probe(1, 5, "check_ok", S1), _probe(2, 4, "check_ok", S3)]
    root = tempfile.mkdtemp(prefix="restart-stream-")
    source, sink, ckpt = (os.path.join(root, p) for p in ("source", "sink", "checkpoint"))

    def start():
        return probe_stream.start_restart_detect(spark, source, sink, ckpt)

    df(spark, "probe_log", first).coalesce(1).write.mode("append").parquet(source)
    _run(start)
    df(spark, "probe_log", second).coalesce(1).write.mode("append").parquet(source)
    _run(start)
    batch = probes.restart_detect(df(spark, "probe_log", first + second))
    streamed = probe_stream.read_restarts(spark, sink)
    assert _bag(streamed, batch.columns) == _bag(batch, batch.columns)
    assert len(_bag(batch, batch.columns)) == 4


def _sample(ts, pid, user, state, collector=99):
    return dict(cluster_id="c1", sample_ts=ts, pid=pid, collector_pid=collector, datname="d", usename=user,
                application_name=None, client_addr=None, backend_start=T0, state_change=None, state=state,
                backend_type="client backend", query="", received_ts=ts)


def test_session_count_stream_merges_late_rows_into_its_sink(spark):
    t1 = T0 + dt.timedelta(minutes=1)
    first = [_sample(T0, 1, "u", "active"), _sample(T0, 2, "u", "active"), _sample(T0, 99, "mon", "active")]
    # A late row of the first sample and a copy of an earlier row, then a new sample.
    second = [_sample(T0, 3, "u", "active"), _sample(T0, 1, "u", "active"), _sample(t1, 1, None, None)]
    root = tempfile.mkdtemp(prefix="activity-stream-")
    source, sink, ckpt = (os.path.join(root, p) for p in ("source", "sink", "checkpoint"))

    def start():
        return activity_stream.start_activity_summary(spark, source, sink, ckpt)

    df(spark, "activity_samples", first).coalesce(1).write.mode("append").parquet(source)
    _run(start)
    df(spark, "activity_samples", second).coalesce(1).write.mode("append").parquet(source)
    _run(start)
    batch = activity.activity_summary(df(spark, "activity_samples", first + second))
    streamed = activity_stream.read_activity_summary(spark, sink)
    assert _bag(streamed, batch.columns) == _bag(batch, batch.columns)
    assert _bag(streamed, ["usename", "sessions"]) == Counter({("u", 3): 1, (None, 1): 1})


def test_rows_of_any_lateness_count(spark):
    late = dt.timedelta(days=3)
    # Three days on, an old sample gets another row, and worker 1 the start read that explains its new start time.
    samples = [[_sample(T0, 1, "u", "active")], [_sample(T0 + late, 1, "u", "active")], [_sample(T0, 2, "u", "active")]]
    events = [[_probe(1, 1, "start_read", S1), _probe(1, 3, "check_ok", S2), _probe(2, 1, "start_read", S1)],
              [_probe(2, 60_000, "check_ok", S3)], [_probe(1, 2, "start_read", S2), _probe(2, 2, "connected", None)]]
    root = tempfile.mkdtemp(prefix="late-stream-")
    path = lambda name: os.path.join(root, name)
    for sample, event in zip(samples, events):
        df(spark, "activity_samples", sample).write.mode("append").parquet(path("samples"))
        df(spark, "probe_log", event).write.mode("append").parquet(path("events"))
        _run(lambda: activity_stream.start_activity_summary(spark, path("samples"), path("counts"), path("c1")))
        _run(lambda: probe_stream.start_restart_detect(spark, path("events"), path("restarts"), path("c2")))
        _run(lambda: probe_stream.start_probe_deltas(spark, path("events"), path("deltas"), path("c3")))
    log = df(spark, "probe_log", sum(events, []))
    for streamed, batch in [
            (activity_stream.read_activity_summary(spark, path("counts")), activity.activity_summary(df(spark, "activity_samples", sum(samples, [])))),
            (probe_stream.read_restarts(spark, path("restarts")), probes.restart_detect(log)),
            (probe_stream.write_cumulative_counters(spark, path("deltas"), path("restarts"), path("out")), probes.probe_metrics(log))]:
        assert _bag(streamed, batch.columns) == _bag(batch, batch.columns)


def test_session_counts_keep_only_the_columns_they_need(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / p) for p in ("source", "sink", "checkpoint"))
    df(spark, "activity_samples", [_sample(T0, 1, "a", "idle")]).write.parquet(source)
    _run(lambda: activity_stream.start_activity_summary(spark, source, sink, checkpoint))
    assert set(spark.read.parquet(f"{checkpoint}/rows").columns) == {"cluster_id", "sample_ts", "pid", "collector_pid", "usename", "state", "part"}
