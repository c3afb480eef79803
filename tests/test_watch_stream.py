"""A watch on a stream of made-up samples: every complete sample once."""

from __future__ import annotations

import datetime as dt

from grantlens.streaming.watch import evaluate_batch, read_watch, start_watch
from tests.builders import df

T0 = dt.datetime(2026, 1, 1, 10, 59)
SQL = "SELECT cluster_id, sample_ts, count(*) AS rows FROM activity GROUP BY ALL"


def _rows(cluster, minute, pids, late=0):
    ts = T0 + dt.timedelta(minutes=minute)
    return [dict(cluster_id=cluster, sample_ts=ts, pid=pid, collector_pid=9, usename="u", state="idle", received_ts=ts + dt.timedelta(seconds=1 + late))
            for pid in pids]


def _found(spark, sink):
    table = read_watch(spark, sink)
    return sorted((r.cluster_id, (r.sample_ts - T0).seconds // 60, r.rows) for r in table.collect()) if table is not None else []


def test_every_complete_sample_is_evaluated_once_across_restarts(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / p) for p in ("source", "sink", "checkpoint"))
    batches = [
        (_rows("a", 0, [1, 2]), []),
        (_rows("a", 0, [3, 1], late=30) + _rows("b", 0, [1]), []),
        (_rows("a", 2, [1]), [("a", 0, 3)]),
        # A row too late for its sample, one sample that arrives late as a whole, and nothing new for b.
        (_rows("a", 0, [7], late=300) + _rows("a", 1, [1, 2], late=240), [("a", 0, 3), ("a", 1, 2), ("a", 2, 1)]),
        (_rows("b", 3, [1, 2, 3]), [("a", 0, 3), ("a", 1, 2), ("a", 2, 1), ("b", 0, 1)])]
    for rows, expected in batches:
        df(spark, "activity_samples", rows).coalesce(1).write.mode("append").parquet(source)
        start_watch(spark, source, sink, checkpoint, SQL).awaitTermination()
        assert _found(spark, sink) == expected
    start_watch(spark, source, sink, checkpoint, SQL).awaitTermination()
    assert _found(spark, sink) == batches[-1][1]


def test_a_batch_that_runs_again_gives_the_same_results(spark, tmp_path):
    state, sink = str(tmp_path / "state"), str(tmp_path / "sink")
    first, second = df(spark, "activity_samples", _rows("a", 0, [1, 2])), df(spark, "activity_samples", _rows("a", 5, [1]))
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        evaluate_batch(batch, batch_id, state, sink, SQL, 60)
    assert _found(spark, sink) == [("a", 0, 2)]


def test_a_batch_is_stored_in_folders_of_its_own(spark, tmp_path):
    for batch_id, minute in enumerate((0, 5)):
        evaluate_batch(df(spark, "activity_samples", _rows("a", minute, [1, 2])), batch_id, str(tmp_path), str(tmp_path / "sink"), SQL, 60)
    assert len(list(tmp_path.glob("rows/part=*/batch=0"))) == len(list(tmp_path.glob("rows/part=*/batch=1"))) == 1
