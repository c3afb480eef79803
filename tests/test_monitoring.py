"""Probe counters, restart detection and activity analytics on hand-built logs."""

from __future__ import annotations

import datetime as dt

import pytest

from grantlens.operators import activity, probes
from grantlens.sources.tables import read_table
from tests.builders import df

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def _events(spark, kinds_starts):
    rows = []
    for i, (kind, start) in enumerate(kinds_starts, start=1):
        rows.append(dict(run_id="r1", cluster_id="c1", worker_id=1, seq=i, ts=T0 + dt.timedelta(seconds=5 * i),
                         kind=kind, server_start_ts=start, detail=None, received_ts=T0))
    rows.append(dict(rows[0]))  # a repeated row
    return df(spark, "probe_log", rows[::-1])


def test_counters_follow_the_delta_table(spark):
    log = _events(spark, [("connected", None), ("start_read_failed", None), ("connected", None)])
    total = probes.probe_run_totals(log).collect()[0]
    assert (total.connected, total.active, total.errors, total.restarts) == (2, 2, 1, 0)
    metrics = probes.probe_metrics(log).collect()
    assert max(r.connected for r in metrics) == 2 and all(r.window_end.second % 15 == 0 for r in metrics)


def test_restart_seen_by_a_check(spark):
    t1, t2 = dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 2)
    log = _events(spark, [("start_read", t1), ("check_ok", t1), ("check_ok", t2), ("check_ok", t2)])
    rows = probes.restart_detect(log).collect()
    assert [(r.old_start, r.new_start) for r in rows] == [(t1, t2)]


def test_restart_across_reconnect_needs_the_variant(spark):
    t1, t2 = dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 2)
    log = _events(spark, [("start_read", t1), ("keepalive_failed", None), ("start_read", t2), ("check_ok", t2)])
    assert probes.restart_detect(log).count() == 0
    assert probes.restart_detect(log, across_reconnects=True).count() == 1


def test_check_before_first_start_read_is_not_compared(spark):
    t1, t2 = dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 2)
    log = _events(spark, [("check_ok", t2), ("start_read", t1), ("check_ok", t1)])
    assert probes.restart_detect(log).count() == 0


def test_restart_carried_across_sequence_blocks(spark):
    t1, t2, t3 = dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 2), dt.datetime(2025, 12, 3)
    kinds = [("check_ok", t3), ("start_read", t1), ("check_ok", t1), ("check_ok", t2), ("check_ok", t2),
             ("start_read", t3), ("check_ok", t1)]
    log = _events(spark, kinds)
    for variant in (False, True):
        whole = sorted(probes.restart_detect(log, across_reconnects=variant).collect())
        for size in (1, 2, 3):
            assert sorted(probes.restart_detect(log, variant, block_events=size).collect()) == whole
    assert [(r.old_start, r.new_start) for r in sorted(probes.restart_detect(log).collect())] == [(t1, t2), (t3, t1)]


def test_blocked_scans_match_whole_scans_on_the_tables(spark, sf_mid):
    log = read_table(spark, sf_mid, "probe_log")
    for variant in (False, True):
        whole = sorted(probes.restart_detect(log, variant, block_events=1 << 40).collect())
        assert sorted(probes.restart_detect(log, variant, block_events=5).collect()) == whole
    whole = sorted(probes.probe_outages(log, block_seconds=10 ** 9).collect())
    assert whole and sorted(probes.probe_outages(log, block_seconds=7).collect()) == whole


def _sample(cluster, ts, pid, user, state, collector=-1, **kw):
    base = dict(cluster_id=cluster, sample_ts=ts, pid=pid, collector_pid=collector, datname="d", usename=user,
                application_name=None, client_addr=None, backend_start=T0, state_change=None, state=state,
                backend_type="client backend", query="", received_ts=ts)
    base.update(kw)
    return base


def test_summary_leaves_out_collector_and_counts_copies_once(spark):
    rows = [_sample("c1", T0, 1, "u", "active", collector=3), _sample("c1", T0, 1, "u", "active", collector=3),
            _sample("c1", T0, 2, None, None, collector=3), _sample("c1", T0, 3, "mon", "active", collector=3)]
    got = {(r.usename, r.state, r.sessions) for r in activity.activity_summary(df(spark, "activity_samples", rows)).collect()}
    assert got == {("u", "active", 1), (None, None, 1)}


def test_peak_picks_earliest_sample_on_ties(spark):
    t1, t2 = T0, T0 + dt.timedelta(minutes=1)
    rows = [_sample("c1", t2, 1, "u", "a"), _sample("c1", t2, 2, "u", "a"), _sample("c1", t1, 1, "u", "a"),
            _sample("c1", t1, 2, "u", "a")]
    peak = activity.peak_sessions(df(spark, "activity_samples", rows)).collect()[0]
    assert (peak.peak_sessions, peak.peak_ts, peak.samples) == (2, t1, 2)


def test_idle_in_transaction_threshold(spark):
    rows = [_sample("c1", T0, 1, "u", "idle in transaction", state_change=T0 - dt.timedelta(seconds=299)),
            _sample("c1", T0, 2, "u", "idle in transaction (aborted)", state_change=T0 - dt.timedelta(seconds=300)),
            _sample("c1", T0, 3, "u", "idle in transaction", state_change=None)]
    got = [(r.pid, r.max_idle_seconds) for r in activity.long_idle_transactions(df(spark, "activity_samples", rows)).collect()]
    assert got == [(2, 300.0)]


def test_approximate_distinct_clients_within_bound(spark):
    rows = [_sample("c1", T0 + dt.timedelta(seconds=i), i, "u", "a", client_addr=f"10.0.{i % 250}.{i % 7}")
            for i in range(2000)]
    exact = len({f"10.0.{i % 250}.{i % 7}" for i in range(2000)})
    est = activity.distinct_clients(df(spark, "activity_samples", rows)).collect()[0].clients
    assert abs(est - exact) <= 0.05 * exact


def test_watch_defaults_to_the_summary_of_the_newest_sample(spark, sf_mid):
    rows = read_table(spark, sf_mid, "activity_samples")
    got = sorted(map(tuple, activity.watch_query(rows).collect()), key=repr)
    seen = rows.select("cluster_id", "sample_ts", "received_ts").collect()
    latest_rx = {}
    for r in seen:
        latest_rx[r.cluster_id] = max(latest_rx.get(r.cluster_id, r.received_ts), r.received_ts)
    newest = {}
    for r in seen:
        if r.sample_ts <= latest_rx[r.cluster_id]:
            newest[r.cluster_id] = max(newest.get(r.cluster_id, r.sample_ts), r.sample_ts)
    summary = activity.activity_summary(rows).collect()
    want = sorted((tuple(r) for r in summary if newest.get(r.cluster_id) == r.sample_ts), key=repr)
    assert got == want and got


def test_watch_waits_for_a_sample_to_settle(spark):
    t1 = T0 + dt.timedelta(seconds=60)
    rows = [_sample("c1", T0, 1, "u", "active", received_ts=T0 + dt.timedelta(seconds=1)),
            _sample("c1", t1, 1, "u", "active", received_ts=t1 + dt.timedelta(seconds=1)),
            _sample("c1", t1, 2, "v", "idle", received_ts=t1 + dt.timedelta(seconds=1))]
    log = df(spark, "activity_samples", rows)
    assert {r.sample_ts for r in activity.watch_query(log, settle_seconds=0).collect()} == {t1}
    settled = activity.watch_query(log).collect()
    assert [(r.sample_ts, r.usename, r.sessions) for r in settled] == [(T0, "u", 1)]
    custom = activity.watch_query(log, "SELECT count(*) AS n FROM activity", settle_seconds=0).collect()
    assert custom[0].n == 2


def _outages_by_walking(rows):
    """Outage stretches found by walking each run's events in (ts, worker_id, seq) order."""
    events = {}
    for r in rows:
        if r.kind in probes.FAILURE_KINDS or r.kind in probes.SUCCESS_KINDS:
            events.setdefault((r.run_id, r.worker_id, r.seq), r)
    runs = {}
    for e in events.values():
        runs.setdefault(e.run_id, []).append(e)
    out = []
    for run_id, evs in runs.items():
        evs.sort(key=lambda e: (e.ts, e.worker_id, e.seq))
        current = None
        for e in evs:
            if e.kind in probes.SUCCESS_KINDS:
                if current:
                    out.append((run_id, current[0].ts, e.ts, current[-1].ts, len(current)))
                current = None
            else:
                current = (current or []) + [e]
        if current:
            out.append((run_id, current[0].ts, None, current[-1].ts, len(current)))
    return sorted(out, key=repr)


def test_outages_match_a_walk_over_the_events(spark, sf_mid):
    log = read_table(spark, sf_mid, "probe_log")
    got = sorted(((r.run_id, r.outage_start, r.outage_end, r.last_failure, r.failures)
                  for r in probes.probe_outages(log).collect()), key=repr)
    want = _outages_by_walking(log.collect())
    assert got == want and got


def test_session_quantiles_lie_within_one_percent_of_exact_ranks(spark, sf_mid):
    rows = read_table(spark, sf_mid, "activity_samples")
    counts = {}
    for r in rows.select("cluster_id", "sample_ts", "pid", "collector_pid").distinct().collect():
        key = (r.cluster_id, r.sample_ts)
        counts.setdefault(key, set())
        if r.pid != r.collector_pid:
            counts[key].add(r.pid)
    per_cluster = {}
    for (cluster, _), pids in counts.items():
        per_cluster.setdefault(cluster, []).append(len(pids))
    got = activity.session_quantiles(rows).collect()
    assert {r.cluster_id for r in got} == set(per_cluster)
    for r in got:
        values = sorted(per_cluster[r.cluster_id])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = max(1, -(-int(q * n * 1000) // 1000))
            lo, hi = sum(x < v for x in values) + 1, sum(x <= v for x in values)
            slack = 0.01 * n
            assert lo - slack <= exact <= hi + slack, (r.cluster_id, q, v)


def test_watch_refreshes_on_an_interval(spark):
    log = df(spark, "activity_samples", [_sample("c1", T0, 1, "u", "active", received_ts=T0 + dt.timedelta(seconds=90))])
    assert [len(r.collect()) for r in activity.watch(lambda: log)] == [1]
    again = activity.watch(lambda: log, interval_seconds=0.01)
    assert [len(next(again).collect()) for _ in range(3)] == [1, 1, 1]
    with pytest.raises(ValueError):
        activity.watch(lambda: log, interval_seconds=-1)


def test_load_model_flags_spikes_and_silence(spark):
    # Made-up load: at 10:00 each day "u" runs 2-4 sessions and sessions without a user 5.
    past = [("c1", dt.datetime(2026, 1, 1, 10) + dt.timedelta(days=d), u, n) for d in range(30) for u, n in (("u", 2 + d % 3), ("", 5))]
    model = activity.fit_load(spark.createDataFrame(past + past[:3], "cluster_id string, hour_ts timestamp, usename string, sessions long"))
    days = {1: (25, 5), 2: (3, 5), 3: (3, 0)}
    rows = [_sample("c1", dt.datetime(2026, 3, d, 10, 5), pid, "u" if pid < u else None, "active")
            for d, (u, none) in days.items() for pid in range(u + none)]
    rows += [_sample("c1", dt.datetime(2026, 3, 2, 10, 5), 90 + i, "newcomer", "active") for i in range(9)]
    found = {(r.hour_ts.day, r.usename): (r.sessions, r.is_anomaly) for r in activity.score_load(df(spark, "activity_samples", rows), model).collect()}
    assert found == {(1, "u"): (25, True), (1, ""): (5, False), (2, "u"): (3, False), (2, ""): (5, False),
                     (3, "u"): (3, False), (3, ""): (0, True), (2, "newcomer"): (9, False)}
