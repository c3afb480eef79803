"""Connection-limit alerts on made-up samples that arrive out of order."""

from __future__ import annotations

import datetime as dt

from grantlens.streaming.alerts import read_limit_alerts, start_limit_alerts
from tests.builders import C, df, role

T0 = dt.datetime(2026, 1, 1, 10, 58)


def _rows(minute, *users):
    ts = T0 + dt.timedelta(minutes=minute)
    return [dict(cluster_id=C, sample_ts=ts, pid=pid, collector_pid=0, usename=user, state="idle", received_ts=ts) for pid, user in enumerate(users)]


def test_late_rows_lengthen_join_and_split_alerts(spark, tmp_path):
    source, alerts, checkpoint = (str(tmp_path / p) for p in ("source", "alerts", "checkpoint"))
    roles = df(spark, "catalog_roles", [role(1, "two", conn_limit=2), role(1, "two", conn_limit=2), role(2, "none", conn_limit=0), role(3, "free"),
                                        role(4, "group", conn_limit=0, can_login=False)])
    minute = lambda ts: ts and round((ts - T0).total_seconds() / 60)
    steps = [
        (_rows(1, "two", "two", "free", "group"), {("two", 1, None, 1, 2)}),
        (_rows(3, "two", "two", "two") + _rows(5, "free"), {("two", 1, 5, 2, 3)}),
        (_rows(2, "two", None), {("two", 1, 2, 1, 2), ("two", 3, 5, 1, 3)}),  # a sample between: below the limit
        (_rows(2, "two", "two"), {("two", 1, 5, 3, 3)}),  # the rest of it, with a repeated row
        (_rows(5, "free", "none"), {("two", 1, 5, 3, 3), ("none", 5, None, 1, 1)})]
    for rows, expected in steps:
        df(spark, "activity_samples", rows).write.mode("append").parquet(source)
        start_limit_alerts(spark, source, roles, alerts, checkpoint).awaitTermination()
        found = [(r.role_name, minute(r.started_ts), minute(r.ended_ts), r.samples, r.peak_sessions) for r in read_limit_alerts(spark, alerts).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert set(spark.read.parquet(f"{checkpoint}/rows").columns) == {"cluster_id", "sample_ts", "pid", "usename", "part"}
