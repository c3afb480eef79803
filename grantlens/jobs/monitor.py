"""Session-activity and connection-probe jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import activity as act
from grantlens.operators import probes
from grantlens.sources.catalog import Catalog
from grantlens.operators import statements
from grantlens.sources.tables import read_table


def _activity(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "activity_samples")


def _probe_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "probe_log")


def activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sessions by user and state in every sample, without the collector's session."""
    return act.activity_summary(_activity(spark, base))


def watch_query(spark: SparkSession, base: str, sql: str | None = None) -> DataFrame:
    """User SQL (default: the session summary) over each cluster's newest complete sample."""
    return act.watch_query(_activity(spark, base), sql)


def peak_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each cluster's busiest sample and its sample count."""
    return act.peak_sessions(_activity(spark, base))


def busiest_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Top ten clusters by peak concurrent sessions."""
    return act.busiest_clusters(_activity(spark, base))


def hourly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster and UTC hour: samples, average and maximum sessions."""
    return act.hourly_activity(_activity(spark, base))


def session_spans(spark: SparkSession, base: str) -> DataFrame:
    """Client sessions rebuilt from repeated samples."""
    return act.session_spans(_activity(spark, base))


def long_idle_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions idle inside an open transaction for five minutes or more."""
    return act.long_idle_transactions(_activity(spark, base))


def conn_limit_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Roles whose peak sessions reach their connection limit."""
    return act.conn_limit_pressure(_activity(spark, base), Catalog.load(spark, base).roles)


def idle_login_roles(spark: SparkSession, base: str) -> DataFrame:
    """Login roles never seen in any session sample of their cluster."""
    return act.idle_login_roles(_activity(spark, base), Catalog.load(spark, base).roles)


def distinct_clients_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct client addresses per cluster and day."""
    return act.distinct_clients(_activity(spark, base))


def session_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, p95 and p99 of sessions per sample, per cluster."""
    return act.session_quantiles(_activity(spark, base))


def activity_unknown_users(spark: SparkSession, base: str) -> DataFrame:
    """Session user names missing from the cluster's role export."""
    return act.activity_unknown_users(_activity(spark, base), Catalog.load(spark, base).roles)


def activity_anomaly_model(spark: SparkSession, base: str) -> DataFrame:
    """Every user's hourly peak scored against the load of the weeks before the samples."""
    return act.score_load(_activity(spark, base), act.fit_load(read_table(spark, base, "session_history")))


def restart_detect(spark: SparkSession, base: str) -> DataFrame:
    """Server restarts seen by probe workers' start-time checks."""
    return probes.restart_detect(_probe_log(spark, base))


def restart_detect_across_reconnects(spark: SparkSession, base: str) -> DataFrame:
    """Restarts, also comparing the start time read after each reconnect."""
    return probes.restart_detect(_probe_log(spark, base), across_reconnects=True)


def probe_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Each run's cumulative counters at the end of every 15-second window."""
    return probes.probe_metrics(_probe_log(spark, base))


def probe_run_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each run's final counters, duration, workers and restarts."""
    return probes.probe_run_totals(_probe_log(spark, base))


def probe_error_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Probe failures by run and kind."""
    return probes.probe_error_breakdown(_probe_log(spark, base))


def server_start_history(spark: SparkSession, base: str) -> DataFrame:
    """Distinct server start times seen per cluster."""
    return probes.server_start_history(_probe_log(spark, base))


def probe_outages(spark: SparkSession, base: str) -> DataFrame:
    """Intervals when no probe worker of a run reached the server."""
    return probes.probe_outages(_probe_log(spark, base))


def statement_load(spark: SparkSession, base: str) -> DataFrame:
    """The SQL statements that keep each cluster busy, whatever their values."""
    return statements.statement_load(_activity(spark, base))
