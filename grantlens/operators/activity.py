"""Session-activity analytics over ``activity_samples`` (batch DataFrames).

A sample is one poll of a cluster's process list at ``sample_ts``.  Rows equal in
(cluster_id, sample_ts, pid) are copies of one process row.  Session counts are
gauges: they are compared and averaged across samples, never summed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

IDLE_IN_TRANSACTION = ["idle in transaction", "idle in transaction (aborted)"]


def _not_collector() -> Column:
    return F.col("pid") != F.col("collector_pid")


def activity_summary(activity: DataFrame) -> DataFrame:
    """Distinct sessions per (cluster, sample, user, state), without the collector's own row.

    Null user and null state are groups of their own.  One shuffle: copies are
    removed by the distinct count, partially aggregated before the exchange.
    """
    return (activity.filter(_not_collector())
            .groupBy("cluster_id", "sample_ts", "usename", "state")
            .agg(F.count_distinct("pid").cast("bigint").alias("sessions")))


def sample_sessions(activity: DataFrame) -> DataFrame:
    """(cluster_id, sample_ts, sessions): distinct non-collector pids in every sample.

    A sample that holds only the collector's row counts 0.
    """
    return (activity.groupBy("cluster_id", "sample_ts")
            .agg(F.count_distinct(F.when(_not_collector(), F.col("pid"))).cast("bigint").alias("sessions")))


def _earliest_at_max(value: Column, ts: Column) -> Column:
    """Struct ordering that makes ``max`` pick the largest value, earliest ts on ties."""
    return F.max(F.struct(value.alias("v"), (-F.unix_micros(ts)).alias("neg_ts")))


def peak_sessions(activity: DataFrame) -> DataFrame:
    """Each cluster's busiest sample: peak sessions, its earliest time, sample count."""
    per = sample_sessions(activity)
    agg = per.groupBy("cluster_id").agg(_earliest_at_max(F.col("sessions"), F.col("sample_ts")).alias("m"),
                                        F.count(F.lit(1)).cast("bigint").alias("samples"))
    return agg.select("cluster_id", F.col("m.v").alias("peak_sessions"),
                      F.timestamp_micros(-F.col("m.neg_ts")).alias("peak_ts"), "samples")


def busiest_clusters(activity: DataFrame, top: int = 10) -> DataFrame:
    """Top clusters by peak sessions, ties by cluster_id; ``rank`` from 1.

    ``orderBy().limit()`` plans a per-partition top-k merged on one task, so only
    ``top`` rows per partition ever move; ranking then touches ``top`` rows.
    """
    best = peak_sessions(activity).orderBy(F.col("peak_sessions").desc(), F.col("cluster_id").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("peak_sessions").desc(), F.col("cluster_id").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "cluster_id", "peak_sessions")


def hourly_activity(activity: DataFrame) -> DataFrame:
    """Per cluster and UTC hour: samples, average and maximum sessions per sample."""
    per = sample_sessions(activity).withColumn("hour_start", F.date_trunc("hour", "sample_ts"))
    return per.groupBy("cluster_id", "hour_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        F.avg("sessions").cast("double").alias("avg_sessions"),
        F.max("sessions").cast("bigint").alias("max_sessions"))


def session_quantiles(activity: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of sessions per sample, per cluster."""
    per = sample_sessions(activity)
    q = per.groupBy("cluster_id").agg(
        F.percentile_approx("sessions", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return q.select("cluster_id", *[F.col("q")[i].cast("bigint").alias(n)
                                    for i, n in enumerate(("p50", "p95", "p99"))])


def distinct_clients(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses per cluster and UTC day (HyperLogLog++)."""
    return (activity.withColumn("day", F.to_date("sample_ts"))
            .groupBy("cluster_id", "day")
            .agg(F.approx_count_distinct("client_addr", rsd).cast("bigint").alias("clients")))


def session_spans(activity: DataFrame) -> DataFrame:
    """Client sessions (cluster_id, pid, backend_start): first/last seen, samples, usual user.

    Copies of a process row are merged first (a value missing from one copy is
    taken from another).  Both levels are plain aggregations, combined on the
    map side before their shuffles, so a process sampled very often (or a
    cluster holding most of the samples) is never gathered into one task.
    """
    rows = (activity.filter(F.col("backend_type") == "client backend")
            .select("cluster_id", "pid", "backend_start", "sample_ts", "usename")
            .groupBy("cluster_id", "pid", "sample_ts")
            .agg(F.max("backend_start").alias("backend_start"), F.max("usename").alias("usename")))
    return rows.groupBy("cluster_id", "pid", "backend_start").agg(
        F.min("sample_ts").alias("first_seen"), F.max("sample_ts").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        F.mode("usename", deterministic=True).alias("usename"))


def long_idle_transactions(activity: DataFrame, min_seconds: float = 300.0) -> DataFrame:
    """Sessions seen idle in an open transaction for at least ``min_seconds``.

    User and database come from the row with the longest idle time (earliest
    sample on ties); when copies of that process row disagree because one lacks
    a value, the value that is present is kept.  Both aggregation levels are
    combined on the map side before they shuffle.
    """
    idle = (F.unix_micros("sample_ts") - F.unix_micros("state_change")) / F.lit(1_000_000.0)
    rows = (activity.filter(F.col("state").isin(*IDLE_IN_TRANSACTION) & F.col("state_change").isNotNull())
            .withColumn("idle", idle).filter(F.col("idle") >= min_seconds))
    per_row = rows.groupBy("cluster_id", "pid", "backend_start", "sample_ts").agg(
        F.max("idle").alias("idle"), F.max("usename").alias("usename"), F.max("datname").alias("datname"))
    agg = per_row.groupBy("cluster_id", "pid", "backend_start").agg(
        F.min("sample_ts").alias("first_seen"),
        F.max(F.struct(F.col("idle").alias("idle"), (-F.unix_micros("sample_ts")).alias("neg_ts"),
                       "usename", "datname")).alias("worst"))
    return agg.select("cluster_id", "pid", "backend_start", "first_seen",
                      F.col("worst.idle").cast("double").alias("max_idle_seconds"),
                      F.col("worst.usename").alias("usename"), F.col("worst.datname").alias("datname"))


def conn_limit_pressure(activity: DataFrame, roles: DataFrame) -> DataFrame:
    """Each limited role's peak concurrent sessions against its connection limit."""
    per = (activity.filter(F.col("usename").isNotNull())
           .groupBy("cluster_id", "sample_ts", "usename")
           .agg(F.count_distinct("pid").alias("n")))
    peaks = per.groupBy("cluster_id", F.col("usename").alias("role_name")).agg(
        _earliest_at_max(F.col("n"), F.col("sample_ts")).alias("m"))
    limited = roles.filter(F.col("conn_limit") >= 0).select("cluster_id", "role_name", "conn_limit").distinct()
    out = limited.join(peaks, ["cluster_id", "role_name"], "left")
    peak = F.coalesce(F.col("m.v"), F.lit(0)).cast("bigint")
    return out.select("cluster_id", "role_name", "conn_limit", peak.alias("peak_sessions"),
                      F.timestamp_micros(-F.col("m.neg_ts")).alias("peak_ts"),
                      (peak >= F.col("conn_limit")).alias("at_limit"))


def idle_login_roles(activity: DataFrame, roles: DataFrame) -> DataFrame:
    """Login roles never seen in any sample of their (sampled) cluster."""
    seen = activity.filter(F.col("usename").isNotNull()).select(
        "cluster_id", F.col("usename").alias("role_name")).distinct()
    sampled = activity.select("cluster_id").distinct()
    return (roles.filter("can_login").select("cluster_id", "role_name").distinct()
            .join(sampled, "cluster_id", "left_semi")
            .join(seen, ["cluster_id", "role_name"], "left_anti"))


def activity_unknown_users(activity: DataFrame, roles: DataFrame) -> DataFrame:
    """Session user names that the cluster's role export does not contain.

    The joins filter on the grouping keys, so the samples are aggregated per
    (cluster, user) first and only those few rows meet the role export.
    """
    known = roles.select("cluster_id", F.col("role_name").alias("usename")).distinct()
    clusters = roles.select("cluster_id").distinct()
    per_user = (activity.filter(F.col("usename").isNotNull())
                .groupBy("cluster_id", "usename").agg(
                    F.count_distinct("sample_ts", "pid").cast("bigint").alias("rows"),
                    F.min("sample_ts").alias("first_seen")))
    return (per_user.join(clusters, "cluster_id", "left_semi")
            .join(known, ["cluster_id", "usename"], "left_anti"))


def fit_load(history: DataFrame) -> DataFrame:
    """Normal hourly peak of sessions per (cluster, UTC hour of day, user): mean and standard deviation.

    ``history`` holds the most sessions of a user in each past hour, without rows for
    hours that had none; those count as 0, since the mean divides by the cluster's days.
    """
    past = history.groupBy("cluster_id", "hour_ts", "usename").agg(F.max("sessions").alias("n"))
    days = past.groupBy("cluster_id").agg(F.count_distinct(F.to_date("hour_ts")).alias("days"))
    sums = past.groupBy("cluster_id", F.hour("hour_ts").alias("hour_of_day"), "usename").agg(
        F.sum("n").cast("double").alias("s1"), F.sum(F.col("n") * F.col("n")).cast("double").alias("s2"))
    mean = F.col("s1") / F.col("days")
    var = F.greatest(F.col("s2") / F.col("days") - mean * mean, F.lit(0.0))
    return sums.join(days, "cluster_id").select("cluster_id", "hour_of_day", "usename", mean.alias("mean_sessions"),
                                                F.sqrt(var).alias("std_sessions"))


def score_load(activity: DataFrame, model: DataFrame, threshold: float = 4.0, min_std: float = 0.5) -> DataFrame:
    """Each user's peak in every sampled hour against the normal load, as a z-score.

    A user who is normally there but has no session in a sampled hour has a row with
    0 sessions, so a drop to nothing is seen.  A user without any history in the
    cluster has no normal load: the score is null and the row is no anomaly.
    ``""`` stands for sessions without a user.  ``min_std`` keeps near-constant users
    from flagging on a single extra session.
    """
    hour = F.date_trunc("hour", "sample_ts").alias("hour_ts")
    user = F.coalesce("usename", F.lit("")).alias("usename")
    peaks = (activity.filter(_not_collector()).groupBy("cluster_id", "sample_ts", user)
             .agg(F.count_distinct("pid").alias("n")).groupBy("cluster_id", hour, "usename")
             .agg(F.max("n").cast("bigint").alias("sessions")))
    hours = activity.select("cluster_id", hour).distinct().withColumn("hour_of_day", F.hour("hour_ts"))
    usual = hours.join(model, ["cluster_id", "hour_of_day"]).drop("hour_of_day")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    known = model.select("cluster_id", "usename", F.lit(True).alias("known")).distinct()
    both = peaks.join(usual, ["cluster_id", "hour_ts", "usename"], "full").join(known, ["cluster_id", "usename"], "left").select(
        "cluster_id", "hour_ts", "usename", zero("sessions"),
        *(F.when(F.col("known"), zero(name)).alias(name) for name in ("mean_sessions", "std_sessions")))
    z = (F.col("sessions") - F.col("mean_sessions")) / F.greatest("std_sessions", F.lit(min_std))
    z = F.when(F.col("mean_sessions").isNotNull(), z)
    return both.withColumn("z_score", z).withColumn("is_anomaly", F.coalesce(F.abs("z_score") >= threshold, F.lit(False)))


# Most rows of a sample arrive within this time.
SETTLE_SECONDS = 60


def newest_samples(activity: DataFrame, settle_seconds: int = SETTLE_SECONDS) -> DataFrame:
    """Rows of each cluster's newest complete sample.

    A sample is complete once the cluster has delivered rows received at least
    ``settle_seconds`` after that sample was taken.
    """
    # One row per sample first (map-side combined), so the per-cluster steps
    # work on samples, never on the rows of a large cluster.
    per_sample = activity.groupBy("cluster_id", "sample_ts").agg(F.max("received_ts").alias("sample_rx"))
    latest_rx = per_sample.groupBy("cluster_id").agg(F.max("sample_rx").alias("rx"))
    settled = (per_sample.join(latest_rx, "cluster_id", "inner")
               .filter(F.col("sample_ts") <= F.col("rx") - F.make_dt_interval(secs=F.lit(settle_seconds)))
               .groupBy("cluster_id").agg(F.max("sample_ts").alias("sample_ts")))
    return activity.join(settled, ["cluster_id", "sample_ts"], "left_semi")


DEFAULT_WATCH_SQL = (
    "SELECT cluster_id, sample_ts, usename, state, count(DISTINCT pid) AS sessions "
    "FROM activity WHERE pid <> collector_pid GROUP BY cluster_id, sample_ts, usename, state")


def watch_query(activity: DataFrame, sql: str | None = None, view: str = "activity",
                settle_seconds: int = SETTLE_SECONDS) -> DataFrame:
    """Evaluate user SQL over the newest complete sample of each cluster.

    The rows are exposed to the SQL as the temporary view ``view``; an empty SQL
    text means the session summary.  Any UDF registered in the session may be used.
    """
    text = sql if sql and sql.strip() else DEFAULT_WATCH_SQL
    newest_samples(activity, settle_seconds).createOrReplaceTempView(view)
    return activity.sparkSession.sql(text)


def watch(read: Callable[[], DataFrame], interval_seconds: float = 0, sql: str | None = None,
          settle_seconds: int = SETTLE_SECONDS) -> Iterator[DataFrame]:
    """Results of :func:`watch_query` over freshly read rows: one, or one every ``interval_seconds`` without end."""
    if interval_seconds < 0:
        raise ValueError("the refresh interval must not be negative")

    def results() -> Iterator[DataFrame]:
        yield watch_query(read(), sql, settle_seconds=settle_seconds)
        while interval_seconds:
            time.sleep(interval_seconds)
            yield watch_query(read(), sql, settle_seconds=settle_seconds)
    return results()
