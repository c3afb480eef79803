"""Alerts for roles that have used up their connection limit, kept right while samples arrive.

Every micro-batch counts the samples it touches anew and then rewrites the alerts of their
clusters from the few samples in which a role was at its limit.  So a late row can lengthen,
join or split alerts, and the table's later rows correct its earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantlens.session import materialize
from grantlens.streaming.activity import SAMPLE_KEYS, activity_stream
from grantlens.streaming.sinks import hour_part, recompute

ALERT = ["cluster_id", "role_name", "started_ts", "ended_ts", "samples", "peak_sessions"]


def roles_at_limit(activity: DataFrame, roles: DataFrame) -> DataFrame:
    """``cluster_id, sample_ts, role_name, sessions`` where a login role has at least as many sessions as its limit, and one."""
    limits = roles.where("can_login and conn_limit >= 0").groupBy("cluster_id", "role_name").agg(F.min("conn_limit").alias("limit"))
    sessions = activity.where("usename is not null").groupBy(*SAMPLE_KEYS, F.col("usename").alias("role_name")) \
        .agg(F.count_distinct("pid").alias("sessions"))
    return sessions.join(limits, ["cluster_id", "role_name"]).where(F.col("sessions") >= F.col("limit")).select(*SAMPLE_KEYS, "role_name", "sessions")


def limit_alerts(samples: DataFrame, at_limit: DataFrame) -> DataFrame:
    """One row per run of successive samples (``cluster_id, sample_ts``) in which a role is at its limit.

    ``ended_ts`` is the cluster's next sample after the run, null if there is none.
    """
    by_time = Window.partitionBy("cluster_id").orderBy("sample_ts")
    placed = samples.select(*SAMPLE_KEYS).distinct().withColumns(
        {"place": F.row_number().over(by_time), "next_ts": F.lead("sample_ts").over(by_time)})
    run = F.col("place") - F.row_number().over(Window.partitionBy("cluster_id", "role_name").orderBy("place"))
    return at_limit.join(placed, SAMPLE_KEYS).withColumn("run", run).groupBy("cluster_id", "role_name", "run").agg(
        F.min("sample_ts").alias("started_ts"), F.max_by("next_ts", "place").alias("ended_ts"), F.count("*").alias("samples"),
        F.max("sessions").alias("peak_sessions")).select(*ALERT)


def start_limit_alerts(spark: SparkSession, source_dir: str, roles: DataFrame, alerts_path: str, checkpoint_path: str,
                       processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the job; without ``processing_time`` it ends when all files are read."""
    counts_path = f"{checkpoint_path}/at_limit"

    def update(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        recompute(batch, batch_id, f"{checkpoint_path}/rows", counts_path, SAMPLE_KEYS, hour_part("sample_ts"), lambda rows: roles_at_limit(rows, roles))
        touched = materialize(batch.select("cluster_id").distinct(), "alert-clusters")
        counted = spark.read.parquet(counts_path).join(touched, "cluster_id", "left_semi")
        # Of a sample that was counted more than once, the last count holds.
        newest = materialize(counted.withColumn("last", F.max("version").over(Window.partitionBy(*SAMPLE_KEYS))).where("version = last"), "alert-samples")
        found = limit_alerts(newest, newest.where("held").select(*SAMPLE_KEYS, "role_name", "sessions"))
        # A cluster without alerts gets a row too, which replaces its earlier ones.
        touched.join(found, "cluster_id", "left").withColumn("version", F.lit(batch_id).cast("long")).write.mode("append").parquet(alerts_path)

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return activity_stream(spark, source_dir, max_files_per_trigger, (*SAMPLE_KEYS, "pid", "usename")).writeStream.foreachBatch(update) \
        .option("checkpointLocation", checkpoint_path).trigger(**trigger).start()


def read_limit_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts as of the last micro-batch of each cluster."""
    table = spark.read.parquet(alerts_path)
    last = table.groupBy("cluster_id").agg(F.max("version").alias("version"))
    # A micro-batch that ran again has written its rows again.
    return table.join(last, ["cluster_id", "version"], "left_semi").where("role_name is not null").select(*ALERT).distinct()
