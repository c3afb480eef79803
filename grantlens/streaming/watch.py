"""A user's SQL, run once for every sample as soon as it is complete.

A sample's rows may arrive in several micro-batches.  It is complete when its cluster has
delivered rows received some time after the sample was taken.  Beside the rows, the job
keeps how far each cluster has come and which samples were evaluated, so a restart neither
skips a sample nor runs the SQL on one again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantlens.functions.tables import register_acl_items
from grantlens.operators.activity import DEFAULT_WATCH_SQL, SETTLE_SECONDS
from grantlens.session import materialize
from grantlens.streaming.activity import SAMPLE_KEYS, activity_stream
from grantlens.streaming.sinks import hour_part, read_table_or_none


def _before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What earlier micro-batches left in a table; a micro-batch that runs again does not see its first attempt."""
    table = read_table_or_none(spark, path)
    return (table if table is not None else spark.createDataFrame([], f"{schema}, batch long")).where(F.col("batch") < batch_id).drop("batch")


def evaluate_batch(batch: DataFrame, batch_id: int, state_path: str, sink_path: str, sql: str, settle_seconds: int) -> None:
    """Store the rows of a micro-batch and append the SQL's result on the samples that it completes."""
    spark = batch.sparkSession
    stamped = lambda rows: rows.withColumn("batch", F.lit(batch_id).cast("long"))
    if batch.isEmpty():
        return
    # The rows are written once, and what follows reads only its columns of this micro-batch's folders.
    stamped(batch).withColumn("part", hour_part("sample_ts")).write.mode("append").partitionBy("part", "batch").parquet(f"{state_path}/rows")
    stored = spark.read.parquet(f"{state_path}/rows")
    batch = stored.where(F.col("batch") == batch_id).drop("part", "batch")

    reached = _before(spark, f"{state_path}/reached", batch_id, "cluster_id string, received_ts timestamp")
    now = materialize(stamped(batch.groupBy("cluster_id").agg(F.max("received_ts").alias("received_ts"))), "watch-reached")
    now.write.mode("append").parquet(f"{state_path}/reached")
    limit = reached.unionByName(now.drop("batch")).groupBy("cluster_id").agg(F.max("received_ts").alias("limit"))

    # Samples wait in a small table until they are complete; those of clusters that are silent now stay there.
    waiting = _before(spark, f"{state_path}/waiting", batch_id, "cluster_id string, sample_ts timestamp")
    new = stamped(batch.select(*SAMPLE_KEYS).distinct())
    done = _before(spark, f"{state_path}/done", batch_id, "cluster_id string, sample_ts timestamp")
    new.write.mode("append").parquet(f"{state_path}/waiting")
    due = materialize(waiting.unionByName(new.drop("batch")).distinct().join(limit, "cluster_id")
                      .where(F.unix_micros("sample_ts") + settle_seconds * 1_000_000 <= F.unix_micros("limit")).select(*SAMPLE_KEYS)
                      .join(done, SAMPLE_KEYS, "left_anti").withColumn("part", hour_part("sample_ts")), "watch-due")
    parts = [r["part"] for r in due.select("part").distinct().collect()]
    if not parts:
        return
    copies = Window.partitionBy("cluster_id", "sample_ts", "pid").orderBy("received_ts", "batch")
    rows = stored.where(F.col("part").isin(parts) & (F.col("batch") <= batch_id)) \
        .join(due.drop("part"), SAMPLE_KEYS, "left_semi")
    rows.withColumn("nth", F.row_number().over(copies)).where("nth = 1").drop("nth", "part", "batch").createOrReplaceTempView("activity")
    stamped(spark.sql(sql)).withColumn("attempt", F.lit(time.time_ns())).write.mode("append").parquet(sink_path)
    stamped(due.drop("part")).write.mode("append").parquet(f"{state_path}/done")


def start_watch(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str, sql: str | None = None,
                settle_seconds: int = SETTLE_SECONDS, processing_time: str | None = None,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the job; the SQL reads the view ``activity`` and may use ``acl_items`` (an empty text: the session summary).

    Without ``processing_time`` it ends when all files are read.  Rows that arrive after their sample was
    evaluated are stored but change nothing.
    """
    text = sql if sql and sql.strip() else DEFAULT_WATCH_SQL

    def evaluate(batch: DataFrame, batch_id: int) -> None:
        register_acl_items(batch.sparkSession)
        evaluate_batch(batch, batch_id, f"{checkpoint_path}/watch", sink_path, text, settle_seconds)

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return activity_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(evaluate) \
        .option("checkpointLocation", checkpoint_path).trigger(**trigger).start()


def read_watch(spark: SparkSession, sink_path: str) -> DataFrame | None:
    """All results so far, or None before the first; of a micro-batch that ran again, the last attempt counts."""
    table = read_table_or_none(spark, sink_path)
    if table is None:
        return None
    last = table.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return table.join(last, ["batch", "attempt"], "left_semi").drop("batch", "attempt")
