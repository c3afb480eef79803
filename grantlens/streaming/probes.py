"""Streaming restart detection and probe counters.

Each micro-batch runs the batch operators again over the whole log of the workers,
or over the windows, that it touches.  So events may come in any order, after any
gap and however late.  Running totals are derived from the two sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantlens.model import SCHEMAS
from grantlens.operators.probes import COUNTERS, RESTART_COLS, cumulative_counters, delta, distinct_events, restart_detect, window_end
from grantlens.streaming.sinks import hour_part, read_latest, recompute

WORKER_KEYS = ["run_id", "worker_id"]
DELTA_KEYS = ["run_id", "window_end"]

# Partitions that the workers' logs are spread over.
WORKER_PARTS = 64


def probe_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``probe_log`` Parquet files arriving in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS["probe_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "15 seconds")


def start_restart_detect(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str,
                         across_reconnects: bool = False, available_now: bool = True,
                         processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start restart detection; the events so far are kept beside the checkpoint's own files."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        recompute(batch, batch_id, f"{checkpoint_path}/rows", sink_path, WORKER_KEYS,
                  F.pmod(F.xxhash64(*WORKER_KEYS), F.lit(WORKER_PARTS)), lambda rows: restart_detect(rows, across_reconnects))

    writer = probe_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(merge) \
        .option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, processing_time).start()


def event_deltas(events: DataFrame) -> DataFrame:
    """Counter changes per (run_id, window_end) of events that carry their window (restarts excluded)."""
    counters = [c for c in COUNTERS if c != "restarts"]
    return distinct_events(events).groupBy(*DELTA_KEYS).agg(
        *[F.sum(delta(F.col("kind"), c)).cast("bigint").alias(c) for c in counters])


def start_probe_deltas(spark: SparkSession, source_dir: str, deltas_path: str, checkpoint_path: str,
                       seconds: int = 15, available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the window-delta job; the events so far are kept beside the checkpoint's own files."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        recompute(batch.withColumn("window_end", window_end(F.col("ts"), seconds)), batch_id, f"{checkpoint_path}/rows",
                  deltas_path, DELTA_KEYS, hour_part("window_end"), event_deltas)

    writer = probe_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(merge) \
        .option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, processing_time).start()


def write_cumulative_counters(spark: SparkSession, deltas_path: str, restarts_path: str, out_path: str,
                              seconds: int = 15) -> DataFrame:
    """Running counters per run and window from the delta and restart sinks; written to ``out_path``."""
    deltas = read_latest(spark, deltas_path, DELTA_KEYS)
    if deltas is None:
        return spark.createDataFrame([], "run_id string, window_end timestamp, " +
                                     ", ".join(f"{c} bigint" for c in COUNTERS))
    deltas = deltas.select(*DELTA_KEYS, *[c for c in COUNTERS if c != "restarts"]).withColumn("restarts", F.lit(0))
    restarts = read_latest(spark, restarts_path, WORKER_KEYS)
    if restarts is not None:
        per_window = restarts.select("run_id", window_end(F.col("ts"), seconds).alias("window_end")).groupBy(
            *DELTA_KEYS).agg(F.count(F.lit(1)).alias("restarts"))
        deltas = deltas.unionByName(per_window.select(
            *DELTA_KEYS, *[F.lit(0).alias(c) for c in COUNTERS if c != "restarts"], "restarts"))
    combined = deltas.groupBy(*DELTA_KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])
    cumulative_counters(combined).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def read_restarts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Restart rows written so far."""
    table = read_latest(spark, sink_path, WORKER_KEYS)
    if table is None:
        return spark.createDataFrame([], "cluster_id string, run_id string, worker_id bigint, ts timestamp, "
                                         "old_start timestamp, new_start timestamp")
    return table.select(*RESTART_COLS)
