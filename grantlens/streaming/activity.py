"""Streaming session counts per sample, user and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grantlens.model import SCHEMAS
from grantlens.operators.activity import activity_summary
from grantlens.streaming.sinks import hour_part, read_latest, recompute

SAMPLE_KEYS = ["cluster_id", "sample_ts"]


def activity_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                    columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """``activity_samples`` Parquet files arriving in ``source_dir`` as a stream.

    Every pass over a micro-batch reads all of the stream's columns, and jobs that keep its rows
    store them, so a job names the ``columns`` that its result depends on.
    """
    reader = spark.readStream.schema(SCHEMAS["activity_samples"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(*columns)


def start_activity_summary(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str,
                           available_now: bool = True, processing_time: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the job: each micro-batch counts the samples it touches anew, late rows included.

    The rows so far are kept beside the checkpoint's own files, in the columns that the counts need.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        recompute(batch, batch_id, f"{checkpoint_path}/rows", sink_path, SAMPLE_KEYS, hour_part("sample_ts"),
                  activity_summary)

    columns = (*SAMPLE_KEYS, "pid", "collector_pid", "usename", "state")
    writer = activity_stream(spark, source_dir, max_files_per_trigger, columns).writeStream.foreachBatch(merge) \
        .option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def read_activity_summary(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current contents of the session-count sink."""
    table = read_latest(spark, sink_path, SAMPLE_KEYS)
    if table is None:
        return spark.createDataFrame([], "cluster_id string, sample_ts timestamp, usename string, state string, "
                                         "sessions bigint")
    return table.select(*SAMPLE_KEYS, "usename", "state", "sessions")
