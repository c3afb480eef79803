"""Tables kept up to date by streaming jobs.

A micro-batch adds its rows to a table of all rows so far, and the results of the
keys it touches are computed anew from there, so a row counts however late it comes.
Both tables are only appended to: results carry a version, and readers take each
key's latest.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.session import materialize


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def hour_part(ts: str) -> Column:
    """Partition number of the hour of a timestamp column."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long"), F.lit(-1))


def recompute(batch: DataFrame, batch_id: int, rows_path: str, sink_path: str, keys: list[str], part: Column,
              result: Callable[[DataFrame], DataFrame]) -> None:
    """Add a micro-batch to the rows at ``rows_path`` and append the new results of its ``keys`` to the sink.

    ``part`` depends on the keys alone; only the partitions touched are read.
    ``result`` gets all rows of the touched keys and must ignore copies, so
    replaying a micro-batch after a failure gives the same results.
    """
    spark = batch.sparkSession
    batch = batch.withColumn("part", part)
    touched = materialize(batch.select("part", *keys).distinct(), "stream-keys")
    parts = [r[0] for r in touched.select("part").distinct().collect()]
    if not parts:
        return
    batch.write.mode("append").partitionBy("part").parquet(rows_path)
    wanted = touched.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    # Keys may be null; match them null-safely.
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    rows = spark.read.parquet(rows_path).where(F.col("part").isin(parts)).join(wanted, same, "left_semi").drop("part")
    # A key without results gets a row too, which replaces its earlier results.
    found = wanted.join(result(rows).withColumn("held", F.lit(True)), same, "left")
    found = found.drop(*keys).withColumnsRenamed({f"_k_{k}": k for k in keys})
    found.withColumn("version", F.lit(f"{batch_id:012d}-{time.time_ns()}")).write.mode("append").parquet(sink_path)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The latest results of every key in the sink at ``path``, or None when it has none yet."""
    table = read_table_or_none(spark, path)
    if table is None:
        return None
    newest = F.max("version").over(Window.partitionBy(*keys))
    return table.withColumn("newest", newest).where("held and version = newest").drop("held", "version", "newest")
