"""Spark session settings and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# re-plans joins from measured shuffle sizes (broadcasting only sides that turn
# out small, splitting skewed partitions and coalescing tiny ones).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "grantlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` or from the folder already set
    on the SparkContext.  Jobs that cut lineage need it; on a cluster it must be a
    shared file system, so no local default is invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running "
            "jobs that checkpoint (role closure, streaming sinks)")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` (a lost executor re-reads the files
    instead of recomputing), and in addition the planner sees the table's real
    size, so joins against small intermediate results are planned as broadcasts
    from the measured file size rather than as shuffles.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for joins in which neither side may be sent whole to every executor.

    The planner goes by the size of files, and rows that repeat the same names take up to a
    hundred times as much memory as their compressed file.  Use it where a side grows with the data.
    """
    return df.hint("merge")
