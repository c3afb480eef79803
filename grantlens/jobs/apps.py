"""Jobs over application tables stored next to the fleet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import apps
from grantlens.sources.tables import read_table


def user_posts(spark: SparkSession, base: str) -> DataFrame:
    """Each user's posts in creation order (customers as users, orders as posts)."""
    users = read_table(spark, base, "customer").select(F.col("c_custkey").alias("id"),
                                                      F.col("c_name").alias("username"))
    posts = read_table(spark, base, "orders").select(
        F.col("o_custkey").alias("user_id"), F.col("o_orderpriority").alias("title"),
        F.col("o_orderdate").cast("timestamp").alias("created_at"))
    return apps.user_posts(users, posts)
