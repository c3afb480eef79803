"""Queries over application tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Each user's posts (inner join on the user id), ordered by creation time."""
    return (users.join(posts, users["id"] == posts["user_id"], "inner")
            .select("username", "title", "created_at")
            .orderBy(F.col("created_at").asc_nulls_last()))
