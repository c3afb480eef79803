"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents whose labels are kept for measuring accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def smallest_hashes(rows: DataFrame, group: str, most: int) -> DataFrame:
    """Of each value of ``group``, the ``most`` rows whose ``doc_id`` has the smallest hash.

    Only hashes below a limit that leaves somewhat more rows than that are ranked, so a group
    that holds most of the table is not gathered for it.
    """
    hashed = F.xxhash64("doc_id")
    # One row a group; a classifier holds more than that for each of its classes.
    counts = F.broadcast(rows.groupBy(group).agg(F.count("*").alias("rows_in_group")))
    # Ten standard deviations more than wanted: too few rows stay less than once in 10^20 samples.
    share = F.lit(most + 10 * most ** 0.5 + 20) / F.col("rows_in_group")
    near = rows.join(counts, group).where(hashed / F.lit(2.0 ** 64) + 0.5 <= share).drop("rows_in_group")
    nth = F.row_number().over(Window.partitionBy(group).orderBy(hashed, "doc_id"))
    return near.withColumn("nth", nth).where(F.col("nth") <= most).drop("nth")


def labelled(labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``per_class`` training ids of each label value, chosen by hash: ``doc_id, label``.

    Rows without an id or label, and held-out rows, are left out.  Of repeated ids
    one row stays.
    """
    rows = (labels.select(F.col(id_col).alias("doc_id"), F.col(label).alias("label"))
            .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id"))))
    return smallest_hashes(rows, "label", per_class).groupBy("doc_id").agg(F.min("label").alias("label"))
