"""Nearest neighbours by a permutation index.

A few vectors serve as pivots.  Every vector is represented by the order of all pivots
from the nearest to the farthest, and is posted in the inverted files of its nearest
ones.  Near vectors see the pivots in nearly the same order.  So a query opens only the
files of its own nearest pivots, ranks what lies there by the footrule distance between
the orders, the sum of how far each pivot moves, and compares only the best by cosine.
Orders that move far also differ much in the squares of the moves, which one matrix product
gives for many queries and rows at once; the footrule is taken of the rest.
Files that many rows share are split, so that no task holds more than a block of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.session import materialize

# Rows of a file that a task handles at once.
BLOCK_ROWS = 4096
# Queries whose orders are multiplied with those of a block at once.
QUERY_ROWS = 256


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null, no non-finite and not only zero components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def scaled(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The vectors, each times a power of two that keeps its squares within range, and their lengths."""
    raw = np.stack(vectors.to_numpy()).astype(np.float64)
    raw = np.ldexp(raw, -np.frexp(np.abs(raw).max(axis=1))[1][:, None])
    return raw, np.sqrt((raw * raw).sum(1))


def pivot_orders(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivots from the nearest to the farthest of each vector."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")


def pivot_places(orders: np.ndarray) -> np.ndarray:
    """Where each pivot stands in the orders."""
    places = np.empty(orders.shape, np.int16)
    np.put_along_axis(places, orders, np.arange(orders.shape[1], dtype=np.int16)[None], 1)
    return places


def footrule(places: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """How far the pivots move between one order and each of the others."""
    moves = places - asked
    np.abs(moves, out=moves)
    # All moves of 256 pivots together are at most 32768.
    return moves.view(np.uint16).sum(1, dtype=np.uint16 if moves.shape[1] <= 256 else np.uint32)


def centred(places: np.ndarray) -> np.ndarray:
    """The places about their mean: the larger the product of two orders, the smaller the squares of the moves between them."""
    return places.astype(np.float32) - np.float32((places.shape[1] - 1) / 2)


def promising(distances: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` rows with the smallest distances, and all that tie with the last of them."""
    if len(distances) <= most:
        return np.arange(len(distances))
    return np.flatnonzero(distances <= np.partition(distances, most - 1)[most - 1])


def candidates(places: np.ndarray, asked_places: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """For each query, the ``most`` rows with the smallest footrule distances, of twice as many with the smallest squared moves."""
    rows = centred(places).T
    for start in range(0, len(asked_places), QUERY_ROWS):
        part = asked_places[start:start + QUERY_ROWS]
        for asked, product in zip(part, centred(part) @ rows):
            near = promising(-product, 2 * most)
            yield near[promising(footrule(places[near], asked), most)]


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 256, posted: int = 4, opened: int = 64,
           rerank: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``: ``query_id, rank, vec_id, score``.

    Both tables have ``id_col`` and ``vector_col``; a row is no neighbour of itself.
    Equal vectors are searched once and share their result, so any number of copies
    costs no more than one.  Nearest come first by cosine, ties by the smaller id; a
    query gets all candidates if there are fewer than ``k``.  Rows without an id, unusable
    vectors (see :func:`usable`) and those not of the commonest length take no part;
    repeated rows count once; other columns are ignored.

    The ``pivots`` are a sample of the vectors.  Every row is posted in the files of its ``posted``
    nearest pivots, a query opens those of its ``opened`` nearest, and in each block of a file the
    ``rerank`` best by footrule, of twice as many by squared moves, are compared.  More of any of
    them finds more of the true neighbours.
    """
    spark = vectors.sparkSession
    # Vectors are sent to many files: single precision stays so until they are compared.
    kinds = {rows.schema[vector_col].dataType.simpleString() for rows in (vectors, queries)}
    kind = "array<float>" if kinds == {"array<float>"} else "array<double>"
    names = lambda rows: rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")) \
        .where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("vector", F.col("vector").cast(kind))
    lengths = names(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    of_length = lambda rows: names(rows).where(F.size("vector") == lengths["n"])

    # Of equal vectors, only the k + 1 smallest ids can be anyone's neighbours.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = materialize(of_length(vectors).distinct().withColumn("nth", nth).where(F.col("nth") <= k + 1)
                          .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vector_classes")
    raw, norm = scaled(classes.orderBy(F.xxhash64("vector"), "vector").limit(pivots).toPandas()["vector"])
    chosen = raw / norm[:, None]

    def in_files(rows: DataFrame, files: int) -> DataFrame:
        """The rows with their nearest pivots."""
        def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    raw, norm = scaled(batch["vector"])
                    yield batch.assign(pivot=list(pivot_orders(raw / norm[:, None], chosen)[:, :files].astype(np.int32)))
        fields = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
        return rows.mapInPandas(nearest, f"{fields}, pivot array<int>")

    asked = of_length(queries).groupBy("vector").agg(F.min("id").alias("query"))
    members = materialize(of_length(queries).distinct().join(asked, "vector").select(F.col("id").alias("query_id"), "query"), "query_members")
    index = materialize(in_files(classes, posted), "pivot_files").withColumn("pivot", F.explode("pivot"))
    blocks = index.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    indexed = index.join(blocks, "pivot").withColumn("block", F.pmod(F.xxhash64("vector"), F.col("blocks"))).drop("blocks")
    probes = in_files(asked, opened).withColumn("pivot", F.explode("pivot")).join(blocks, "pivot").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    probes = probes.toDF(*probes.columns)  # columns of its own, apart from those of the indexed rows

    def compare(rows: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(probes):
            (raw, norm), (asked_raw, asked_norm) = scaled(rows["vector"]), scaled(probes["vector"])
            places, asked_places = (pivot_places(pivot_orders(r / n[:, None], chosen)) for r, n in ((raw, norm), (asked_raw, asked_norm)))
            ids = rows["ids"].to_numpy()
            firsts = np.array([one[0] for one in ids])
            near_rows = candidates(places, asked_places, rerank)
            for query, vector, size, near in zip(probes["query"], asked_raw, asked_norm, near_rows):
                score = (raw[near] * vector).sum(1) / (norm[near] * size)
                for i in np.lexsort((firsts[near], -score))[:k + 1]:
                    found += [(query, one, score[i]) for one in ids[near[i]]]
        return pd.DataFrame(found, columns=["query", "vec_id", "score"]).astype({"query": "int64", "vec_id": "int64"})

    near = indexed.groupBy("pivot", "block").cogroup(probes.groupBy("pivot", "block")).applyInPandas(
        compare, "query long, vec_id long, score double")
    # A row is found once in every opened file that it is posted in.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = near.groupBy("query", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return members.join(found, "query").where(F.col("vec_id") != F.col("query_id")).withColumn("rank", rank) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
