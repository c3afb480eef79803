"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

An anchor's positives are its best-scoring rows of the same label.  Each positive
opens a window: negatives that score no higher than the positive and at least a
given share of its score.  The windows of an anchor overlap, so their upper limits
cut the scores into disjoint slots.  Every block of rows keeps its best few rows for
each slot, the slots are combined over all blocks, and a merge from the lowest slot
upwards gives each window its answer without looking at any row twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.session import materialize

# Rows and anchors that a task handles at once, and the anchors scored in one go.
BLOCK_ROWS, ANCHOR_ROWS, STEP = 8192, 4096, 256

SCALE = 256
_EXACT, _LONG = float(1 << 53), (1 << 63) - 1


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components, also after scaling."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < float("inf")))
    return vector.isNotNull() & F.coalesce(fits, F.lit(False))


def integer_scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of integers held as doubles; those beyond 64 bits count as the nearest 64-bit number."""
    most = lambda x: float(np.abs(x).max(initial=0))
    if most(rows) * most(anchors) * rows.shape[1] < _EXACT:
        return (anchors @ rows.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(anchors) @ whole(rows).T, -_LONG, _LONG).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _scored(rows: pd.DataFrame, anchors: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each anchor's place with ids, scores and equality of label of all rows but itself."""
    if rows.empty or anchors.empty:
        return
    scaled = lambda table: np.floor(SCALE * np.stack(table["vector"].to_numpy()).astype(np.float64))
    matrix, asked = scaled(rows), scaled(anchors)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    for at in range(0, len(asked), STEP):
        for i, scores in enumerate(integer_scores(matrix, asked[at:at + STEP]), at):
            other = ids != anchors["id"].iat[i]
            yield i, ids[other], scores[other], (labels == anchors["label"].iat[i])[other]


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(256 * x)``, and a score is the integer inner product with
    the anchor.  Higher scores come first, ties by the smaller id.  For each of an
    anchor's first ``positives``, the first ``negatives`` rows of another label come back
    that score from ``least_percent`` percent of the positive's score up to that score.

    Rows without id or label, or whose vector is null or holds null or non-finite
    components, take no part.  Of rows with the same id, the smallest by label and
    vector counts.  Vectors are compared with those of the same length only.
    ``is_anchor`` is a condition on the columns of ``vectors``; other columns are ignored.
    """
    rows = materialize(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(F.col(vector_col)))
        .select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                F.struct(F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
        .select("id", "anchor", "row.label", "row.vector", F.size("row.vector").alias("n")), "labelled_vectors")
    count, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, parts = max(1, math.ceil(count / BLOCK_ROWS)), max(1, math.ceil(asked / ANCHOR_ROWS))
    of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ("n", "block", "part")
    compared = rows.withColumn("block", of(blocks)).withColumn("part", every(parts)).groupBy(*keys)
    anchors = rows.where("anchor").withColumn("part", of(parts)).withColumn("block", every(blocks))

    def nearest_positives(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        for i, ids, scores, same in _scored(rows, anchors):
            found += [(anchors["id"].iat[i], ids[same][j], scores[same][j]) for j in best(scores[same], ids[same], positives)]
        return pd.DataFrame(found, columns=["anchor_id", "id", "score"])

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = compared.cogroup(anchors.groupBy(*keys)).applyInPandas(nearest_positives, "anchor_id long, id long, score long")
    # The limits, highest first: slot i ends at the score of positive i and begins above that of the next one.
    limits = materialize(
        found.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= positives)
        .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("nth", "id", "score"))).alias("positives")), "positives")

    def slot_negatives(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        for i, ids, scores, same in _scored(rows, anchors):
            uppers = np.array(anchors["limits"].iat[i], np.int64)
            for slot, upper in enumerate(uppers):
                within = ~same & (scores <= upper)
                if slot + 1 < len(uppers):
                    within &= scores > uppers[slot + 1]
                mine, own = scores[within], ids[within]
                found += [(anchors["id"].iat[i], slot, own[j], mine[j]) for j in best(mine, own, negatives)]
        return pd.DataFrame(found, columns=["anchor_id", "slot", "id", "score"])

    with_limits = anchors.join(limits.select(F.col("anchor_id").alias("id"), F.col("positives.score").alias("limits")), "id")
    with_limits = with_limits.toDF(*with_limits.columns)  # columns of its own, apart from those of the compared rows
    in_slot = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    kept = (compared.cogroup(with_limits.groupBy(*keys))
            .applyInPandas(slot_negatives, "anchor_id long, slot int, id long, score long")
            .withColumn("nth", F.row_number().over(in_slot)).where(F.col("nth") <= negatives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "nth", "id", "score")).alias("kept")))

    # From the lowest slot upwards: a window holds its own slot's rows and, after them, those of the window below.
    of_slot = lambda slot: F.array_sort(F.filter("kept", lambda x: x["slot"] == slot))
    merged = F.array().cast("array<struct<slot:int,nth:int,id:bigint,score:bigint>>")
    windows = []
    for slot in reversed(range(positives)):
        merged = F.slice(F.concat(of_slot(slot), merged), 1, negatives)
        windows.insert(0, merged)
    answered = limits.join(kept, "anchor_id").select(
        "anchor_id", F.explode(F.arrays_zip("positives", F.array(*windows).alias("found"))).alias("window"))
    least = lambda x: F.lit(100).cast("decimal(20,0)") * x["score"] >= F.lit(least_percent) * F.col("window.positives.score").cast("decimal(20,0)")
    return (answered.where("window.positives is not null")
            .select("anchor_id", F.col("window.positives.id").alias("positive_id"),
                    F.posexplode(F.filter("window.found", least)).alias("place", "negative"),
                    F.col("window.positives.score").alias("positive_score"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    "positive_score", F.col("negative.score").alias("negative_score")))
