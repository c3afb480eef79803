"""Hard negatives against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor_id string, score double"


def _expected(rows, anchors):
    """All triples from plain lists of (id, vector, label)."""
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = set()
    for anchor in anchors:
        vector, label = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label)
                        for i, (v, other) in whole.items() if i != anchor and len(v) == len(vector))
        for positive, i, _ in [x for x in scored if x[2]][:5]:
            window = [(n, j) for n, j, same in scored if not same and 80 * -positive <= 100 * -n <= 100 * -positive][:5]
            found |= {(anchor, i, rank, j, -positive, -n) for rank, (n, j) in enumerate(window, 1)}
    return found


def test_windows_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    made = np.random.default_rng(3)
    vectors = made.normal(size=(6, 8))[np.arange(400) % 6] + 0.15 * made.normal(size=(400, 8))
    vectors[100:160] = vectors[100]  # copies under several labels, so that scores tie
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, made.integers(0, 4, 400)))]
    rows += [(900, [1.0, 2.0], 1), (910, [1.0, 1.0], 1), (911, [1.0, 1.5], 2), (920, [], 1), (930, [1.0] * 8, 77)]
    odd = [(940, None, 1), (950, [None] + [1.0] * 7, 1), (960, [float("nan")] * 8, 1), (970, [float("inf")] * 8, 1),
           (980, [0.5] * 8, None), (None, [0.5] * 8, 1), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, "x", 0.0) for r in rows + odd], SCHEMA).repartition(3)
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) > 500
    assert {tuple(r) for r in found} == _expected(rows, [r[0] for r in rows if r[0] % 10 == 0])


def test_scores_of_very_large_components_are_exact():
    rows, anchors = np.array([[2.0 ** 30, 3.0], [2.0 ** 30, 4.0]]), np.array([[2.0 ** 30, 1.0]])
    assert hard_negatives.integer_scores(rows, anchors).tolist() == [[2 ** 60 + 3, 2 ** 60 + 4]]
    assert hard_negatives.integer_scores(rows * 2.0 ** 200, -anchors).tolist() == [[-(2 ** 63 - 1)] * 2]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1, "", 0.0)], [(0, [1.0], 1, "", 0.0), (1, [1.0], 1, "", 0.0)]])
def test_nothing_to_return(spark, rows):
    assert hard_negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).count() == 0
