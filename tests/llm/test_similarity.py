"""Similar documents and nearest vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from grantlens.llm import group_join, permutation_index
from tests.llm.conftest import SCHEMA, invented_text


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else {tuple(words)} if words else set()


def _components(texts):
    sets, names = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if n == high else n for n in names]
    return {i: (len(s), n) for i, (s, n) in enumerate(zip(sets, names))}


def test_components_equal_all_pairs(spark, odd_texts, monkeypatch):
    pick, texts = random.Random(5), list(odd_texts)
    passage = invented_text(99, 60)
    for seed in range(12):  # copies with changed words, chains of edits, and a passage that many share
        words = invented_text(seed + 200, 120).split(" ")
        for _ in range(8):
            texts.append(" ".join(words))
            for _ in range(pick.randint(0, 3)):
                words[pick.randrange(len(words))] = "changed"
        texts.append(passage + " " + invented_text(seed + 300, 60))
    monkeypatch.setattr(group_join, "MEMBER_ROWS", 5)
    monkeypatch.setattr(group_join, "QUERY_ROWS", 4)
    docs = spark.createDataFrame([(i, t, "x", 0, "") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_join.similar_components(docs).collect()}
    assert found == _components(texts)


def test_no_documents(no_docs):
    assert group_join.similar_components(no_docs).count() == 0


def test_neighbours_reach_the_recall_and_are_scored_exactly(spark):
    made = np.random.default_rng(1)
    vectors = made.normal(size=(1500, 16))
    vectors[:300] = vectors[0]  # one vector with many copies
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(2000, None, 1), (2050, [0.0] * 16, 1), (2100, [float("nan")] * 16, 1), (2150, [None] * 16, 1), rows[7]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = permutation_index.search(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        near = unit @ unit[query]
        assert np.allclose([m[2] for m in mine], near[[m[1] for m in mine]])
        near[query] = -2
        best = np.lexsort((np.arange(1500), -near.round(12)))[:5]
        hits += len({m[1] for m in mine} & set(best.tolist()))
        if query < 300:
            assert [m[1] for m in mine] == [i for i in range(6) if i != query][:5]
    assert hits >= 0.9 * 5 * 30 and {r.query_id for r in found} == set(range(0, 1500, 50))


@pytest.mark.parametrize("clusters", [1, 3])
def test_neighbours_within_tight_clusters(spark, clusters):
    made = np.random.default_rng(2)
    vectors = made.normal(size=(clusters, 32))[np.arange(6000) % clusters] + 0.02 * made.normal(size=(6000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = permutation_index.search(table, table.where("vec_id % 200 = 0")).collect()
    for query in range(0, 6000, 200):
        near = unit @ unit[query]
        near[query] = -2
        assert [r.vec_id for r in sorted(found) if r.query_id == query] == np.argsort(-near)[:5].tolist()


def test_pivot_orders_tell_near_from_far():
    made = np.random.default_rng(4)
    units = made.normal(size=(400, 24))
    units[1] = units[0] + 0.1 * made.normal(size=24)
    units /= np.linalg.norm(units, axis=1)[:, None]
    places = permutation_index.pivot_places(permutation_index.pivot_orders(units, units[50:150]))
    distances = permutation_index.footrule(places, places[0])
    assert distances[0] == 0 and distances[1] == np.sort(distances)[1]
    assert distances[7] == sum(abs(int(a) - int(b)) for a, b in zip(places[0], places[7]))
    assert permutation_index.promising(np.array([3, 1, 2, 2, 9]), 2).tolist() == [1, 2, 3]


def test_footrule_is_taken_of_few_rows_of_a_large_block(monkeypatch):
    made = np.random.default_rng(5)
    places = permutation_index.pivot_places(permutation_index.pivot_orders(made.normal(size=(5000, 16)), made.normal(size=(64, 16))))
    asked, measured, footrule = places[:300], [], permutation_index.footrule
    monkeypatch.setattr(permutation_index, "footrule", lambda rows, one: measured.append(len(rows)) or footrule(rows, one))
    found = list(permutation_index.candidates(places, asked, 50))
    assert len(found) == len(measured) == 300 and max(measured) < 200
    for one, near in zip(asked, found):
        assert len(set(np.argsort(footrule(places, one), kind="stable")[:10]) & set(near)) == 10


def test_very_large_and_very_small_components(spark):
    rows = [(0, [1e200, 1e200]), (1, [1.0, 1.0]), (2, [3e-200, 0.0]), (3, [-1e-320, 1e-320]), (None, [1.0, 1.0]), (None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(permutation_index.search(table, table.where("vec_id = 0 or vec_id is null")).collect())
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]
    assert np.allclose([r.score for r in found], [1, 0.5 ** 0.5, 0])


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = sorted(permutation_index.search(table, table.where("vec_id = 0")).collect())
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 2), (0, 2, 1)]
    assert permutation_index.search(table.limit(0), table.limit(0)).count() == 0
