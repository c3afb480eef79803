"""Ranked search against scores of all documents."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pandas as pd
import pytest

from grantlens.llm import signature_search
from tests.llm.conftest import SCHEMA, invented_text

ITEMS = "item_id long, text string, doc_id string, score long"


def _terms(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(texts, items, k=10):
    counted = [collections.Counter(_terms(t)) for t in texts]
    n, total = sum(map(bool, counted)), sum(sum(c.values()) for c in counted)
    held = collections.Counter(t for c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc_id, counts in enumerate(counted):
            m = 100 - 90 + 90 * sum(counts.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m))
                                for t in set(_terms(text)) if t in counts), doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(found)


def test_ranking_equals_scores_of_all_documents(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(signature_search, "BLOCK_DOCS", 24)
    monkeypatch.setattr(signature_search, "QUERY_ROWS", 5)
    texts = odd_texts + [invented_text(i, 15 + i) for i in range(150)] + ["Ra ra-RA ra mi"] * 30 + ["only1here"]
    items = [(i, " ".join(invented_text(i * 7, 60).split()[i:i + 12])) for i in range(14)]
    items += [(20, None), (21, " ,."), (22, "ONLY1HERE"), (23, "unseen"), (24, "é́ ra"), (25, texts[14])]
    docs = spark.createDataFrame([(i, t, None, 7, "s") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(i, t, "x", 1) for i, t in items + [items[0], (None, "ra")]], ITEMS)
    found = signature_search.search(docs, asked).collect()
    assert sorted(map(tuple, found)) == _expected(texts, items)


def test_repeated_documents_rank_one_by_one(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue fox"), (3, "sky")], "doc_id long, text string")
    found = signature_search.search(docs, spark.createDataFrame([(1, "red")], "item_id long, text string")).collect()
    assert [(r.rank, r.doc_id) for r in sorted(found)] == [(1, None), (2, 1), (3, 1)] and len({r.score for r in found}) == 1


def test_bounds_are_never_below_the_scores():
    texts = [invented_text(i, 10 * i + 1) for i in range(60)]
    batch = pd.DataFrame({"doc_id": range(60), "text": texts})
    query, _ = signature_search.term_counts(invented_text(3, 50))
    weights = np.arange(1, len(query) + 1)
    for blocks in signature_search._sign(iter([batch]), 60, 18_000):
        for block in blocks.itertuples():
            bound, = signature_search.score_bounds(block, [(query, weights)])
            for doc_id, length, most in zip(block.ids, block.lengths, bound):
                terms, counts = signature_search.term_counts(texts[doc_id])
                gain = dict(zip(terms, signature_search.term_scores(counts, np.int64(length))))
                assert most * signature_search.ROUNDING >= sum(w * gain.get(t, 0) for t, w in zip(query, weights))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_no_terms(spark, texts):
    docs = spark.createDataFrame([(i, t, None, 1, "") for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(1, "ra", "", 1)], ITEMS)
    assert signature_search.search(docs, items).count() == 0
    assert signature_search.search(items.select("item_id", "text"), items.limit(0), doc_id="item_id").count() == 0
