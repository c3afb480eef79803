"""Ranked lexical search over bit-sliced Bloom signatures.

A document's signature is one column of a bit matrix, shared by a block of documents
of similar size.  Each of its terms sets a few bits of the column; a term that occurs
often sets further bits for every doubling of its count.  A row of the matrix is
thus a bitmap over the documents, and the intersection of a term's rows holds at least
all documents with that term.  Adding up the bitmaps with the terms' weights gives an
upper bound of every document's score.  Only documents whose bound reaches the score
of the worst document to be returned are read again and scored exactly, so the bounds
never change the result.

Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.shingles import word_hashes
from grantlens.session import materialize

# Rows of a signature for each of its entries, rows that an entry sets, and bits of a block's matrix.
ROWS_PER_ENTRY, ROWS_SET, BLOCK_BITS = 16, 3, 1 << 25
BLOCK_DOCS = 4096
# The highest count of a term that is told apart is 2 ** LEVELS - 1.
LEVELS = 8
# Queries that a task handles at once.
QUERY_ROWS = 256
# Bits of the filter that keeps the counted terms down to those that are asked for.
FILTER_BITS = 1 << 21

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_SPACED = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct terms and their counts; a term is a run of ASCII letters, digits and all other non-ASCII signs."""
    hashes = word_hashes((text or "").encode().translate(_SPACED).decode())
    return np.unique(hashes.view(np.int64), return_counts=True)


def term_scores(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much of its weight a term brings with its count; ``length`` is 100 for a document of average length."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


def relative_length(terms: np.ndarray, documents: int, total: int) -> np.ndarray:
    return 100 - 90 + 90 * terms * documents // total


def _filter_places(terms: np.ndarray) -> np.ndarray:
    return terms & (FILTER_BITS - 1)


def _count(texts: Iterator[pd.DataFrame], asked: np.ndarray) -> Iterator[pd.DataFrame]:
    """For each batch, the documents that hold each asked term; without a term, those that hold any, and their length."""
    for batch in texts:
        found, documents, total = [], 0, 0
        for text in batch["text"]:
            terms, counts = term_counts(text)
            documents, total = documents + bool(len(terms)), total + int(counts.sum())
            found.append(terms[asked[_filter_places(terms)]])
        terms, held = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_counts=True)
        yield pd.DataFrame({"term": pd.array(terms, "Int64"), "documents": held, "total": 0})
        yield pd.DataFrame({"term": pd.array([None], "Int64"), "documents": [documents], "total": [total]})


def _entry_rows(entries: np.ndarray, level: int, rows: int) -> np.ndarray:
    """The signature rows of terms at a level, one line a term."""
    mixed = (entries.view(np.uint64) + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return ((mixed[:, None] + step[:, None] * np.arange(ROWS_SET, dtype=np.uint64)) & np.uint64(rows - 1)).astype(np.int64)


class _Block:
    """Documents of similar size whose signatures are being collected."""

    def __init__(self, rows: int):
        self.rows, self.most = rows, max(8, min(BLOCK_DOCS, BLOCK_BITS // rows))
        self.ids: list[int | None] = []
        self.lengths: list[int] = []
        self.counts: list[int] = []
        self.set_rows: list[np.ndarray] = []

    def packed(self) -> tuple:
        matrix = np.zeros((self.rows, -(-len(self.ids) // 8) * 8), bool)
        for column, rows in enumerate(self.set_rows):
            matrix[rows, column] = True
        return self.rows, self.ids, self.lengths, self.counts, np.packbits(matrix, axis=1).tobytes()


_SIGNATURES = "rows int, ids array<long>, lengths array<long>, counts array<long>, bits binary"


def _sign(texts: Iterator[pd.DataFrame], documents: int, total: int) -> Iterator[pd.DataFrame]:
    """Blocks of signatures of all documents with a term."""
    blocks: dict[int, _Block] = {}
    out = lambda block: pd.DataFrame([block.packed()], columns=["rows", "ids", "lengths", "counts", "bits"])
    for batch in texts:
        ids = batch["doc_id"].astype("Int64")
        for doc_id, text in zip(ids, batch["text"]):
            terms, counts = term_counts(text)
            if not len(terms):
                continue
            levels = [(level, terms[counts >= 1 << level]) for level in range(LEVELS)]
            rows = 1 << int(ROWS_PER_ENTRY * sum(len(t) for _, t in levels)).bit_length()
            block = blocks.setdefault(rows, _Block(rows))
            block.ids.append(None if doc_id is pd.NA else int(doc_id))
            block.lengths.append(int(relative_length(int(counts.sum()), documents, total)))
            block.counts.append(int(counts.max()))
            block.set_rows.append(np.concatenate([_entry_rows(t, level, rows).ravel() for level, t in levels]))
            if len(block.ids) == block.most:
                yield out(blocks.pop(rows))
    for block in blocks.values():
        yield out(block)


def score_bounds(block: tuple, queries: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    """For each query's terms and weights, an upper bound of the score of every document of the block."""
    lengths, most = np.asarray(block.lengths, np.int64), np.asarray(block.counts, np.int64)
    bits = np.frombuffer(block.bits, np.uint8).reshape(block.rows, -1)
    reached = [term_scores(np.minimum((2 << level) - 1 if level < LEVELS - 1 else most, most), lengths) for level in range(LEVELS)]
    gains = np.diff(np.array(reached), axis=0, prepend=0).astype(np.float64)
    for terms, weights in queries:
        bound, held = np.zeros(len(lengths)), None
        for level, gain in enumerate(gains):
            rows = np.bitwise_and.reduce(bits[_entry_rows(terms, level, block.rows)], axis=1)
            held = rows if held is None else held & rows
            some = held.any(axis=1)
            terms, weights, held = terms[some], weights[some], held[some]
            if not len(terms):
                break
            bound += gain * (weights.astype(np.float32) @ np.unpackbits(held, axis=1)[:, :len(lengths)].astype(np.float32))
        yield bound


def _queries(rows: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.asarray(t, np.int64), np.asarray(w, np.int64)) for t, w in zip(rows["terms"], rows["weights"])]


# More than 32-bit sums of the weights can be rounded by, as a factor.
ROUNDING = 1 + 1e-5


def search(documents: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id", query_text: str = "text",
           doc_id: str = "doc_id", doc_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for each query: ``<query_id>, rank, doc_id, score``.

    A term weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))``, with the number N of documents that have
    a term and the number df of those that have this one.  It brings ``1e9 tf div (1000 tf + 8 m)`` times
    its weight, where m grows from 10 with the document's length and is 100 at the average.  Each term of
    a query counts once.  Equal scores rank by ``doc_id``; documents that score 0 are not returned.

    Null and empty texts have no terms and neither find nor are found.  Queries with the same id are one
    query with the terms of all; those without an id are left out.  Every row of ``documents`` is a document, also without an id or with one
    that others have.  Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(doc_text).alias("text"))

    def terms_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"query": batch["query"], "term": [term_counts(t)[0] for t in batch["text"]]})

    asked = materialize(queries.where(F.col(query_id).isNotNull())
                        .select(F.col(query_id).cast("long").alias("query"), F.col(query_text).alias("text"))
                        .mapInPandas(terms_of, "query long, term array<long>")
                        .select("query", F.explode("term").alias("term")).distinct(), "asked_terms")
    # At most one place for every bit of the filter reaches the driver.
    places = asked.select(F.col("term").bitwiseAND(FILTER_BITS - 1).alias("place")).distinct().toPandas()["place"]
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[places.to_numpy(np.int64)] = True
    counts = materialize(docs.mapInPandas(lambda b: _count(b, wanted), "term long, documents long, total long")
                         .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("total").alias("total")), "term_counts")
    whole = counts.where("term is null").first()
    if not whole or not whole["documents"]:
        return spark.createDataFrame([], f"{query_id} long, rank int, doc_id long, score long")
    n, total = whole["documents"], whole["total"]

    weight = F.floor(1000 * F.log(F.lit(2 * n + 2) / (2 * F.col("documents") + 1))).cast("long")
    weighted = materialize(
        asked.join(counts, "term").groupBy("query").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
        .select("query", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")), "weighted_queries")
    signatures = materialize(docs.mapInPandas(lambda b: _sign(b, n, total), _SIGNATURES)
                             .withColumn("key", F.xxhash64("bits", "ids")), "signatures")

    parts, slots = 1 + weighted.count() // QUERY_ROWS, 1 + n // BLOCK_DOCS + total // (1 << 20)
    of = lambda key, many: F.pmod(F.xxhash64(key), F.lit(many)).cast("int")
    every = lambda many: F.explode(F.sequence(F.lit(0), F.lit(many - 1)))
    parted = lambda rows: rows.withColumn("part", of("query", parts))
    spread = lambda rows: parted(rows).withColumn("slot", every(slots)).groupBy("part", "slot")
    blocks = signatures.withColumn("slot", of("key", slots)).withColumn("part", every(parts)).groupBy("part", "slot")

    def bounded(blocks: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The documents whose bound reaches the query's bar; without a bar, the ``k`` with the highest bounds."""
        found = []
        for block in blocks.itertuples() if len(queries) else ():
            ids = pd.array(block.ids, "Int64")
            for query, bar, bound in zip(queries["query"], queries["bar"], score_bounds(block, _queries(queries))):
                bound *= ROUNDING
                if bar < 0:
                    places = np.argpartition(-bound, k - 1)[:k] if len(bound) > k else np.arange(len(bound))
                    places = places[bound[places] > 0]
                else:
                    places = np.flatnonzero(bound >= max(bar, 1))
                found.append(pd.DataFrame({"query": query, "doc_id": ids[places], "bound": bound[places]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "doc_id": [], "bound": []})

    def rescored(texts: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        known = dict(zip(queries["query"].astype("Int64"), _queries(queries)))
        for doc_id, text, asking in zip(texts["doc_id"].astype("Int64"), texts["text"], texts["queries"]):
            terms, counts = term_counts(text)
            if not len(terms):
                continue
            gain = term_scores(counts, relative_length(int(counts.sum()), n, total))
            for query in asking:
                mine, weights = known[query]
                at = np.minimum(np.searchsorted(terms, mine), len(terms) - 1)
                found.append((query, doc_id, int((weights * gain[at])[terms[at] == mine].sum())))
        return pd.DataFrame(found, columns=["query", "doc_id", "score"]).astype({"query": "Int64", "doc_id": "Int64"})

    def scored(pairs: DataFrame) -> DataFrame:
        """The exact scores of pairs of a query and a document."""
        asking = parted(pairs).groupBy("doc_id", "part").agg(F.collect_set("query").alias("queries")).alias("a")
        texts = docs.alias("d").join(asking, F.col("d.doc_id").eqNullSafe(F.col("a.doc_id"))) \
            .select("d.doc_id", "d.text", "part", "queries", of("d.doc_id", slots).alias("slot"))
        return texts.groupBy("part", "slot").cogroup(spread(weighted)).applyInPandas(rescored, "query long, doc_id long, score long")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    highest = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
    likely = (blocks.cogroup(spread(weighted.withColumn("bar", F.lit(-1)))).applyInPandas(bounded, "query long, doc_id long, bound double")
              .withColumn("nth", F.row_number().over(highest)).where(F.col("nth") <= 2 * k))
    # A document that many rows hold counts once here, so that the bar is never too high.
    bars = (scored(likely).groupBy("query", "doc_id").agg(F.min("score").alias("score"))
            .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k)
            .groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).otherwise(0).alias("bar")))
    barred = materialize(weighted.join(bars, "query").select("query", "terms", "weights", "bar"), "barred_queries")
    reaching = blocks.cogroup(spread(barred)).applyInPandas(bounded, "query long, doc_id long, bound double")
    return (scored(reaching).where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_id), "rank", "doc_id", "score"))
