"""Similarity join of documents through a token-group matrix.

Documents that look alike are partitioned into groups.  A matrix of signatures
and groups tells which groups hold anything like a given document, and the union
of a group's shingles bounds the overlap that the document can have with any of
its members.  Only groups that reach the bound are opened, and their members are
compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.components import connected_components
from grantlens.llm.shingles import shingle_set, signatures
from grantlens.session import materialize

# Members and queries of one group that a task holds at once; larger groups are split.
MEMBER_ROWS, QUERY_ROWS = 1000, 2000


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and signatures of each text's shingle set."""
    for batch in batches:
        sizes, digests, signed = [], [], []
        for text in batch.column("text"):
            found = shingle_set(text.as_py())
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            signed.append(signatures(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(signed, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "signatures"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set(text.as_py()).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "shingles"])


class OpenGroup:
    """The members of a group, indexed by shingle, and the links found so far as a forest."""

    def __init__(self, members: list[tuple[int, np.ndarray]], percent: int):
        self.percent, self.ids = percent, np.array([m[0] for m in members])
        self.sizes = np.array([len(m[1]) for m in members])
        every = np.concatenate([m[1] for m in members])
        order = np.argsort(every, kind="stable")
        self.owners = np.repeat(np.arange(len(members)), self.sizes)[order]
        self.union, self.starts = np.unique(every[order], return_index=True)
        self.starts = np.r_[self.starts, len(every)]
        self.parents: dict[int, int] = {}

    def _root(self, one: int) -> int:
        while (above := self.parents.get(one, one)) != one:
            self.parents[one] = one = self.parents.get(above, above)
        return one

    def links(self, doc_id: int, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links from a document to members, leaving out those that earlier links imply."""
        at = np.searchsorted(self.union, shingles)
        at = at[self.union[np.minimum(at, len(self.union) - 1)] == shingles] if len(self.union) else at[:0]
        if 100 * len(at) < self.percent * len(shingles):
            return  # the union itself holds too few of them
        low, count = self.starts[at], self.starts[at + 1] - self.starts[at]
        rows = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        shared = np.bincount(self.owners[rows], minlength=len(self.ids))
        for i in np.flatnonzero(100 * shared >= self.percent * (self.sizes + len(shingles) - shared)):
            other = int(self.ids[i])
            a, b = self._root(doc_id), self._root(other)
            if a != b:
                self.parents[max(a, b)] = min(a, b)
                yield doc_id, other


def similar_components(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when their sets of distinct five-word shingles share at least
    ``percent`` (80 or more) of their union; a component is named by its smallest id.
    Texts with equal sets are compared once.  A text of fewer than five words is one
    shingle; a null text, or one without words, has none and links with nothing.  Ids
    are unique; an empty table gives no rows; other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = materialize(source.mapInArrow(
        _sketch, "doc_id long, n_shingles long, digest binary, signatures array<long>"), "shingle_sketches")
    equal = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = materialize(equal, "shingle_classes")
    alone = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    # Documents that share a signature with another, each in the group of its most shared one.
    signed = alone.select("doc_id", F.explode("signatures").alias("signature"))
    shared = signed.withColumn("many", F.count("*").over(Window.partitionBy("signature"))).where("many > 1")
    shared = materialize(shared, "shared_signatures")
    grouped = materialize(shared.groupBy("doc_id").agg(F.max(F.struct("many", "signature"))["signature"].alias("group")),
                          "document_groups")
    # The matrix: which groups hold each signature.  A pair is found from the side of the lesser group.
    held = shared.select("doc_id", "signature").join(grouped, "doc_id")
    matrix = held.select("signature", "group").distinct().groupBy("signature").agg(F.collect_set("group").alias("groups")) \
        .where(F.size("groups") > 1)
    asked = held.join(matrix, "signature").select(
        "doc_id", F.filter("groups", lambda g: g > F.col("group")).alias("groups")).where(F.size("groups") > 0)
    queries = asked.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("groups"))).alias("groups")) \
        .select("doc_id", F.explode("groups").alias("group"))

    tokens = materialize(source.join(grouped.select("doc_id"), "doc_id", "left_semi").mapInArrow(
        _shingles, "doc_id long, shingles binary"), "document_shingles")
    queries = materialize(queries.unionByName(grouped.select("doc_id", "group")), "group_queries")
    sizes = grouped.groupBy("group").count().select("group", F.expr(f"cast(ceil(count / {MEMBER_ROWS}) as int)").alias("blocks")) \
        .join(queries.groupBy("group").count().select(
            "group", F.expr(f"cast(ceil(count / {QUERY_ROWS}) as int)").alias("parts")), "group")
    sizes = materialize(sizes, "group_sizes")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    members = grouped.join(sizes, "group").withColumn("block", place("blocks")).withColumn("part", spread("parts"))
    asking = queries.join(sizes, "group").withColumn("part", place("parts")).withColumn("block", spread("blocks"))
    keys = ["group", "block", "part", "role", "doc_id"]
    opened = members.withColumn("role", F.lit(0)).select(keys).unionByName(asking.withColumn("role", F.lit(1)).select(keys)) \
        .join(tokens, "doc_id").repartition("group", "block", "part").sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, members, opened = None, [], None
        for batch in batches:
            links = []
            columns = [batch.column(name).to_pylist() for name in (*keys, "shingles")]
            for group, block, part, role, doc_id, data in zip(*columns):
                if (group, block, part) != now:
                    now, members, opened = (group, block, part), [], None
                if role == 0:
                    members.append((doc_id, np.frombuffer(data, np.uint64)))
                elif members:
                    opened = opened or OpenGroup(members, percent)
                    links += opened.links(doc_id, np.frombuffer(data, np.uint64))
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    parts = connected_components(opened.mapInArrow(compare, "a long, b long"))
    named = firsts.join(parts, F.col("first") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return sketches.drop("signatures").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
