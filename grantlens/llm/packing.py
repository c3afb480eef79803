"""Packing token sequences into fixed windows by non-negative least squares.

Each document is cut into blocks of a full, half and quarter window, which tile
exactly, and one tail shorter than a quarter window.  A histogram of the tail
lengths is all the solver sees: it enumerates combinations of up to three
lengths that fill a quarter window, solves for their repeat counts by
non-negative least squares, rounds down, and packs what remains greedily.  The
histogram and the plan are bounded by the window, whatever the corpus size; the
rows are placed by Spark, which numbers the tails of each length from counts
per partition.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.subwords import encode_batches
from grantlens.session import materialize

def combinations(units: int) -> np.ndarray:
    """All multisets of one to three positive lengths that sum to ``units``; zeros fill short ones."""
    found = [(units, 0, 0)]
    for a in range(1, units):
        for b in range(1, min(a, units - a) + 1):
            c = units - a - b
            if c <= b:
                found.append((a, b, c))
    return np.array(found)


def solve_counts(histogram: np.ndarray, combos: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Non-negative least squares (active set): repeats of each combination that best use the histogram."""
    bins = len(histogram)
    matrix = np.zeros((bins, len(combos)))
    for column in combos.T:
        np.add.at(matrix, (column, np.arange(len(combos))), 1)
    matrix[0] = 0
    target = histogram.astype(float)
    target[0] = 0
    scale = max(target.max(), 1.0)
    # A short tail left over still fits somewhere; a long one would waste a bundle.
    weight = (np.arange(bins) / (bins - 1)) ** 2
    target, matrix = target / scale * weight, matrix * weight[:, None]
    x, active = np.zeros(len(combos)), np.zeros(len(combos), bool)
    for _ in range(rounds):
        gain = matrix.T @ (target - matrix @ x)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] < 1e-3:
            break
        active[best] = True
        while active.any():
            held = np.flatnonzero(active)
            columns = matrix[:, held]
            solved = np.linalg.solve(columns.T @ columns + 1e-12 * np.eye(len(held)), columns.T @ target)
            if solved.min() > 1e-12:
                x[:] = 0
                x[held] = solved
                break
            bad = solved <= 1e-12
            step = np.min(x[held][bad] / np.maximum(x[held][bad] - solved[bad], 1e-300))
            x[held] += step * (solved - x[held])
            drop = held[(x[held] <= 1e-12) & bad]
            x[drop] = 0
            active[drop] = False
    return x * scale


def plan_bundles(histogram: np.ndarray) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Plan bundles of one quarter window for tails counted by length unit.

    ``histogram[u]`` is the number of tails of ``u`` units; its last index is the
    bundle's capacity.  Returns segments ``(unit, first rank, repeats, first
    bundle, slot)``, which together place every tail, and the number of bundles.
    """
    units, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    segments: list[tuple[int, int, int, int, int]] = []
    used, bundles = np.zeros(units + 1, np.int64), 0

    def take(lengths: list[int], repeats: int) -> None:
        nonlocal bundles
        for slot, unit in enumerate(lengths):
            segments.append((unit, int(used[unit]), repeats, bundles, slot))
            used[unit] += repeats
            left[unit] -= repeats
        bundles += repeats

    def fits(lengths: list[int]) -> int:
        return min(int(left[u]) // lengths.count(u) for u in set(lengths))

    if left[1:].any():
        combos = combinations(units)
        counts = np.floor(solve_counts(left, combos) + 1e-6).astype(np.int64)
        for i in np.flatnonzero(counts):
            lengths = [int(u) for u in combos[i] if u]
            if (repeats := min(int(counts[i]), fits(lengths))) > 0:
                take(lengths, repeats)
    while left[1:].any():  # each round uses up at least one length
        lengths, room, spare = [], units, left.copy()
        while room and (open_ := np.flatnonzero(spare[1:room + 1])).size:
            unit = int(open_[-1]) + 1
            lengths.append(unit)
            spare[unit] -= 1
            room -= unit
        take(lengths, fits(lengths))
    return segments, bundles


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096, quantum: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document and cut it into full, half and quarter windows and one tail.

    ``kind`` is the piece's length in units of ``quantum`` tokens, rounded up, and
    ``nth`` its place among the partition's pieces of that kind.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), ("nth", pa.int64())])
    encode = encode_batches(tokenizer, end_id, ("doc_id", "text"))

    def cut(batches):
        part, seen, rows, held = TaskContext.get().partitionId(), {}, [], 0
        for doc_id, ids in encode(batches):
            total, start = len(ids) // 4, 0
            while start < total:
                size = next((s for s in (window, window // 2, window // 4) if s <= total - start), total - start)
                kind = -(-size // quantum)
                nth = seen[kind] = seen.get(kind, -1) + 1
                rows.append((doc_id, start, size, ids[4 * start:4 * (start + size)], total, kind, part, nth))
                start += size
            held += len(ids)
            if held > 16 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ddl = "doc_id long, start long, length long, ids binary, doc_tokens long, kind int, part int, nth long"
    return source.mapInArrow(cut, ddl).withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096, quantum: int = 4,
                   id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns the placement of every piece (``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, part, kind, nth``) and the written pieces
    with their ids, joined by ``part, kind, nth`` (see :func:`sequences`).  A null
    or empty text is a document of the end id alone; repeated rows are packed as
    separate documents; an empty table gives no rows; other columns are ignored.
    ``window`` and ``quantum`` are powers of two.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_documents(docs, tokenizer, end_id, window, quantum, id_col, text_col), "packing_pieces")
    quarter = window // 4 // quantum
    counts = materialize(pieces.groupBy("kind", "part").count(), "packing_counts")
    total = {r["kind"]: r["n"] for r in counts.groupBy("kind").agg(F.sum("count").alias("n")).collect()}
    histogram = np.array([total.get(u, 0) if 0 < u < quarter else 0 for u in range(quarter + 1)])
    segments, _ = plan_bundles(histogram)

    full, half, single = (total.get(quarter * n, 0) for n in (4, 2, 1))
    segments = [(u, at, n, 2 * half + single + first, slot) for u, at, n, first, slot in segments]
    segments += [(quarter, 0, single, 2 * half, 0)]
    steps = spark.createDataFrame(segments, "kind int, at long, repeats long, first long, slot int")

    before = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("kind", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = (pieces.drop("ids").join(firsts, ["kind", "part"])
              .withColumn("rank", F.col("before") + F.col("nth")).drop("before"))
    # The plan's size depends on the window alone, so it can always be broadcast.
    small = ranked.where(F.col("kind") <= quarter).join(F.broadcast(steps), "kind") \
        .where((F.col("rank") >= F.col("at")) & (F.col("rank") < F.col("at") + F.col("repeats"))) \
        .withColumn("unit", F.col("first") + F.col("rank") - F.col("at")).drop("at", "repeats", "first")
    large = ranked.where(F.col("kind") > quarter).withColumn("slot", F.lit(0)) \
        .withColumn("unit", F.when(F.col("kind") == 2 * quarter, 2 * F.col("rank")).otherwise(-4 * F.col("rank") - 4))
    placed = small.unionByName(large).withColumn(
        "sequence_id", F.when(F.col("unit") < 0, F.expr("-unit div 4 - 1")).otherwise(F.expr("unit div 4") + F.lit(full)))
    ahead = Window.partitionBy("sequence_id").orderBy("unit", "slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                         "part", "kind", "nth"), pieces


def sequences(placement: DataFrame, pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, ids`` with each sequence's ids in order."""
    parts = placement.select("part", "kind", "nth", "sequence_id", "offset").join(
        pieces.select("part", "kind", "nth", "ids"), ["part", "kind", "nth"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(ordered.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, cast('' as binary), (whole, p) -> concat(whole, p.ids))").alias("ids"))


def unpack_ids(ids: bytes) -> tuple[int, ...]:
    """Token ids of a packed value."""
    return struct.unpack(f"<{len(ids) // 4}I", ids)
