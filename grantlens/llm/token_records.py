"""Length-delimited binary token files with masked checksums and an offset index.

A record is ``length (u64), masked checksum of the length (u32), payload, masked
checksum of the payload (u32)``, all little-endian.  The payload holds the
document's id (i64), the bytes per token (u8: 2 or 4) and its token ids.  Beside
each record file lies an index of u64 record positions, so that single records
can be read in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.subwords import encode_batches
from grantlens.session import materialize

_HEAD, _TAIL, _DOC = struct.Struct("<QI"), struct.Struct("<I"), struct.Struct("<qB")


def masked(data: bytes) -> int:
    """CRC-32 rotated and offset, so that checksums of data that holds checksums stay strong."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


# Set beside the width of the ids in records of documents without an id.
NO_DOC_ID = 8


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record; ids that fit are stored in two bytes each."""
    narrow = not len(ids) or int(ids.max()) < 1 << 16
    payload = _DOC.pack(doc_id or 0, (2 if narrow else 4) | NO_DOC_ID * (doc_id is None)) + ids.astype("<u2" if narrow else "<u4").tobytes()
    size = struct.pack("<Q", len(payload))
    return size + _TAIL.pack(masked(size)) + payload + _TAIL.pack(masked(payload))


def read_record(stream) -> tuple[int | None, np.ndarray] | None:
    """The next record of an open file, or None at its end; a damaged record raises ValueError."""
    head = stream.read(_HEAD.size)
    if not head:
        return None
    if len(head) < _HEAD.size or masked(head[:8]) != _HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    size = _HEAD.unpack(head)[0]
    payload, check = stream.read(size), stream.read(_TAIL.size)
    if len(payload) < size or len(check) < _TAIL.size or _TAIL.unpack(check)[0] != masked(payload):
        raise ValueError("damaged record payload")
    doc_id, width = _DOC.unpack_from(payload)
    return None if width & NO_DOC_ID else doc_id, np.frombuffer(payload, f"<u{width & ~NO_DOC_ID}", offset=_DOC.size).astype("<u4")


def read_at(path: str, numbers: list[int]) -> Iterator[tuple[int | None, np.ndarray]]:
    """Records of one file by number, in the order asked for, through its offset index."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name + ".idx") as file:
        offsets = np.frombuffer(file.read(), "<u8")
    with system.open_input_file(name) as file:
        for number in numbers:
            file.seek(int(offsets[number]))
            yield read_record(file)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents and write them as record files in ascending order of their ids.

    ``folder`` is a URI that all executors share.  Returns one row per file:
    ``path, part, records, tokens, start``, where ``start`` counts the tokens of all
    files before it.  Each attempt of a task writes a file of its own name, and only
    files named in the returned table count, so lost executors leave no half-written
    or doubled data behind.  A null or empty text holds the end id alone; repeated
    ids stay separate records, and documents without an id come first; an empty table gives no files.
    """
    encode = encode_batches(tokenizer, end_id, ("doc_id", "text"))
    base = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"

    def write(batches):
        part, offsets, at, tokens, out = TaskContext.get().partitionId(), [], 0, 0, None
        path = f"{base}/part-{part:06d}-{uuid.uuid4().hex}.records"
        system, name = fs.FileSystem.from_uri(path)
        for doc_id, ids in encode(batches):
            if out is None:
                system.create_dir(name.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(name, buffer_size=1 << 20)
            record = frame(doc_id, np.frombuffer(ids, "<u4"))
            out.write(record)
            offsets.append(at)
            at += len(record)
            tokens += len(ids) // 4
        if out is not None:
            out.close()
            with system.open_output_stream(name + ".idx") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            yield pa.RecordBatch.from_pydict({"path": [path], "part": pa.array([part], pa.int32()),
                                              "records": [len(offsets)], "tokens": [tokens]})

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = materialize(ordered.mapInArrow(write, "path string, part int, records long, tokens long"), "token_files")
    # One row per file: small enough to number in a single window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read record files back: ``doc_id, start, ids``, the ids packed as little-endian u32 values."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_stream(name, buffer_size=1 << 20) as stream:
                    rows, held = [], 0
                    while record := read_record(stream):
                        ids = record[1].tobytes()
                        rows.append((record[0], start, ids))
                        start += len(ids) // 4
                        held += len(ids)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    spread = files.repartitionByRange(max(1, files.count()), "part").select("path", "start")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")
