"""Subword pieces with the original byte span of each, and decoding back to text.

The text is normalised by the longest prefixes found in the model's compiled
character map, and the source position of every normalised byte is recorded.
The piece lengths, laid end to end over that record, give each piece its span in
the original UTF-8 text.
"""

from __future__ import annotations

import functools
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = "▁".encode()


class CharacterMap:
    """The compiled map of a model: a double-array trie over UTF-8 bytes and a pool of replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.pool = blob[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data[at:]``."""
        if not self.units:
            return None
        jump = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, found = jump(self.units[0]), None
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != data[end]:
                break
            node ^= jump(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.pool[found[1]:self.pool.index(b"\0", found[1])]

    def apply(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Normalised bytes and, for each, the start of the source character it stems from."""
        if not self.units:
            return np.frombuffer(data, np.uint8), np.arange(len(data))
        out, source, at = bytearray(), [], 0
        while at < len(data):
            size, new = self.longest(data, at) or (0, b"")
            if not size:
                size = 1 if data[at] < 0xC0 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
                new = data[at:at + size]
            out += new
            source += [at] * len(new)
            at += size
        return np.frombuffer(bytes(out), np.uint8), np.array(source, int)


class SpanEncoder:
    """A piece model with its normaliser, projecting pieces to byte spans."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        # Byte pieces stand for one byte each, control pieces for none.
        self.widths = np.array([{6: 1, 3: 0}.get(p.type, len(p.piece.encode())) for p in proto.pieces])
        self.unknown = self.model.unk_id()

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised text and the source position of each of its bytes, with the text's end last."""
        data = text.encode()
        out, source = self.map.apply(data)
        space = out == 32
        if self.rules.remove_extra_whitespaces and len(out):
            keep = ~(space & np.append(True, space[:-1]))
            last = np.flatnonzero(~space)
            keep[last[-1] + 1 if len(last) else 0:] = False
            out, source, space = out[keep], source[keep], space[keep]
        if self.rules.add_dummy_prefix and len(out):
            out, source, space = np.append(np.uint8(32), out), np.append(0, source), np.append(True, space)
        if self.rules.escape_whitespaces:
            width = np.where(space, len(_SPACE), 1)
            source = np.repeat(source, width)
            out = out.tobytes().replace(b" ", _SPACE)
        return bytes(out), np.append(source, len(data))

    def encode(self, texts: list[str]) -> list[tuple[list[int], np.ndarray]]:
        """Ids with the end id, and the span boundaries: piece i covers bytes [i] to [i + 1]."""
        found = []
        for text, ids in zip(texts, self.model.encode(texts, add_eos=True, num_threads=1)):
            widths = self.widths[ids]
            if self.unknown in ids:  # its length is that of the text it stands for
                shown = self.model.encode(text, out_type=str, add_eos=True)
                widths = np.array([len(s.encode()) if i == self.unknown else w for i, w, s in zip(ids, widths, shown)])
            normal, source = self.normalize(text)
            ends = np.minimum(np.append(0, np.cumsum(widths)), len(normal))
            found.append((ids, source[ends].astype(np.int32)))
        return found


@functools.lru_cache(maxsize=2)
def span_encoder(path: str) -> SpanEncoder:
    """The worker's encoder for one model file, kept between tasks."""
    return SpanEncoder(path)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id, ids, bounds, decoded``.

    Piece ``i`` covers the original UTF-8 bytes from ``bounds[i]`` to ``bounds[i+1]``.
    A null or empty text gives the end id alone; repeated rows are encoded each; an
    empty table gives no rows; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("bounds", pa.list_(pa.int32())),
                        ("decoded", pa.string())])

    def encode(batches):
        coder = span_encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                encoded = coder.encode(texts)
                lists = []
                for one in (0, 1):
                    sizes = np.cumsum([0, *(len(e[one]) for e in encoded)]).astype(np.int32)
                    flat = np.concatenate([np.asarray(e[one], np.int32) for e in encoded])
                    lists.append(pa.ListArray.from_arrays(pa.array(sizes), pa.array(flat)))
                decoded = pa.array([coder.model.decode(ids) for ids, _ in encoded], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists, decoded], schema=schema)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(encode, "doc_id long, ids array<int>, bounds array<int>, decoded string")
