"""Exact subword encoding of whole texts through a cache of encoded chunks.

Byte-level and word-level BPE vocabularies encode the chunks between white space
independently of each other.  Natural text repeats its chunks, so each worker
encodes a chunk once and joins the cached ids; the ids equal those of the
library's ``encode`` over the whole text.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np

# Chunks the cache may hold before it is emptied, which bounds a worker's memory.
CACHE_LIMIT = 1_000_000

# Letters that every normaliser used here leaves as they are, apart from case.
_LOWER = "a-zß-öø-ÿ"
_LETTERS = _LOWER + "A-ZÀ-ÖØ-Þ"
_PLAIN = {True: re.compile(rf" ?[{_LETTERS}]+"), False: re.compile(rf"[{_LOWER}]+")}
_MARKS = (b",", b".", b";", b":", b"!", b"?")
_ODD_SPACE = re.compile(r"[^\S \n]|  ")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


class ChunkEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, packed in ``bytes``.

    It holds the ids of the words seen.  Where the vocabulary keeps white space, an
    entry is for the word with the blank before it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.keeps_space = whole("a b") != whole("a  b")
        self.plain = _PLAIN[self.keeps_space]
        self.marks = {mark: self._ids(mark.decode()) for mark in (*_MARKS, b"\n")}

    def _ids(self, text: str) -> bytes:
        """Ids of a text without white space inside: plain words by the model alone, others in full."""
        if self.plain.fullmatch(text):
            found = [t.id for t in self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(_BYTE_LETTERS))]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def _lines(self, stretch: bytes) -> bytes:
        """Ids of a stretch without blanks, line by line as long as a letter follows the line break."""
        found, start = [], 0
        while (end := stretch.find(b"\n", start)) > start and stretch[end + 1:end + 2].isalpha():
            found += [self._ids(stretch[start:end].decode()), self.marks[b"\n"]]
            start = end + 1
        return b"".join([*found, self._ids(stretch[start:].decode())])

    def __missing__(self, word: bytes) -> bytes:
        """Encode a new word, its last mark and what follows a line break apart from it."""
        if word[-1:] in _MARKS and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self.marks[word[-1:]]
        elif self.keeps_space and (at := word.find(b"\n")) > 0 and word[at + 1:at + 2].isalpha():
            return self[word[:at]] + self.marks[b"\n"] + self._lines(word[at + 1:])
        else:
            ids = self._ids((" " if self.keeps_space else "") + word.decode())
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; null encodes as the empty text."""
        if len(self) > CACHE_LIMIT:
            self.clear()
        data = (text or "").encode()
        if not self.keeps_space:
            return b"".join(map(self.__getitem__, data.lower().split()))
        if not text or _ODD_SPACE.search(text):  # a run of white space can span words
            return self._ids(text or "")
        first, *words = data.split(b" ")
        return self._lines(first) + b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for one vocabulary file, kept between tasks."""
    return ChunkEncoder(path)


def encode_batches(path: str, end_id: int, columns: tuple[str, str]):
    """A ``mapInArrow`` helper: yields (row id, packed ids with the end id) for every row of the batches."""
    end = np.array([end_id], "<u4").tobytes()
    key, text = columns

    def rows(batches):
        model = encoder(path)
        for batch in batches:
            for one, value in zip(batch.column(key), batch.column(text)):
                yield one.as_py(), model.encode(value.as_py()) + end
    return rows
