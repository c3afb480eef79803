"""Toxicity scores of texts restored from obfuscated spelling.

Leetspeak, spaced-out letters and stretched letters are read as a noisy channel:
each suspicious span becomes a lattice of the characters it may stand for, and
Viterbi search finds the likeliest reading under a character model of the corpus.
The restored words are then scored with word weights learned from labels.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.samples import labelled

# Letters that a written sign may stand for.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou"}

_LETTER = r"[^\W\d_]"
_SIGNS = r"0-9@$!|+(€*"
_UNIT, _GAP = r"(?:[^\W_]|[@$!|+(€])", r"[ .\-_*]"
SPACED = re.compile(rf"(?<![^\W_]){_UNIT}(?:{_GAP}{_UNIT}(?![^\W_])){{2,}}")  # s p a c e d letters or signs
# In a word without blanks: a sign beside a letter, or a stretched letter.  A last "!" only ends the sentence.
WRITTEN = re.compile(rf"[{_SIGNS}]{_LETTER}|{_LETTER}!*[{_SIGNS.replace('!', '')}]|({_LETTER})\1\1")
WORD = re.compile(rf"{_LETTER}+")
DOUBLED, STRETCHED = re.compile(rf"({_LETTER})\1+"), re.compile(rf"({_LETTER})\1\1+")

_SIZE = 27  # a to z, and one class for everything else


def _codes(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode("latin-1", "replace"), np.uint8).astype(np.int32) - 96
    return np.where((data > 0) & (data < _SIZE), data, 0)


def count_characters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Counts of all runs of three characters over every whole text: an array of 27 x 27 x 27."""
    def count(batches):
        total = np.zeros(_SIZE ** 3, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                codes = _codes("  ".join(t for t in batch.column(0).slice(at, 500).to_pylist() if t))
                if len(codes) > 2:
                    total += np.bincount((codes[:-2] * _SIZE + codes[1:-1]) * _SIZE + codes[2:], minlength=_SIZE ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"run": pa.array(seen, pa.int32()), "n": pa.array(total[seen], pa.int64())})

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "run int, n long") \
        .groupBy("run").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(_SIZE ** 3)
    for row in rows:
        counts[row["run"]] = row["n"]
    return counts.reshape(_SIZE, _SIZE, _SIZE)


class Restorer:
    """Reads suspicious spans as the likeliest plain text."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(2, keepdims=True)
        single = counts.sum((0, 1)) + 1
        back = (counts.sum(0) + 5 * single / single.sum()) / (counts.sum((0, 2))[:, None] + 5)
        self.cost = -np.log((counts + 5 * back[None]) / (pairs + 5))
        self.read: dict[str, str] = {}

    def lattice(self, span: str) -> list[list[tuple[str, float]]]:
        """For each sign its readings with the channel's costs; '' drops the sign."""
        spaced = re.fullmatch(rf"{_UNIT}(?:{_GAP}{_UNIT})+{_GAP}?", span) is not None
        steps, last = [], ""
        for at, sign in enumerate(span.lower()):
            if spaced and at % 2:
                steps.append([("", 0.5), (" ", 1.0)])
            elif sign in READINGS:
                # Between letters a sign stands for one; elsewhere it may mean nothing.
                within = span[at - 1:at].isalpha() and span[at + 1:at + 2].isalpha()
                steps.append([(r, 0.7) for r in READINGS[sign]] + [("", 6.0)] * (not within))
            else:
                steps.append([(sign, 0.0)] + ([("", 0.2)] if sign == last else []))
            last = sign
        return steps

    def restore(self, span: str) -> str:
        """The likeliest reading of a span, remembered for its next occurrence."""
        if span not in self.read:
            if len(self.read) > 100_000:
                self.read.clear()
            self.read[span] = self._search(span)
        return self.read[span]

    def _search(self, span: str) -> str:
        """The cheapest path through the lattice; states are the last two characters read."""
        code = lambda c: ord(c) - 96 if "a" <= c <= "z" else 0
        best = {(0, 0): (0.0, "")}
        for step in [*self.lattice(span), [(" ", 0.0)]]:
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in best.items():
                for letter, price in step:
                    state, total = (a, b), cost + price
                    if letter:
                        state = (b, code(letter))
                        total += self.cost[a, b, state[1]]
                    if state not in after or total < after[state][0]:
                        after[state] = (total, text + letter)
            best = after
        return min(best.values())[1].strip()

    def words(self, text: str) -> set[str]:
        """All words of a text, with those of its restored spans."""
        plain = text.lower()
        tokens = set(plain.split())
        once = " ".join(tokens)
        found = set(WORD.findall(once))
        odd = [t for t in tokens if WRITTEN.search(t)] if WRITTEN.search(once) else []
        spaced = (m[0] for m in SPACED.finditer(plain))
        for span in {*(t.rstrip("!") for t in odd), *(s for s in spaced if WORD.search(s))}:
            for at in range(0, len(span), 150):  # a long run is read in overlapping parts, so that each search stays short
                found.update(WORD.findall(self.restore(span[at:at + 200])))
        return found

    def forms(self, text: str) -> set[str]:
        """The words of a text, also with single for doubled letters: "stuupid" and "stupid" share a form."""
        found = self.words(text)
        once = " ".join(found)
        return found.union(DOUBLED.sub(r"\1", once).split(), STRETCHED.sub(r"\1\1", once).split())


def learn_words(docs: DataFrame, labels: DataFrame, counts: np.ndarray, label: str = "toxic", per_class: int = 4000,
                min_share: float = 0.02, id_col: str = "doc_id", text_col: str = "text") -> dict[str, float]:
    """Words that mark labelled texts, with the probability that a text holding one is toxic.

    Words count in all their :meth:`~Restorer.forms`, so a form that clean texts share marks nothing.
    Fitted to at most ``per_class`` training documents of each label value.  A word
    counts if at least ``min_share`` of the toxic texts hold it and four in five texts
    that hold it are toxic.  Copies of a text count once.
    """
    reader = Restorer(counts)
    words = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(reader.forms(t or ""))), "array<string>")
    chosen = labelled(labels, label, per_class)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["label", "text"])
    least = max(3, min_share * chosen.where("label > 0").count())
    held = sample.select("label", F.explode(words("text")).alias("word"))
    hits = F.sum((F.col("label") > 0).cast("long"))
    rows = held.groupBy("word").agg(hits.alias("toxic"), F.count("*").alias("n")) \
        .where((F.col("toxic") >= least) & (F.col("toxic") >= 0.8 * F.col("n"))).collect()
    return {r["word"]: (r["toxic"] + 0.1) / (r["n"] + 0.5) for r in rows}


def score_toxicity(docs: DataFrame, weights: dict[str, float], counts: np.ndarray, base_rate: float = 0.02,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: the probability that any of a whole text's restored words makes it toxic.

    A text without such words, and an empty or null one, scores ``base_rate``.
    Repeated rows are scored each; an empty table gives no rows; other columns are
    ignored.
    """
    reader = Restorer(counts)
    marked = frozenset(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> float:
            clean, best = 1 - base_rate, {}
            for word in sorted(reader.forms(text or "") & marked):
                form = DOUBLED.sub(r"\1", word)  # the forms of one word count once
                best[form] = max(best.get(form, 0.0), weights[word])
            for weight in best.values():
                clean *= 1 - weight
            return 1 - clean
        return texts.map(one).astype(float)

    return docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("score"))
