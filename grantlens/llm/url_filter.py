"""URL filtering by a bit-parallel wildcard automaton.

All glob rules are packed into the bits of a few machine words.  One pass over a
URL's bytes moves every rule's states at once: shift, mask by the byte, and keep
the states at which a ``*`` may go on.  NumPy moves a whole batch of URLs
together.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Host parts that mark gambling, pill and adult spam; a page rule overrides them.
SPAM_HOSTS = ("*casino*", "*free-bets*", "*poker*", "*cheap-pills*", "*viagra*", "*porn*", "*xxx*")

# Parts a canonical URL's host and path: a byte that UTF-8 text never holds.
_BORDER = b"\xff"


class GlobAutomaton:
    """Matches many glob patterns (``*`` is any run of bytes) against many strings at once."""

    def __init__(self, patterns: Sequence[bytes]):
        starts, stays, ends, letters, at = [], [], [], [], 0
        for pattern in patterns:
            starts.append(at)
            for byte in pattern:
                if byte == ord("*"):
                    stays.append(at)
                else:
                    at += 1
                    letters.append((byte, at))
            ends.append(at)
            at += 1
        self.words = at // 64 + 1
        self.start, self.stay = self._mask(starts), self._mask(stays)
        self.ends = np.array(ends, np.int64)
        self.letter = np.zeros((256, self.words), np.uint64)
        for byte, bit in letters:
            self.letter[byte, bit // 64] |= np.uint64(1 << bit % 64)

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row for each text, a column for each pattern: whether the whole text matches."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        begin = (np.cumsum(sizes) - sizes)[order]
        state = np.repeat(self.start[None], len(sizes), 0)
        longest_first = -sizes[order]
        for at in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(longest_first, -at))  # texts longer than ``at`` come first
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.letter[data[begin[:live] + at]]) | (now & self.stay)
        hit = np.empty((len(sizes), len(self.ends)), bool)
        hit[order] = state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)
        return hit


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], blocked_hosts: Sequence[str] = SPAM_HOSTS,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: ``page_id, host, path, rule, verdict``.

    ``rules`` are ``(verdict, host, path)``; a rule fits its host and all its
    subdomains where the path begins with the rule's, and the longest fitting rule
    wins (of equally long ones, the first given).  Without one, ``rule`` is null and
    the URL is blocked if its host matches a glob of ``blocked_hosts``, else allowed.
    A null URL, or one without ``://``, has an empty host and path.  Repeated rows
    are judged each; an empty table gives no rows; other columns are ignored.
    """
    ranked = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    globs = [prefix + host.encode() + _BORDER + path.encode() + b"*" for _, host, path in ranked for prefix in (b"", b"*.")]
    automaton = GlobAutomaton([*globs, *(g.encode() + _BORDER + b"*" for g in blocked_hosts)])
    names = np.array([host + path for _, host, path in ranked] + [None], object)
    verdicts = np.array([verdict for verdict, _, _ in ranked] + [None], object)

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        hits = automaton.match([h.encode() + _BORDER + p.encode() for h, p in zip(host, path)])
        fits = hits[:, :len(globs)].reshape(len(hits), -1, 2).any(2)
        first = np.where(fits.any(1), fits.argmax(1) if fits.shape[1] else 0, -1)
        spam = np.where(hits[:, len(globs):].any(1), "block", "allow")
        return pd.DataFrame({"rule": names[first], "verdict": np.where(first < 0, spam, verdicts[first])})

    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    split = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select(
        "page_id", F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase).alias("host"), part(2).alias("path"))
    return split.withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.rule", "judged.verdict")
