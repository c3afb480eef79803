"""Sets of five-word shingles of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

import functools

import numpy as np

WIDTH = 5

_rng = np.random.default_rng(20240607)
_odd = lambda shape: _rng.integers(0, 1 << 63, shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES, _PLACES = _odd(256), _odd(WIDTH)
_STEP = 0x9E3779B97F4A7C15
BANDS, ROWS = 32, 4
_ORDERS = _odd((BANDS * ROWS, 1))
_BAND_MIX = _odd((BANDS, ROWS))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2^64."""
    grow = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(size, np.uint64(base))], dtype=np.uint64)
    return grow(_STEP), grow(pow(_STEP, -1, 1 << 64))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word between ASCII blanks, with A-Z in lower case."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    solid = np.r_[False, (data != 32) & ((data < 9) | (data > 13)), False]
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * up[:len(data)], dtype=np.uint64)]
    return _mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingles, sorted; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text or "")
    if len(words) < WIDTH:
        whole = (words * _PLACES[:len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))
        return _mix(np.array([whole], np.uint64)) if len(words) else words
    many = len(words) - WIDTH + 1
    total = np.zeros(many, np.uint64)
    for i in range(WIDTH):
        total += words[i:i + many] * _PLACES[i]
    return np.unique(_mix(total))


def signatures(shingles: np.ndarray) -> np.ndarray:
    """One signature a band: the least shingles under four orders, combined.

    Two sets of similarity s agree in a band with probability s^4; at 0.8 they miss
    all 32 bands less than once in ten million pairs.
    """
    least = np.full(len(_ORDERS), np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[None, at:at + 2048] * _ORDERS).min(1), out=least)
    mixed = _mix((_mix(least).reshape(BANDS, ROWS) * _BAND_MIX).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    return mixed.view(np.int64)
