"""Hashes of a text's word n-grams, computed for a whole text at a time."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Multipliers that tell the positions of a shingle's words apart.
_PLACES = [pow(0xD1B54A32D192ED03, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)]


class _Powers:
    """Powers of an odd number modulo 2^64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            grown = np.full(max(n, 1 << 16), self.base, dtype=np.uint64)
            grown[0] = 1
            self.values = np.multiply.accumulate(grown)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of every word between white space, with A-Z in lower case."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    blank = np.ones(len(raw) + 2, dtype=bool)
    blank[1:-1] = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A polynomial over the bytes before each position; differences give words, shifted to their start.
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw + np.uint64(1)) * _UP.upto(len(raw)), out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _DOWN.upto(len(raw) + 1)[starts])


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.full(n, min(len(words), SHINGLE_WORDS), dtype=np.uint64)
    for k, place in enumerate(_PLACES[:len(words)]):
        total += words[k:k + n] * np.uint64(place)
    return np.unique(_mixed(total))
