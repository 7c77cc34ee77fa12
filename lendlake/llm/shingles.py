"""Hashes of words and of word runs (shingles) for whole Arrow batches, with numpy.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return. Hashes depend on the bytes alone, so every task of every run gives the same.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from lendlake.llm.batches import text_bytes

WIDTH = 5
PIECE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, up to PIECE."""
    if not _powers:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        for name, factor in (("up", BASE), ("down", inverse)):
            steps = np.full(PIECE, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each span; spans are in ascending order.

    Polynomial prefix sums give all spans of a piece at once; a span longer than a piece is
    hashed on its own.
    """
    up, down = _power_tables()
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = int(np.searchsorted(ends, low + PIECE - 1, side="right"))
        if last <= first:
            digest = hashlib.blake2b(data[low:ends[first]].tobytes(), digest_size=8).digest()
            out[first] = int.from_bytes(digest, "little")
            first += 1
            continue
        high = ends[last - 1]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        first = last
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and the offsets that part the texts."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return span_hashes(data, starts, np.flatnonzero(ends) + 1), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text, and for each shingle the position of its text.

    A text of fewer than ``width`` words is one shingle; a text without words has none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(offsets[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(width, len(words))):
        inside = at[:len(words) - k] + k < ends[:len(words) - k]
        factor = np.uint64((int(GOLDEN) * (2 * k + 3)) % (1 << 64) | 1)
        total[:len(words) - k] += np.where(inside, words[k:] * factor, np.uint64(0))
    whole = (at + width <= ends) | (at == np.repeat(offsets[:-1], counts))
    return mix(total[whole]), owner[whole]
