"""A compact n-gram trie of order three: Elias-Fano levels with quantised probabilities, read from memory-mapped files.

Every level is a rising sequence of whole numbers, kept in the Elias-Fano way: the low bits of each
number side by side, the high bits in unary. A successor search finds a number by jumping to those
that share its high bits. Numbers of a level hold the entry of the level above and a word; in the
last level a word is named by its place among the successors of the word before it, a much smaller
number than its id.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

DISCOUNT = 0.75
STEPS = 16
"""Quantised probabilities are whole sixteenths of a power of ten."""
NEVER = 4095
"""The code of probability zero."""

SPARE_BITS = 2
"""With 1, a number takes the least room; each one more halves how many share their high bits."""

U64 = np.uint64


def code(p: np.ndarray) -> np.ndarray:
    """Probabilities in (0, 1] as one byte each."""
    return np.clip(np.rint(-STEPS * np.log10(p)), 0, 255).astype(np.uint8)


def probability(codes: np.ndarray) -> np.ndarray:
    """The probability that a sum of codes stands for."""
    return np.where(codes >= NEVER, 0.0, 10.0 ** (codes.astype(float) / -STEPS))


def _byte_places() -> np.ndarray:
    """For each byte and n below 8: the place of the byte's n-th set bit (0 if it has fewer)."""
    table = np.zeros((256, 8), dtype=np.uint8)
    for byte in range(256):
        places = [k for k in range(8) if byte >> k & 1]
        table[byte, :len(places)] = places
    return table.ravel()


BYTE_PLACES = _byte_places()


def nth_set(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the n-th set bit (from 0) of each 64-bit word: halving down to a byte, then a table."""
    place = np.zeros(len(words), dtype=np.int64)
    for half in (32, 16, 8):
        ones = np.bitwise_count(words & U64((1 << half) - 1))
        beyond = n >= ones
        n = n - ones * beyond
        skip = beyond * np.uint8(half)
        place += skip
        words = words >> skip
    return place + BYTE_PLACES[((words & U64(255)) << U64(3)).astype(np.int64) + n]


def run_of_ones(words: np.ndarray) -> np.ndarray:
    """How many bits are set from the lowest on."""
    rest = ~words
    return np.bitwise_count((rest & (~rest + U64(1))) - U64(1)).astype(np.int64)


@dataclass
class EliasFano:
    """A rising sequence (repeats allowed) of whole numbers."""

    size: int
    bits: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    """Set bits before each word of ``high``."""

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        n = len(values)
        top = int(values[-1]) if n else 0
        bits = max((top // max(n, 1)).bit_length() - SPARE_BITS, 0)
        low = np.zeros(n * bits // 64 + 2, dtype=U64)
        if bits and n:
            at = np.arange(n) * bits
            word, shift = at >> 6, (at & 63).astype(U64)
            part = values.astype(U64) & U64((1 << bits) - 1)
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            low[word[firsts]] |= np.bitwise_or.reduceat(part << shift, firsts)
            spilled = np.where(shift > 0, part >> (U64(64) - np.maximum(shift, U64(1))), U64(0))
            low[word[firsts] + 1] |= np.bitwise_or.reduceat(spilled, firsts)
        places = (values >> bits) + np.arange(n)
        unary = np.zeros((((top >> bits) + n + 1) // 64 + 1) * 64, dtype=np.uint8)
        unary[places] = 1
        high = np.packbits(unary, bitorder="little").view(U64)
        counts = np.bitwise_count(high).astype(np.int64)
        return cls(n, bits, low, high, np.cumsum(counts) - counts)

    def low_bits(self, at: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(at), dtype=np.int64)
        first = at * self.bits
        word, shift = first >> 6, (first & 63).astype(U64)
        pair = (self.low[word] >> shift) | np.where(
            shift > 0, self.low[word + 1] << (U64(64) - np.maximum(shift, U64(1))), U64(0))
        return (pair & U64((1 << self.bits) - 1)).astype(np.int64)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        word = np.searchsorted(self.ones, at, side="right") - 1
        place = 64 * word + nth_set(self.high[word], at - self.ones[word])
        return ((place - at) << self.bits) | self.low_bits(at)

    def shared(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place (exclusive) of the numbers with the given high bits."""
        zeros = 64 * np.arange(len(self.high)) - self.ones
        n = np.maximum(high - 1, 0)
        word = np.searchsorted(zeros, n, side="right") - 1
        place = np.where(high > 0, 64 * word + nth_set(~self.high[word], n - zeros[word]) + 1, 0)
        start = place - high
        word, shift = place >> 6, (place & 63).astype(U64)
        length = run_of_ones(self.high[word] >> shift)
        cut = np.flatnonzero(length == 64 - shift.astype(np.int64))  # the run may go on in the next words
        while len(cut):
            word[cut] += 1
            cut = cut[word[cut] < len(self.high)]
            more = run_of_ones(self.high[word[cut]])
            length[cut] += more
            cut = cut[more == 64]
        return start, start + length

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each of ``values``, or -1 where the sequence lacks it (or where it is negative)."""
        out = np.full(len(values), -1)
        if not self.size or not len(values):
            return out
        last = int(self.get(np.array([self.size - 1]))[0])
        asked = np.flatnonzero((values >= 0) & (values <= last))
        wanted = values[asked]
        low, end = self.shared(wanted >> self.bits)
        part, high = wanted & ((1 << self.bits) - 1), end.copy()
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) >> 1
            less = self.low_bits(middle) < part[left]
            low[left] = np.where(less, middle + 1, low[left])
            high[left] = np.where(less, high[left], middle)
            left = left[low[left] < high[left]]
        inside = np.flatnonzero(low < end)
        inside = inside[self.low_bits(low[inside]) == part[inside]]
        out[asked[inside]] = low[inside]
        return out


def scattered(ids: np.ndarray, words: int) -> np.ndarray:
    """Ids below ``words``, a power of two, dealt out evenly over the same numbers (one-to-one).

    Frequent words have small ids. Left as they are, most numbers of a level would share their high bits.
    """
    return ((ids.astype(U64) * U64(0x9E3779B97F4A7C15)) & U64(words - 1)).astype(np.int64)


LEVELS = ("heads", "nexts", "firsts", "contexts", "spans", "grams")
CODES = ("next_codes", "head_rests", "context_rests", "gram_codes")


@dataclass
class Trie:
    """Three-word sequences ``a b c`` with smoothed probabilities of ``c``.

    ``heads`` holds the words b, ``nexts`` their successors c (``firsts``: where those of each b
    begin), ``contexts`` the words a before b, and ``grams`` the successors c of a and b, numbered
    from ``spans`` on by their place among the successors of b. Probabilities are absolute discounts;
    what they leave over (``rests``) goes to the next shorter context and in the end to single words.
    """

    words: int
    heads: EliasFano
    nexts: EliasFano
    firsts: EliasFano
    contexts: EliasFano
    spans: EliasFano
    grams: EliasFano
    next_codes: np.ndarray
    head_rests: np.ndarray
    context_rests: np.ndarray
    gram_codes: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, c: np.ndarray, times: np.ndarray) -> "Trie":
        """From sequences that occur ``times`` each; the same one can be listed several times."""
        words = 1 << int(max(a.max(initial=0), c.max(initial=0))).bit_length()
        a, c = scattered(a, words), scattered(c, words)
        heads, head = np.unique(b, return_inverse=True)
        nexts, follow = np.unique(head * words + c, return_inverse=True)
        contexts, context = np.unique(head * words + a, return_inverse=True)
        firsts = np.searchsorted(nexts, np.arange(len(heads) + 1) * words)
        successors = np.diff(firsts)
        room = successors[contexts // words]
        spans = np.cumsum(room) - room
        grams, listed, gram = np.unique(spans[context] + follow - firsts[head], return_index=True, return_inverse=True)
        seen = np.bincount(gram, weights=times, minlength=len(grams))
        context, follow = context[listed], follow[listed]

        # Shorter sequences count the different words before them, not their occurrences.
        before = np.bincount(follow, minlength=len(nexts)).astype(float)
        owner = nexts // words
        total = np.bincount(owner, weights=before, minlength=len(heads))
        next_p = (before - DISCOUNT) / total[owner]
        head_rest = DISCOUNT * successors / total
        total = np.bincount(context, weights=seen, minlength=len(contexts))
        context_rest = DISCOUNT * np.bincount(context, minlength=len(contexts)) / total
        gram_p = (seen - DISCOUNT) / total[context] + context_rest[context] * next_p[follow]
        return cls(words, *[EliasFano.of(level) for level in (heads, nexts, firsts, contexts, spans, grams)],
                   *[code(p) for p in (next_p, head_rest, context_rest, gram_p)])

    def find(self, a: np.ndarray, b: np.ndarray, c: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (own, rest) of sequences: the probability of c is own + rest * that of c as a single word.

        ``a`` and ``b`` are given once for each run of sequences that share them; ``runs`` has the lengths.
        """
        def inside(level: np.ndarray, word: np.ndarray) -> np.ndarray:
            return np.where((level >= 0) & (word < self.words), level * self.words + scattered(word, self.words), -1)

        def looked_up(codes: np.ndarray, at: np.ndarray, missing: int) -> np.ndarray:
            return np.where(at >= 0, codes[at] if len(codes) else 0, missing).astype(np.int64)

        head = self.heads.find(b)
        context = self.contexts.find(inside(head, a))
        rests = looked_up(self.context_rests, context, 0)
        known = head >= 0
        first, span = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
        first[known] = self.firsts.get(head[known])
        known = context >= 0
        span[known] = self.spans.get(context[known])
        each = np.repeat(np.arange(len(a)), runs)
        follow = self.nexts.find(inside(head[each], c))
        gram = self.grams.find(np.where((follow >= 0) & (context[each] >= 0), span[each] + follow - first[each], -1))
        shorter = looked_up(self.next_codes, follow, NEVER) + rests[each]
        own = np.where(gram >= 0, looked_up(self.gram_codes, gram, 0), np.minimum(shorter, NEVER))
        return own, (rests + looked_up(self.head_rests, head, 0))[each]

    def write(self, path: str) -> None:
        """One file: a line that describes the arrays, then the arrays."""
        arrays = {}
        for name in LEVELS:
            level = getattr(self, name)
            arrays |= {f"{name}.low": level.low, f"{name}.high": level.high, f"{name}.ones": level.ones}
        arrays |= {name: getattr(self, name) for name in CODES}
        sizes = {name: (getattr(self, name).size, getattr(self, name).bits) for name in LEVELS}
        head = json.dumps({"words": self.words, "levels": sizes,
                           "arrays": [(name, array.dtype.str, len(array)) for name, array in arrays.items()]}).encode()
        with open(path, "wb") as file:
            file.write(head + b" " * (-(len(head) + 1) % 8) + b"\n")
            for array in arrays.values():
                file.write(array.tobytes() + b"\0" * (-array.nbytes % 8))

    @classmethod
    def open(cls, path: str) -> "Trie":
        """The trie of a file, mapped into memory."""
        with open(path, "rb") as file:
            line = file.readline()
        head, data, at, arrays = json.loads(line), np.asarray(np.memmap(path, mode="r")), len(line), {}
        for name, kind, length in head["arrays"]:
            size = np.dtype(kind).itemsize * length
            arrays[name] = data[at:at + size].view(kind)
            at += size + -size % 8
        levels = [EliasFano(*head["levels"][name], *[arrays[f"{name}.{part}"] for part in ("low", "high", "ones")])
                  for name in LEVELS]
        return cls(head["words"], *levels, *[arrays[name] for name in CODES])
