"""Words, hashes of spans and hashed n-gram features of many texts at once.

Texts are joined into one byte array and every step is a numpy operation over
it, so a text costs a few nanoseconds a byte whatever its length.

Hashes of spans come from prefix sums: with a random 64-bit number R for each
byte value and an odd base B, the sum of R[byte i] * B^i up to any position is
kept modulo 2^64, and the difference of two sums divided by B^start depends on
the bytes of the span alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240917)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 20, 1 << (n - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Spans:
    """Hashes of any byte spans of one array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.empty(len(data) + 1, np.uint64)
        self.sums[0] = 0
        np.cumsum(_RANDOM[data] * powers(_BASE, len(data)), out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * powers(_BASE_INVERSE, len(self.sums))[start])


class Words(NamedTuple):
    """Words of several texts, in order."""

    data: np.ndarray    # the texts' bytes, a space after each
    offset: np.ndarray  # where each text starts, and the end of the last
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    text: np.ndarray    # the word's text, from 0
    spans: Spans


def split_words(texts: list[bytes]) -> Words:
    """Words between space, tab, line feed, vertical tab, form feed and
    carriage return. Those bytes are never part of a longer UTF-8 character."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    offset = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offset[1:])
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    return Words(data, offset, start, end, np.searchsorted(offset, start, "right") - 1, Spans(data))


def word_windows(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` words inside one text."""
    count = max(0, len(hashes) - n + 1)
    first = np.flatnonzero(words.text[:count] == words.text[n - 1:n - 1 + count])
    total = np.zeros(len(first), np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[first + k]
    return first, mix(total)


def hashed_features(words: Words, dims: int, char_orders: tuple[int, ...], word_orders: tuple[int, ...]) -> np.ndarray:
    """One row a text: square roots of its hashed n-gram counts, at length 1.

    Characters are code points, white space included, so that n-grams also see
    where words begin. A text without any n-gram has a row of zeros."""
    n = len(words.offset) - 1
    counts = np.zeros(n * dims, np.float32)

    def add(text: np.ndarray, hashes: np.ndarray, salt: int) -> None:
        slot = (hashes ^ np.uint64(salt * 0x632BE59BD9B4E019 % 2**64)) % np.uint64(dims)
        counts[:] += np.bincount(text * dims + slot.astype(np.int64), minlength=n * dims)

    lead = np.flatnonzero((words.data & 0xC0) != 0x80)
    of = np.searchsorted(words.offset, lead, "right") - 1
    for k in char_orders:
        same = np.flatnonzero(of[:-k] == of[k:])
        add(of[same], words.spans.hash(lead[same], lead[same + k]), k)
    if word_orders:
        single = words.spans.hash(words.start, words.end)
        for k in word_orders:
            first, hashes = word_windows(words, single, k)
            add(words.text[first], hashes, 100 + k)
    rows = np.sqrt(counts.reshape(n, dims))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
