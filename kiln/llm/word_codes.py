"""Words of many texts as numbers: equal words have equal codes.

Texts are joined into one byte array that numpy and Arrow cut into words, so no
Python object is made for a word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\f\r"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z to a-z, other bytes unchanged


class CodedWords(NamedTuple):
    """Words of several texts, in order."""

    data: np.ndarray        # the texts' bytes, a space after each
    start: np.ndarray       # first byte of each word
    end: np.ndarray         # byte after each word
    bounds: np.ndarray      # for each text its first word, and the number of all words
    code: np.ndarray        # place of each word in ``distinct``
    distinct: pa.Array      # the distinct words, as bytes

    @property
    def text(self) -> np.ndarray:
        """The text of each word, from 0."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def code_words(texts: list[bytes], between: bytes = WHITE_SPACE) -> CodedWords:
    """Cut texts into runs of bytes other than those in ``between``, which must hold
    the space and only ASCII characters."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = ~byte_set(between)[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start, out=offsets[1:])
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    text_start = np.cumsum([0] + [len(t) + 1 for t in texts])
    return CodedWords(data, start, end, np.searchsorted(start, text_start), coded.indices.to_numpy(), coded.dictionary)
