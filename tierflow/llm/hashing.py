"""Vectorised word hashing for batches of texts, used inside Spark tasks.

Texts are handled as one UTF-8 byte array per slice. Every word gets a 64-bit
hash from prefix sums of a polynomial over its bytes, and every run of
consecutive words a hash from prefix sums over the word hashes, so the cost is
a few array passes however long the texts are. Slices hold whole documents
and about ``SLICE_BYTES`` of text, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Also bounds the tables of powers that each Python worker keeps.
SLICE_BYTES = 1 << 18
#: For work that holds many arrays for each slice.
SMALL_SLICE = 1 << 18

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_WORD_INVERSE, _BYTE_INVERSE = (pow(b, -1, 1 << 64) for b in (_WORD_BASE, _BYTE_BASE))


def _byte_table(keep, lower: bool) -> np.ndarray:
    """What each byte counts as within a word; 0 for bytes that separate words."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        c = b + 32 if lower and 65 <= b <= 90 else b
        table[b] = c if keep(c) else 0
    return table


#: Words are runs without white space (space and bytes 9 to 13). Byte 0 counts as 255, which UTF-8 never uses.
SPACED = _byte_table(lambda c: c != 32 and not 9 <= c <= 13, lower=False)
SPACED[0] = 255
#: The same with A-Z in lower case.
SPACED_LOWER = _byte_table(lambda c: c != 32 and not 9 <= c <= 13, lower=True)
SPACED_LOWER[0] = 255
#: Words are runs of digits, letters a-z (A-Z in lower case) and characters beyond ASCII.
ALNUM_LOWER = _byte_table(lambda c: 48 <= c <= 57 or 97 <= c <= 122 or c >= 128, lower=True)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


#: One table for each base, long enough for all slices but those of a single very long text.
_kept_powers = lru_cache(maxsize=8)(_powers)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return _kept_powers(base, SLICE_BYTES + 1)[:n] if n <= SLICE_BYTES + 1 else _powers(base, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Slice:
    """The words of some whole documents: ``first[i]:first[i + 1]`` are those of document ``i`` of the slice."""

    at: int            # index of the slice's first document in its batch
    data: np.ndarray   # the bytes of all its texts
    begin: np.ndarray  # where each text begins in data, and where the last one ends
    first: np.ndarray
    word: np.ndarray   # hash of each word
    start: np.ndarray  # where each word starts in data
    end: np.ndarray

    @property
    def docs(self) -> int:
        return len(self.first) - 1

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.docs), np.diff(self.first))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each ``n`` consecutive words of one document, and the index of the first of these words."""
        at = np.arange(max(0, len(self.word) - n + 1))
        counts = np.diff(self.first)
        last = np.repeat(self.first[1:], counts)[: len(at)]
        at = at[at + n <= last]
        return window_hashes(self.word, at, n), at


def window_hashes(word: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    sums = np.zeros(len(word) + 1, np.uint64)
    np.cumsum(word * powers(_WORD_BASE, max(1, len(word)))[: len(word)], out=sums[1:])
    return mix((sums[at + n] - sums[at]) * powers(_WORD_INVERSE, len(word) + 1)[at])


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset at which each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data, offsets


def slices(texts: pa.Array | pa.ChunkedArray, table: np.ndarray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a batch of texts into slices of whole documents and hash their words by ``table``."""
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield _hashed(at, data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at], table)
        at = to


def _hashed(at: int, data: np.ndarray, begin: np.ndarray, table: np.ndarray) -> Slice:
    code = table[data]
    inside = np.zeros(len(code) + 2, bool)
    np.not_equal(code, 0, out=inside[1:-1])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = begin[:-1][np.diff(begin) > 0]  # a text's first byte never continues the text before it
    opens[edge] = inside[1:-1][edge]
    closes[edge[1:] - 1] = inside[1:-1][edge[1:] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * powers(_BYTE_BASE, max(1, len(code)))[: len(code)], out=sums[1:])
    word = mix((sums[end] - sums[start]) * powers(_BYTE_INVERSE, len(code) + 1)[start])
    return Slice(at, data, begin, np.searchsorted(start, begin), word, start, end)


def span_hashes(word: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from ``begin`` to before ``end``, independent of that of windows."""
    sums = np.zeros(len(word) + 1, np.uint64)
    np.cumsum(mix(word ^ np.uint64(_BYTE_BASE)) * powers(_BYTE_BASE, max(1, len(word)))[: len(word)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * powers(_BYTE_INVERSE, len(word) + 1)[begin])
