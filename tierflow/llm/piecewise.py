"""Document fingerprints by context-triggered piecewise hashing.

A hash of the last ``CONTEXT`` bytes rolls over the text; a chunk ends where it
has enough zero bits, so an edit changes only the chunks near it. Each chunk
gives one character. A fingerprint is ``<block size>:<signature>:<signature>``:
the largest block size (average bytes a chunk, a power of two) that still gives
``LEAST`` chunks, by the text's length and as counted, its signature, and that
of twice the block size. A signature covers the whole text; where a repetitive text has more than ``LONGEST``
chunks, the last character stands for all that is left.

Two fingerprints are compared at the block sizes that both have, by the edit
distance of the signatures (insertions and deletions). Signatures of unrelated
texts share some characters by chance, so only those with ``RUN`` equal
characters in a row count as alike. Equal texts have equal fingerprints, and
equal fingerprints a likeness of 1, empty ones too.

Null texts count as empty. Repeated rows each get their fingerprint. Other
columns, whatever their names, stay as they are. A text of any length is
hashed in one piece, which takes about 40 bytes of memory for each of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import short_batches
from tierflow.llm.hashing import SMALL_SLICE, mix, text_bytes

CONTEXT, LEAST, LONGEST, RUN = 7, 32, 64, 4
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_STEP = 0x9E3779B1


def _rolling(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each byte and those before it in its text, ``CONTEXT`` in all."""
    code = data.astype(np.uint32) + np.uint32(1)
    factors = [np.uint32(pow(_STEP, back, 1 << 32)) for back in range(CONTEXT)]
    out = code.copy()
    for back in range(1, CONTEXT):
        out[back:] += code[:-back] * factors[back]
    for place in range(CONTEXT - 1):  # the first bytes of a text have fewer before them
        at = begin[:-1][np.diff(begin) > place] + place
        out[at] = sum(code[at - back] * factors[back] for back in range(place + 1))
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        out ^= out >> np.uint32(shift)
        out *= np.uint32(factor)
    return out ^ (out >> np.uint32(16))


def signatures(data: np.ndarray, begin: np.ndarray) -> list[str]:
    """The fingerprint of each text ``data[begin[i]:begin[i + 1]]``."""
    rolled = _rolling(data, begin)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(rolled, dtype=np.uint64)])
    docs, ends = np.arange(len(begin) - 1), np.arange(1, len(data) + 1)  # where a chunk may end
    levels, first, cuts, size = [], [], [], np.zeros(len(docs), np.int64)
    while len(levels) < 2 or (cuts[-2] >= LEAST).any():  # one level for each block size
        levels.append(ends)
        first.append(np.searchsorted(ends, begin[:-1], "right"))
        cuts.append(np.maximum(0, np.searchsorted(ends, begin[1:], "left") - first[-1]))
        size[(cuts[-1] >= LEAST) & (np.diff(begin) >= LEAST << (len(levels) - 1))] = len(levels) - 1
        ends = ends[(rolled[ends - 1] >> np.uint32(len(levels) - 1)) & np.uint32(1) == 0]
    before = np.cumsum([0, *map(len, levels)])[:-1]
    levels, first, cuts = np.concatenate(levels), np.stack(first), np.stack(cuts)
    signs = []
    for level in (size, size + 1):
        chunks = np.where(np.diff(begin) > 0, np.minimum(cuts[level, docs], LONGEST - 1) + 1, 0)
        last = np.cumsum(chunks)
        index = np.arange(chunks.sum()) + np.repeat((before[level] + first[level, docs]) - (last - chunks), chunks)
        end = levels[np.minimum(index, len(levels) - 1)] if len(levels) else index
        some = chunks > 0
        end[last[some] - 1] = begin[1:][some]  # the last chunk has all that is left
        start = np.roll(end, 1)
        start[(last - chunks)[some]] = begin[:-1][some]
        text = _ALPHABET[(mix(sums[end] - sums[start]) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
        signs.append([text[i: j] for i, j in zip((last - chunks).tolist(), last.tolist())])
    return [f"{1 << s}:{a}:{b}" for s, a, b in zip(size.tolist(), *signs)]


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """The fingerprints of a batch of texts, computed in slices of bounded size."""
    data, offsets = text_bytes(texts)
    out, at = [], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SMALL_SLICE, "right")) - 1)
        out += signatures(data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at])
        at = to
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column by its fingerprint, under the name given for it."""
    short_batches(docs.sparkSession)
    others = [f for f in docs.schema.fields if f.name not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array(fingerprint_texts(batch[c]), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), *prints], [*(f.name for f in others), *columns.values()])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"`{c}` string" for c in columns.values()]
    return docs.mapInArrow(run, ", ".join(kinds))


def _codes(signs: list[str], pad: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in signs], np.int64)
    text = "".join(s.ljust(LONGEST, chr(pad)) for s in signs).encode("latin-1")
    return np.frombuffer(text, np.uint8).reshape(-1, LONGEST), lengths


def signature_likeness(a: list[str], b: list[str]) -> np.ndarray:
    """1 minus the edit distance of each pair over the sum of its lengths; 0 without ``RUN`` equal characters in a row.

    The longest common subsequence of all pairs is found at once, a character of ``b`` at a time, with a bit for each of ``a``.
    """
    (left, n), (right, m) = _codes(a, 1), _codes(b, 2)
    one = np.uint64(1)
    free, alike = np.full(len(a), ~np.uint64(0)), np.zeros(len(a), bool)
    runs = [np.zeros(len(a), np.uint64) for _ in range(RUN)]
    for j in range(int(m.max(initial=0))):
        same = np.packbits(left == right[:, j: j + 1], axis=1, bitorder="little").view("<u8")[:, 0]
        runs = [same, *((r << one) & same for r in runs[:-1])]
        alike |= runs[-1] > 0
        used = free & same
        free = (free + used) | (free - used)
    within = np.where(n < 64, (one << np.minimum(n, 63).astype(np.uint64)) - one, ~np.uint64(0))
    common = np.bitwise_count(~free & within).astype(float)
    return np.where(alike, 2 * common / np.maximum(1, n + m), 0.0)


def compare(a: list[str | None], b: list[str | None]) -> np.ndarray:
    """The likeness of each pair of fingerprints, from 0 to 1."""
    out = np.array([x == y and x is not None for x, y in zip(a, b)], float)
    at, left, right = [], [], []
    for i, (x, y) in enumerate(zip(a, b)):
        if x == y or x is None or y is None:
            continue
        (p, *s), (q, *t) = x.split(":"), y.split(":")
        one, other = {int(p) << k: v for k, v in enumerate(s)}, {int(q) << k: v for k, v in enumerate(t)}
        for size in one.keys() & other.keys():
            at.append(i), left.append(one[size]), right.append(other[size])
    if at:
        np.maximum.at(out, at, signature_likeness(left, right))
    return out


def likeness(a: str, b: str) -> Column:
    """The likeness of two columns of fingerprints; that of a missing one is 0."""
    @F.pandas_udf("double")
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(compare(x.tolist(), y.tolist()))

    return compared(a, b)
