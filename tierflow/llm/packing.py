"""Packing of token ids into training windows with little padding.

Documents are cut into whole windows and one remainder each. The histogram of
lengths, in steps of ``STEP`` ids, says which shallow combinations fill a
window; non-negative least squares finds how often to repeat each. Counts are
rounded down, and a greedy pass combines what is left. All of this works on
the histogram, so its cost doesn't depend on the number of documents; each
piece then finds its place from its rank among the pieces of its length.

Null and empty texts have only the end id. Rows that share a ``doc_id`` count
as separate documents. An empty table gives no pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.common import read, small_side, stored, tokenizer_file
from tierflow.llm.encoder import encoder, leading_space_words, text_chunks

WINDOW, STEP, END_ID = 2048, 8, 1
#: The length in steps, the Spark partition, and the place among the pieces of that length there.
_RANKS = "steps int, part long, rank long"


def _cut(path: str, window: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            ids, counts = encoder(path, leading_space_words).encode(texts)
            ids, counts = np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1
            pieces = -(-counts // window)
            doc = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, counts[doc] - start)
            ends = np.concatenate([[0], np.cumsum(length)]) * 4
            data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([rows["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(counts[doc]), data],
                                             ["doc_id", "start", "length", "doc_tokens", "ids"])

    return run


def cut_texts(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Ids of each document, cut at multiples of ``window``; ``ids`` holds little-endian unsigned 32-bit integers."""
    cut = _cut(tokenizer, window, end_id)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _ranked(cut(batches)), f"doc_id long, start long, length long, doc_tokens long, ids binary, {_RANKS}")


def combinations(size: int) -> list[tuple[int, ...]]:
    """One to three lengths, in steps, that fill a window of ``size`` steps."""
    pairs = [(a, size - a) for a in range(1, size // 2 + 1)]
    triples = [(a, b, size - a - b) for a in range(1, size // 3 + 1) for b in range(a, (size - a) // 2 + 1)]
    return [(size,), *pairs, *triples]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400, at_once: int = 8) -> np.ndarray:
    """x >= 0 that brings ``a @ x`` close to ``b``, with few entries over 0 (active-set method)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    best, idle = np.inf, 0
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        new = np.argsort(-gain)[:at_once]
        new = new[gain[new] > 1e-9 * max(1.0, b.max())]
        if not len(new) or idle > 3:
            break
        active[new] = True
        while True:
            at = np.flatnonzero(active)
            trial = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            low = trial <= 0
            if not low.any():
                break
            now = x[at]
            step = np.min(np.where(low, now / np.maximum(now - trial, 1e-300), 1.0))
            x[at] = np.maximum(0, now + step * (trial - now))
            gone = low & (x[at] <= 1e-12)
            active[at[gone]], x[at[gone]] = False, 0
            if not active.any():
                trial, at = np.zeros(0), np.zeros(0, int)
                break
        x[:] = 0
        x[at] = trial
        error = np.linalg.norm(b - a @ x)
        best, idle = min(best, error), 0 if error < best * (1 - 1e-6) else idle + 1
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often to repeat each, so that all pieces are placed.

    ``histogram[i]`` counts the pieces of ``i`` steps; its last entry is a full window.
    """
    size, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    shapes = combinations(size)[1:]
    if left.any():
        a = np.zeros((size + 1, len(shapes)))
        for i, shape in enumerate(shapes):
            np.add.at(a[:, i], list(shape), 1)
        repeats = nonnegative_least_squares(a, left.astype(float))
        for i in np.argsort(-repeats):
            used = Counter(shapes[i])
            if n := min(int(repeats[i] + 1e-6), *(int(left[k]) // c for k, c in used.items())):
                plan.append((shapes[i], n))
                for k, c in used.items():
                    left[k] -= n * c
    while left.any():
        shape, room = [], size
        rest = left.copy()
        while room and len(found := np.flatnonzero(rest[: room + 1])):
            shape.append(int(found[-1]))
            rest[found[-1]] -= 1
            room -= found[-1]
        used = Counter(shape)
        n = min(int(left[k]) // c for k, c in used.items())
        plan.append((tuple(shape), n))
        for k, c in used.items():
            left[k] -= n * c
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For runs of ranks among the pieces of one length: the first window, and the slots in it."""
    rows, taken, first = [], Counter(), 0
    for shape, n in plan:
        slot = 0
        for steps, each in Counter(shape).items():
            rows.append((steps, taken[steps], taken[steps] + n * each, each, first, slot))
            taken[steps] += n * each
            slot += each
        first += n
    return rows


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length."""
    from pyspark import TaskContext

    seen, part = np.zeros(0, np.int64), TaskContext.get().partitionId()
    for batch in batches:
        steps = -(-batch["length"].to_numpy() // STEP)
        if not len(steps):
            continue
        seen = np.pad(seen, (0, max(0, steps.max() + 1 - len(seen))))
        order = np.argsort(steps, kind="stable")
        counts = np.bincount(steps, minlength=len(seen))
        rank = np.empty(len(steps), np.int64)
        rank[order] = np.arange(len(steps)) - np.repeat(np.cumsum(counts) - counts, counts)
        rank += seen[steps]
        seen = seen + counts
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(steps.astype(np.int32)), pa.array(np.full(len(steps), part)), pa.array(rank)],
                                         [*batch.schema.names, "steps", "part", "rank"])


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each piece of :func:`cut_texts` its ``sequence_id`` and its ``offset`` there; the pieces of a sequence leave no gap."""
    spark, names = pieces.sparkSession, [c for c in pieces.columns if c not in ("steps", "part", "rank")]
    ranked = stored(pieces, "pieces")
    counts = stored(ranked.groupBy("steps", "part").count(), "lengths")
    histogram = np.zeros(window // STEP + 1, np.int64)
    for row in counts.groupBy("steps").agg(F.sum("count").alias("n")).collect():  # a row for each length in steps
        histogram[row.steps] = row.n
    places = spark.createDataFrame(_places(plan_windows(histogram)), "steps int, low long, high long, each long, first long, slot long")
    order = Window.partitionBy("steps").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("steps", "part", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("rank")
    placed = ranked.join(small_side(stored(before, "ranks"), 24), ["steps", "part"]).withColumn("rank", rank).join(
        F.broadcast(places), ["steps"]).where("rank >= low and rank < high").select(
        *names, F.expr("first + (rank - low) div each").alias("sequence_id"), F.expr("slot + (rank - low) % each").alias("slot"))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("slot")


def packing_report(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = cut_texts(read(spark, data_dir), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
