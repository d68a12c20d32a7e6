"""Quality classifier: a regularised quadratic discriminant over text statistics.

Each text gives a few statistics (shares of character classes, repetition,
word and line lengths), transformed to be roughly normal. Class means and
covariances come from sums over all labelled documents. The covariances are
shrunk towards the pooled one, and their Cholesky factors are computed once;
a score is the difference of log densities, from Mahalanobis distances.

Null texts count as empty; an empty text has all statistics at their least
and is scored like any other. Labels with a null quality or without a document play no
part, repeated labels count once each. Without labels of both classes every
score is the share of good labels (1 without any label).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.common import fold, read, stored
from tierflow.llm.hashing import SMALL_SLICE, SPACED_LOWER, slices

#: Weight of the pooled covariance, variance added to each statistic, and how far densities are trusted.
SHRINKAGE, FLOOR, TRUST = 0.2, 0.02, 0.5
KEEP_FROM = 0.3

_UPPER, _LOWER, _DIGIT, _SPACE, _LINE, _STOP, _SIGN, _OTHER = range(8)
_CLASS = np.array([_LINE if b == 10 else _SPACE if b == 32 or 9 <= b <= 13 else _DIGIT if 48 <= b <= 57 else _UPPER if 65 <= b <= 90
                   else _LOWER if 97 <= b <= 122 else _OTHER if b >= 128 else _STOP if b in b".,;:?'-\"" else _SIGN for b in range(256)], np.uint8)


def statistics(s) -> np.ndarray:
    """Transformed statistics of each document of a slice."""
    docs = np.repeat(np.arange(s.docs), np.diff(s.begin))
    chars = np.bincount(docs * 8 + _CLASS[s.data], minlength=s.docs * 8).reshape(-1, 8).astype(float)
    size, words = chars.sum(1), np.diff(s.first).astype(float)
    doc = s.doc_of_word()
    per_doc = lambda values: np.bincount(doc, values, minlength=s.docs)
    same = np.zeros(len(doc))
    same[1:] = (s.word[1:] == s.word[:-1]) & (doc[1:] == doc[:-1])
    distinct = np.unique((doc.astype(np.uint64) << np.uint64(40)) | (s.word >> np.uint64(24)))
    kinds = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=s.docs)
    length = (s.end - s.start).astype(float)
    last = _CLASS[s.data[s.end - 1]] if len(doc) else np.zeros(0, np.uint8)
    share = lambda part, whole: np.log((part + 0.5) / (whole + 10))
    letters = chars[:, _UPPER] + chars[:, _LOWER]
    return np.column_stack([
        np.log(words + 1), np.log(per_doc(length) + 1) - np.log(words + 1), share(chars[:, _UPPER], letters), share(chars[:, _DIGIT], size),
        share(chars[:, _SIGN], size), share(chars[:, _STOP], size), share(chars[:, _LINE], size), share(per_doc(same), words),
        share(per_doc(last == _SIGN), words), share(per_doc(length <= 3), words), np.log(kinds + 1) - 0.8 * np.log(words + 1)])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in slices(batch["text"], SPACED_LOWER, SMALL_SLICE):
            x = statistics(s)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(s.at, s.docs), pa.ListArray.from_arrays(pa.array(np.arange(s.docs + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))],
                ["doc_id", "x"])


def describe(docs: DataFrame) -> DataFrame:
    """The statistics ``x`` of each document."""
    return docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, x array<double>")


@dataclass
class Model:
    """Means, inverse Cholesky factors and constants of both classes; ``prior`` alone if a class is missing."""

    prior: float
    means: np.ndarray | None = None
    factors: np.ndarray | None = None
    constants: np.ndarray | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.means is None:
            return np.full(len(x), self.prior)
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants)]
        odds = TRUST * (density[1] - density[0]) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, sums and sums of products of a partition, one row for each value."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        if batch.num_rows:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            x = np.hstack([np.ones((len(x), 1)), x])
            good = batch["quality"].to_numpy(zero_copy_only=False) == 1
            for q, some in ((0, x[~good]), (1, x[good])):
                total[q] = total.get(q, 0) + (some.T @ some).ravel()
    for q, values in total.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), q)), pa.array(np.arange(len(values))), pa.array(values)], ["quality", "at", "value"])


def fit(described: DataFrame, labels: DataFrame) -> Model:
    """Fit on every document of ``described`` that has a label ``quality`` (0 or 1)."""
    known = described.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id").select("quality", "x")
    rows = known.mapInArrow(_moments, "quality long, at long, value double").groupBy("quality", "at").agg(F.sum("value").alias("value")).collect()
    if not rows:
        return Model(1.0)
    sums = np.zeros((2, max(r["at"] for r in rows) + 1))
    for r in rows:
        sums[r.quality, r["at"]] = r.value
    side = round(sums.shape[1] ** 0.5)
    sums = sums.reshape(2, side, side)
    count = sums[:, 0, 0]
    if min(count) < 2:
        return Model(float(count[1] / count.sum()))
    means = sums[:, 0, 1:] / count[:, None]
    spread = np.array([s[1:, 1:] - c * np.outer(m, m) for s, c, m in zip(sums, count, means)])
    pooled = spread.sum(0) / count.sum()
    factors, constants = [], []
    for s, c in zip(spread, count):
        shrunk = (1 - SHRINKAGE) * s / c + SHRINKAGE * pooled + FLOOR * np.eye(side - 1)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        constants.append(-np.log(np.diag(lower)).sum())
    return Model(float(count[1] / count.sum()), means, np.array(factors), np.array(constants))


def score(described: DataFrame, model: Model) -> DataFrame:
    """``score`` (0 to 1) of each described document, higher for better text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(x))], ["doc_id", "score"])

    return described.mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``KEEP_FROM``, with all their columns."""
    model = fit(describe(docs.where(fold() != 0)), labels)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch.column(place), SPACED_LOWER, SMALL_SLICE):
                yield batch.slice(s.at, s.docs).filter(pa.array(model.score(statistics(s)) >= KEEP_FROM))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a model that learns from the labels of four fifths of them."""
    described = stored(describe(docs), "statistics")
    return score(described, fit(described.where(fold() != 0), labels))


def quality_scores_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, and whether it would be kept."""
    return quality_scores(read(spark, data_dir), read(spark, data_dir, "labels")).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
