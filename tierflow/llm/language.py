"""Language identification with a string kernel.

A text is the set of its byte n-grams of two to four letters (a blended
spectrum, by presence), hashed to ``BUCKETS`` values. The kernel of two texts
is the cosine of their sets. A Nyström map over landmark texts and kernel
ridge regression, one language against the rest, give a weight for each
landmark. The kernel is linear in the sets, so the landmarks' weights fold
into one matrix, and a batch is scored by a single matrix product.

The model is fitted on at most about ``SAMPLE`` labelled texts for each
language, chosen by a hash of their ids; executors reduce them to bit sets of
fixed size. Every text is scored whole. Null texts and texts without a letter
are ``und`` with score 0, as are all texts where no label is known. Rows with
a null language are never learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.common import fold, read, whole_text
from tierflow.llm.hashing import text_bytes

BUCKETS, SIZES = 1 << 13, (2, 3, 4)
SAMPLE, LANDMARKS, RIDGE = 600, 60, 1e-2
UNKNOWN = "und"

#: Letters count (A-Z in lower case, every byte beyond ASCII); other characters separate words.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def presence(text: np.ndarray) -> np.ndarray:
    """Which hashed n-grams occur in the bytes of a text."""
    out = np.zeros(BUCKETS, bool)
    code = _LETTERS[text]
    gram = code
    for n in range(2, SIZES[-1] + 1):
        gram = gram[:-1] * np.uint32(0x01000193) ^ code[n - 1:]
        if n in SIZES:
            out[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)] = True
    return out


def _matrix(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text, scaled to length 1."""
    rows = np.array([presence(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], np.float32)
    return rows / np.sqrt(np.maximum(1, rows.sum(1, keepdims=True)))


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        sets = [np.packbits(presence(data[a:b])).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(sets, pa.binary())], ["lang", "bits"])


def sample(labelled: DataFrame, per_language: int = SAMPLE) -> DataFrame:
    """About ``per_language`` rows of each language, by a hash of the id: all of a rare language."""
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row for each language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (place < int(1_000_000 * min(1.0, per_language / n))))
    return labelled.where(chosen)


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and a matrix with a column of n-gram weights for each and a last row of constants."""
    rows = sample(labelled.where("lang is not null").select("doc_id", "lang", "text")).drop("doc_id").mapInArrow(_bits, "lang string, bits binary").collect()
    rows.sort(key=lambda r: (r.lang, r.bits))
    langs = sorted({r.lang for r in rows})
    if not langs:
        return [], np.zeros((BUCKETS + 1, 0))
    lang = np.array([langs.index(r.lang) for r in rows])
    x = np.unpackbits(np.array([np.frombuffer(r.bits, np.uint8) for r in rows]), axis=1).astype(np.float64)
    x /= np.sqrt(np.maximum(1, x.sum(1, keepdims=True)))
    marks = x[np.concatenate([np.flatnonzero(lang == i)[:: max(1, (lang == i).sum() // LANDMARKS)] for i in range(len(langs))])]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    keep = values > 1e-8 * values[-1]
    nystrom = vectors[:, keep] / np.sqrt(values[keep])
    z = np.hstack([x @ marks.T @ nystrom, np.ones((len(x), 1))])
    weight = (len(lang) / np.bincount(lang))[lang][:, None]  # each language counts alike
    target = np.where(lang[:, None] == np.arange(len(langs)), 1.0, -1.0)
    solved = np.linalg.solve(z.T @ (weight * z) + RIDGE * len(x) * np.eye(z.shape[1]), z.T @ (weight * target))
    return langs, np.vstack([marks.T @ (nystrom @ solved[:-1]), solved[-1]])


def _predict(langs: list[str], weights: np.ndarray):
    weights = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                known = part["letters"].to_numpy(zero_copy_only=False).astype(bool)
                votes = _matrix(*text_bytes(part["text"])) @ weights[:-1] + weights[-1]
                best = votes.argmax(1)
                odds = np.exp(4 * (votes - votes.max(1, keepdims=True)))
                score = np.where(known, 1 / odds.sum(1), 0.0)
                names = [langs[i] if k else UNKNOWN for i, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names, pa.string()), pa.array(score.astype(np.float64))],
                                                 ["doc_id", "lang_pred", "score"])

    return run


def identify(docs: DataFrame, langs: list[str], weights: np.ndarray) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) for each document."""
    if not langs:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    texts = docs.select("doc_id", whole_text().alias("text"), whole_text().rlike(r"\p{L}").alias("letters"))
    return texts.mapInArrow(_predict(langs, weights), "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is never learned from."""
    docs = read(spark, data_dir)
    return identify(docs, *fit(docs.where(fold() != 0))).withColumn("held_out", fold() == 0)
