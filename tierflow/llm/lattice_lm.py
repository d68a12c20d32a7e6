"""Language-model scores from subword lattices.

The vocabulary of an existing byte-level tokenizer gives the pieces; how many
distinct words of the corpus use each gives its unigram probability. A text is
its words, each after one space, and an end. Its probability sums over all
ways to cut every word into pieces, by forward recursion on logarithms. A word
that was learned is also one piece in whole, with its discounted frequency;
what the discount takes from all words is the weight of the other cuts. Pieces
never reach over a space, so the sum is a product over words, and each
distinct word of the corpus is worked out once.

Frequent words are looked up in a table of at most about ``HEAD_WORDS`` words
that all tasks get; all others are joined by their hash. Nothing is cut off.

A-Z count as lower case. Null texts count as empty and have only the end. An
empty corpus, or one that nothing is learned from, gives all pieces the same
probability and knows no token. Rows that share a ``doc_id`` are scored apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.common import fold, read, stored, tokenizer_file
from tierflow.llm.hashing import SPACED_LOWER, powers, slices

HEAD_WORDS = 400_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice, how often they occur, and how often in texts to learn from."""
    for batch in batches:
        learn = batch["learn"].to_numpy(zero_copy_only=False).astype(float)
        for s in slices(batch["text"], SPACED_LOWER):
            word, at, inverse = np.unique(s.word, return_index=True, return_inverse=True)
            seen = np.bincount(inverse, minlength=len(word))
            learned = np.bincount(inverse, learn[s.at + s.doc_of_word()], minlength=len(word)).astype(np.int64)
            lengths = s.end[at] - s.start[at]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            data = _LOWER[s.data[np.arange(ends[-1]) + np.repeat(s.start[at] - ends[:-1], lengths)]]
            text = pa.Array.from_buffers(pa.binary(), len(word), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), text, pa.array(seen), pa.array(learned)], ["word", "text", "seen", "learned"])


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """Every distinct word of the corpus by its hash: its bytes, ``seen``, and ``learned`` in rows that ``learn`` marks."""
    rows = docs.select("text", learn.alias("learn")).mapInArrow(_words, "word long, text binary, seen long, learned long")
    return rows.groupBy("word").agg(F.min("text").alias("text"), F.sum("seen").alias("seen"), F.sum("learned").alias("learned"))


def piece_bytes(tokenizer) -> list[bytes]:
    """The bytes of each piece of a byte-level vocabulary, by id; empty for special tokens."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    out = [b""] * tokenizer.get_vocab_size()
    for piece, i in tokenizer.get_vocab().items():
        out[i] = b"" if piece in special else bytes(byte[c] for c in piece)
    return out


def _pieces(path: str):
    """How often the tokenizer uses each piece for the given words, counting each once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        total = np.zeros(tokenizer.get_vocab_size())
        for batch in batches:
            words = [" " + w.decode() for w in batch["text"].to_pylist()]
            if words:
                out = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
                total += np.bincount(np.array(out.ids), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    return run


class Lattice:
    """Log10 probabilities of words, from those of pieces."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        keep = [i for i, p in enumerate(pieces) if p == b" " or p and b" " not in p[1:] and len(p.split()) == 1]
        keys = np.array([self._hash(np.frombuffer(pieces[i], np.uint8)[None])[0, -1] for i in keep], np.uint64)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], scores[keep][order]
        self.lengths = sorted({len(pieces[i]) for i in keep})

    @staticmethod
    def _hash(rows: np.ndarray) -> np.ndarray:
        return np.cumsum((rows + np.uint64(1)) * powers(_BASE, rows.shape[1]), axis=1, dtype=np.uint64)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Of words of one length, a row of bytes each: the sum over all cuts, by forward recursion."""
        n, size = rows.shape
        sums = np.hstack([np.zeros((n, 1), np.uint64), self._hash(rows)])
        back = powers(_INVERSE, size + 1)
        forward = np.full((size + 1, n), -np.inf)
        forward[0] = 0
        for end in range(1, size + 1):
            for length in self.lengths:
                if length > end:
                    break
                key = (sums[:, end] - sums[:, end - length]) * back[end - length]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = np.flatnonzero(self.keys[at] == key)
                forward[end, hit] = np.logaddexp(forward[end, hit], forward[end - length, hit] + self.scores[at[hit]])
        return forward[size] / np.log(10)

    def words(self, words: list[bytes]) -> np.ndarray:
        out, sizes = np.empty(len(words)), np.array([len(w) for w in words], np.int64)
        for size in np.unique(sizes):
            some = np.flatnonzero(sizes == size)
            step = max(1, 1_000_000 // (size + 1))
            for i in range(0, len(some), step):
                part = some[i: i + step]
                rows = np.frombuffer(b"".join(b" " + words[j] for j in part), np.uint8).reshape(len(part), -1)
                out[part] = self.score(rows)
        return out


def fit_pieces(words: DataFrame, tokenizer: str) -> Lattice:
    """The lattice of a vocabulary file with probabilities from the learned words."""
    from tokenizers import Tokenizer

    pieces = piece_bytes(Tokenizer.from_file(tokenizer))
    counts = np.full(len(pieces), 0.5)
    used = words.where("learned > 0").select("text").mapInArrow(_pieces(tokenizer), "piece long, n double")
    for row in used.groupBy("piece").agg(F.sum("n").alias("n")).collect():  # at most a row for each piece
        counts[row.piece] += row.n
    return Lattice(pieces, np.log(counts / counts.sum()))


def whole_and_parts(learned: np.ndarray, parts: np.ndarray, tokens: int, kinds: int, discount: float) -> np.ndarray:
    """Log10 probability of words from how often they were learned and from their cuts into pieces."""
    if not tokens:
        return parts
    with np.errstate(divide="ignore"):
        whole = np.log10(np.maximum(learned - discount, 0) / tokens)
    cuts = parts + np.log10(discount * kinds / tokens)
    return np.logaddexp(whole * np.log(10), cuts * np.log(10)) / np.log(10)


def _likelihoods(lattice: Lattice, total: float, tokens: int, kinds: int, discount: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                learned = batch["learned"].to_numpy()
                score = whole_and_parts(learned, lattice.words(batch["text"].to_pylist()), tokens, kinds, discount)
                yield pa.RecordBatch.from_arrays([batch["word"], batch["seen"], pa.array((learned > 0).astype(np.int64)), pa.array(np.log10((learned + 0.5) / total)),
                                                  pa.array(score)], ["word", "seen", "known", "base", "score"])

    return run


def _sums(head):
    """Sums over the frequent words of each text, and the hashes of its other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        keys, values = head.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for s in slices(batch["text"], SPACED_LOWER):
                word, inverse = np.unique(s.word, return_inverse=True)
                at = np.minimum(np.searchsorted(keys, word), len(keys) - 1)
                frequent = (keys[at] == word)[inverse]
                doc, place = s.doc_of_word(), at[inverse]
                sums = [np.bincount(doc[frequent], v[place[frequent]], minlength=s.docs).astype(float) for v in values]
                ends = np.concatenate([[0], np.cumsum(np.bincount(doc[~frequent], minlength=s.docs))])
                rest = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(s.word[~frequent].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(s.at, s.docs), pa.array(row + np.arange(s.docs)), pa.array(np.diff(s.first)), *map(pa.array, sums), rest],
                    ["doc_id", "row", "n", "known", "base", "score", "rest"])
                row += s.docs

    return run


def score_texts(docs: DataFrame, learn: Column, tokenizer: str) -> DataFrame:
    """Of each text: tokens (words and the end), those known, all learned from, and log10 probabilities.

    ``base_score`` is that of a smoothed word-frequency model, ``score`` that of the lattice.
    """
    spark = docs.sparkSession
    words = stored(count_words(docs, learn), "words")
    ends = docs.where(learn).count()
    count = lambda condition: F.count_if(F.col("learned") == condition)
    tokens, kinds, once, twice = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0), count(1), count(2)).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    total = tokens + 0.5 * (kinds + 1)
    discount = (once + 1) / (once + 2 * twice + 2)
    scored = stored(words.mapInArrow(_likelihoods(fit_pieces(words, tokenizer), total, tokens, kinds, discount),
                                     "word long, seen long, known long, base double, score double"), "likelihoods")
    # the end has no cut into pieces; where no text was learned from, it is sure
    end_score = float(np.log10(max(ends - discount, 0.1) / tokens)) if tokens else 0.0

    level = F.floor(4 * F.log2("seen"))
    least, held = 1 << 62, 0
    for row in scored.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # four levels for each doubling
        held += row["count"]
        if held > HEAD_WORDS:
            break
        least = row.level
    top = scored.where(level >= least).toArrow()
    keys = np.append(top["word"].to_numpy().view(np.uint64), np.uint64(0))
    order = np.argsort(keys)
    values = [np.append(top[c].to_numpy().astype(float), 0.0)[order] for c in ("known", "base", "score")]
    head = spark.sparkContext.broadcast((keys[order], values))

    part = stored(docs.select("doc_id", "text").mapInArrow(
        _sums(head), "doc_id long, row long, n long, known double, base double, score double, rest array<long>"), "frequent")
    rare = part.select("row", F.explode("rest").alias("word")).join(scored.where(level < least), "word").groupBy("row").agg(
        *[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")])
    both = lambda c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0))
    return part.join(rare, "row", "left").select(
        "doc_id", (F.col("n") + 1).alias("n_tokens"), (both("known") + int(ends > 0)).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (both("base") + float(np.log10((ends + 0.5) / total))).alias("base_score"), (both("score") + end_score).alias("score"))


def language_model_report(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The log10 probability of every document; a fifth of the documents is never learned from."""
    docs = read(spark, data_dir)
    scores = score_texts(docs, fold() != 1, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return scores.withColumn("held_out", fold() == 1)
