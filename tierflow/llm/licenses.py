"""Licence scan with a positional index of rare words.

The index holds the rarest word in the corpus (highest inverse document
frequency) of each short stretch of every licence text, with its place there.
The indexed words that a document has are looked up; where several of them
agree on where a licence text would start, give or take ``SLACK`` words, that
text may be quoted. Its key phrases that fall into the quoted part, at least
one, must then stand there word for word, and the share of the part's words
that stand near their places is the score. So cut and slightly reworded
licence texts are found. Short names of licences are looked up by their
rarest word and compared whole; they give labels, but aren't taken for a
licence text.

Null and empty texts have no words and no labels. Nothing matches across
documents; repeated rows are judged alike. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.common import read
from tierflow.llm.hashing import ALNUM_LOWER, slices
from tierflow.llm.license_texts import LICENSE_TEXTS, LicenseText

#: Phrases that put something under a licence, all places of which are reported: label and words.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Names of other licences.
NAMES = [
    ("agpl", "gnu affero general public license"),
    ("cc-by", "creative commons attribution"),
    ("epl", "eclipse public license"),
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "mozilla public license"),
]

#: One word is indexed for so many of a licence text, and so many indexed words must agree on its place.
STRETCH, LEAST_WORDS = 8, 3
#: By how many words a quoted word may be off its place, and the share of the quoted part's words that must be there.
SLACK, LEAST_SHARE = 8, 0.7


def hash_words(text: str) -> np.ndarray:
    return next(slices(pa.array([text]), ALNUM_LOWER)).word


def places_of(phrase: np.ndarray, word: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of the given places in ``word`` where the whole phrase stands."""
    starts = starts[(starts >= 0) & (starts + len(phrase) <= len(word))]
    for i, w in enumerate(phrase):
        starts = starts[word[starts + i] == w]
    return starts


class Quoted:
    """A licence text as word hashes, with the places of its key phrases and of the words to index."""

    def __init__(self, given: LicenseText, documents: dict[int, int]):
        self.label, self.words = given.label, hash_words(given.text)
        self.keys = []
        for phrase in map(hash_words, given.key_phrases):
            at = places_of(phrase, self.words, np.arange(len(self.words)))
            if not len(at):
                raise ValueError(f"a key phrase of {given.label} isn't in its text")
            self.keys.append((int(at[0]), phrase))
        rarity = [documents.get(int(w), 0) for w in self.words]
        self.indexed = [min(range(i, min(i + STRETCH, len(rarity))), key=lambda j: (rarity[j], j)) for i in range(0, len(rarity), STRETCH)]

    def score(self, word: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> float:
        """How much of the quoted part a document has, or 0 if too little or a key phrase is missing.

        ``places`` are those of indexed words in this text, and ``offsets`` where the text would start by each.
        """
        best = 0.0
        for at, phrase in self.keys:
            reach = np.arange(offsets.min() - SLACK, offsets.max() + SLACK + 1) + at
            for start in places_of(phrase, word, reach) - at:
                near = places[np.abs(offsets - start) <= SLACK]
                if len(np.unique(near)) < min(LEAST_WORDS, len(self.indexed)):
                    continue
                part = np.arange(min(near.min(), at), max(near.max() + 1, at + len(phrase)))
                inside = [(i, k) for i, k in self.keys if part[0] <= i and i + len(k) <= part[-1] + 1]
                if all(len(places_of(k, word, start + i + np.arange(-SLACK, SLACK + 1))) for i, k in inside):
                    there = (start + part)[:, None] + np.arange(-SLACK, SLACK + 1)
                    same = (there >= 0) & (there < len(word)) & (word[np.clip(there, 0, len(word) - 1)] == self.words[part][:, None])
                    best = max(best, float(same.any(1).mean()))
        return best if best >= LEAST_SHARE else 0.0


def document_frequencies(docs: DataFrame, words: np.ndarray) -> dict[int, int]:
    """In how many of all documents each of the given (few) word hashes occurs."""
    words = np.unique(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for s in slices(batch["text"], ALNUM_LOWER):
                at = np.minimum(np.searchsorted(words, s.word), len(words) - 1)
                hit = words[at] == s.word
                pairs = np.unique(s.doc_of_word()[hit] * len(words) + at[hit])
                total += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r.word % (1 << 64): r.n for r in rows}


class Index:
    """Where the indexed words stand in licence texts, and the rarest word of each phrase."""

    def __init__(self, texts: Sequence[LicenseText], documents: dict[int, int]):
        self.texts = [Quoted(t, documents) for t in texts]
        self.phrases = []
        for given, base in ((PHRASES, True), (NAMES, False)):
            for label, phrase in given:
                words = hash_words(phrase)
                self.phrases.append((label, base, words, min(range(len(words)), key=lambda i: (documents.get(int(words[i]), 0), i))))
        postings = sorted((int(t.words[i]), n, i) for n, t in enumerate(self.texts) for i in t.indexed)
        self.word = np.array([p[0] for p in postings], np.uint64)
        self.text, self.place = (np.array([p[k] for p in postings], np.int64) for k in (1, 2))
        self.rare = np.unique(np.concatenate([self.word, np.array([w[i] for _, _, w, i in self.phrases], np.uint64)]))

    def named(self, s, hits: np.ndarray) -> Iterator[tuple[int, str, bool, int]]:
        """Document, label, whether it is one of ``PHRASES``, and first word of each phrase found."""
        for label, base, words, rarest in self.phrases:
            starts = places_of(words, s.word, hits[s.word[hits] == words[rarest]] - rarest)
            docs = np.searchsorted(s.first, starts, "right") - 1
            whole = starts + len(words) <= s.first[docs + 1]
            yield from ((doc, label, base, start) for doc, start in zip(docs[whole].tolist(), (starts - s.first[docs])[whole].tolist()))

    def quoted(self, s, hits: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """Document, label and score of each licence text quoted."""
        low, high = (np.searchsorted(self.word, s.word[hits], side) for side in ("left", "right"))
        n = high - low
        posting = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, text, place = np.repeat(hits, n), self.text[posting], self.place[posting]
        doc = np.searchsorted(s.first, at, "right") - 1
        order = np.lexsort((at - place, text, doc))
        doc, text, place, offset = doc[order], text[order], place[order], (at - place)[order]
        new = np.ones(len(doc), bool)
        new[1:] = (np.diff(doc) != 0) | (np.diff(text) != 0) | (np.diff(offset) > SLACK)
        bounds = np.append(np.flatnonzero(new), len(doc))
        for i in np.flatnonzero(np.diff(bounds) >= min(LEAST_WORDS, *(len(t.indexed) for t in self.texts))):
            some = slice(bounds[i], bounds[i + 1])
            d, quoted = int(doc[bounds[i]]), self.texts[text[bounds[i]]]
            score = quoted.score(s.word[s.first[d]: s.first[d + 1]], offset[some] - s.first[d], place[some])
            if score:
                yield d, quoted.label, score


_RESULT = {"doc_id": "long", "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
           "labels": "string", "score": "double", "quoted": "string"}


def _scan(index: Index):
    joined = lambda labels: ",".join(sorted(set(labels)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch["text"], ALNUM_LOWER):
                hits = np.flatnonzero(index.rare[np.minimum(np.searchsorted(index.rare, s.word), len(index.rare) - 1)] == s.word)
                names, texts = ([[] for _ in range(s.docs)] for _ in range(2))
                for doc, *found in index.named(s, hits):
                    names[doc].append(found)
                for doc, *found in index.quoted(s, hits):
                    texts[doc].append(found)
                rows = []
                for named, quoted in zip(names, texts):
                    base = [start for _, is_base, start in named if is_base]
                    rows.append((len(base), min(base, default=None), max(base, default=None), joined(x[0] for x in named if x[1]),
                                 joined(x[0] for x in named + quoted), 1.0 if named else max((x[1] for x in quoted), default=0.0),
                                 joined(x[0] for x in quoted)))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(s.at, s.docs), pa.array(np.diff(s.first)), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], list(_RESULT))

    return run


def scan_licenses(docs: DataFrame, texts: Sequence[LicenseText] = LICENSE_TEXTS) -> DataFrame:
    """For each document the licences it names or quotes (``labels``), those of ``texts`` that it quotes
    (``quoted``), and the places of ``PHRASES`` in it, in words from 0.

    Every task holds all of ``texts``, so they should stay below some thousands.
    """
    words = [hash_words(t) for t in [*(t.text for t in texts), *(phrase for _, phrase in PHRASES + NAMES)]]
    index = Index(texts, document_frequencies(docs, np.concatenate(words)))
    return docs.select("doc_id", "text").mapInArrow(_scan(index), ", ".join(f"{c} {kind}" for c, kind in _RESULT.items()))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences found in every document of the table."""
    return scan_licenses(read(spark, data_dir))
