"""Tokenizer encoding that runs the tokenizer once per distinct word and task.

Byte-pair encoders never merge across white space, so a text's ids are those
of its words in turn. A worker keeps the ids of words it has met.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text handled at once, and words and their characters kept, by one worker.
CHUNK_CHARS, KEPT_WORDS, KEPT_CHARS = 1 << 20, 600_000, 12_000_000
#: Longer words are the first to be forgotten.
LONG_WORD = 40

#: Between a character and single white space; before signs that end a word. Signs are cut off after these letters only:
#: others can become a letter and a mark when the tokenizer normalises them, and the mark then belongs to the signs.
_GAP = re.compile(r"(?<=\S)(?=[ \n]\S)")
_SIGNS = re.compile(r"([!-&(-/:-@\[-^`{-~](?<=[A-Za-z0-9À-ÖØ-öø-ÿ].)[!-&(-/:-@\[-^`{-~]*)(?=[ \n])")

#: Python splits at these too, but for tokenizers they are signs.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile(rf"[^\S{_SEPARATORS}]+")


def spaced_words(text: str) -> list[str]:
    """Words, and the signs that end them, for encoders that drop white space."""
    text = _SIGNS.sub(r" \1", text)
    return _SPACE.split(text) if any(c in text for c in _SEPARATORS) else text.split()


def leading_space_words(text: str) -> list[str]:
    """Words that keep the white space before them, and the signs that end them; joined, they are the text."""
    if " ".join(text.split()) != text.replace("\n", " ") or "\0" in text:  # not only single spaces and line ends between words
        return _GAP.split(text) if text else []
    return _SIGNS.sub("\0\\1", text).replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class WordEncoder:
    """Ids of texts by a ``tokenizers`` file, as its own ``encode`` gives them without added tokens.

    A text that holds the string of a special token is encoded whole, as one word.
    """

    def __init__(self, path: str, words: Callable[[str], list[str]]):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words = words
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.content.strip()]
        self.at: dict[str, int] = {}
        self.chars = 0
        self.begin, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Keep the short ones among the half of the words that were met first, which has most of the frequent ones."""
        kept = [w for w in islice(self.at, KEPT_WORDS // 2) if len(w) <= LONG_WORD]
        self.ids, counts = self._gather(np.array([self.at[w] for w in kept], np.int64))
        self.begin = np.concatenate([[0], np.cumsum(counts)])
        self.at, self.chars = {w: i for i, w in enumerate(kept)}, sum(map(len, kept))

    def _is_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def _keep(self, words: list[str], counts: np.ndarray, ids: list[int]) -> None:
        self.at.update(zip(words, range(len(self.begin) - 1, len(self.begin) - 1 + len(words))))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.chars += sum(map(len, words))

    def _learn(self, words: list[str]) -> None:
        for i in range(0, len(words), 10_000):
            new = words[i: i + 10_000]
            out = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            self._keep(new, np.bincount(np.array(out.word_ids, np.int64), minlength=len(new)), out.ids)

    def _learn_whole(self, texts: list[str]) -> None:
        self.tokenizer.encode_special_tokens = False
        for text in texts:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self._keep([text], np.array([len(ids)]), ids)
        self.tokenizer.encode_special_tokens = True

    def _gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.begin[at + 1] - self.begin[at]
        ends = np.cumsum(counts)
        shift = np.repeat(self.begin[at] - (ends - counts), counts)
        return self.ids[np.arange(len(shift)) + shift], counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        if len(self.at) > KEPT_WORDS or self.chars > KEPT_CHARS:
            self._forget()
        special = {t for t in texts if self._is_special(t)}
        self._learn_whole([t for t in special if t not in self.at])
        lists = [[t] if t in special else self.words(t) for t in texts]
        words = [w for some in lists for w in some]
        at = np.fromiter(map(self.at.get, words, repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(at < 0)):
            missing = [words[i] for i in new]
            self._learn(list(dict.fromkeys(missing)))
            at[new] = [self.at[w] for w in missing]
        ids, counts = self._gather(at)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, lists)])]
        return ids, np.diff(ends)


@lru_cache(maxsize=4)
def encoder(path: str, words: Callable[[str], list[str]]) -> WordEncoder:
    """One encoder for each file and worker."""
    return WordEncoder(path, words)


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of Arrow batches with about ``CHUNK_CHARS`` of text, and their texts (null: empty)."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + CHUNK_CHARS, "right")))
            part = batch.slice(at, to - at)
            yield part, [t or "" for t in part["text"].to_pylist()]
            at = to
