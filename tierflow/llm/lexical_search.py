"""Ranked search for words, by Block-Max MaxScore over a sharded inverted index.

:func:`build_index` writes for every word of every document a list of postings
(document and number of occurrences), in compressed blocks of ``BLOCK``. A
block's row says which document comes first, the most occurrences and the
shortest document in it, so the best score that it can give is known without
opening it, whatever the statistics of the corpus. A shard holds the lists of
up to ``SHARD_DOCS`` documents.

:func:`search` ranks all documents for each item of a table of queries. In a
shard, an item's lists are opened in order of their bounds until those left
can't lift a new document into the best ``k`` (the essential lists). In the
others only blocks are opened whose own bound still lets a candidate reach the
best. The best of all shards are merged for each item.

An item is its distinct words; rows that share an ``item_id`` are one item, and
null texts have no words. Documents that repeat an id are ranked each for
itself, and those without an id come last among equal scores. Further columns
aren't read. An empty index or item gives no rows. Texts may be of any length:
they are hashed in slices of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.common import read, small_side, stored
from tierflow.llm.hashing import ALNUM_LOWER, SMALL_SLICE, slices

BLOCK, SHARD_DOCS, SHARD_POSTINGS, BEST = 128, 1 << 14, 1 << 21, 10
#: Items that are searched for together in a shard.
ITEMS = 250

INDEX = ("shard long, term long, first int, postings int, most int, shortest int, data binary, "
         "ids array<long>, words array<long>")
_NAMES = [c.split()[0] for c in INDEX.split(", ")]


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``start[i]`` to before ``start[i] + count[i]`` for each i, one after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - count), count)


def _counted(term: np.ndarray, doc: np.ndarray, times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of term and document, sorted, with their occurrences; documents must come in order."""
    order = np.argsort(term, kind="stable")
    term, doc = term[order], doc[order]
    new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])]))[: len(term)]
    total = np.diff(new, append=len(term)) if times is None else np.add.reduceat(times[order], new) if len(new) else times
    return term[new], doc[new], total


def pack_blocks(gap: np.ndarray, times: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.Array:
    """Each block's gaps, then its occurrences, in the least of 1, 2 or 4 bytes that fits all of the block."""
    high = np.maximum(np.maximum.reduceat(gap, start), np.maximum.reduceat(times, start)) if len(start) else start
    width = np.select([high < 1 << 8, high < 1 << 16], [1, 2], 4)
    ends = np.concatenate([[0], np.cumsum(2 * count * width)])
    out = np.empty(ends[-1], np.uint8)
    for w in (1, 2, 4):
        own = width == w
        source = _ranges(start[own], count[own])
        to = _ranges(np.zeros(own.sum(), np.int64), count[own]) * w + np.repeat(ends[:-1][own], count[own])
        for values, shift in ((gap, 0), (times, np.repeat(count[own] * w, count[own]))):
            out[(to + shift)[:, None] + np.arange(w)] = values[source].astype(f"<u{w}").view(np.uint8).reshape(-1, w)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)])


def open_blocks(data: np.ndarray, begin: np.ndarray, first: np.ndarray, count: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and occurrences in some blocks, by block of equal width."""
    docs, times = [], []
    width = (begin[blocks + 1] - begin[blocks]) // (2 * count[blocks])
    for w in (1, 2, 4):
        own = blocks[width == w]
        if len(own):
            n = count[own]
            bytes_of = lambda at: data[_ranges(at, n * w)].view(f"<u{w}").astype(np.int64)
            sums = np.cumsum(bytes_of(begin[own]))
            heads = np.cumsum(n) - n
            docs.append(sums + np.repeat(first[own] - sums[heads], n))
            times.append(bytes_of(begin[own] + n * w))
    return np.concatenate(docs), np.concatenate(times)


def _shard_rows(shard: int, ids: list, words: list, parts: list) -> Iterator[pa.RecordBatch]:
    """A row with the ids and lengths of a shard's documents, and a row for each block of postings."""
    lengths = np.concatenate(words).astype(np.int64)
    known = pa.concat_arrays(ids)
    one = lambda kind: pa.nulls(1, kind)
    yield pa.RecordBatch.from_arrays(
        [pa.array([shard]), one(pa.int64()), *[one(pa.int32())] * 4, one(pa.binary()), *(
            pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (known, pa.array(lengths)))], _NAMES)
    term, doc, times = (_counted(*(np.concatenate(x) for x in zip(*parts))))
    if not len(term):
        return
    head = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
    place = np.arange(len(term)) - np.repeat(head, np.diff(head, append=len(term)))
    start = np.flatnonzero(place % BLOCK == 0)
    count = np.diff(start, append=len(term))
    gap = np.diff(doc, prepend=0)
    gap[start] = 0
    columns = [np.full(len(start), shard), term[start].view(np.int64), *(x.astype(np.int32) for x in (
        doc[start], count, np.maximum.reduceat(times, start), np.minimum.reduceat(lengths[doc], start)))]
    rows = pa.RecordBatch.from_arrays([*map(pa.array, columns), pack_blocks(gap, times, start, count), *(
        pa.nulls(len(start), pa.list_(pa.int64())) for _ in range(2))], _NAMES)
    for at in range(0, len(start), 50_000):
        yield rows.slice(at, 50_000)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    shard = TaskContext.get().partitionId() << 32
    ids, words, parts, docs, postings = [], [], [], 0, 0
    for batch in batches:
        for s in slices(batch["text"], ALNUM_LOWER, SMALL_SLICE):
            parts.append(_counted(s.word, s.doc_of_word() + docs, None))
            ids.append(batch["doc_id"].slice(s.at, s.docs).cast(pa.int64()))
            words.append(np.diff(s.first))
            docs, postings = docs + s.docs, postings + len(parts[-1][0])
            if docs >= SHARD_DOCS or postings >= SHARD_POSTINGS:
                yield from _shard_rows(shard, ids, words, parts)
                shard, ids, words, parts, docs, postings = shard + 1, [], [], [], 0, 0
    if docs:
        yield from _shard_rows(shard, ids, words, parts)


def build_index(docs: DataFrame) -> DataFrame:
    """Write the index of all documents (``doc_id``, ``text``) and read it back."""
    return stored(docs.select("doc_id", "text").mapInArrow(_indexed, INDEX), "lexical-index")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in slices(batch["text"], ALNUM_LOWER, SMALL_SLICE):
            items = batch["item"].slice(s.at, s.docs).take(pa.array(s.doc_of_word()))
            yield pa.RecordBatch.from_arrays([items, pa.array(s.word.view(np.int64))], ["item", "term"])


class _Shard:
    """The lists of one shard that some items ask for."""

    def __init__(self, lists: pa.Table, lengths: np.ndarray, documents: int, total: int):
        column = lambda name: lists[name].to_numpy().astype(np.int64)
        order = np.lexsort((column("first"), column("term")))
        lists = lists.take(pa.array(order))
        self.norm = 10 + 90 * lengths * documents // max(1, total)
        self.first, self.count = column("first"), column("postings")
        most, shortest = column("most"), column("shortest")
        self.bound = 10 ** 9 * most // (1000 * most + 8 * (10 + 90 * shortest * documents // max(1, total)))
        term = column("term")
        head = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))[: len(term)]
        self.blocks = dict(zip(term[head].tolist(), zip(head.tolist(), np.append(head[1:], len(term)).tolist())))
        data = lists["data"].combine_chunks().cast(pa.large_binary())
        self.begin = np.frombuffer(data.buffers()[1], np.int64)[data.offset: data.offset + len(data) + 1]
        self.data = np.frombuffer(data.buffers()[2] or b"", np.uint8)
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _open(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc, times = open_blocks(self.data, self.begin, self.first, self.count, blocks)
        return doc, 10 ** 9 * times // (1000 * times + 8 * self.norm[doc])

    def best(self, terms: list[int], weights: list[int], order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores; of equal ones, those that come first in ``order``."""
        lists = [(w * int(self.bound[slice(*self.blocks[t])].max()), w, t) for t, w in zip(terms, weights) if t in self.blocks and w > 0]
        lists.sort(reverse=True)
        left = np.cumsum([0, *(b for b, _, _ in reversed(lists))])[::-1]  # the most that the lists from i on can add
        score, least, i = np.zeros(len(self.norm), np.int64), 1, 0
        while i < len(lists) and left[i] >= least:  # essential: a document in no earlier list may still be among the best
            _, w, t = lists[i]
            if t not in self.whole:
                self.whole[t] = self._open(np.arange(*self.blocks[t]))
            doc, part = self.whole[t]
            score[doc] += w * part
            i += 1
            if len(score) > k:
                least = max(least, int(np.partition(score, -k)[-k]))
        near = np.flatnonzero(score + left[i] >= least)
        for i in range(i, len(lists)):
            _, w, t = lists[i]
            low, high = self.blocks[t]
            block = low + np.maximum(0, np.searchsorted(self.first[low:high], near, "right") - 1)
            hope = score[near] + w * self.bound[block] + left[i + 1] >= least
            near, block = near[hope], block[hope]
            if not len(near):
                break
            doc, part = self.whole[t] if t in self.whole else self._open(np.unique(block))
            asked = np.zeros(len(score), bool)
            asked[near] = True
            score[doc[asked[doc]]] += w * part[asked[doc]]
            if len(near) > k:
                least = max(least, int(np.partition(score[near], -k)[-k]))
        near = near[score[near] >= least]
        near = near[np.lexsort((order[near], -score[near]))][:k]
        return near, score[near]


def _searched(documents: int, total: int, k: int):
    def run(key: tuple, lists: pa.Table, asked: pa.Table) -> pa.Table:
        ids = asked["ids"].combine_chunks().flatten()
        shard = _Shard(lists, asked["words"].combine_chunks().flatten().to_numpy(), documents, total)
        order = np.argsort(np.argsort(ids.fill_null(np.iinfo(np.int64).max).to_numpy(), kind="stable"))
        items, docs, scores = [], [], []
        for item in asked["items"][0].as_py():
            doc, score = shard.best(item["terms"], item["weights"], order, k)
            items.append(np.full(len(doc), item["item"], np.int64)), docs.append(doc), scores.append(score)
        join = lambda x: np.concatenate([np.zeros(0, np.int64), *x])
        return pa.table({"item": join(items), "doc_id": ids.take(pa.array(join(docs))), "score": join(scores)})

    return run


def search(index: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents of the index for each item (``item_id``, ``text``) with a score above 0.

    Rare words weigh more: ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` for a word that ``df`` of ``N`` documents hold.
    Repeats add less and less, and less in long documents.
    """
    docs, lists = index.where("term is null").select(F.col("shard").alias("of"), "ids", "words"), index.where("term is not null").drop("ids", "words")
    size = docs.agg(F.sum(F.expr("size(filter(words, n -> n > 0))")).alias("n"), F.sum(F.expr("aggregate(words, 0L, (a, n) -> a + n)")).alias("l")).first()
    named = items.select("item_id", F.xxhash64("item_id").alias("item"), "text")
    terms = stored(named.select("item", "text").mapInArrow(_item_terms, "item long, term long").distinct(), "item-terms")
    known = stored(lists.join(small_side(terms.select("term").distinct(), 16), "term", "left_semi").groupBy("term").agg(
        F.sum("postings").alias("df")), "frequencies")
    weight = F.floor(1000 * F.log((2.0 * F.lit(size.n or 0) + 2) / (2.0 * F.col("df") + 1)))
    groups = max(1, -(-terms.select("item").distinct().count() // ITEMS))
    terms = stored(terms.join(known, "term").select("item", "term", weight.alias("weight"), F.pmod("item", F.lit(groups)).alias("group")), "weights")
    asked = terms.groupBy("group", "item").agg(F.collect_list(F.struct("term", "weight")).alias("x")).groupBy("group").agg(
        F.collect_list(F.struct("item", F.col("x.term").alias("terms"), F.col("x.weight").alias("weights"))).alias("items"))
    asked = docs.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))).join(asked, "group").select(
        "of", F.col("group").alias("group"), "ids", "words", "items")
    lists = lists.join(small_side(stored(terms.select("group", "term").distinct(), "asked"), 24), "term")
    found = lists.groupBy("shard", "group").cogroup(asked.groupBy("of", asked["group"])).applyInArrow(
        _searched(size.n or 0, size.l or 0, k), "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(named.select("item_id", "item").distinct(), "item").select("item_id", "rank", "doc_id", "score")


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return search(build_index(read(spark, data_dir)), read(spark, data_dir, "benchmark"))
