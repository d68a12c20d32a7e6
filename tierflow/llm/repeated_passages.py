"""Removal of word passages that occur earlier in the corpus.

Every run of ``WINDOW`` consecutive words is an edge of a De Bruijn graph. As
in assemblers for large graphs, edges go to owners by the least hash among
their shorter runs of words, so that neighbouring edges of a text mostly share
an owner. Tasks send each distinct edge once, with where it starts. Owners
find where each edge first occurs; successive edges that repeat successive
edges of one source are compacted into a path, first by owners, then for each
document. Owners of far more windows than others, as a common line gives, are
split by the hash of the window. Last, the words of each path are compared with those at its source
by a second hash, and the words of the paths that hold are removed.

An edge counts as earlier if it starts in a document with a smaller
``doc_id``, or before it in the same document; null ids come first. Rows that
share a ``doc_id`` count as one document, and what repeats in one of them is
removed at the same places of all. Null texts and texts of fewer words than a
window lose nothing. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.common import read, stored, whole_text
from tierflow.llm.hashing import SPACED, slices, span_hashes, window_hashes

WINDOW, SHORT = 20, 10
#: Edges that a task gathers before it sends them, and bytes of text for each owner of edges.
GATHERED, OWNER_BYTES = 600_000, 2 << 20
#: An owner of more windows is split. At most ``MOST_SPLIT`` owners can be, so that every task can know them:
#: in a corpus of more than their product, owners are split from a size that grows with it.
OWNER_WINDOWS, MOST_SPLIT = 1 << 20, 1 << 22

#: Lists of spans are broadcast up to this size, so that texts needn't be shuffled to them.
LIST_BYTES = 64 << 20
#: A span is one number: its start, and in the lower bits how many windows it has.
SPAN_BITS = 31

NO_ID = -(1 << 63)
_PATHS = ["doc", "start", "n", "source", "source_start"]


def owners_of(word: np.ndarray, at: np.ndarray, owners: int) -> np.ndarray:
    """The owner of the window at each place: from the least hash of the shorter runs inside."""
    short = np.full(len(word) + WINDOW, np.uint64(0xFFFFFFFFFFFFFFFF))
    short[: max(0, len(word) - SHORT + 1)] = window_hashes(word, np.arange(max(0, len(word) - SHORT + 1)), SHORT)
    width, reach = 1, WINDOW - SHORT + 1
    while width * 2 <= reach:
        short[:-width] = np.minimum(short[:-width], short[width:])
        width *= 2
    least = np.minimum(short[at], short[at + reach - width])
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)


def window_counts(texts: DataFrame, owners: int, most: int, words: int) -> DataFrame:
    """How many windows the larger owners would get.

    Each task adds up its own counts. It leaves out owners that get less than half of ``most`` at its share of all
    ``words``, so the counts are short by less than half of ``most``, and there are few rows however many owners there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = np.zeros(owners, np.int64), 0
        for batch in batches:
            for s in slices(batch["text"], SPACED):
                _, at = s.windows(WINDOW)
                counts += np.bincount(owners_of(s.word, at, owners).astype(np.int64), minlength=owners)
                size += len(s.data)
        owner = np.flatnonzero(counts > most * (size / 2 / words) / 2)
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(counts[owner])], ["owner", "n"])

    return texts.mapInArrow(count, "owner long, n long").groupBy("owner").agg(F.sum("n").alias("n"))


def large_owners(texts: DataFrame, owners: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The owners to split, in order, and into how many parts; ``words`` is half the bytes of text, at least the number of windows."""
    most = max(OWNER_WINDOWS, words // MOST_SPLIT)
    rows = window_counts(texts, owners, most, max(1, words)).where(F.col("n") > most).orderBy("owner").collect()
    return np.array([r.owner for r in rows], np.uint64), np.array([-(-r.n // most) for r in rows], np.uint64)


def split_owners(owner: np.ndarray, edge: np.ndarray, owners: int, large: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Numbers of owners and, for the large ones, of the part that a window belongs to; equal windows stay together."""
    which, parts = large
    if not len(which):
        return owner
    at = np.minimum(np.searchsorted(which, owner), len(which) - 1)
    part = np.where(which[at] == owner, (edge >> np.uint64(32)) * parts[at] >> np.uint64(32), np.uint64(0))
    return owner + part * np.uint64(owners)


def repeated(edge: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Of edges in order of doc and start: those that occur first, and paths of the others."""
    order = np.argsort(edge, kind="stable")
    new = np.ones(len(edge), bool)
    new[1:] = edge[order][1:] != edge[order][:-1]
    source = np.empty(len(edge), np.int64)
    source[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(edge)), 0))]
    again = np.flatnonzero((source != np.arange(len(edge))) & ((doc[source] != doc) | (start[source] != start)))
    return np.sort(order[new]), joined(doc[again], start[again], np.ones(len(again), np.int64), doc[source[again]], start[source[again]])


def joined(doc, start, n, source, source_start) -> list[np.ndarray]:
    """Join paths that follow one another both in their document and at their source."""
    if not len(doc):
        return [doc, start, n, source, source_start]
    ends = np.ones(len(doc), bool)
    ends[1:] = ((doc[1:] != doc[:-1]) | (source[1:] != source[:-1]) | (start[1:] != start[:-1] + n[:-1])
                | (source_start[1:] != source_start[:-1] + n[:-1]))
    first = np.flatnonzero(ends)
    return [doc[first], start[first], np.add.reduceat(n, first), source[first], source_start[first]]


def _batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], _PATHS)


def _edges(owners: int, large: tuple[np.ndarray, np.ndarray]):
    """Messages to owners: edges in order, where runs of them start, and paths found within the task."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            edge, doc, start, owner = (np.concatenate(x) for x in zip(*held))
            held.clear()
            if (doc[1:] < doc[:-1]).any() or (start[1:] <= start[:-1])[doc[1:] == doc[:-1]].any():
                order = np.lexsort((start, doc))
                edge, doc, start, owner = edge[order], doc[order], start[order], owner[order]
            first, paths = repeated(edge, doc, start)
            first = first[np.argsort(owner[first], kind="stable")]
            bounds = np.flatnonzero(np.diff(owner[first].astype(np.int64), prepend=-1))
            rows = []
            for part in np.split(first, bounds[1:]):
                new = np.ones(len(part), bool)
                new[1:] = (np.diff(part) != 1) | (np.diff(doc[part]) != 0) | (np.diff(start[part]) != 1)
                runs = np.flatnonzero(new)
                rows.append((int(owner[part[0]]), edge[part].tobytes(), doc[part[runs]].tobytes(), start[part[runs]].astype(np.int32).tobytes(),
                             np.diff(runs, append=len(part)).astype(np.int32).tobytes(), None))
            rows[0] = (*rows[0][:-1], np.array(paths, np.int64).tobytes())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 5])],
                                              ["owner", "edges", "docs", "starts", "lengths", "paths"])

        for batch in batches:
            ids = batch["doc"].to_numpy(zero_copy_only=False)
            for s in slices(batch["text"], SPACED):
                edge, at = s.windows(WINDOW)
                if len(at):
                    doc = np.searchsorted(s.first, at, "right") - 1
                    held.append((edge, ids[s.at + doc], at - s.first[doc],
                                 split_owners(owners_of(s.word, at, owners), edge, owners, large)))
                if sum(len(x[0]) for x in held) >= GATHERED:
                    yield flush()
        if held:
            yield flush()

    return send


def _first_occurrences(messages: pa.Table) -> pa.Table:
    """Paths of all edges of an owner that have occurred before."""
    read_all = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in messages[name].to_pylist()])
    edge, lengths = read_all("edges", np.uint64), read_all("lengths", np.int32)
    inside = np.arange(len(edge)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    doc, start = np.repeat(read_all("docs", np.int64), lengths), np.repeat(read_all("starts", np.int32).astype(np.int64), lengths) + inside
    order = np.lexsort((start, doc))
    found = [repeated(edge[order], doc[order], start[order])[1]]
    found += [list(np.frombuffer(x, np.int64).reshape(5, -1)) for x in messages["paths"].to_pylist() if x]
    return pa.Table.from_batches([_batch([np.concatenate(c) for c in zip(*found)])])


def _compacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch(joined(*(batch[c].to_numpy() for c in _PATHS)))


def _id() -> F.Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def _span_lists(spans: DataFrame, label: str) -> DataFrame:
    """The spans of each document in one row, marked for broadcast if all of them are small enough."""
    lists = stored(spans.groupBy("doc").agg(F.collect_set(F.shiftleft("start", SPAN_BITS) + F.col("n")).alias("spans")), label)
    size = lists.agg(F.sum(F.size("spans") * F.lit(8).cast("long") + 64)).first()[0] or 0
    return F.broadcast(lists) if size <= LIST_BYTES else lists


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second hash of the words of each asked span."""
    for batch in batches:
        for s in slices(batch["text"], SPACED):
            asked = batch["spans"].slice(s.at, s.docs)
            doc = np.repeat(np.arange(s.docs), asked.value_lengths().to_numpy())
            start, n = np.divmod(asked.flatten().to_numpy(), 1 << SPAN_BITS)
            begin, end = s.first[doc] + start, s.first[doc] + start + n + WINDOW - 1
            fits = end <= s.first[doc + 1]
            value = span_hashes(s.word, begin[fits], end[fits])
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(s.at + doc[fits])), pa.array(start[fits]), pa.array(n[fits]), pa.array(value.view(np.int64))],
                                             ["doc", "start", "n", "value"])


def repeated_paths(docs: DataFrame) -> DataFrame:
    """Passages that occur earlier: ``n`` successive windows from word ``start`` of ``doc``, and where their source starts."""
    texts = docs.select(_id().alias("doc"), whole_text().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = -(-size // OWNER_BYTES) or 1
    edges = texts.mapInArrow(_edges(owners, large_owners(texts, owners, size // 2)), "owner long, edges binary, docs binary, starts binary, lengths binary, paths binary")
    schema = ", ".join(f"{c} long" for c in _PATHS)
    pieces = edges.groupBy("owner").applyInArrow(_first_occurrences, schema)
    paths = stored(pieces.repartition("doc").sortWithinPartitions("doc", "start").mapInArrow(_compacted, schema), "paths")
    ends = paths.select("doc", "start", "n").union(paths.select("source", F.col("source_start").alias("start"), "n"))
    values = stored(texts.join(_span_lists(ends, "spans"), "doc").mapInArrow(_spans, "doc long, start long, n long, value long").distinct(), "values")
    there = values.select(F.col("doc").alias("source"), F.col("start").alias("source_start"), "n", "value")
    return paths.join(values, ["doc", "start", "n"]).join(there, ["source", "source_start", "n", "value"], "left_semi").select(*_PATHS)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = (text.as_buffer().to_pybytes()).split()  # splits at the same characters as SPACED
            gone = np.zeros(len(words) + 1, np.int64)
            for span in spans.as_py() or ():
                start, n = divmod(span, 1 << SPAN_BITS)
                gone[start: start + n + WINDOW - 1] = 1
            counts.append(len(words))
            removed.append(int(gone[:-1].sum()))
            texts.append(b" ".join(w for w, g in zip(words, gone) if not g) if removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                                         ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's ``text`` without the words that occur earlier, joined by spaces, and how many it had and lost."""
    spans = _span_lists(repeated_paths(docs), "removed")
    texts = docs.select("doc_id", _id().alias("doc"), whole_text().alias("text"))
    return texts.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without earlier passages, as a SHA-256."""
    return remove_repeated_passages(read(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
