"""Near-duplicate texts by ProbMinHash, banding and exact verification.

A text is its runs of ``SHINGLE`` words (A-Z in lower case), weighted by how
often they occur: each occurrence sends arrivals of a Poisson process, which
add up to a rate of the run's weight. Each arrival picks a register, and the
earliest one wins it. Occurrences stop sending once they are later than all
registers of their text. Two texts share a register's winner with a probability
of their weighted Jaccard similarity (the sum of the lesser weights over that of
the greater), so texts that agree on a band of registers are candidates. The
same similarity decides on links.

Equal texts count as one. In each bucket, however large, texts are first
compared with its ``CENTRES`` most connected members; the most connected text
of a family of copies is the one that the others derive from. A candidate pair
becomes a link if its similarity is ``SIMILAR`` or more. In buckets whose texts
aren't all linked by then, each text outside the largest class is compared with
all members, in blocks of about ``BLOCK`` texts, by the runs that they share. A
block gives only the links that join its classes, so however many texts have a
passage in common or copy each other, links never outnumber texts and blocks,
and no class is cut. Linked texts form a class; its smallest ``doc_id`` names it
and stays (null ids come last).

Null texts count as empty. Texts of fewer words than a run are one run; texts
without words are linked to equal texts only. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.common import read, small_side, stored, whole_text
from tierflow.llm.hashing import SMALL_SLICE, SPACED_LOWER, Slice, mix, slices, window_hashes

SHINGLE, SIMILAR = 5, 0.8
BANDS, ROWS, CENTRES, BLOCK = 24, 5, 3, 1000
#: Blocks hold less text where it is long.
BLOCK_BYTES = 4 << 20
REGISTERS = BANDS * ROWS

#: Pairs whose registers agree this much less than ``SIMILAR`` (five standard errors) aren't verified.
LEAST_ESTIMATE = SIMILAR - 5 * (SIMILAR * (1 - SIMILAR) / REGISTERS) ** 0.5


def shingles(s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Document and 48-bit hash of the runs of words of a slice, in this order; repeats of a run have hashes of their own."""
    run, at = s.windows(SHINGLE)
    doc = np.searchsorted(s.first, at, "right") - 1
    words = np.diff(s.first)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words == n)
        run, doc = np.concatenate([run, window_hashes(s.word, s.first[short], n)]), np.concatenate([doc, short])
    keys = np.sort((doc.astype(np.uint64) << np.uint64(48)) | (run >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[: len(keys)]
    repeat = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
    doc, run = (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)
    again = repeat > 0
    run[again] = mix(run[again] + repeat[again].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(16)
    return doc, run


def prob_minhash(doc: np.ndarray, run: np.ndarray, docs: int) -> np.ndarray:
    """The run that wins each register of each document."""
    first, winner = np.full(docs * REGISTERS, np.inf), np.zeros(docs * REGISTERS, np.uint64)
    time, arrival = np.zeros(len(run)), 0
    while len(run):
        arrival += 1
        draw = mix(run + np.uint64(arrival * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(12)).astype(float) + 0.5) / (1 << 52))
        register = doc * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = time == first[register]
        winner[register[won]] = run[won]
        going = time < first.reshape(docs, REGISTERS).max(1)[doc]
        doc, run, time = doc[going], run[going], time[going]
    return winner.reshape(docs, REGISTERS)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash for each band, and a byte for each register."""
    for batch in batches:
        for s in slices(batch["text"], SPACED_LOWER, SMALL_SLICE):
            doc, run = shingles(s)
            winner = prob_minhash(doc, run, s.docs)
            band = window_hashes(winner.ravel(), np.arange(0, winner.size, ROWS), ROWS).reshape(s.docs, BANDS)
            band = mix(band + np.arange(BANDS, dtype=np.uint64))
            some = np.diff(s.first) > 0
            ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            signs = [x.tobytes() for x in (mix(winner) & np.uint64(255)).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(s.at, s.docs), batch["node"].slice(s.at, s.docs),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(band[some].ravel().view(np.int64))), pa.array(signs, pa.binary())],
                ["doc_id", "node", "bands", "signs"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, REGISTERS) for c in ("signs_a", "signs_b"))
            close = (a == b).mean(1) >= LEAST_ESTIMATE
            yield batch.select(["a", "b"]).filter(pa.array(close))


def _linked_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between texts of two blocks whose classes differ, as many as it takes to join these classes.

    An index of the runs of one block gives what all its texts share with a text of the other.
    """
    for batch in batches:
        for row in batch.to_pylist():
            node, group = (np.array([x[c] for x in row["members"]], np.int64) for c in ("node", "root"))
            runs = [np.frombuffer(x["runs"], np.uint32) for x in row["members"]]
            size = np.array([len(r) for r in runs])
            owner, runs = np.repeat(np.arange(len(size)), size), np.concatenate(runs)
            order = np.argsort(runs)
            owner, runs = owner[order], runs[order]
            joined, links = {}, [np.empty((2, 0), np.int64)]
            for x in row["apart"]:
                own, root = np.frombuffer(x["runs"], np.uint32), x["root"]
                while root in joined:
                    root = joined[root]
                low, high = (np.searchsorted(runs, own, side) for side in ("left", "right"))
                shared = np.bincount(np.concatenate([owner[:0], *(owner[i:j] for i, j in zip(low, high) if i < j)]), minlength=len(size))
                near = np.flatnonzero((shared > 0) & (shared >= SIMILAR * (size + len(own) - shared)) & (group != root))
                others, at = np.unique(group[near], return_index=True)
                group[np.isin(group, others)] = root
                joined |= dict.fromkeys(others.tolist(), root)
                links.append(np.stack([np.minimum(node[near[at]], x["node"]), np.maximum(node[near[at]], x["node"])]))
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in np.concatenate(links, axis=1)], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in slices(batch["text"], SPACED_LOWER, SMALL_SLICE):
            doc, run = shingles(s)
            parts = np.split((run >> np.uint64(16)).astype(np.uint32), np.searchsorted(doc, np.arange(1, s.docs)))
            yield pa.RecordBatch.from_arrays([batch["node"].slice(s.at, s.docs), pa.array([np.unique(x).tobytes() for x in parts], pa.binary())], ["node", "runs"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch["runs_a"], batch["runs_b"]):
            a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(shared >= SIMILAR * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def crowds(prints: DataFrame) -> DataFrame:
    """The buckets that several texts share."""
    rows = prints.select("node", F.explode("bands").alias("bucket")).distinct()
    return stored(rows.join(rows.groupBy("bucket").count().where("count > 1"), "bucket"), "buckets")


def most_connected(crowd: DataFrame) -> DataFrame:
    """The ``CENTRES`` texts of each bucket that meet most others in all their buckets."""
    known = crowd.groupBy("node").agg(F.sum("count").alias("known"))
    order = Window.partitionBy("bucket").orderBy(F.desc("known"), "node")
    places = crowd.join(known, "node").withColumn("place", F.row_number().over(order)).where(F.col("place") <= CENTRES)
    return stored(places.select("bucket", F.col("node").alias("centre")), "centres")


def close_to_centres(crowd: DataFrame, centres: DataFrame, signs: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of a bucket's member and a centre whose registers agree well enough."""
    pairs = crowd.join(centres, "bucket").where("node <> centre")
    pairs = pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    return both_sides(pairs, signs, "signs").mapInArrow(_agreeing, "a long, b long")


def linked_in_crowds(docs: DataFrame, prints: DataFrame, crowd: DataFrame, centres: DataFrame, roots: DataFrame) -> DataFrame:
    """Links of the texts of a bucket that are neither centres nor linked by them."""
    rest = crowd.where(F.col("count") > CENTRES + 1).join(centres.withColumnRenamed("centre", "node"), ["bucket", "node"], "left_anti")
    rest = stored(rest.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root")), "rest")
    largest = rest.groupBy("bucket", "root").count().groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    rest = stored(rest.join(largest, "bucket"), "unlinked")
    rest = stored(rest.join(run_sets(docs, prints, rest.select("node").distinct()), "node"), "crowds")
    sizes = rest.groupBy("bucket").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.length("runs")) / BLOCK_BYTES)).alias("blocks"))
    rest = rest.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("node", "bucket"), F.greatest("blocks", F.lit(1))))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket", F.col("block").alias(f"{name}_block")).agg(F.collect_list(F.struct("node", "root", "runs")).alias(name))

    both = blocks(rest, "members").join(blocks(rest.where("root <> largest"), "apart"), "bucket")
    dealt = both.repartition("bucket", "members_block", "apart_block").select("members", "apart")
    return stored(dealt.mapInArrow(_linked_in_blocks, "a long, b long").distinct(), "crowd-links")


def both_sides(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("node").alias(side), F.col(name).alias(f"{name}_{side}")), side)
    return pairs.select("a", "b", f"{name}_a", f"{name}_b")


def similar(docs: DataFrame, prints: DataFrame, close: DataFrame) -> DataFrame:
    """The pairs of texts (by hash) whose sets of runs are similar enough."""
    close = stored(close, "candidates")
    if close.isEmpty():
        return close
    runs = run_sets(docs, prints, close.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    return stored(both_sides(close, runs, "runs").mapInArrow(_verified, "a long, b long"), "verified")


def run_sets(docs: DataFrame, prints: DataFrame, asked: DataFrame) -> DataFrame:
    """The runs of the texts asked for, taken from one copy of each."""
    copies = prints.join(asked, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("copy"))
    texts = docs.select("doc_id", F.xxhash64(whole_text()).alias("node"), whole_text().alias("text"))
    copy = texts.join(small_side(stored(copies, "copies"), 32), "node").where(F.col("doc_id").eqNullSafe(F.col("copy")))
    return stored(copy.select("node", "text").mapInArrow(_sets, "node long, runs binary"), "runs").dropDuplicates(["node"])


def links(docs: DataFrame, prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links that connect all texts of each class, and the ``root`` of each linked text."""
    crowd = crowds(prints)
    centres = most_connected(crowd)
    met = crowd.select("node").distinct()
    signs = stored(prints.join(met, "node", "left_semi").groupBy("node").agg(F.min("signs").alias("signs")), "signs")
    found = similar(docs, prints, close_to_centres(crowd, centres, signs))
    roots = components(found)
    more = linked_in_crowds(docs, prints, crowd, centres, roots)
    if more.isEmpty():
        return found, roots
    found = found.union(more)
    return found, components(found)


def components(edges: DataFrame) -> DataFrame:
    """Each node of the edges ``a``, ``b`` with the least node it is connected to.

    In every round all nodes merge into their least neighbour, until no edge is left.
    """
    edges = stored(edges, "links")
    merged = None
    while not edges.isEmpty():
        ways = edges.union(edges.select("b", "a"))
        to = stored(ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
        a, b = (to.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in ("a", "b"))
        edges = stored(edges.join(a, "a").join(b, "b").where("root_a <> root_b").select(
            F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links")
        step = to.select(F.col("node").alias("root"), F.col("root").alias("next"))
        merged = to if merged is None else stored(
            merged.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "merged")
    return merged if merged is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: its class (the ``doc_id`` that stays), the links found for its text, and whether it stays."""
    texts = docs.select("doc_id", F.xxhash64(whole_text()).alias("node"), whole_text().alias("text"))
    prints = stored(texts.mapInArrow(_signed, "doc_id long, node long, bands array<long>, signs binary"), "signatures")
    found, roots = links(docs, prints)
    degree = found.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    nodes = prints.groupBy("node").agg(F.min("doc_id").alias("least"))
    root = F.coalesce("root", "node")
    nodes = stored(nodes.join(roots, "node", "left").withColumn("root", root).join(degree, "node", "left"), "nodes")
    stays = F.min(F.struct(F.col("least").isNull(), "least", "node"))  # different texts can share an id
    classes = nodes.groupBy("root").agg(stays["least"].alias("class_id"), stays["node"].alias("stays"))
    named = nodes.join(classes, "root").select("node", "class_id", "stays", F.coalesce("links", F.lit(0)).alias("links"))
    return prints.select("doc_id", "node").join(named, "node").select(
        "doc_id", "class_id", "links", ((F.col("node") == F.col("stays")) & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"), "node")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class; of rows that repeat its id and text, one stays."""
    report = stored(near_duplicates(docs), "classes")
    kept = report.groupBy("node", "class_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    several = kept.where("not kept or rows > 1").select(F.col("node").alias("__node"), F.col("class_id").alias("__keep"), F.col("kept").alias("__kept"))
    several = small_side(stored(several, "several"), 32)
    node = F.xxhash64(whole_text())
    alone = docs.join(several, node == F.col("__node"), "left_anti")
    first = docs.join(several.where("__kept"), (node == F.col("__node")) & F.col("doc_id").eqNullSafe(F.col("__keep")))
    return alone.unionByName(first.dropDuplicates(["__node"]).select(*[F.col(f"`{c}`") for c in docs.columns]))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document of the table."""
    return near_duplicates(read(spark, data_dir)).drop("node")
