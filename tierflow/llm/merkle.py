"""A Merkle manifest of a dataset: proves for each row that it is unchanged.

Each row is a leaf: the SHA-256 of its fields. The leaves of a language form a
tree in the order of their ids, in which every two neighbours are hashed into
one, up to the language's subroot; the subroots form the top tree in the same
way, up to the root. The root alone is enough to check any row of the dataset
with the siblings on its way.

Nodes are stored in blocks: a row holds up to 2 ** ``RISE`` neighbours with
all levels between them and their common ancestor, and a link to the block of
that ancestor. :func:`verify` lets a recursive query climb from each block of
leaves to the root, which gives the siblings that its leaves share. Each row of
a later copy of the dataset then joins its block, and its present hash is
folded with all siblings on its way. So a row is moved a fixed number of times,
however high the trees are, and only blocks climb.

Null fields count as ``-``. Rows that share an id are told apart by the order
of their leaves. A row that only one side has, the manifest or the dataset, is
not verified and has no folded root. Further columns aren't part of a leaf. An
empty dataset has no root. Very long texts are hashed whole, in one call.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.common import small_side, stored
from tierflow.operators.ranking import null_safe_join, sequence_within

#: Levels between the neighbours of a block and their common ancestor.
RISE = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Hashes are kept as bytes; a parent hashes their hexadecimal text.
_HASH = "unhex(sha2(lower(hex({})), 256))"

#: The levels above up to 2 ** RISE neighbours: an array of hashes for each level, the neighbours first.
_LAYERS = f"""aggregate(filter(sequence(1, {RISE}), s -> s <= rise), array(members), (layers, s) -> layers || array(
    transform(sequence(0, (size(element_at(layers, -1)) - 1) div 2), i ->
        {_HASH.format("element_at(layers, -1)[2 * i] || coalesce(get(element_at(layers, -1), 2 * i + 1), x'')")})))"""

#: The siblings of member ``place`` of a block and of its ancestors there, empty for the last one of a level without any.
_WAY = f"""transform(filter(sequence(0, {RISE - 1}), s -> s < rise), s -> struct(
    getbit(place, s) = 1 AS before,
    coalesce(get(layers[s], cast(shiftright(place & {(1 << RISE) - 1}, s) ^ 1 AS int)), x'') AS hash))"""

_CLIMB = f"""
WITH RECURSIVE climb(home, block, tree, level, place, way) AS (
    SELECT tree, block, up_tree, up_level, up_place, cast(array() AS array<struct<before: boolean, hash: binary>>)
    FROM {{nodes}} WHERE tree > 0 AND level = 0
    UNION ALL
    SELECT home, climb.block, up_tree, up_level, up_place, way || {_WAY}
    FROM climb JOIN {{nodes}} AS node
    ON node.tree = climb.tree AND node.level = climb.level AND node.block = shiftright(place, {RISE})
)
SELECT home AS tree, block, way FROM (SELECT * FROM climb LIMIT ALL) WHERE tree = -1"""


@dataclass
class Manifest:
    """``leaves``: a row for each document. ``nodes``: blocks of neighbours, each with a link upwards. ``trees``: each language's subroot."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame
    root: bytes | None


def leaf_hash(fields: tuple[str, ...] = FIELDS) -> Column:
    """The hash of a row: each field with its length in bytes before it."""
    text = [F.col(c).cast("string") for c in fields]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text)), 256))


def hashed_rows(docs: DataFrame) -> DataFrame:
    """The leaf of each document; ``copy`` numbers those that share an id."""
    order = Window.partitionBy("doc_id").orderBy("lang", "leaf")  # of hashes, not texts: repeated ids are few or short to sort
    return docs.select("doc_id", "lang", leaf_hash().alias("leaf")).withColumn("copy", F.row_number().over(order))


def _rise(nodes: DataFrame, level: int) -> DataFrame:
    """Hash the levels above ``nodes``: a row for each 2 ** RISE neighbours of a tree."""
    groups = nodes.groupBy("tree", "height", F.shiftright("place", RISE).alias("block")).agg(
        F.expr("transform(array_sort(collect_list(struct(place, hash))), x -> x.hash)").alias("members"))
    groups = groups.withColumn("rise", F.least(F.lit(RISE), F.col("height") - level)).withColumn("layers", F.expr(_LAYERS))
    done = F.col("height") <= level + RISE
    return stored(groups.select(
        "tree", "height", "block", "rise", "layers", F.element_at("layers", -1)[0].alias("hash"), done.alias("done"),
        F.when(~done, F.col("tree")).when(F.col("tree") > 0, 0).otherwise(-1).alias("up_tree"),
        F.when(done, 0).otherwise(level + RISE).alias("up_level"),
        F.when(~done, F.col("block")).otherwise(F.col("tree") - 1).alias("up_place")), "merkle-levels")


def build_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks of the trees over ``leaves`` (``tree``, ``place`` from 0, ``height``, ``hash``), and each tree's top hash."""
    blocks, tops, level = [], [], 0
    while not leaves.isEmpty():
        up = _rise(leaves, level)
        blocks.append(up.select("tree", F.lit(level).alias("level"), "block", "rise", "layers", "up_tree", "up_level", "up_place"))
        tops.append(up.where("done").select("tree", "hash"))
        leaves = up.where("not done").select("tree", "height", F.col("block").alias("place"), "hash")
        level += RISE
    return reduce(DataFrame.unionByName, blocks), reduce(DataFrame.unionByName, tops)


def _height(count: str) -> Column:
    return F.expr(f"if({count} = 1, 0, length(bin({count} - 1)))")


def build_manifest(docs: DataFrame) -> Manifest | None:
    """Hash all documents and the trees above them; None for an empty dataset."""
    placed = sequence_within(hashed_rows(docs), ["lang"], [F.col("doc_id").asc_nulls_last(), F.col("copy")])
    sizes = placed.groupBy("lang").count()
    trees = sequence_within(sizes, [], [F.col("lang").asc_nulls_first()], position="tree").withColumn("height", _height("count"))
    trees = stored(trees, "merkle-trees")
    languages = trees.count()
    if not languages:
        return None
    leaves = null_safe_join(placed, small_side(trees, 64), ["lang"]).select("doc_id", "copy", "tree", (F.col("position") - 1).alias("place"), "height", "leaf")
    leaves = stored(leaves, "merkle-leaves")
    nodes, tops = build_trees(leaves.withColumnRenamed("leaf", "hash"))
    subroots = stored(trees.select("tree", "lang").join(tops, "tree").withColumnRenamed("hash", "subroot"), "merkle-subroots")
    top = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.col("subroot").alias("hash"))
    top_nodes, root = build_trees(top.withColumn("height", F.lit(languages)).withColumn("height", _height("height")))
    return Manifest(leaves, nodes.unionByName(top_nodes), subroots, bytes(root.first().hash))


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Compare a later copy of the dataset with its manifest, row by row.

    Returns for each document its stored ``leaf`` and ``subroot``, the ``root``, the ``siblings`` on the way there,
    the ``folded_root`` that its present content gives, and whether that is the root (``verified``). All hashes are bytes.
    """
    present = hashed_rows(docs).select("doc_id", "copy", F.col("leaf").alias("present"))
    known = manifest.leaves.select("doc_id", "copy", "tree", "place", "leaf")
    both = stored(known.join(present.withColumnsRenamed({"doc_id": "id", "copy": "n"}), F.expr("doc_id <=> id and copy = n"), "full").select(
        F.coalesce("doc_id", "id").alias("doc_id"), "tree", "place", "leaf", "present"), "merkle-present")
    paired = F.col("leaf").isNotNull() & F.col("present").isNotNull()
    ways = stored(docs.sparkSession.sql(_CLIMB, nodes=manifest.nodes), "merkle-ways")
    blocks = manifest.nodes.where("tree > 0 and level = 0").select("tree", "block", "rise", "layers").join(ways, ["tree", "block"])
    placed = both.where(paired).withColumn("block", F.shiftright("place", RISE)).join(blocks, ["tree", "block"])
    climbed = placed.select("doc_id", "leaf", "tree", "present", F.expr(f"{_WAY} || way").alias("way")).select(
        "doc_id", "leaf", "tree",
        F.expr(f"aggregate(way, present, (h, x) -> {_HASH.format('if(x.before, x.hash || h, h || x.hash)')})").alias("folded"),
        F.expr("aggregate(way, x'', (all, x) -> all || x.hash)").alias("siblings"))
    alone = both.where(~paired).select("doc_id", "leaf", "tree", F.lit(None).cast("binary").alias("folded"), F.lit(None).cast("binary").alias("siblings"))
    rows = climbed.unionByName(alone).join(small_side(manifest.trees.select("tree", "subroot"), 64), "tree", "left")
    root = F.lit(manifest.root)
    return rows.select("doc_id", "leaf", "subroot", root.alias("root"), "siblings", F.col("folded").alias("folded_root"),
                       F.coalesce(F.col("folded") == root, F.lit(False)).alias("verified"))
