"""Exact deduplication of texts by an exchange of compressed fingerprints.

Every partition sorts the 64-bit hashes of its texts and sends each range of
them, Golomb-coded, to the owner of that range. The owner answers each sender
with a bitmap of the hashes that others hold too. Only texts with such a hash,
or one that repeats within its own partition, are shuffled, and compared as
whole texts. The exchange costs a few bytes per document.

Null texts count as empty, and empty texts are equal. Of equal texts the row
with the largest ``doc_id`` stays (null ids come last). An empty table gives
an empty result; further columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.common import read, small_side, stored, whole_text

#: Hashes that one owner sorts at once, about, and hashes in one message at most.
OWNER_HASHES, MESSAGE_HASHES = 1_000_000, 500_000

_MESSAGE = "sender long, owner int, first decimal(20,0), bits int, n int, unary binary, rest binary, repeats binary"


def golomb_encode(values: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Code ascending distinct uint64 values: the first, the bits of a remainder, quotients in unary, remainders."""
    gaps = np.diff(values)
    bits = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    stops = np.cumsum((gaps >> np.uint64(bits)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, bool)
    unary[stops] = True
    rest = (gaps[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return int(values[0]), bits, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(first: int, bits: int, n: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The ``n`` values that ``golomb_encode`` was given."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[: n - 1]
    gaps = (np.diff(stops, prepend=-1) - 1).astype(np.uint64) << np.uint64(bits)
    if bits:
        flat = np.unpackbits(np.frombuffer(rest, np.uint8), count=(n - 1) * bits).reshape(n - 1, bits)
        for b in range(bits):
            gaps |= flat[:, b].astype(np.uint64) << np.uint64(b)
    return np.cumsum(np.concatenate([np.array([first], np.uint64), gaps]), dtype=np.uint64)


def _owners(hashes: np.ndarray, owners: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)


def _messages(owners: int):
    """Compressed hashes of each partition, for every owner of a range of hashes."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sender, held = TaskContext.get().partitionId() << 32, []

        def flush():
            nonlocal sender
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            rows = []
            to = _owners(values, owners)
            for owner in np.unique(to):
                part = slice(*np.searchsorted(to, [owner, owner + np.uint64(1)]))
                first, bits, unary, rest = golomb_encode(values[part])
                rows.append({"sender": sender, "owner": int(owner), "first": first, "bits": bits, "n": part.stop - part.start,
                             "unary": unary, "rest": rest, "repeats": np.packbits(counts[part] > 1).tobytes()})
            sender += 1
            return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("sender", pa.int64()), ("owner", pa.int32()), ("first", pa.decimal128(20, 0)), ("bits", pa.int32()),
                ("n", pa.int32()), ("unary", pa.binary()), ("rest", pa.binary()), ("repeats", pa.binary())]))

        for batch in batches:
            if batch.num_rows:
                held.append(batch["hash"].to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= MESSAGE_HASHES:
                yield flush()
        if held:
            yield flush()

    return send


def _decoded(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [golomb_decode(int(r["first"]), r["bits"], r["n"], r["unary"], r["rest"])
            for r in table.select(["first", "bits", "n", "unary", "rest"]).to_pylist()]


def _answer(messages: pa.Table) -> pa.Table:
    """For each sender, which of its hashes another sender holds too."""
    lists = _decoded(messages)
    values, inverse, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(counts[inverse] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return pa.table({"sender": messages["sender"], "owner": messages["owner"],
                     "shared": pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes that the bitmaps mark, from the sender's own list."""
    for batch in batches:
        for values, repeats, shared in zip(_decoded(batch), batch["repeats"].to_pylist(), batch["shared"].to_pylist()):
            marks = np.frombuffer(repeats, np.uint8) | np.frombuffer(shared, np.uint8)
            found = values[np.unpackbits(marks, count=len(values)).astype(bool)]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])


def repeated_hashes(hashes: DataFrame) -> DataFrame:
    """The distinct values of the column ``hash`` that occur more than once."""
    owners = -(-hashes.count() // OWNER_HASHES) or 1
    messages = stored(hashes.select("hash").mapInArrow(_messages(owners), _MESSAGE), "fingerprints")
    answers = messages.drop("repeats").groupBy("owner").applyInArrow(_answer, "sender long, owner int, shared binary")
    return messages.join(answers, ["sender", "owner"]).mapInArrow(_suspects, "hash long").distinct()


def equal_texts(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Each text that occurs more than once: its hash, SHA-256, the id that stays and the number of rows."""
    suspects = small_side(stored(repeated_hashes(hashes), "suspects"), 32)
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("hash", F.xxhash64("text"))
    groups = texts.join(suspects, "hash", "left_semi").groupBy("text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return groups.where("group_size > 1").select(
        F.xxhash64("text").alias("hash"), F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the text's SHA-256 (``sha``, binary)."""
    prints = stored(docs.select("doc_id", F.xxhash64(whole_text()).alias("hash"),
                                F.unhex(F.sha2(whole_text(), 256)).alias("sha")), "digests")
    groups = equal_texts(docs, prints).drop("hash")
    out = prints.drop("hash").join(groups, "sha", "left")
    single = F.col("group_size").isNull()
    return out.select("doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).alias("group_size"),
                      (single | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "sha")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without repeated texts; of rows that repeat id and text, one stays."""
    digest = F.unhex(F.sha2(whole_text(), 256))
    groups = small_side(stored(equal_texts(docs, docs.select(F.xxhash64(whole_text()).alias("hash")))
                               .select(F.col("sha").alias("__sha"), F.col("keep_id").alias("__keep")), "groups"), 96)
    alone = docs.join(groups, digest == F.col("__sha"), "left_anti")
    first = docs.join(groups, (digest == F.col("__sha")) & F.col("doc_id").eqNullSafe(F.col("__keep")))
    return alone.unionByName(first.dropDuplicates(["__sha"]).select(*[F.col(f"`{c}`") for c in docs.columns]))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document of the table, with the SHA-256 of its text."""
    return exact_duplicates(read(spark, data_dir)).withColumn("text_sha256", F.lower(F.hex("sha"))).drop("sha")
