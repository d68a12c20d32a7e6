"""Token ids of documents in Parquet files that can be read in part.

Files are written in ascending order of ``doc_id``. The ids are a list column
with dictionary encoding (delta encoding where a dictionary grows too large);
small row groups and pages with an index let a reader fetch one range of
documents, or the lengths alone. ``part`` numbers the files in order, and
``part_start`` counts the ids of a file before the document.

Null and empty texts have only the end id. Rows with a null ``doc_id`` come
first, and rows that share one are ordered by text. An empty table gives no
rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.common import read, small_side, stored, tokenizer_file
from tierflow.llm.encoder import encoder, spaced_words, text_chunks
from tierflow.session import run_folder

END_ID = 1

#: Row groups of 16 MB with pages of 256 KB: a selective read touches little more than it needs.
PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.writer.version": "PARQUET_2_0",
    "compression": "zstd",
}


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, start = TaskContext.get().partitionId(), 0
        for rows, texts in text_chunks(batches):
            ids, counts = encoder(path, spaced_words).encode(texts)
            ends = np.cumsum(counts)
            ids, counts = np.insert(ids, ends, end_id), counts + 1
            offsets = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays([
                rows["doc_id"], pa.array(np.full(len(counts), part, np.int32)), pa.array(start + offsets[:-1]),
                pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            start += int(offsets[-1])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text by a ``tokenizers`` file and write ids and lengths to ``path``."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ids = ordered.mapInArrow(_encode(tokenizer, end_id), "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
    ids.write.options(**PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files, each with ``start``, the number of ids in all files before it."""
    files = spark.read.parquet(path)
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    return files.join(small_side(stored(before, "files"), 16), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        values = lists.values.to_numpy().astype("<u4")
        ends = lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_report(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back, and give each document's place, length and checksum."""
    path = run_folder(spark, "token-files") + "/ids"
    write_token_files(read(spark, data_dir), path, tokenizer or tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
