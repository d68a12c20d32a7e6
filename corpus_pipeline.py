"""From raw documents to packed training sequences.

The stages remove low-quality text, exact copies, near copies and texts with
benchmark passages, and pack the rest. Each works on all that the one before
it kept, as written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.llm import decontamination, exact_dedup, near_dedup, packing, quality
from tierflow.llm.common import read, stored, tokenizer_file


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, read(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(packing.cut_texts(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
