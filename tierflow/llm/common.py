"""Small helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.sources.layers import materialize

#: A side of a join is broadcast only if all its rows stay below this size.
BROADCAST_BYTES = 32 << 20


def short_batches(spark: SparkSession) -> None:
    """Rows can be long, so their bytes are limited, not only their number; this bounds the memory of Python's workers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """A document's text, with null as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def fold() -> Column:
    """0 to 4 from the document id, to hold out a fifth of the documents."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back."""
    short_batches(df.sparkSession)
    return materialize(df, label)


def is_small(stored_rows: DataFrame, row_bytes: int) -> bool:
    """Whether a stored table, whose rows are counted, may be broadcast."""
    return stored_rows.count() * row_bytes <= BROADCAST_BYTES


def small_side(stored_rows: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored table for broadcast if its size allows it; else Spark shuffles both sides."""
    return F.broadcast(stored_rows) if is_small(stored_rows, row_bytes) else stored_rows


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
