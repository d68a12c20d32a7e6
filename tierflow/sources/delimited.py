"""Delimited files: dialects, all-text and positional reads, standardised rewrites.

Every read is one distributed CSV scan over a folder; rows are tagged with
their file through the scan's metadata (or a ``source_file=`` partition folder).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.text import blank_to_empty, slug_text


@dataclass(frozen=True)
class Dialect:
    """How a dataset's files are written."""

    sep: str = ","
    encoding: str = "UTF-8"
    header: bool = True
    quote: str = '"'
    escape: str = '"'
    file_glob: str = "*"


#: Dialects of the landing datasets.
BANKS = Dialect(sep="\t", encoding="UTF-8", file_glob="*.tsv")
COMPLAINTS = Dialect(sep=";", encoding="ISO-8859-1", file_glob="*.csv")
EMPLOYERS = Dialect(sep="|", encoding="UTF-8", file_glob="*.csv")
STANDARD = Dialect(sep=",", encoding="UTF-8", file_glob="*.csv")

_UNNAMED = re.compile(r"^_c[0-9]+$")


def _reader(spark: SparkSession, dialect: Dialect):
    return (spark.read.option("sep", dialect.sep).option("encoding", dialect.encoding)
            .option("header", dialect.header).option("quote", dialect.quote).option("escape", dialect.escape)
            .option("multiLine", True).option("mode", "PERMISSIVE").option("pathGlobFilter", dialect.file_glob)
            .option("recursiveFileLookup", False))


def _tag(df: DataFrame, tag: str | None) -> DataFrame:
    if tag and tag not in df.columns:
        df = df.withColumn(tag, F.col("_metadata.file_path"))
    return df


def read_delimited(spark: SparkSession, path: str, dialect: Dialect, tag: str | None = "source_file") -> DataFrame:
    """Headed files as all-text rows, values exactly as written (surrounding
    whitespace kept, empty fields NULL), tagged with their file in ``tag``."""
    df = _reader(spark, dialect).option("inferSchema", False).csv(path)
    df = _tag(df, tag)
    cols = [c for c in df.columns if c != tag]
    return df.select(tag, *cols) if tag else df


def read_typed(spark: SparkSession, path: str, dialect: Dialect, names: list[str],
               tag: str | None = None) -> DataFrame:
    """Bind the fields to ``names`` by position (the header line is skipped), all
    as text; short rows get NULL in the missing positions. Parse the text with
    the column functions afterwards, so bad cells become NULL, not errors."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = _reader(spark, dialect).option("enforceSchema", True).schema(schema).csv(path)
    return _tag(df, tag)


def standard_names(columns: list[str]) -> list[str]:
    """Snake-case headers; the second of a name gets '_2', the third '_3'."""
    seen: dict[str, int] = {}
    out = []
    for c in columns:
        s = slug_text(c)
        seen[s] = seen.get(s, 0) + 1
        out.append(s if seen[s] == 1 else f"{s}_{seen[s]}")
    return out


def normalize_headers(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename columns to snake case and drop unnamed columns left by a trailing
    delimiter; columns in ``keep`` are left as they are."""
    cols = [c for c in df.columns if not _UNNAMED.match(c) or c in keep]
    renamed = [c if c in keep else n for c, n in zip(cols, standard_names(cols))]
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(cols, renamed)])


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Comma-separated UTF-8 with a header and every field quoted."""
    writer = (df.write.mode("errorifexists").option("header", True).option("quoteAll", True)
              .option("escape", '"').option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def ragged_lines(spark: SparkSession, path: str, dialect: Dialect, tag: str = "source_file") -> DataFrame:
    """Lines whose field count (delimiters outside quotes) differs from their file's header line."""
    sep = re.escape(dialect.sep)
    lines = (spark.read.option("pathGlobFilter", dialect.file_glob).option("encoding", dialect.encoding)
             .text(path).withColumn(tag, F.col("_metadata.file_path"))
             .withColumn("_n", F.monotonically_increasing_id()))
    count = F.size(F.split("value", sep + r'(?=(?:[^"]*"[^"]*")*[^"]*$)', -1))
    heads = lines.groupBy(tag).agg(F.min_by("value", "_n").alias("_h"), F.min("_n").alias("_first"))
    joined = lines.join(heads, tag)
    hcount = F.size(F.split("_h", sep + r'(?=(?:[^"]*"[^"]*")*[^"]*$)', -1))
    return joined.where((F.col("_n") != F.col("_first")) & ~F.col("value").rlike(r"^\s*$") & (count != hcount)) \
        .select(tag, F.col("value").alias("raw_content"), count.alias("field_count"), hcount.alias("header_count"))


def standardize_files(spark: SparkSession, folder: str, dialect: Dialect, out: str,
                      tag: str = "source_file") -> tuple[DataFrame, DataFrame]:
    """Rewrite a folder of delimited files as quoted UTF-8 CSV with snake-case headers.

    Blank cells become empty, other cells are unchanged. One output file per
    input file, under ``<out>/<tag>=<file>``. Returns the rewritten rows read
    back and the report of ragged lines (also written to ``<out>/_ragged``).
    """
    df = read_delimited(spark, folder, dialect, tag=tag)
    df = normalize_headers(df, keep=(tag,))
    cols = [c for c in df.columns if c != tag]
    clean = df.select(tag, *[F.coalesce(blank_to_empty(c), F.lit("")).alias(c) for c in cols])
    write_csv(clean.repartition(tag), out, partition_by=[tag])
    report = ragged_lines(spark, folder, dialect)
    report.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/_ragged")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols] + [T.StructField(tag, T.StringType())])
    back = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("pathGlobFilter", "*.csv").schema(schema).csv(out))
    back = back.select(tag, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])
    return back, spark.read.parquet(f"{out.rstrip('/')}/_ragged")
