"""Header normalisation for headers held as data (one row per file and header)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.text import slug


def normalize_header_rows(headers: DataFrame) -> DataFrame:
    """Snake-case each (file_name, position, header) row.

    When several headers of one file give one slug, the second gets '_2', the
    third '_3', in header order. The window runs per (file, slug), so groups are
    a handful of rows.
    """
    s = headers.withColumn("_slug", slug("header"))
    n = F.row_number().over(Window.partitionBy("file_name", "_slug").orderBy("position"))
    out = s.withColumn("_n", n)
    return out.select("file_name", F.col("position").cast("int"), "header",
                      F.when(F.col("_n") == 1, F.col("_slug"))
                      .otherwise(F.concat(F.col("_slug"), F.lit("_"), F.col("_n").cast("string"))).alias("slug"))
