"""Seed tables: every landing file as a catalog table of its own, with types found in its values.

What kinds of value a column holds is a set, kept as bits, and the sets of two
parts of a file merge into that of both. So one aggregation finds the types of
all columns of all files, however large they are. Files with equal types are
then written together, and each file's folder becomes a table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.text import slug_text
from tierflow.sources.delimited import Dialect, normalize_headers, read_delimited

INT, LONG, NUMBER, DATE, TIMESTAMP, BOOLEAN, TEXT = (1 << i for i in range(7))

#: Identifier columns keep their text.
_ID_COLUMN = re.compile(r"(cnpj|cnpj_if|_id|^id)$")
_NUMBER = r"^[+-]?(0|[1-9][0-9]*)"


def value_kind(c: str) -> Column:
    """The narrowest kind of one value; blanks have none, and numbers with leading zeros are text."""
    v = F.trim(F.col(c))
    whole = v.rlike(_NUMBER + "$")
    return (F.when(v.isNull() | (v == ""), 0)
            .when(whole & v.try_cast("int").isNotNull(), INT).when(whole & v.try_cast("long").isNotNull(), LONG)
            .when(v.rlike(_NUMBER + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?$"), NUMBER)
            .when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & v.try_cast("date").isNotNull(), DATE)
            .when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]") & v.try_cast("timestamp").isNotNull(), TIMESTAMP)
            .when(F.lower(v).isin("true", "false"), BOOLEAN).otherwise(TEXT))


def narrowest_type(kinds: int) -> str:
    """The narrowest SQL type that holds all kinds of value of a set; text for an empty one."""
    for wide, name in ((INT, "int"), (INT | LONG, "bigint"), (INT | LONG | NUMBER, "double"), (DATE, "date"), (DATE | TIMESTAMP, "timestamp"), (BOOLEAN, "boolean")):
        if kinds and not kinds & ~wide:
            return name
    return "string"


def inferred_types(rows: DataFrame, tag: str) -> dict[str, tuple[int, dict[str, str]]]:
    """For each file its number of rows and the type of each column."""
    columns = [c for c in rows.columns if c != tag]
    found = rows.groupBy(tag).agg(F.count(F.lit(1)).alias("_rows"), *[F.bit_or(value_kind(c)).alias(c) for c in columns])
    return {r[tag]: (r["_rows"], {c: "string" if _ID_COLUMN.search(c) else narrowest_type(r[c]) for c in columns})
            for r in found.collect()}  # one row for each table that is made


def load_seeds(spark: SparkSession, folder: str, dialect: Dialect, prefix: str, out: str, tag: str = "source_file") -> DataFrame:
    """Load each file of ``folder`` as the table ``<prefix>_<file>``, replacing what it held.

    The files share their columns, not their types. Returns each table's name, rows and types.
    """
    rows = normalize_headers(read_delimited(spark, folder, dialect, tag), keep=(tag,))
    rows = rows.withColumn(tag, F.regexp_extract(tag, r"([^/]*?)(\.[^./]*)?$", 1))
    report, layouts = [], {}
    for file, (count, types) in sorted(inferred_types(rows, tag).items()):
        layouts.setdefault(tuple(types.items()), []).append(file)
        report.append((slug_text(f"{prefix}_{file}"), count, ", ".join(f"{c} {t}" for c, t in types.items())))
    for i, (types, files) in enumerate(layouts.items()):
        typed = rows.where(F.col(tag).isin(files)).select(tag, *[(F.col(c) if t == "string" else F.trim(F.col(c)).try_cast(t)).alias(c) for c, t in types])
        typed.repartition(tag).write.mode("errorifexists").partitionBy(tag).parquet(f"{out}/{i}")
        ddl = ", ".join(f"`{c}` {t}" for c, t in types)
        for file in files:
            table = slug_text(f"{prefix}_{file}")
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{out}/{i}/{tag}={file}'")
    return spark.createDataFrame(report, "table_name string, row_count long, inferred_schema string")
