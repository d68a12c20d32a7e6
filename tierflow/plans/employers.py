"""Employer review feeds: conforming, consolidation, surrogate keys and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.keys import name_key_employer, surrogate_key
from tierflow.functions.numbers import parse_decimal, parse_int_point_zero
from tierflow.functions.text import clean_text
from tierflow.operators.incremental import latest_mark, merge_upsert, rows_since

FEED_TABLES = ("employer_feed_segment", "employer_feed_taxid")
INT_COLUMNS = ["reviews_count", "culture_count", "salaries_count", "benefits_count"]
RATING_COLUMNS = [
    "geral", "cultura_e_valores", "diversidade_e_inclusao", "qualidade_de_vida",
    "alta_lideranca", "remuneracao_e_beneficios", "oportunidades_de_carreira",
]
PERCENT_COLUMNS = ["recomendam_para_outras_pessoas", "perspectiva_positiva_da_empresa"]
#: Trusted employer columns, in table order.
EMPLOYER_COLUMNS = [
    "employer_sk", "employer_name", *INT_COLUMNS, "employer_website", "employer_headquarters",
    "employer_founded", "employer_industry", "employer_revenue", "url", *RATING_COLUMNS,
    *PERCENT_COLUMNS, "segmento", "nome", "nome_processed", "match_percent",
    "data_atualizacao", "_source_table",
]
#: Raw feed columns (both feeds), in the order of the conformed union.
FEED_COLUMNS = [
    "source_file", "loaded_at", "employer_name", *INT_COLUMNS, "employer_website",
    "employer_headquarters", "employer_founded", "employer_industry", "employer_revenue", "url",
    *RATING_COLUMNS, *PERCENT_COLUMNS, "segmento", "cnpj", "nome", "match_percent",
]


def conform_feeds(feeds: dict[str, DataFrame], columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """Union feeds by column name: a column a feed lacks is NULL on its rows,
    columns outside ``columns`` (a trailing-delimiter leftover) are dropped, and
    each row is tagged with its feed's name in ``source_table``."""
    out = None
    for name, df in feeds.items():
        have = set(df.columns)
        sel = [F.lit(name).alias("source_table")]
        for c in columns:
            sel.append(F.col(c) if c in have else F.lit(None).cast("string").alias(c))
        part = df.select(*sel)
        out = part if out is None else out.unionByName(part)
    return out


def consolidate_employers(conformed: DataFrame) -> DataFrame:
    """Typed trusted employer rows with matching key and surrogate key; repeats kept.

    Every text cell is cleaned once in a first projection; parsing, keys and
    the surrogate key read the cleaned columns.
    """
    text_cols = [c for c in FEED_COLUMNS if c not in ("source_file", "loaded_at", "cnpj")]
    cleaned = conformed.select(*[clean_text(c).alias(c) for c in text_cols], "loaded_at", "source_table")
    typed = cleaned.select(
        "nome", "employer_name", "url", "segmento",
        *[parse_int_point_zero(c, clean=False).alias(c) for c in INT_COLUMNS],
        "employer_website", "employer_headquarters",
        parse_int_point_zero("employer_founded", clean=False).alias("employer_founded"),
        "employer_industry", "employer_revenue",
        *[parse_decimal(c, clean=False).alias(c) for c in RATING_COLUMNS],
        *[parse_int_point_zero(c, clean=False).alias(c) for c in PERCENT_COLUMNS],
        name_key_employer("nome").alias("nome_processed"),
        parse_int_point_zero("match_percent", clean=False).alias("match_percent"),
        F.col("loaded_at").alias("data_atualizacao"),
        F.col("source_table").alias("_source_table"),
    )
    keyed = typed.withColumn("employer_sk", surrogate_key("nome", "employer_name", "url", "segmento"))
    return keyed.select(*EMPLOYER_COLUMNS)


def merge_employers(target: DataFrame | None, staged: DataFrame) -> DataFrame:
    """Upsert by surrogate key: rows newer than the target's latest update; per key
    the latest wins, then the greatest source table, then the other columns."""
    mark = latest_mark(target, "data_atualizacao")
    fresh = rows_since(staged, mark, "data_atualizacao")
    return merge_upsert(target, fresh, ["employer_sk"], ["data_atualizacao", "_source_table"])


def merge_employers_table(spark, staged: DataFrame, table_path: str) -> DataFrame:
    """Run one incremental merge of ``staged`` into the versioned employer table at
    ``table_path`` and return the new current version."""
    from tierflow.sources.layers import read_current, write_version

    return spark.read.parquet(write_version(merge_employers(read_current(spark, table_path), staged), table_path))


def employer_surrogate_keys(conformed: DataFrame) -> DataFrame:
    cleaned = conformed.select(*[clean_text(c).alias(c) for c in ("nome", "employer_name", "url", "segmento")])
    return cleaned.withColumn("employer_sk", surrogate_key("nome", "employer_name", "url", "segmento"))


def read_feeds(spark, data_dir: str) -> dict[str, DataFrame]:
    from tierflow.sources.layers import read_table

    return {n: read_table(spark, data_dir, n) for n in FEED_TABLES}


def employers_consolidate(spark, data_dir: str) -> DataFrame:
    """Both employer feeds as one typed table with keys, load time and source tag."""
    return consolidate_employers(conform_feeds(read_feeds(spark, data_dir)))


def employer_merge(spark, data_dir: str) -> DataFrame:
    """Merge both feeds into a new employer table and return the version written."""
    from tierflow.session import run_folder

    return merge_employers_table(spark, employers_consolidate(spark, data_dir), f"{run_folder(spark, 'employers')}/employers")
