"""Bank registry jobs: staging, incremental merge, insert-if-absent, name keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.keys import canonical_id, name_key_registry
from tierflow.functions.text import clean_text
from tierflow.operators.incremental import (
    insert_if_absent,
    latest_mark,
    merge_upsert,
    rows_since,
)
from tierflow.sources.layers import read_current, read_table, write_version

BANK_KEYS = ["cnpj", "segmento"]
#: Trusted bank columns, in table order.
BANK_COLUMNS = ["cnpj", "segmento", "nome", "nome_processed", "data_atualizacao"]


def stage_banks(registry: DataFrame) -> DataFrame:
    """Registry rows as trusted bank rows: canonical tax id, cleaned segment and
    name, the registry matching key, and the load time as update time."""
    cleaned = registry.select(
        canonical_id("cnpj", null_as=None).alias("cnpj"),
        clean_text("segmento").alias("segmento"),
        clean_text("nome").alias("nome"),
        F.col("loaded_at").alias("data_atualizacao"),
    )
    return cleaned.select("cnpj", "segmento", "nome", name_key_registry("nome").alias("nome_processed"),
                          "data_atualizacao")


def merge_banks(target: DataFrame | None, staged: DataFrame) -> DataFrame:
    """Upsert staged banks into ``target`` keyed by (cnpj, segmento).

    Only staged rows newer than the target's latest update are taken. Per key the
    latest row wins, ties by the greatest name; rows with a NULL key are each kept.
    """
    mark = latest_mark(target, "data_atualizacao")
    fresh = rows_since(staged, mark, "data_atualizacao")
    return merge_upsert(target, fresh, BANK_KEYS, ["data_atualizacao", "nome"])


def merge_banks_table(spark: SparkSession, registry: DataFrame, table_path: str) -> DataFrame:
    """Run one incremental merge of ``registry`` into the versioned bank table at
    ``table_path`` and return the new current version."""
    target = read_current(spark, table_path)
    merged = merge_banks(target, stage_banks(registry))
    path = write_version(merged, table_path)
    return spark.read.parquet(path)


def current_banks(registry: DataFrame) -> DataFrame:
    """The bank table a merge of the whole registry into an empty target gives."""
    return merge_banks(None, stage_banks(registry))


def banks_insert_if_absent(registry: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Keyed load where the first staged row for (cnpj, segmento) wins, ordered by
    update time then name (NULL first); rows with a NULL key are not inserted."""
    staged = stage_banks(registry).select("cnpj", "segmento", "nome", "data_atualizacao")
    return insert_if_absent(target, staged, BANK_KEYS, ["data_atualizacao", "nome"])


def registry_rows_since(registry: DataFrame, target_cutoff: _dt.datetime) -> DataFrame:
    """Rows a later incremental run must load when the target holds the rows loaded
    before ``target_cutoff``: those strictly newer than the target's high-water mark."""
    target = registry.where(F.col("loaded_at") < F.lit(target_cutoff))
    mark = latest_mark(target, "loaded_at")
    return rows_since(registry, mark, "loaded_at")


def bank_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the registry into a new bank table and return the version written."""
    from tierflow.session import run_folder

    return merge_banks_table(spark, read_table(spark, data_dir, "bank_registry"), f"{run_folder(spark, 'banks')}/banks")


def bank_rows_since(spark: SparkSession, data_dir: str,
                    target_cutoff: _dt.datetime = _dt.datetime(2023, 1, 1)) -> DataFrame:
    """Registry rows a run after the load of everything before ``target_cutoff`` must take."""
    return registry_rows_since(read_table(spark, data_dir, "bank_registry"), target_cutoff)


def insert_if_absent_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    return banks_insert_if_absent(read_table(spark, data_dir, "bank_registry"))


def registry_sorted_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows numbered by lower-case name (code-point order), then tax id
    descending, then the remaining columns; one global order computed from
    range-partitioned chunks, not in a single task."""
    from tierflow.operators.ranking import sequence_within

    reg = read_table(spark, data_dir, "bank_registry")
    order = [F.lower("nome").asc_nulls_last(), F.col("cnpj").desc_nulls_last(),
             F.col("loaded_at").asc_nulls_last(), F.col("source_file").asc_nulls_last(),
             F.col("segmento").asc_nulls_last(), F.col("nome").asc_nulls_last()]
    seq = sequence_within(reg, [], order, position="position")
    return seq.select("position", "source_file", "segmento", "cnpj", "nome", "loaded_at")


def database_round_trip(spark: SparkSession, data_dir: str, url: str | None = None,
                        table: str = "bancos") -> DataFrame:
    """Replace a database table with the current bank table and read it back whole.

    Without ``url`` an in-memory database private to this JVM is used.
    """
    import uuid

    from tierflow.sources.jdbc import in_process_database, read_jdbc, write_jdbc

    url = url or in_process_database(f"tierflow_{uuid.uuid4().hex[:8]}")
    banks = bank_registry_merge(spark, data_dir)
    write_jdbc(banks, url, table, mode="overwrite", batch_size=1000)
    back = read_jdbc(spark, url, table)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                         for c in BANK_COLUMNS])


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables; the tests compare the jobs with them.

_CLEAN = "CASE WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('', 'n.a.') THEN NULL " \
         "ELSE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') END"
_DIGITS = "regexp_replace({c}, '[^0-9]', '', 'g')"
_CANON = ("CASE WHEN {c} IS NULL THEN NULL WHEN regexp_replace(" + _DIGITS + ", '^0+', '') = '' THEN '0' "
          "ELSE regexp_replace(" + _DIGITS + ", '^0+', '') END")
_REGISTRY_KEY = ("nullif(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
                 "upper(coalesce({c}, '')), '^BANCO\\b', ' '), '\\bLTDA\\b', ' ', 'g'), "
                 "'[-\\s]*\\bPRUDENCIAL\\b', ' ', 'g'), '\\bS[.\\s/]*A\\b[.\\s/]*', ' ', 'g'), "
                 "'[^A-Z0-9]+', ' ', 'g')), '')")

_STAGED_BANKS = f"""WITH s AS (
  SELECT {_CANON.format(c='cnpj')} AS cnpj, {_CLEAN.format(c='segmento')} AS segmento,
         {_CLEAN.format(c='nome')} AS nome, loaded_at AS data_atualizacao FROM bank_registry),
k AS (SELECT cnpj, segmento, nome, {_REGISTRY_KEY.format(c='nome')} AS nome_processed, data_atualizacao FROM s)"""

BANK_REGISTRY_MERGE_SQL = _STAGED_BANKS + """,
d AS (SELECT * FROM k WHERE cnpj IS NOT NULL AND segmento IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY cnpj, segmento
              ORDER BY data_atualizacao DESC, nome DESC NULLS LAST, nome_processed DESC NULLS LAST) = 1)
SELECT cnpj, segmento, nome, nome_processed, data_atualizacao FROM d
UNION ALL
SELECT cnpj, segmento, nome, nome_processed, data_atualizacao FROM k WHERE cnpj IS NULL OR segmento IS NULL"""

INSERT_IF_ABSENT_BANKS_SQL = _STAGED_BANKS + """
SELECT cnpj, segmento, nome, data_atualizacao FROM k WHERE cnpj IS NOT NULL AND segmento IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj, segmento ORDER BY data_atualizacao, nome NULLS FIRST) = 1"""

BANK_ROWS_SINCE_SQL = """
SELECT * FROM bank_registry WHERE loaded_at > coalesce(
  (SELECT max(loaded_at) FROM bank_registry WHERE loaded_at < TIMESTAMP '2023-01-01 00:00:00'),
  TIMESTAMP '1900-01-01 00:00:00')"""

REGISTRY_SORTED_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY lower(nome) ASC NULLS LAST, cnpj DESC NULLS LAST, loaded_at ASC NULLS LAST,
         source_file ASC NULLS LAST, segmento ASC NULLS LAST, nome ASC NULLS LAST) AS position,
       source_file, segmento, cnpj, nome, loaded_at
FROM bank_registry"""
