"""Bank history: every name and segment a bank has had, with its period of validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.keys import is_droppable_id
from tierflow.plans.banks import _STAGED_BANKS, stage_banks
from tierflow.session import run_folder
from tierflow.sources.layers import read_table, write_version


def _comparable(c: str) -> Column:
    """Text without regard to case and to the length of white space."""
    return F.lower(F.regexp_replace(c, r"(?U)\s+", " "))


def bank_versions(staged: DataFrame) -> DataFrame:
    """One row per version of each bank, from staged registry rows.

    A version starts at a bank's first row and wherever its name or segment
    differs from the row before; it is valid until the next one starts. Of rows
    loaded at the same time only the greatest (name, then segment) counts, so
    repeated rows change nothing. That choice is an aggregation, which leaves the
    windows one short row for each bank and load, however often rows repeat.
    """
    seen = staged.where(~is_droppable_id("cnpj")).groupBy("cnpj", "data_atualizacao").agg(
        F.max(F.struct("nome", "segmento")).alias("row")).select("cnpj", "data_atualizacao", "row.*")
    in_time = Window.partitionBy("cnpj").orderBy("data_atualizacao")
    first = F.row_number().over(in_time) == 1
    changed = {c: ~_comparable(c).eqNullSafe(F.lag(_comparable(c)).over(in_time)) for c in ("nome", "segmento")}
    points = seen.select("*", first.alias("_first"), *[v.alias(f"_{c}") for c, v in changed.items()]).where("_first or _nome or _segmento")
    change = F.when(F.col("_first"), "new").when(F.col("_nome") & F.col("_segmento"), "both").when(F.col("_nome"), "name").otherwise("segment")
    return points.select("cnpj", F.row_number().over(in_time).alias("version"), "nome", "segmento", F.col("data_atualizacao").alias("valid_from"),
                         F.lead("data_atualizacao").over(in_time).alias("valid_to"), change.alias("change"))


def reload_bank_history(registry: DataFrame, table_path: str) -> DataFrame:
    """Replace the versioned history table by one built from the whole registry, and return it."""
    return registry.sparkSession.read.parquet(write_version(bank_versions(stage_banks(registry)), table_path))


def bank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reload_bank_history(read_table(spark, data_dir, "bank_registry"), f"{run_folder(spark, 'bank_history')}/history")


# ----------------------------------------------------------- reference SQL

BANK_HISTORY_SQL = _STAGED_BANKS + """,
d AS (SELECT * FROM k WHERE cnpj IS NOT NULL AND cnpj NOT IN ('', '0')
      QUALIFY row_number() OVER (PARTITION BY cnpj, data_atualizacao ORDER BY nome DESC NULLS LAST, segmento DESC NULLS LAST) = 1),
c AS (SELECT *, lower(regexp_replace(nome, '\\s+', ' ', 'g')) AS n, lower(regexp_replace(segmento, '\\s+', ' ', 'g')) AS s FROM d),
p AS (SELECT *, row_number() OVER w = 1 AS first, n IS DISTINCT FROM lag(n) OVER w AS name, s IS DISTINCT FROM lag(s) OVER w AS segment
      FROM c WINDOW w AS (PARTITION BY cnpj ORDER BY data_atualizacao))
SELECT cnpj, row_number() OVER v AS version, nome, segmento, data_atualizacao AS valid_from, lead(data_atualizacao) OVER v AS valid_to,
       CASE WHEN first THEN 'new' WHEN name AND segment THEN 'both' WHEN name THEN 'name' ELSE 'segment' END AS change
FROM p WHERE first OR name OR segment WINDOW v AS (PARTITION BY cnpj ORDER BY data_atualizacao)"""
