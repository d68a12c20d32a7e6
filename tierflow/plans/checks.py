"""Declared data tests of the trusted tables, and primary-key checks before merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators import quality as Q
from tierflow.plans.banks import current_banks, stage_banks
from tierflow.plans.complaints import COUNT_COLUMNS, consolidate_complaints
from tierflow.plans.employers import (
    INT_COLUMNS,
    PERCENT_COLUMNS,
    RATING_COLUMNS,
    employer_merge,
    employers_consolidate,
)
from tierflow.sources.layers import read_table

SEGMENTS = ("S1", "S2", "S3", "S4", "S5")


def bank_suite() -> list[Q.Check]:
    return [Q.not_null("segmento"), Q.not_null("cnpj"), Q.not_null("nome"),
            Q.accepted_values("segmento", SEGMENTS), Q.regex("cnpj", r"^[0-9]+$")]


def employer_suite() -> list[Q.Check]:
    suite = [Q.not_null("employer_name"), Q.not_null("reviews_count"), Q.not_null("nome")]
    suite += [Q.of_type(c) for c in [*INT_COLUMNS, "employer_founded"]]
    suite += [Q.between(c, 0) for c in INT_COLUMNS]
    suite += [Q.between("employer_founded", 1500, 2100)]
    suite += [Q.regex("employer_website", r"^https?://"), Q.regex("url", r"^https?://")]
    suite += [Q.between(c, 0, 5) for c in RATING_COLUMNS]
    suite += [Q.between(c, 0, 100) for c in [*PERCENT_COLUMNS, "match_percent"]]
    suite += [Q.accepted_values("segmento", SEGMENTS)]
    return suite


def complaint_suite() -> list[Q.Check]:
    suite = [Q.not_null(c) for c in ("ano", "trimestre", "categoria", "tipo", "instituicao_financeira")]
    suite += [Q.of_type(c) for c in ["ano", *COUNT_COLUMNS]]
    suite += [Q.between(c, 0) for c in ["indice", *COUNT_COLUMNS]]
    return suite


def _report(df: DataFrame, suite: list[Q.Check]) -> DataFrame:
    return Q.run_checks(df, suite).select("check", "column_name", "failures", "passed")


def bank_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(current_banks(read_table(spark, data_dir, "bank_registry")), bank_suite())


def employer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(employer_merge(spark, data_dir), employer_suite())


def complaint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(consolidate_complaints(read_table(spark, data_dir, "complaint_rows")), complaint_suite())


def primary_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique, non-NULL keys of the staged banks and employers."""
    banks = stage_banks(read_table(spark, data_dir, "bank_registry"))
    employers = employers_consolidate(spark, data_dir)
    return Q.primary_key_report(banks, ["cnpj", "segmento"], "banks").unionByName(
        Q.primary_key_report(employers, ["employer_sk"], "employers"))


# ----------------------------------------------------------- reference SQL

def _bank_checks_sql() -> str:
    from tierflow.plans.banks import BANK_REGISTRY_MERGE_SQL

    rows = [("not_null", "segmento", "count_if(segmento IS NULL)"),
            ("not_null", "cnpj", "count_if(cnpj IS NULL)"),
            ("not_null", "nome", "count_if(nome IS NULL)"),
            ("accepted_values", "segmento", "count_if(NOT (segmento IN ('S1', 'S2', 'S3', 'S4', 'S5')))"),
            ("regex", "cnpj", "count_if(NOT regexp_matches(cnpj, '^[0-9]+$'))")]
    parts = [f"SELECT '{c}' AS \"check\", '{col}' AS column_name, {agg} AS failures FROM m" for c, col, agg in rows]
    return ("WITH m AS (" + BANK_REGISTRY_MERGE_SQL + "), r AS (" + " UNION ALL ".join(parts) + ")\n"
            "SELECT \"check\", column_name, failures, failures = 0 AS passed FROM r")


BANK_CHECKS_SQL = _bank_checks_sql()
