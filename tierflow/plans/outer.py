"""Outer unification: keep unmatched banks, complaints and employers.

Two full outer joins: complaints with banks on the canonical tax id, then the
raw employer names with the literal bank-name key. Invalid ids and empty names
are kept but never match (their join key is NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.keys import canonical_id, is_droppable_id, name_key_literal
from tierflow.functions.text import strip_unprintable
from tierflow.plans.banks import current_banks
from tierflow.plans.complaints import COMPLAINT_FIELDS, consolidate_complaints
from tierflow.plans.employers import FEED_COLUMNS, conform_feeds, read_feeds
from tierflow.sources.layers import materialize, read_table

#: Complaint columns (raw text) in file order, as landed.
RAW_COMPLAINT_COLUMNS = ["source_file", *COMPLAINT_FIELDS]


def _join_key(c) -> F.Column:
    key = canonical_id(c)
    return F.when(is_droppable_id(key), F.lit(None).cast("string")).otherwise(key)


def fill_text_nulls(df: DataFrame, value: str = "null", keep: tuple[str, ...] = ()) -> DataFrame:
    """NULLs in text columns become ``value``; the columns in ``keep`` (join keys) keep theirs."""
    cols = [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in keep]
    return df.fillna(value, subset=cols) if cols else df


def fill_complaint_nulls(spark: SparkSession, data_dir: str, value: str = "null") -> DataFrame:
    rows = read_table(spark, data_dir, "complaint_rows").select(*RAW_COMPLAINT_COLUMNS)
    return fill_text_nulls(rows, value, keep=("cnpj_if",))


def full_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer join on equal keys, without the key columns.

    Spark cannot split a hot key of a full join over several tasks, but it can
    split one on the left of a left join. So this is a left join, and the right
    rows that match nothing are added to it. Rows with a NULL key match nothing
    and stay out of the joins, where all of them would meet in one task. Both
    sides are read several times: pass stored tables, and the side with hot
    keys as ``left``.
    """
    keyed_left, keyed_right = left.where(F.col(left_key).isNotNull()), right.where(F.col(right_key).isNotNull())
    same = F.col(left_key) == F.col(right_key)
    out = keyed_left.join(keyed_right, same, "left")
    for rows in (keyed_right.join(keyed_left.select(left_key).distinct(), same, "left_anti"),
                 left.where(F.col(left_key).isNull()), right.where(F.col(right_key).isNull())):
        out = out.unionByName(rows, allowMissingColumns=True)
    return out.drop(left_key, right_key)


def full_join_on_id(complaints: DataFrame, banks: DataFrame) -> DataFrame:
    """Complaints and banks by canonical tax id; both are stored with their keys first."""
    return full_join(materialize(complaints.withColumn("_k", _join_key("cnpj_if")), "complaints-by-id"),
                     materialize(banks.withColumn("_bk", _join_key("cnpj")), "banks-by-id"), "_k", "_bk")


def complaint_bank_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    complaints = consolidate_complaints(read_table(spark, data_dir, "complaint_rows")).select(
        "fonte_tabela", "ano", "trimestre", "cnpj_if", "instituicao_financeira", "quantidade_total_de_reclamacoes")
    banks = current_banks(read_table(spark, data_dir, "bank_registry")).select("cnpj", "segmento", "nome")
    return full_join_on_id(complaints, banks)


def full_join_on_name(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Full outer join where two names are exactly equal; NULL or empty names never match."""
    named = lambda df, name, key: materialize(df.withColumn(key, F.when(F.col(name) != "", F.col(name))), f"by-{name}")
    return full_join(named(left, left_name, "_ln"), named(right, right_name, "_rn"), "_ln", "_rn")


def employer_bank_name_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = conform_feeds(read_feeds(spark, data_dir)).select("employer_name", "nome")
    banks = current_banks(read_table(spark, data_dir, "bank_registry"))
    keyed = banks.select(name_key_literal("nome").alias("bank_key"), "cnpj", "segmento")
    return full_join_on_name(feeds, keyed, "nome", "bank_key").select("employer_name", "nome", "bank_key", "cnpj", "segmento")


def unify_outer(spark: SparkSession, data_dir: str, fill: str = "null") -> DataFrame:
    """Unmatched rows of all three inputs kept, NULL text filled, all as text, deduplicated.

    Complaint text loses unprintable characters and is deduplicated before the
    tax-id join; the employer feeds are joined on their raw name against the
    literal bank key. ``nome`` and ``segmento`` come from the employer side and
    ``cnpj`` from the bank side. Complaints without a bank keep their id in
    ``cnpj_if``, which makes 38 text columns.
    """
    raw = read_table(spark, data_dir, "complaint_rows").select(*RAW_COMPLAINT_COLUMNS)
    raw = raw.select(*[strip_unprintable(c).alias(c) if c not in ("source_file", "cnpj_if") else F.col(c)
                       for c in RAW_COMPLAINT_COLUMNS])
    complaints = fill_text_nulls(raw, fill, keep=("cnpj_if",)).distinct()
    banks = current_banks(read_table(spark, data_dir, "bank_registry")).select(
        "cnpj", F.col("nome").alias("nome_banco"))
    banks = banks.withColumn("bank_key", name_key_literal("nome_banco"))
    first = full_join_on_id(complaints, banks)
    employer_cols = [c for c in FEED_COLUMNS if c not in ("source_file", "loaded_at", "cnpj")]
    employers = conform_feeds(read_feeds(spark, data_dir)).select(*employer_cols)
    employers = fill_text_nulls(employers, fill, keep=("nome",))
    both = full_join_on_name(first, employers, "bank_key", "nome")
    out_cols = [*COMPLAINT_FIELDS, "cnpj", *employer_cols]
    return both.select(*[F.col(c).cast("string").alias(c) for c in out_cols]).distinct()
