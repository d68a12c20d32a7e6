"""Outer joins against plain Python and DuckDB, and how they treat hot keys."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, normalize
from tierflow.plans import outer
from tierflow.plans.banks import current_banks
from tierflow.plans.complaints import COMPLAINT_FIELDS, consolidate_complaints
from tierflow.plans.employers import conform_feeds, read_feeds
from tierflow.functions.keys import name_key_literal
from tierflow.functions.text import strip_unprintable
from tierflow.sources.layers import read_table


def python_full_join(left, right, left_key, right_key):
    """Pairs of rows with equal keys; a row that matches nothing is paired with None."""
    by_key = defaultdict(list)
    for r in right:
        by_key[right_key(r)].append(r)
    pairs, used = [], set()
    for r in left:
        key = left_key(r)
        found = by_key.get(key, []) if key else []
        pairs += [(r, other) for other in found] or [(r, None)]
        used |= {key} if found else set()
    return pairs + [(None, r) for r in right if not right_key(r) or right_key(r) not in used]


def tax_key(value):
    digits = re.sub("[^0-9]", "", value or "").lstrip("0")
    return digits or None


def test_full_joins_keep_rows_without_a_key(spark):
    complaints = spark.createDataFrame([("001", "a"), ("1", "b"), ("7", "c"), (None, "d"), ("0", "e"), ("", "f")], "cnpj_if string, who string")
    banks = spark.createDataFrame([("1", "x"), ("8", "y"), (None, "z"), ("0", "w")], "cnpj string, bank string")
    joined = outer.full_join_on_id(complaints, banks)
    assert joined.columns == ["cnpj_if", "who", "cnpj", "bank"]
    assert sorted(((r.who or "-") + (r.bank or "-")) for r in joined.collect()) == sorted(
        ["ax", "bx", "c-", "d-", "e-", "f-", "-y", "-z", "-w"])
    employers = spark.createDataFrame([("BB",), ("",), (None,), ("Q",)], "nome string")
    keyed = spark.createDataFrame([("BB", "1"), ("BB", "2"), ("", "3"), (None, "4")], "bank_key string, cnpj string")
    rows = outer.full_join_on_name(employers, keyed, "nome", "bank_key").collect()
    assert normalize(rows) == normalize([("BB", "BB", "1"), ("BB", "BB", "2"), ("", None, None), (None, None, None),
                                         ("Q", None, None), (None, "", "3"), (None, None, "4")])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_complaints_with_banks(spark, folder):
    from conftest import DATA_ROOT

    data_dir = f"{DATA_ROOT}/{folder}"
    complaints = consolidate_complaints(read_table(spark, data_dir, "complaint_rows")).select(
        "fonte_tabela", "ano", "trimestre", "cnpj_if", "instituicao_financeira", "quantidade_total_de_reclamacoes").collect()
    banks = current_banks(read_table(spark, data_dir, "bank_registry")).select("cnpj", "segmento", "nome").collect()
    want = [(*(a or [None] * 6), *(b or [None] * 3))
            for a, b in python_full_join(complaints, banks, lambda r: tax_key(r.cnpj_if), lambda r: tax_key(r.cnpj))]
    assert_same_rows(outer.complaint_bank_full_join(spark, data_dir).collect(), want, folder)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outer_unification(spark, folder):
    from conftest import DATA_ROOT

    data_dir = f"{DATA_ROOT}/{folder}"
    texts = read_table(spark, data_dir, "complaint_rows").select(
        *[(F.col(c) if c == "cnpj_if" else F.coalesce(strip_unprintable(c), F.lit("null"))).alias(c) for c in COMPLAINT_FIELDS]).collect()
    banks = current_banks(read_table(spark, data_dir, "bank_registry")).select("cnpj", name_key_literal("nome").alias("key")).collect()
    feeds = conform_feeds(read_feeds(spark, data_dir)).drop("source_file", "loaded_at", "cnpj")
    kinds = dict(feeds.dtypes)
    feeds = feeds.select(*[F.coalesce(c, F.lit("null")).alias(c) if kinds[c] == "string" and c != "nome" else F.col(c).cast("string").alias(c)
                           for c in feeds.columns]).collect()
    first = python_full_join(texts, banks, lambda r: tax_key(r.cnpj_if), lambda r: tax_key(r.cnpj))
    both = python_full_join(first, feeds, lambda pair: pair[1] and pair[1].key, lambda r: r.nome)
    got = outer.unify_outer(spark, data_dir)
    names = got.columns[len(COMPLAINT_FIELDS) + 1:]
    want = {(*((pair and pair[0]) or [None] * len(COMPLAINT_FIELDS)), pair[1].cnpj if pair and pair[1] else None,
             *([e[c] for c in names] if e else [None] * len(names))) for pair, e in both}
    assert_same_rows(got.collect(), want, folder)


def test_a_hot_key_is_joined_in_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30000",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1000"}
    before = {k: spark.conf.get(k, None) for k in settings}
    rows = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 100 > 0, "7").otherwise(F.col("id").cast("string")).alias("cnpj_if"), "id")
    banks = spark.createDataFrame([("7", "x"), ("3", "y"), ("1", "z")], "cnpj string, bank string")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = outer.full_join_on_id(rows, banks)
        assert len(joined.collect()) == 60_002
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan and "FullOuter" not in plan
