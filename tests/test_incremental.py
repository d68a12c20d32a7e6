"""Merge laws: split loads equal one load, repeated merges change nothing, keys stay unique."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierflow.operators.incremental import insert_if_absent, merge_upsert
from tierflow.plans.banks import current_banks, merge_banks, merge_banks_table, stage_banks
from tierflow.plans.employers import conform_feeds, consolidate_employers, merge_employers, read_feeds
from tierflow.session import run_folder
from tierflow.sources.layers import list_versions, read_current, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_bank_merge_in_two_loads_equals_one(spark, sf001):
    reg = read_table(spark, sf001, "bank_registry")
    cut = dt.datetime(2022, 6, 1)
    first = merge_banks(None, stage_banks(reg.where(F.col("loaded_at") <= cut)))
    second = merge_banks(first, stage_banks(reg))
    assert _rows(second) == _rows(current_banks(reg))
    again = merge_banks(second, stage_banks(reg))
    assert _rows(again) == _rows(second)


def test_bank_keys_unique_and_null_keys_kept(spark, odd):
    reg = read_table(spark, odd, "bank_registry")
    banks = current_banks(reg)
    keyed = banks.where(F.col("cnpj").isNotNull() & F.col("segmento").isNotNull())
    assert keyed.count() == keyed.select("cnpj", "segmento").distinct().count()
    staged = stage_banks(reg)
    null_keys = staged.where(F.col("cnpj").isNull() | F.col("segmento").isNull()).count()
    assert banks.count() - keyed.count() == null_keys


def test_versioned_bank_table(spark, sf0001):
    reg = read_table(spark, sf0001, "bank_registry")
    path = run_folder(spark, "test_versions") + "/banks"
    v1 = merge_banks_table(spark, reg.where(F.col("loaded_at") < dt.datetime(2022, 1, 1)), path)
    v2 = merge_banks_table(spark, reg, path)
    v3 = merge_banks_table(spark, reg, path)
    assert list_versions(spark, path) == [1, 2, 3]
    assert _rows(read_current(spark, path)) == _rows(v3) == _rows(v2) == _rows(current_banks(reg))
    assert v1.count() <= v2.count()


def test_employer_merge_in_two_batches(spark, sf001):
    staged = consolidate_employers(conform_feeds(read_feeds(spark, sf001)))
    cut = dt.datetime(2023, 9, 1)
    one = merge_employers(None, staged)
    two = merge_employers(merge_employers(None, staged.where(F.col("data_atualizacao") <= cut)), staged)
    assert _rows(one) == _rows(two)
    assert one.count() == one.select("employer_sk").distinct().count()
    assert one.where(F.col("employer_sk").isNull()).count() == 0


def test_upsert_and_insert_if_absent_on_small_rows(spark):
    # Made-up rows: a key updated twice, a NULL key, and a key only in the target.
    target = spark.createDataFrame([("k1", 1, "old"), ("k9", 1, "keep")], "k string, ts int, v string")
    source = spark.createDataFrame([("k1", 2, "a"), ("k1", 3, "b"), (None, 5, "n"), ("k2", 2, "c")],
                                   "k string, ts int, v string")
    merged = {(r.k, r.v) for r in merge_upsert(target, source, ["k"], ["ts"]).collect()}
    assert merged == {("k1", "b"), ("k9", "keep"), (None, "n"), ("k2", "c")}
    first = {(r.k, r.v) for r in insert_if_absent(target, source, ["k"], ["ts"]).collect()}
    assert first == {("k1", "old"), ("k9", "keep"), ("k2", "c")}
    again = insert_if_absent(insert_if_absent(None, source, ["k"], ["ts"]), source, ["k"], ["ts"])
    assert _rows(again) == _rows(insert_if_absent(None, source, ["k"], ["ts"]))


def test_primary_key_report_matches_python(spark, odd):
    from collections import Counter

    from tierflow.plans.checks import primary_key_report

    staged = stage_banks(read_table(spark, odd, "bank_registry")).select("cnpj", "segmento").collect()
    keys = Counter((r["cnpj"], r["segmento"]) for r in staged)
    nulls = sum(n for (c, s), n in keys.items() if c is None or s is None)
    dups = sum(1 for (c, s), n in keys.items() if c is not None and s is not None and n > 1)
    got = {r["table_name"]: r for r in primary_key_report(spark, odd).collect()}
    assert (got["banks"]["row_count"], got["banks"]["null_keys"], got["banks"]["duplicate_keys"]) == \
        (len(staged), nulls, dups)
    assert got["banks"]["passed"] == (nulls == 0 and dups == 0)
