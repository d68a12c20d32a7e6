"""Bank history, late transactions, lookup reloads, the load log and live totals."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import DATA_ROOT
from helpers import assert_same_rows, duck_for
from tierflow.plans import history, lookups, restatement
from tierflow.plans.banks import current_banks, stage_banks
from tierflow.session import run_folder
from tierflow.sources.layers import read_current, read_table
from tierflow.streaming import totals


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bank_history(spark, folder):
    data = f"{DATA_ROOT}/{folder}"
    got = history.bank_history(spark, data)
    assert_same_rows(got.collect(), duck_for(data).execute(history.BANK_HISTORY_SQL).fetchall(), folder)
    staged = stage_banks(read_table(spark, data, "bank_registry"))
    assert_same_rows(history.bank_versions(staged.union(staged)).collect(), got.collect(), "repeated rows")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_transactions(spark, folder):
    data = f"{DATA_ROOT}/{folder}"
    got = restatement.late_transaction_restatement(spark, data)
    assert_same_rows(got.collect(), duck_for(data).execute(restatement.LATE_TRANSACTION_RESTATEMENT_SQL).fetchall(), folder)


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_load_leaves_other_days_alone(spark):
    # made-up transactions: two days first, then one that lands late for the first of them, with a copy
    root = run_folder(spark, "test_restate")
    columns = "id long, name string, amount double, transaction_date date, category string, subcategory string, customer_id string, " \
              "product_id string, quantity int, unit_price double, landed_at timestamp"
    row = lambda i, amount, day, at: f"({i}, 'x', {amount}, DATE'{day}', 'a', NULL, 'c', 'p', 1, NULL, TIMESTAMP'{at}')"
    rows = lambda *r: spark.sql(f"SELECT * FROM VALUES {', '.join(r)} AS t({', '.join(c.split()[0] for c in columns.split(', '))})").select(
        *[F.col(c.split()[0]).cast(c.split()[1]) for c in columns.split(", ")])
    store, daily = f"{root}/store", f"{root}/daily"
    first = rows(row(1, 5.5, "2024-01-30", "2024-01-31 01:00:00"), row(2, 1, "2024-01-31", "2024-01-31 01:00:00"))
    assert restatement.load_transactions(first, store, daily).collect() == []
    before = files(root)
    late = rows(row(3, "NULL", "2024-01-30", "2024-02-05 01:00:00"), row(1, 5.5, "2024-01-30", "2024-02-05 01:00:00"))
    assert [tuple(map(str, r)) for r in restatement.load_transactions(late, store, daily).collect()] == [
        ("2024-02-01", "2024-01-30", "1", "None", "2", "5.5")]
    changed = {p for p, t in files(root).items() if before.get(p) != t} | (before.keys() - files(root).keys())
    assert changed and all("month=01/day=30" in p for p in changed)
    assert restatement.load_transactions(late, store, daily).collect() == []
    assert sorted((r.day, r.transaction_count) for r in spark.read.schema("transaction_count long, day string").parquet(daily).collect()) == [("30", 2), ("31", 1)]
    plan = restatement.stored_days(spark, store, "id long, year string, month string, day string",
                                   [r[0] for r in late.select("transaction_date").distinct().collect()])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "PushedFilters: []" in plan  # by folder, before any file is read


def test_reloading_twice_gives_the_same_tables(spark, odd):
    root = run_folder(spark, "test_reload")
    banks = current_banks(read_table(spark, odd, "bank_registry"))
    reports = [lookups.reload_lookup(banks, ["segmento", "cnpj"], f"{root}/t", f"{root}/r", "bancos").first() for _ in range(2)]
    assert reports[0] == reports[1] and reports[0].rows_loaded + reports[0].rows_refused == reports[0].rows_offered == banks.count()
    refused = read_current(spark, f"{root}/r")
    assert refused.count() == reports[0].rows_refused == banks.where("cnpj is null or segmento is null or cnpj = '' or segmento = ''").count() > 0
    assert refused.where("reason is null").count() == 0 and read_current(spark, f"{root}/t").columns == banks.columns


def test_load_log_adds_up_to_the_full_merge(spark, odd):
    root = run_folder(spark, "test_log")
    registry = read_table(spark, odd, "bank_registry").where("loaded_at < '2021-06-01'")
    log = lookups.load_batches(stage_banks(registry), lookups.merge_banks, lookups.BANK_KEYS, f"{root}/t", "bancos").orderBy("batch_month").collect()
    after = 0
    for r in log:
        after += r.rows_inserted
        assert r.rows_after == after and r.rows_read >= r.rows_inserted + r.rows_updated
    assert len(log) > 1 and after == current_banks(registry).count()
    assert sum(r.rows_read for r in log) == registry.count() and sum(r.rows_updated for r in log) > 0
