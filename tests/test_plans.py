"""Physical-plan checks: native expressions only, filters and columns pushed to
the scans, bounded top-k, and no window that gathers a fact table in one task."""

from __future__ import annotations

import re

import pytest

from tierflow.plans import reports, transactions as T

REPORTS = ["amount_bands", "calendar_enrichment", "product_popularity", "customer_segments",
           "category_quartiles", "transaction_anomalies", "daily_category_summary", "weekly_trends",
           "top_performers", "quality_report", "file_throughput", "category_totals"]


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + df._sc._jvm.PythonSQLUtils.explainString(qe, "formatted")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_report_plans(spark, sf0001, name):
    plan = _plan(getattr(reports, name)(spark, sf0001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_year_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(T.distinct_transactions(T.transactions(spark, sf0001)))
    assert re.search(r"PushedFilters: \[[^\]]*transaction_date", plan)
    assert "landed_at" not in re.search(r"ReadSchema: struct<[^>]*>", plan).group(0)


def test_top_k_is_a_group_limit(spark, sf0001):
    assert "WindowGroupLimit" in _plan(reports.top_performers(spark, sf0001))


def test_window_metrics_have_no_single_partition_window(spark, sf0001):
    plan = _plan(reports.transaction_window_metrics(spark, sf0001))
    assert "SinglePartition" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert "_chunk" in spec or "category" not in spec, spec
