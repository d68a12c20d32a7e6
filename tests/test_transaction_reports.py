"""Transaction reports against their DuckDB reference statements at sf0.01."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_for
from tierflow.plans import reports
from tierflow.plans import transactions as T

CASES = {
    "amount_bands": T.AMOUNT_BANDS_SQL,
    "calendar_enrichment": T.CALENDAR_ENRICHMENT_SQL,
    "transaction_validation": T.TRANSACTION_VALIDATION_SQL,
    "dedupe_transactions": T.DEDUPE_TRANSACTIONS_SQL,
    "product_popularity": T.PRODUCT_POPULARITY_SQL,
    "transaction_window_metrics": T.TRANSACTION_WINDOW_METRICS_SQL,
    "customer_segments": T.CUSTOMER_SEGMENTS_SQL,
    "attach_customer_segments": T.ATTACH_CUSTOMER_SEGMENTS_SQL,
    "category_quartiles": T.CATEGORY_QUARTILES_SQL,
    "transaction_anomalies": T.TRANSACTION_ANOMALIES_SQL,
    "anomaly_summary": T.ANOMALY_SUMMARY_SQL,
    "daily_category_summary": T.DAILY_CATEGORY_SUMMARY_SQL,
    "weekly_totals": T.WEEKLY_TOTALS_SQL,
    "weekly_trends": T.WEEKLY_TRENDS_SQL,
    "top_performers": T.TOP_PERFORMERS_SQL,
    "quality_report": T.QUALITY_REPORT_SQL,
    "processing_status": T.PROCESSING_STATUS_SQL,
    "file_throughput": T.FILE_THROUGHPUT_SQL,
    "quality_score_stats": T.QUALITY_SCORE_STATS_SQL,
    "category_totals": T.CATEGORY_TOTALS_SQL,
    "daily_summary": T.DAILY_SUMMARY_SQL,
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference(spark, sf001, duck, name):
    df = getattr(reports, name)(spark, sf001)
    expected = duck.execute(CASES[name]).fetchall()
    cols = [d[0] for d in duck.description]
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), expected, name)
