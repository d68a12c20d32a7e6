"""Transaction reports over the ``txn_records`` table of a data folder.

Each function reads the table from ``data_dir`` and runs the report of the same
name in :mod:`tierflow.plans.transactions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans import transactions as T
from tierflow.session import run_folder
from tierflow.sources.layers import write_layer


def amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.amount_bands(T.transactions(spark, data_dir))


def calendar_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.calendar_enrichment(T.transactions(spark, data_dir))


def transaction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.transaction_validation(T.transactions(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.dedupe_transactions(T.transactions(spark, data_dir))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.product_popularity(T.transactions(spark, data_dir))


def transaction_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.transaction_window_metrics(T.transactions(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.customer_segments(T.transactions(spark, data_dir))


def attach_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.attach_customer_segments(T.transactions(spark, data_dir))


def category_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.category_quartiles(T.transactions(spark, data_dir))


def category_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.category_quartiles_approx(T.transactions(spark, data_dir))


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.transaction_anomalies(T.transactions(spark, data_dir))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.anomaly_summary(T.transactions(spark, data_dir))


def daily_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary as a delivery table and return it as written."""
    summary = T.daily_category_summary(T.transactions(spark, data_dir))
    return spark.read.parquet(write_layer(summary, run_folder(spark, "daily_categories"), "delivery", "daily_category_summary"))


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.weekly_totals(T.transactions(spark, data_dir))


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.weekly_trends(T.transactions(spark, data_dir))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_performers(T.transactions(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.quality_report(T.transactions(spark, data_dir))


def processing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.processing_status(T.transactions(spark, data_dir))


def file_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.file_throughput(T.transactions(spark, data_dir))


def quality_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.quality_score_stats(T.transactions(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.category_totals(T.transactions(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_summary(T.transactions(spark, data_dir))
