"""Late transactions: restate the stored totals of the past days that they change.

Transactions are kept in a table with a folder for each day, and so are the
daily totals. A load reads the stored folders of only those days that its own
rows name, drops what is stored already, appends the rest and replaces the
totals of only these days; the files of all other days stay as they are.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.calendar import month_start
from tierflow.operators.ranking import null_safe_join
from tierflow.plans.landing import DATE_PARTS, date_parts, rebalanced
from tierflow.plans.transactions import AMOUNT_DEC, FIELDS, transactions
from tierflow.session import run_folder
from tierflow.sources.layers import materialize, path_exists

REPORT = ["load_month", "transaction_date", "late_count", "late_amount", "transaction_count", "total_amount"]


def arrivals(landed: DataFrame) -> DataFrame:
    """Distinct dated transactions with the month in which each first landed; copies that land later add nothing."""
    first = landed.where(F.col("transaction_date").isNotNull()).groupBy(*FIELDS).agg(F.min("landed_at").alias("_at"))
    return first.select(*FIELDS, month_start("_at").cast("date").alias("load_month"))


def stored_days(spark: SparkSession, path: str, schema: str, days: list[_dt.date]) -> DataFrame:
    """The rows of some days, read from their folders only."""
    table = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    months: dict[tuple[str, str], list[str]] = {}
    for d in days:
        months.setdefault((f"{d:%Y}", f"{d:%m}"), []).append(f"{d:%d}")
    asked = [(F.col("year") == y) & (F.col("month") == m) & F.col("day").isin(ds) for (y, m), ds in sorted(months.items())]
    return table.where(reduce(lambda a, b: a | b, asked, F.lit(False)))


def load_transactions(landed: DataFrame, store: str, totals: str) -> DataFrame:
    """Add landed transactions to ``store`` and restate ``totals``; returns what arrived late.

    One load may hold several months. The report has a row for each of them and
    each earlier day that it changes: the late transactions, and the day's totals
    by the end of that month. Loading the same rows again changes nothing; a load
    that stopped between its two writes is completed by repeating it, as totals
    are counted from the transactions themselves.
    """
    spark = landed.sparkSession
    rows = materialize(arrivals(landed), "arrivals")
    days = sorted(r[0] for r in rows.select("transaction_date").distinct().collect())  # at most one for each day of the calendar
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields) + ", year string, month string, day string"
    known = stored_days(spark, store, schema, days).select(*rows.columns)
    fresh = materialize(null_safe_join(rows, known.select(*FIELDS), FIELDS, "left_anti"), "late")
    known = materialize(known.select("transaction_date", "load_month", "amount"), "known-days")  # as it was before the next line adds to it
    rebalanced(fresh.select("*", *date_parts()), DATE_PARTS).write.mode("append").partitionBy(*DATE_PARTS).parquet(store)

    by_month = known.unionByName(fresh.select(*known.columns)).groupBy("transaction_date", "load_month").agg(
        F.count(F.lit(1)).alias("late_count"), F.sum(F.col("amount").cast(AMOUNT_DEC)).alias("late_amount"))
    so_far = Window.partitionBy("transaction_date").orderBy("load_month")  # a row for each month that changed the day
    by_month = materialize(by_month.withColumns({"transaction_count": F.sum("late_count").over(so_far), "total_amount": F.sum("late_amount").over(so_far)}), "restated")
    latest = by_month.groupBy("transaction_date").agg(F.max_by(F.struct("transaction_count", "total_amount"), "load_month").alias("t"))
    rebalanced(latest.select("transaction_date", "t.transaction_count", F.col("t.total_amount").cast(AMOUNT_DEC).alias("total_amount"), *date_parts()), DATE_PARTS) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DATE_PARTS).parquet(totals)

    new_months = fresh.select("transaction_date", "load_month").distinct()
    late = by_month.join(new_months, ["transaction_date", "load_month"], "left_semi").where("transaction_date < load_month")
    return late.select(*[F.col(c).cast("double") if c.endswith("amount") else F.col(c) for c in REPORT])


def late_transaction_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions year by year, as they landed, and report every past day that each month changed."""
    root = run_folder(spark, "restatement")
    landed = transactions(spark, data_dir)
    first, last = landed.agg(F.year(F.min("landed_at")), F.year(F.max("landed_at"))).first()
    reports = [materialize(load_transactions(landed.where(F.col("landed_at").between(_dt.datetime(y, 1, 1), _dt.datetime(y, 12, 31, 23, 59, 59, 999999))),
                                             f"{root}/transactions", f"{root}/daily_totals"), "late-days") for y in range(first or 0, (last or -1) + 1)]
    empty = "load_month date, transaction_date date, late_count long, late_amount double, transaction_count long, total_amount double"
    return reduce(DataFrame.unionByName, reports, spark.createDataFrame([], empty))


# ----------------------------------------------------------- reference SQL

LATE_TRANSACTION_RESTATEMENT_SQL = f"""WITH t AS (
  SELECT {', '.join(FIELDS)}, CAST(date_trunc('month', min(landed_at)) AS DATE) AS load_month
  FROM txn_records WHERE transaction_date IS NOT NULL GROUP BY ALL),
late AS (SELECT load_month, transaction_date, count(*) AS late_count, sum(CAST(amount AS DECIMAL(38,10))) AS late_amount
         FROM t WHERE transaction_date < load_month GROUP BY ALL)
SELECT late.load_month, late.transaction_date, any_value(late_count) AS late_count, CAST(any_value(late_amount) AS DOUBLE) AS late_amount,
       count(*) AS transaction_count, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total_amount
FROM late JOIN t ON t.transaction_date = late.transaction_date AND t.load_month <= late.load_month
GROUP BY late.load_month, late.transaction_date"""
