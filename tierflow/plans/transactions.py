"""Transaction analytics: cleaning, labels, rankings, segments, trends, anomalies
and delivery summaries over the transactions table.

Most reports run over R: the year's rows counted once per distinct combination
of the ten business fields (a resent or repeated row is one transaction).
Aggregations use decimal sums so totals do not depend on row order. Windows
over potentially huge groups (a category, a hot customer) go through
:func:`tierflow.operators.ranking.sequence_within`, never through a single
window partition per group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.calendar import (
    amount_band,
    amount_validation,
    day_of_week_sunday0,
    day_period,
    iso_week,
    month_start,
    season_southern,
    week_start,
    weekend_flag,
)
from tierflow.functions.numbers import exact_avg, exact_sum, round_half_up
from tierflow.operators.ranking import ntile_from_position, null_safe_join, sequence_within
from tierflow.sources.layers import read_table

#: The ten business fields of a transaction, in table order.
FIELDS = ["id", "name", "amount", "transaction_date", "category", "subcategory",
          "customer_id", "product_id", "quantity", "unit_price"]
#: Default reference date of the reports that compare with "today".
AS_OF = _dt.date(2025, 1, 31)
AMOUNT_DEC = "decimal(38,10)"


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_records")


def distinct_transactions(txn: DataFrame, year: int | None = 2024) -> DataFrame:
    """R: the ten fields, once per distinct combination, optionally for one year.

    The year filter is a date range, so it is pushed to the Parquet scan.
    """
    if year is not None:
        txn = txn.where(F.col("transaction_date").between(_dt.date(year, 1, 1), _dt.date(year, 12, 31)))
    return txn.select(*FIELDS).distinct()


def quality_score(cols: list[str] = FIELDS) -> Column:
    """100 x share of non-NULL values among ``cols`` (a blank string counts)."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return (filled * 100.0 / len(cols)).cast("double")


def _ties(first: list[str], exclude: set[str]) -> list[Column]:
    rest = [c for c in FIELDS if c not in exclude and c not in first]
    return [F.col(c).asc_nulls_last() for c in [*first, *rest]]


# --------------------------------------------------------------------- labels

def amount_bands(txn: DataFrame) -> DataFrame:
    r = distinct_transactions(txn)
    return r.select("id", "amount", amount_band("amount").alias("amount_category"),
                    amount_validation("amount").alias("amount_validation"))


def calendar_enrichment(txn: DataFrame) -> DataFrame:
    """Calendar and seasonal attributes of the year's rows (repeats kept)."""
    d = F.col("transaction_date")
    r = txn.where(d.between(_dt.date(2024, 1, 1), _dt.date(2024, 12, 31)))
    return r.select("id", "transaction_date", "landed_at",
                    day_of_week_sunday0(d).alias("day_of_week"), iso_week(d).alias("week_of_year"),
                    F.quarter(d).alias("quarter"), season_southern(d).alias("season"),
                    weekend_flag(d).alias("weekend_indicator"),
                    day_period("landed_at").alias("time_period"))


def transaction_validation(txn: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Completeness score and error flags of every landed row."""
    flags = F.array_compact(F.array(
        F.when(F.col("amount") < 0, F.lit("NEGATIVE_AMOUNT")),
        F.when(F.col("transaction_date") > F.lit(as_of), F.lit("FUTURE_DATE")),
        F.when(F.col("id").isNull(), F.lit("MISSING_ID")),
    ))
    return txn.select("source_file", "id", "amount", "transaction_date",
                      quality_score().alias("data_quality_score"),
                      flags.alias("error_flags")) \
        .withColumn("validation_status",
                    F.when(F.size("error_flags") == 0, "VALID").otherwise("INVALID"))


def dedupe_transactions(txn: DataFrame) -> DataFrame:
    """Rows equal in every column count once (NULL equals NULL)."""
    return txn.distinct()


# ---------------------------------------------------------------- rankings

def product_popularity(txn: DataFrame) -> DataFrame:
    """Products by transaction count; dense rank, equal counts share a rank.

    The dense rank is taken over the distinct counts (a small table: at most
    about sqrt(2 x rows) values) and joined back.
    """
    counts = distinct_transactions(txn, None).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transaction_count"))
    levels = counts.select("transaction_count").distinct().withColumn(
        "popularity_rank", F.dense_rank().over(Window.orderBy(F.desc("transaction_count"))))
    return counts.join(levels, "transaction_count").select("product_id", "transaction_count",
                                                           F.col("popularity_rank").cast("int"))


def transaction_window_metrics(txn: DataFrame) -> DataFrame:
    """Per row of R: rank and percentile in its category, and per customer the
    rolling mean over the row and six predecessors, running total and count,
    plus the distance from the category mean."""
    r = distinct_transactions(txn).withColumn("_amt", F.col("amount").cast(AMOUNT_DEC))

    # Category rank (amount descending, NULLs last, then tie-breakers).
    by_cat = sequence_within(r, ["category"], [F.col("amount").desc_nulls_last(), *_ties(["id"], {"amount"})],
                             position="category_rank", group_size="_cat_rows")
    # Percentile: rank by amount ascending with ties sharing the lowest rank.
    ties = by_cat.groupBy("category", "amount").agg(
        F.min("category_rank").alias("_first_desc"), F.count(F.lit(1)).alias("_equal"))
    nonnull = by_cat.groupBy("category").agg(F.count("amount").alias("_nonnull"),
                                             F.avg("_amt").alias("_cat_avg"))
    m = null_safe_join(by_cat, ties, ["category", "amount"])
    m = null_safe_join(m, nonnull, ["category"])
    greater = F.col("_first_desc") - 1
    rank_asc = F.when(F.col("amount").isNull(), F.col("_nonnull") + 1) \
        .otherwise(F.col("_nonnull") - greater - F.col("_equal") + 1)
    m = m.withColumn("category_percentile",
                     F.when(F.col("_cat_rows") <= 1, F.lit(0.0))
                     .otherwise((rank_asc - 1) / (F.col("_cat_rows") - 1)).cast("double"))
    m = m.withColumn("amount_vs_category_avg", (F.col("_amt") - F.col("_cat_avg")).cast("double"))

    # Customer order: date ascending, NULLs last, then tie-breakers.
    cust = sequence_within(m, ["customer_id"],
                           [F.col("transaction_date").asc_nulls_last(), *_ties(["id"], {"transaction_date"})],
                           sums={"_cum": F.col("_amt")}, position="_cpos", group_size="customer_transaction_count")
    # Rolling window of 7 rows = running sum at the row minus running sum 7 rows earlier.
    earlier = cust.select(F.col("customer_id"), (F.col("_cpos") + 7).alias("_cpos"),
                          F.col("_cum").alias("_cum7"), F.col("_cum_n").alias("_cum7_n"))
    rolled = null_safe_join(cust, earlier, ["customer_id", "_cpos"], "left")
    roll_n = F.col("_cum_n") - F.coalesce(F.col("_cum7_n"), F.lit(0))
    roll_sum = F.coalesce(F.col("_cum"), F.lit(0)) - F.coalesce(F.col("_cum7"), F.lit(0))
    return rolled.select(
        *FIELDS,
        F.col("category_rank").cast("int"),
        "category_percentile",
        F.when(roll_n > 0, roll_sum / roll_n).cast("double").alias("rolling_avg_7d"),
        "amount_vs_category_avg",
        F.col("customer_transaction_count").cast("long"),
        F.col("_cum").cast("double").alias("customer_cumulative_amount"),
    )


def customer_profiles(txn: DataFrame) -> DataFrame:
    """Per customer of R: frequency, exact total, mean, first and last date."""
    r = distinct_transactions(txn)
    return r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_frequency"),
        exact_sum("amount").alias("total_spent"),
        exact_avg("amount").alias("avg_transaction_value"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def segment_label(freq: Column, total: Column) -> Column:
    """First match wins; a NULL total fails every total test."""
    return (F.when((freq >= 10) & (total >= 1000), "Champions")
            .when((freq >= 5) & (total >= 500), "Loyal Customers")
            .when((freq >= 3) & (total >= 200), "Potential Loyalists")
            .when(freq >= 2, "New Customers")
            .otherwise("At Risk"))


def customer_segments(txn: DataFrame, tiles: int = 5) -> DataFrame:
    """Segment and spending quintile per customer.

    The quintile needs one global order of all customers; it is computed from
    range-partitioned positions, not from a single-partition ``ntile`` window.
    """
    prof = customer_profiles(txn)
    seq = sequence_within(prof, [], [F.col("total_spent").desc_nulls_last(),
                                     F.col("customer_id").asc_nulls_last()],
                          position="_pos", group_size="_customers")
    return seq.select(
        "customer_id", "transaction_frequency", "total_spent", "avg_transaction_value",
        "first_transaction_date", "last_transaction_date",
        segment_label(F.col("transaction_frequency"), F.col("total_spent")).alias("customer_segment"),
        ntile_from_position(F.col("_pos"), F.col("_customers"), tiles).alias("value_quintile"),
    )


def attach_customer_segments(txn: DataFrame) -> DataFrame:
    """Each row of R with its customer's segment columns (NULL customer: NULLs)."""
    r = distinct_transactions(txn)
    seg = customer_segments(txn).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_segment", "value_quintile", "transaction_frequency",
        "total_spent", "avg_transaction_value")
    return r.join(seg, "customer_id", "left").select(
        *FIELDS, "customer_segment", "value_quintile", "transaction_frequency", "total_spent",
        "avg_transaction_value")


# ------------------------------------------------------------ distributions

def _sorted_amounts(txn: DataFrame) -> DataFrame:
    """Non-NULL amounts of R with their 1-based ascending position per category
    and the category's count."""
    r = distinct_transactions(txn).where(F.col("amount").isNotNull())
    return sequence_within(r.select("category", "amount", "id"), ["category"],
                           [F.col("amount").asc(), F.col("id").asc_nulls_last()],
                           position="_pos", group_size="_n")


def exact_quartiles(txn: DataFrame, probs=(0.25, 0.75)) -> DataFrame:
    """Linearly interpolated percentiles per category, from exact positions.

    Only the two neighbouring values of each percentile are kept before the
    final aggregation, so no group's values are ever held together.
    """
    s = _sorted_amounts(txn)
    cols = []
    conds = F.lit(False)
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("_n") - 1)
        lo = F.floor(h)
        s = s.withColumn(f"_h{i}", h).withColumn(f"_lo{i}", lo)
        conds = conds | (F.col("_pos") - 1 == lo) | (F.col("_pos") - 1 == lo + 1)
    picked = s.where(conds)
    for i, _ in enumerate(probs):
        x_lo = F.max(F.when(F.col("_pos") - 1 == F.col(f"_lo{i}"), F.col("amount")))
        x_hi = F.max(F.when(F.col("_pos") - 1 == F.col(f"_lo{i}") + 1, F.col("amount")))
        frac = F.max(F.col(f"_h{i}") - F.col(f"_lo{i}"))
        cols.append(F.when(x_hi.isNull(), x_lo).otherwise(x_lo + frac * (x_hi - x_lo)).alias(f"q{i}"))
    return picked.groupBy("category").agg(F.max("_n").alias("n"), *cols)


def category_quartiles(txn: DataFrame) -> DataFrame:
    cats = distinct_transactions(txn).select("category").distinct()
    q = exact_quartiles(txn)
    out = null_safe_join(cats, q, ["category"], "left")
    return out.select("category", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      F.col("q0").alias("q1"), F.col("q1").alias("q3"),
                      (F.col("q1") - F.col("q0")).alias("iqr"))


def category_quartiles_approx(txn: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (mergeable sketches, one partial aggregate per task)
    within a rank error of n / ``accuracy``."""
    r = distinct_transactions(txn)
    q = r.groupBy("category").agg(
        F.count("amount").alias("n"),
        F.percentile_approx("amount", [0.25, 0.75], accuracy).alias("_q"))
    return q.select("category", F.col("n").cast("long"),
                    F.col("_q")[0].alias("q1_approx"), F.col("_q")[1].alias("q3_approx"),
                    (F.col("_q")[1] - F.col("_q")[0]).alias("iqr_approx"))


def transaction_anomalies(txn: DataFrame) -> DataFrame:
    """IQR, z-score and potential outliers per category (first match wins)."""
    r = distinct_transactions(txn)
    stats = r.groupBy("category").agg(F.avg("amount").alias("_mean"),
                                      F.stddev_samp("amount").alias("_sd"))
    q = exact_quartiles(txn).select("category", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    m = null_safe_join(null_safe_join(r, stats, ["category"], "left"), q, ["category"], "left")
    z = F.when((F.col("_sd") != 0) & F.col("amount").isNotNull(),
               (F.col("amount") - F.col("_mean")) / F.col("_sd"))
    m = m.withColumn("amount_z_score", z).withColumn("iqr", F.col("q3") - F.col("q1"))
    a, iqr = F.col("amount"), F.col("iqr")
    flag = (F.when((a < F.col("q1") - 1.5 * iqr) | (a > F.col("q3") + 1.5 * iqr), "IQR_OUTLIER")
            .when(F.abs("amount_z_score") > 3, "Z_SCORE_OUTLIER")
            .when(F.abs("amount_z_score") > 2, "POTENTIAL_OUTLIER")
            .otherwise("NORMAL"))
    return m.select(*FIELDS, "amount_z_score", "q1", "q3", "iqr", flag.alias("anomaly_flag"))


def anomaly_summary(txn: DataFrame) -> DataFrame:
    a = transaction_anomalies(txn)
    return a.groupBy("category", "anomaly_flag").agg(
        F.count(F.lit(1)).alias("record_count"),
        round_half_up(F.avg(F.col("amount").cast(AMOUNT_DEC)), 2).alias("avg_amount"),
        round_half_up(F.avg(F.abs("amount_z_score").cast(AMOUNT_DEC)), 2).alias("avg_z_score"))


# --------------------------------------------------------------- summaries

def daily_category_summary(txn: DataFrame, as_of: _dt.datetime = _dt.datetime(2025, 1, 31)) -> DataFrame:
    r = distinct_transactions(txn).withColumn("_score", quality_score())
    return r.groupBy("transaction_date", "category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        exact_sum("amount").alias("total_amount"),
        exact_avg("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.stddev_samp("amount").alias("amount_stddev"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.avg("_score").alias("avg_quality_score"),
        F.count_if(F.col("_score") < 80).alias("low_quality_records"),
    ).select("*", F.lit("DAILY_CATEGORY_SUMMARY").alias("record_type"),
             F.lit(as_of).cast("timestamp").alias("delivery_timestamp"))


def weekly_totals(txn: DataFrame) -> DataFrame:
    r = distinct_transactions(txn)
    return r.groupBy(week_start("transaction_date").alias("week_start"), "category").agg(
        exact_sum("amount").alias("weekly_amount"),
        F.count(F.lit(1)).alias("weekly_transactions"))


def weekly_trends(txn: DataFrame) -> DataFrame:
    """Week-over-week change against the category's previous week with data.

    The window runs over the weekly totals (weeks x categories rows), not over
    transactions.
    """
    wk = weekly_totals(txn)
    w = Window.partitionBy("category").orderBy("week_start")
    prev_amt = F.lag("weekly_amount").over(w)
    out = wk.withColumn("prev_week_amount", prev_amt) \
        .withColumn("prev_week_transactions", F.lag("weekly_transactions").over(w))
    growth = F.when(F.col("prev_week_amount") > 0,
                    (F.col("weekly_amount") - F.col("prev_week_amount")) / F.col("prev_week_amount") * 100)
    return out.select("week_start", "category", "weekly_amount", "weekly_transactions",
                      "prev_week_amount", "prev_week_transactions",
                      growth.cast("double").alias("amount_growth_pct"),
                      F.lit("WEEKLY_TRENDS").alias("record_type"))


def top_performers(txn: DataFrame, k: int = 10) -> DataFrame:
    """The k customer-product pairs with the largest monthly amount per category.

    ``row_number() <= k`` is planned as a group limit that keeps only k rows
    per group on each task before the shuffle.
    """
    r = distinct_transactions(txn)
    g = r.groupBy(month_start("transaction_date").alias("period_start"), "category",
                  "customer_id", "product_id").agg(
        exact_sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"))
    w = Window.partitionBy("period_start", "category").orderBy(
        F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
        F.col("product_id").asc_nulls_last())
    ranked = g.withColumn("ranking", F.row_number().over(w)).where(F.col("ranking") <= k)
    return ranked.select(F.lit("MONTHLY").alias("period_type"), "period_start", "category", "customer_id",
                         "product_id", "total_amount", "transaction_count", F.col("ranking").cast("int"),
                         F.lit("TOP_PERFORMERS").alias("record_type"))


def half_up(part: Column, whole: Column) -> Column:
    """``part / whole`` (whole numbers, not negative) rounded half up to two decimals, once, from the exact ratio."""
    part, whole = part.cast("decimal(30,0)"), whole.cast("decimal(20,0)")
    doubled = 200 * part + whole
    return ((doubled - doubled % (2 * whole)) / (2 * whole)).cast("decimal(30,0)").cast("double") / 100


def quality_report(txn: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    t = txn.withColumn("_score", quality_score())
    agg = t.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("id").alias("id_complete"), F.count("name").alias("name_complete"),
        F.count("amount").alias("amount_complete"), F.count("transaction_date").alias("date_complete"),
        F.count_if(F.col("amount") >= 0).alias("valid_amounts"),
        F.count_if(F.col("transaction_date") <= F.lit(as_of)).alias("valid_dates"),
        F.avg("_score").alias("avg_quality_score"), F.min("_score").alias("min_quality_score"),
        F.max("_score").alias("max_quality_score"),
        F.min("landed_at").alias("first_processed"), F.max("landed_at").alias("last_processed"))

    def pct(c: str) -> Column:
        return half_up(F.col(c) * 100, F.col("total_records"))

    return agg.select(
        F.lit("TRUSTED").alias("processing_layer"), "source_file", "total_records", "id_complete",
        "name_complete", "amount_complete", "date_complete", "valid_amounts", "valid_dates",
        "avg_quality_score", "min_quality_score", "max_quality_score", "first_processed", "last_processed",
        pct("id_complete").alias("id_completeness_pct"), pct("name_complete").alias("name_completeness_pct"),
        pct("amount_complete").alias("amount_completeness_pct"),
        pct("date_complete").alias("date_completeness_pct"),
        pct("valid_amounts").alias("amount_validity_pct"), pct("valid_dates").alias("date_validity_pct"))


def processing_status(txn: DataFrame) -> DataFrame:
    t = txn.withColumn("_score", quality_score())
    return t.groupBy(F.to_date("landed_at").alias("processing_date")).agg(
        F.count(F.lit(1)).alias("records_processed"),
        F.count_distinct("source_file").alias("files_processed"),
        F.avg("_score").alias("avg_quality"),
        F.min("landed_at").alias("first_processing"), F.max("landed_at").alias("last_processing"),
    ).select("processing_date", F.lit("TRUSTED").alias("processing_layer"), "records_processed",
             "files_processed", "avg_quality", "first_processing", "last_processing")


def file_throughput(txn: DataFrame) -> DataFrame:
    """Rows per second per file, over the whole elapsed time (fractions included)."""
    g = txn.groupBy("source_file").agg(F.count(F.lit(1)).alias("record_count"),
                                       F.min("landed_at").alias("start_time"),
                                       F.max("landed_at").alias("end_time"))
    micros = F.expr("timestampdiff(MICROSECOND, start_time, end_time)")
    dur = (micros.cast("decimal(38,6)") / 1000000)
    return g.where(F.col("end_time") > F.col("start_time")).select(
        "source_file", "record_count", "start_time", "end_time",
        dur.cast("double").alias("duration_seconds"),
        half_up(F.col("record_count") * 1_000_000, micros).alias("records_per_second"))


def quality_score_stats(txn: DataFrame) -> DataFrame:
    r = distinct_transactions(txn).withColumn("_score", quality_score())
    return r.agg(F.avg("_score").alias("avg_quality"), F.min("_score").alias("min_quality"),
                 F.max("_score").alias("max_quality"))


def category_totals(txn: DataFrame) -> DataFrame:
    r = distinct_transactions(txn)
    return r.groupBy("category").agg(exact_sum("amount").alias("total_amount"),
                                     F.count(F.lit(1)).alias("transaction_count")) \
        .orderBy(F.col("total_amount").desc_nulls_last())


def daily_summary(txn: DataFrame) -> DataFrame:
    r = distinct_transactions(txn, None).where(F.col("transaction_date").isNotNull())
    return r.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("transaction_count"),
                                             exact_sum("amount").alias("total_amount"),
                                             exact_avg("amount").alias("avg_amount"))



# ----------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names); the tests compare each report with its statement.

_R_2024 = """WITH r AS (
  SELECT DISTINCT id, name, amount, transaction_date, category, subcategory, customer_id, product_id,
         quantity, unit_price
  FROM txn_records WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')"""
_R_ALL = """WITH r AS (
  SELECT DISTINCT id, name, amount, transaction_date, category, subcategory, customer_id, product_id,
         quantity, unit_price FROM txn_records)"""
_SCORE = """100.0 * ((id IS NOT NULL)::INT + (name IS NOT NULL)::INT + (amount IS NOT NULL)::INT
  + (transaction_date IS NOT NULL)::INT + (category IS NOT NULL)::INT + (subcategory IS NOT NULL)::INT
  + (customer_id IS NOT NULL)::INT + (product_id IS NOT NULL)::INT + (quantity IS NOT NULL)::INT
  + (unit_price IS NOT NULL)::INT) / 10"""
_SUM = "CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE)"

AMOUNT_BANDS_SQL = _R_2024 + """
SELECT id, amount,
  CASE WHEN amount < 50 THEN 'Micro' WHEN amount < 200 THEN 'Pequeno' WHEN amount < 500 THEN 'Médio'
       WHEN amount < 1000 THEN 'Grande' ELSE 'Premium' END AS amount_category,
  CASE WHEN amount < 0 THEN 'NEGATIVE_AMOUNT' WHEN amount = 0 THEN 'ZERO_AMOUNT' ELSE 'VALID_AMOUNT' END
    AS amount_validation
FROM r"""

CALENDAR_ENRICHMENT_SQL = """
SELECT id, transaction_date, landed_at, CAST(dayofweek(transaction_date) AS INTEGER) AS day_of_week,
  CAST(weekofyear(transaction_date) AS INTEGER) AS week_of_year, CAST(quarter(transaction_date) AS INTEGER) AS quarter,
  CASE WHEN month(transaction_date) IN (12, 1, 2) THEN 'Verão' WHEN month(transaction_date) IN (3, 4, 5) THEN 'Outono'
       WHEN month(transaction_date) IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS season,
  CASE WHEN dayofweek(transaction_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekend_indicator,
  CASE WHEN hour(landed_at) BETWEEN 6 AND 11 THEN 'Manhã' WHEN hour(landed_at) BETWEEN 12 AND 17 THEN 'Tarde'
       WHEN hour(landed_at) BETWEEN 18 AND 23 THEN 'Noite' ELSE 'Madrugada' END AS time_period
FROM txn_records WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"""

TRANSACTION_VALIDATION_SQL = """
SELECT source_file, id, amount, transaction_date, """ + _SCORE + """ AS data_quality_score,
  list_filter([CASE WHEN amount < 0 THEN 'NEGATIVE_AMOUNT' END,
               CASE WHEN transaction_date > DATE '2025-01-31' THEN 'FUTURE_DATE' END,
               CASE WHEN id IS NULL THEN 'MISSING_ID' END], lambda x: x IS NOT NULL) AS error_flags,
  CASE WHEN amount < 0 OR transaction_date > DATE '2025-01-31' OR id IS NULL THEN 'INVALID' ELSE 'VALID' END
    AS validation_status
FROM txn_records"""

DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM txn_records"

PRODUCT_POPULARITY_SQL = _R_ALL + """, c AS (SELECT product_id, count(*) AS transaction_count FROM r GROUP BY product_id)
SELECT product_id, transaction_count, CAST(dense_rank() OVER (ORDER BY transaction_count DESC) AS INTEGER)
  AS popularity_rank FROM c"""

_CATEGORY_ORDER = ("amount DESC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST, transaction_date ASC NULLS LAST, "
                   "category ASC NULLS LAST, subcategory ASC NULLS LAST, customer_id ASC NULLS LAST, "
                   "product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST")
_CUSTOMER_ORDER = ("transaction_date ASC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST, amount ASC NULLS LAST, "
                   "category ASC NULLS LAST, subcategory ASC NULLS LAST, customer_id ASC NULLS LAST, "
                   "product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST")

TRANSACTION_WINDOW_METRICS_SQL = _R_2024 + f"""
SELECT id, name, amount, transaction_date, category, subcategory, customer_id, product_id, quantity, unit_price,
  CAST(row_number() OVER (PARTITION BY category ORDER BY {_CATEGORY_ORDER}) AS INTEGER) AS category_rank,
  CASE WHEN count(*) OVER (PARTITION BY category) = 1 THEN 0.0
       ELSE (rank() OVER (PARTITION BY category ORDER BY amount ASC NULLS LAST) - 1)
            / (count(*) OVER (PARTITION BY category) - 1) END AS category_percentile,
  avg(amount) OVER (PARTITION BY customer_id ORDER BY {_CUSTOMER_ORDER}
                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7d,
  amount - avg(amount) OVER (PARTITION BY category) AS amount_vs_category_avg,
  count(*) OVER (PARTITION BY customer_id) AS customer_transaction_count,
  sum(amount) OVER (PARTITION BY customer_id ORDER BY {_CUSTOMER_ORDER}
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS customer_cumulative_amount
FROM r"""

_PROFILES = _R_2024 + """, p AS (
  SELECT customer_id, count(*) AS transaction_frequency, """ + _SUM + """ AS total_spent,
    avg(amount) AS avg_transaction_value, min(transaction_date) AS first_transaction_date,
    max(transaction_date) AS last_transaction_date
  FROM r GROUP BY customer_id),
seg AS (
  SELECT *, CASE WHEN transaction_frequency >= 10 AND total_spent >= 1000 THEN 'Champions'
                 WHEN transaction_frequency >= 5 AND total_spent >= 500 THEN 'Loyal Customers'
                 WHEN transaction_frequency >= 3 AND total_spent >= 200 THEN 'Potential Loyalists'
                 WHEN transaction_frequency >= 2 THEN 'New Customers' ELSE 'At Risk' END AS customer_segment,
    CAST(ntile(5) OVER (ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS value_quintile
  FROM p)"""

CUSTOMER_SEGMENTS_SQL = _PROFILES + """
SELECT customer_id, transaction_frequency, total_spent, avg_transaction_value, first_transaction_date,
  last_transaction_date, customer_segment, value_quintile FROM seg"""

ATTACH_CUSTOMER_SEGMENTS_SQL = _PROFILES + """
SELECT r.id, r.name, r.amount, r.transaction_date, r.category, r.subcategory, r.customer_id, r.product_id, r.quantity,
  r.unit_price, seg.customer_segment, seg.value_quintile, seg.transaction_frequency, seg.total_spent,
  seg.avg_transaction_value
FROM r LEFT JOIN seg ON r.customer_id = seg.customer_id"""

CATEGORY_QUARTILES_SQL = _R_2024 + """
SELECT category, count(amount) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
  quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25) AS iqr
FROM r GROUP BY category"""

_ANOMALIES = _R_2024 + """, s AS (
  SELECT category, avg(amount) AS mean, stddev_samp(amount) AS sd, quantile_cont(amount, 0.25) AS q1,
         quantile_cont(amount, 0.75) AS q3 FROM r GROUP BY category),
a AS (
  SELECT r.*, CASE WHEN s.sd <> 0 AND r.amount IS NOT NULL THEN (r.amount - s.mean) / s.sd END AS amount_z_score,
         s.q1, s.q3, s.q3 - s.q1 AS iqr
  FROM r JOIN s ON r.category IS NOT DISTINCT FROM s.category),
f AS (
  SELECT *, CASE WHEN amount < q1 - 1.5 * iqr OR amount > q3 + 1.5 * iqr THEN 'IQR_OUTLIER'
                 WHEN abs(amount_z_score) > 3 THEN 'Z_SCORE_OUTLIER'
                 WHEN abs(amount_z_score) > 2 THEN 'POTENTIAL_OUTLIER' ELSE 'NORMAL' END AS anomaly_flag
  FROM a)"""

TRANSACTION_ANOMALIES_SQL = _ANOMALIES + """
SELECT id, name, amount, transaction_date, category, subcategory, customer_id, product_id, quantity, unit_price,
  amount_z_score, q1, q3, iqr, anomaly_flag FROM f"""

ANOMALY_SUMMARY_SQL = _ANOMALIES + """
SELECT category, anomaly_flag, count(*) AS record_count,
  CAST(round(avg(CAST(amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS avg_amount,
  CAST(round(avg(CAST(abs(amount_z_score) AS DECIMAL(38,10))), 2) AS DOUBLE) AS avg_z_score
FROM f GROUP BY category, anomaly_flag"""

DAILY_CATEGORY_SUMMARY_SQL = _R_2024 + """, s AS (SELECT *, """ + _SCORE + """ AS score FROM r)
SELECT transaction_date, category, count(*) AS transaction_count, """ + _SUM + """ AS total_amount,
  avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount, stddev_samp(amount) AS amount_stddev,
  count(DISTINCT customer_id) AS unique_customers, avg(score) AS avg_quality_score,
  count(*) FILTER (WHERE score < 80) AS low_quality_records, 'DAILY_CATEGORY_SUMMARY' AS record_type,
  TIMESTAMP '2025-01-31 00:00:00' AS delivery_timestamp
FROM s GROUP BY transaction_date, category"""

_WEEKLY = _R_2024 + """, w AS (
  SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, category,
    """ + _SUM + """ AS weekly_amount, count(*) AS weekly_transactions
  FROM r GROUP BY 1, 2)"""

WEEKLY_TOTALS_SQL = _WEEKLY + " SELECT week_start, category, weekly_amount, weekly_transactions FROM w"

WEEKLY_TRENDS_SQL = _WEEKLY + """, t AS (
  SELECT *, lag(weekly_amount) OVER (PARTITION BY category ORDER BY week_start) AS prev_week_amount,
    lag(weekly_transactions) OVER (PARTITION BY category ORDER BY week_start) AS prev_week_transactions FROM w)
SELECT week_start, category, weekly_amount, weekly_transactions, prev_week_amount, prev_week_transactions,
  CASE WHEN prev_week_amount > 0 THEN (weekly_amount - prev_week_amount) / prev_week_amount * 100 END
    AS amount_growth_pct, 'WEEKLY_TRENDS' AS record_type FROM t"""

TOP_PERFORMERS_SQL = _R_2024 + """, g AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS period_start, category, customer_id, product_id,
    """ + _SUM + """ AS total_amount, count(*) AS transaction_count
  FROM r GROUP BY 1, 2, 3, 4),
k AS (SELECT *, row_number() OVER (PARTITION BY period_start, category
        ORDER BY total_amount DESC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST) AS ranking FROM g)
SELECT 'MONTHLY' AS period_type, period_start, category, customer_id, product_id, total_amount, transaction_count,
  CAST(ranking AS INTEGER) AS ranking, 'TOP_PERFORMERS' AS record_type FROM k WHERE ranking <= 10"""

QUALITY_REPORT_SQL = """WITH t AS (SELECT *, """ + _SCORE + """ AS score FROM txn_records),
a AS (
  SELECT source_file, count(*) AS total_records, count(id) AS id_complete, count(name) AS name_complete,
    count(amount) AS amount_complete, count(transaction_date) AS date_complete,
    count(*) FILTER (WHERE amount >= 0) AS valid_amounts,
    count(*) FILTER (WHERE transaction_date <= DATE '2025-01-31') AS valid_dates,
    avg(score) AS avg_quality_score, min(score) AS min_quality_score, max(score) AS max_quality_score,
    min(landed_at) AS first_processed, max(landed_at) AS last_processed
  FROM t GROUP BY source_file)
SELECT 'TRUSTED' AS processing_layer, *,
  round(id_complete * 100.0 / total_records, 2) AS id_completeness_pct,
  round(name_complete * 100.0 / total_records, 2) AS name_completeness_pct,
  round(amount_complete * 100.0 / total_records, 2) AS amount_completeness_pct,
  round(date_complete * 100.0 / total_records, 2) AS date_completeness_pct,
  round(valid_amounts * 100.0 / total_records, 2) AS amount_validity_pct,
  round(valid_dates * 100.0 / total_records, 2) AS date_validity_pct
FROM a"""

PROCESSING_STATUS_SQL = """
SELECT CAST(landed_at AS DATE) AS processing_date, 'TRUSTED' AS processing_layer, count(*) AS records_processed,
  count(DISTINCT source_file) AS files_processed, avg(""" + _SCORE + """) AS avg_quality,
  min(landed_at) AS first_processing, max(landed_at) AS last_processing
FROM txn_records GROUP BY 1"""

FILE_THROUGHPUT_SQL = """WITH g AS (
  SELECT source_file, count(*) AS record_count, min(landed_at) AS start_time, max(landed_at) AS end_time
  FROM txn_records GROUP BY source_file)
SELECT source_file, record_count, start_time, end_time,
  (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
  round(record_count / ((epoch_us(end_time) - epoch_us(start_time)) / 1e6), 2) AS records_per_second
FROM g WHERE end_time > start_time"""

QUALITY_SCORE_STATS_SQL = _R_2024 + """, s AS (SELECT """ + _SCORE + """ AS score FROM r)
SELECT avg(score) AS avg_quality, min(score) AS min_quality, max(score) AS max_quality FROM s"""

CATEGORY_TOTALS_SQL = _R_2024 + """
SELECT category, """ + _SUM + """ AS total_amount, count(*) AS transaction_count FROM r GROUP BY category"""

DAILY_SUMMARY_SQL = _R_ALL + """
SELECT transaction_date, count(*) AS transaction_count, """ + _SUM + """ AS total_amount, avg(amount) AS avg_amount
FROM r WHERE transaction_date IS NOT NULL GROUP BY transaction_date"""
