"""The bank and employer lookup tables: full reloads and a log of incremental loads."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.plans.banks import BANK_KEYS, current_banks, merge_banks, stage_banks
from tierflow.plans.employers import conform_feeds, consolidate_employers, merge_employers, read_feeds
from tierflow.session import run_folder
from tierflow.sources.layers import materialize, read_current, read_table, write_version

BANK_LOOKUP_KEYS, EMPLOYER_LOOKUP_KEYS = ["segmento", "cnpj"], ["employer_sk"]


def key_fault(keys: list[str]):
    """Why a row can't be found by its key, or NULL."""
    return F.coalesce(*[F.when(F.col(k).isNull() | (F.col(k) == ""), F.concat(F.lit(k), F.when(F.col(k).isNull(), " is missing").otherwise(" is empty")))
                        for k in keys])


def reload_lookup(rows: DataFrame, keys: list[str], table_path: str, refused_path: str, name: str) -> DataFrame:
    """Replace the whole content of a lookup table, and return a row that says what became of the rows.

    Rows whose key is incomplete go to the table at ``refused_path``, with the reason. Both tables are versioned:
    stream joins read the last complete version until the next one is, and a second reload gives the same rows.
    """
    spark = rows.sparkSession
    judged = materialize(rows.withColumn("reason", key_fault(keys)), f"reload-{name}")
    loaded = spark.read.parquet(write_version(judged.where("reason is null").drop("reason"), table_path))
    refused = spark.read.parquet(write_version(judged.where("reason is not null"), refused_path))
    counts = loaded.agg(F.count(F.lit(1)).alias("rows_loaded"), F.max("data_atualizacao").alias("latest_update"))
    return judged.agg(F.count(F.lit(1)).alias("rows_offered")).join(counts).join(refused.agg(F.count(F.lit(1)).alias("rows_refused"))).select(
        F.lit(name).alias("table_name"), "rows_offered", "rows_loaded", "rows_refused", "latest_update")


def reload_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty and reload both tables from the merged registry and feeds."""
    root = run_folder(spark, "lookups")
    banks = current_banks(read_table(spark, data_dir, "bank_registry"))
    employers = merge_employers(None, consolidate_employers(conform_feeds(read_feeds(spark, data_dir))))
    return reduce(DataFrame.unionByName, (
        reload_lookup(rows, keys, f"{root}/{name}", f"{root}/{name}_refused", name)
        for name, rows, keys in (("bancos", banks, BANK_LOOKUP_KEYS), ("empregados", employers, EMPLOYER_LOOKUP_KEYS))))


def load_batches(staged: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], keys: list[str], table_path: str, name: str) -> DataFrame:
    """Merge staged rows month by month into a versioned table and log what each load did.

    The merge of each load takes only rows newer than the table's latest update, as
    all of a later month are, and writes the table's next version. Inserted are the keys that the table lacked;
    a row whose key is incomplete never matches, so each counts as inserted.
    """
    spark, log = staged.sparkSession, []
    staged = materialize(staged.withColumn("_month", F.trunc("data_atualizacao", "month")), f"staged-{name}")
    complete = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))
    for (month,) in sorted(staged.select("_month").distinct().collect()):  # one for each month of loads
        batch = staged.where(F.col("_month") == F.lit(month)).drop("_month")
        before = read_current(spark, table_path)
        after = spark.read.parquet(write_version(merge(before, batch), table_path))
        named = batch.where(complete).select(*keys).distinct()
        known = before.where(complete).select(*keys, F.lit(1).alias("_known")) if before is not None else named.select("*", F.lit(1).alias("_known")).limit(0)
        counts = named.join(known, keys, "left").agg(F.count_if(F.col("_known").isNull()).alias("i"), F.count("_known").alias("u")).join(
            batch.agg(F.count(F.lit(1)).alias("n"), F.count_if(~complete).alias("k"))).join(
            after.agg(F.count(F.lit(1)).alias("a"), F.max("data_atualizacao").alias("m"))).first()
        log.append((name, month, counts.n, counts.i + counts.k, counts.u, counts.a, counts.m))
    return spark.createDataFrame(log, "table_name string, batch_month date, rows_read long, rows_inserted long, rows_updated long, rows_after long, high_water_mark timestamp")


def incremental_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "load_log")
    employers = consolidate_employers(conform_feeds(read_feeds(spark, data_dir)))
    return load_batches(stage_banks(read_table(spark, data_dir, "bank_registry")), merge_banks, BANK_KEYS, f"{root}/bancos", "bancos").unionByName(
        load_batches(employers, merge_employers, ["employer_sk"], f"{root}/empregados", "empregados"))
