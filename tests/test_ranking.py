"""Positions and running sums within a hot group equal plain window results,
and the hot group is spread over several chunks instead of one task."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tierflow.operators.ranking import ntile_from_position, sequence_within


def test_hot_group_positions_and_running_sums(spark):
    # Made-up rows: key 'hot' holds 90% of them, with repeated order values and NULLs.
    n = 20000
    df = (spark.range(n)
          .withColumn("g", F.when(F.col("id") % 10 != 0, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")))
          .withColumn("g", F.when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.col("g")))
          .withColumn("v", F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 1000))
          .withColumn("o", (F.col("id") * 31) % 977))
    order = [F.col("o").asc_nulls_last(), F.col("id").asc()]
    seq = sequence_within(df, ["g"], order, sums={"run": F.col("v").cast("decimal(20,0)")},
                          position="pos", group_size="size").select("id", "pos", "run", "run_n", "size")
    w = Window.partitionBy("g").orderBy(*order)
    ref = df.select("id",
                    F.row_number().over(w).alias("pos"),
                    F.sum(F.col("v").cast("decimal(20,0)")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                    F.count("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_n"),
                    F.count(F.lit(1)).over(Window.partitionBy("g")).alias("size"))
    got = {r["id"]: (r["pos"], r["run"], r["run_n"], r["size"]) for r in seq.collect()}
    exp = {r["id"]: (r["pos"], r["run"], r["run_n"], r["size"]) for r in ref.collect()}
    assert got == exp


def test_hot_group_spans_several_chunks(spark):
    # Small data would be merged into one partition by adaptive execution (it
    # targets 64 MB partitions); without merging, the range split is visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(20000).withColumn("g", F.lit("hot")).withColumn("o", F.col("id") % 500)
        seq = sequence_within(df, ["g"], [F.col("o"), F.col("id")], position="pos", stage=False)
        ranged = df.repartitionByRange(F.col("g").asc_nulls_last(), F.col("o"), F.col("id")) \
            .withColumn("_chunk", F.spark_partition_id())
        assert ranged.select("_chunk").distinct().count() > 1
        assert sorted(r[0] for r in seq.select("pos").collect()) == list(range(1, 20001))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_ntile_from_position_matches_ntile(spark):
    for total in (1, 2, 4, 5, 7, 13, 101):
        df = spark.range(1, total + 1).withColumnRenamed("id", "pos")
        got = [r[0] for r in df.select(ntile_from_position(F.col("pos"), F.lit(total), 5)).orderBy("pos").collect()]
        exp = [r[0] for r in df.select(F.ntile(5).over(Window.orderBy("pos"))).collect()]
        assert got == exp, total


def test_positions_only_path_over_several_chunks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Made-up rows: one hot group and small ones, order values with ties broken by id.
        df = (spark.range(12000).withColumn("g", F.when(F.col("id") % 5 == 0, F.lit("a")).otherwise(F.lit("hot")))
              .withColumn("o", (F.col("id") * 17) % 301))
        order = [F.col("o").desc(), F.col("id").asc()]
        got = {r["id"]: r["pos"] for r in sequence_within(df, ["g"], order, position="pos").collect()}
        w = Window.partitionBy("g").orderBy(*order)
        exp = {r["id"]: r["pos"] for r in df.select("id", F.row_number().over(w).alias("pos")).collect()}
        assert got == exp
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
