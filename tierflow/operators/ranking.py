"""Row positions and running sums within groups that may be huge.

``Window.partitionBy(g).orderBy(...)`` sends every row of a group to one task.
With a handful of categories, or one customer holding a tenth of all rows, that
task holds a large share of the table. :func:`sequence_within` computes the
same row numbers and running sums without that bottleneck:

1. range-partition the rows by (group, order), so every chunk holds a
   contiguous, bounded slice of a group's order (a hot group spans many chunks);
2. number rows and add up running sums within each (group, chunk);
3. aggregate per (group, chunk) -- a table of at most groups x chunks rows --
   and turn it into per-chunk offsets with a window over that small table;
4. write the offsets and add them back with a join, which Spark plans as a
   broadcast if the written table is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.sources.layers import materialize

_CHUNK = "_chunk"


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``cols`` where NULL matches NULL; keeps the left copy of ``cols``."""
    r = right
    renamed = {c: f"_r_{c}" for c in cols}
    for c, n in renamed.items():
        r = r.withColumnRenamed(c, n)
    cond = None
    for c, n in renamed.items():
        term = left[c].eqNullSafe(r[n])
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("null_safe_join needs at least one column")
    return left.join(r, cond, how).drop(*renamed.values())


def sequence_within(df: DataFrame, group_cols: list[str], order: list[Column],
                    sums: dict[str, Column] | None = None, position: str = "position",
                    group_size: str | None = None, stage: bool = True) -> DataFrame:
    """Add ``position`` (1, 2, ... in ``order`` within each group) and, for every
    ``name: expr`` of ``sums``, ``name`` = running sum of the non-NULL values of
    ``expr`` up to the row and ``name + '_n'`` = how many there were.

    ``order`` must be total within a group (add tie-breakers). With
    ``group_size`` the group's row count is added too. ``group_cols`` may be
    empty (one global order). With ``stage`` the numbered rows are written to
    the shared folder once, so the result can be reused without recomputation.
    """
    sums = sums or {}
    group_order = [F.col(g).asc_nulls_last() for g in group_cols]
    ranged = df.repartitionByRange(*group_order, *order)
    parts = [*group_cols, _CHUNK]
    if sums:
        ranged = ranged.withColumn(_CHUNK, F.spark_partition_id())
        w = Window.partitionBy(*parts).orderBy(*order)
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = ranged.withColumn("_local_pos", F.row_number().over(w))
        for name, expr in sums.items():
            local = (local.withColumn(f"_v_{name}", expr)
                     .withColumn(f"_local_{name}", F.sum(f"_v_{name}").over(running))
                     .withColumn(f"_local_{name}_n", F.count(f"_v_{name}").over(running)))
    else:
        # Positions only: sort each chunk and number its rows in that order; no
        # second shuffle. A row's position in its (group, chunk) is its distance
        # from the chunk's first row of that group.
        local = (ranged.sortWithinPartitions(*group_order, *order)
                 .withColumn(_CHUNK, F.spark_partition_id())
                 .withColumn("_row", F.monotonically_increasing_id()))

    if stage:
        local = materialize(local, "sequence")

    chunk_aggs = [F.count(F.lit(1)).alias("_rows")]
    if not sums:
        chunk_aggs.append(F.min("_row").alias("_first_row"))
    for name in sums:
        chunk_aggs += [F.sum(f"_v_{name}").alias(f"_tot_{name}"), F.count(f"_v_{name}").alias(f"_tot_{name}_n")]
    sizes = local.groupBy(*parts).agg(*chunk_aggs)
    before = Window.partitionBy(*group_cols).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off_pos", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    for name in sums:
        offsets = (offsets.withColumn(f"_off_{name}", F.sum(f"_tot_{name}").over(before))
                   .withColumn(f"_off_{name}_n", F.coalesce(F.sum(f"_tot_{name}_n").over(before), F.lit(0))))
    if group_size:
        offsets = offsets.withColumn(group_size, F.sum("_rows").over(Window.partitionBy(*group_cols)))
    keep = ["_off_pos", *[f"_off_{n}" for n in sums], *[f"_off_{n}_n" for n in sums]]
    if not sums:
        keep.append("_first_row")
    if group_size:
        keep.append(group_size)
    offsets = offsets.select(*parts, *keep)
    if stage:  # once written, its size is known when the join is planned
        offsets = materialize(offsets, "offsets")

    joined = null_safe_join(local, offsets, parts)
    if not sums:
        joined = joined.withColumn("_local_pos", F.col("_row") - F.col("_first_row") + 1)
    out = joined.withColumn(position, (F.col("_off_pos") + F.col("_local_pos")).cast("long"))
    for name in sums:
        total = F.col(f"_off_{name}_n") + F.col(f"_local_{name}_n")
        value = F.coalesce(F.col(f"_off_{name}"), F.lit(0)) + F.coalesce(F.col(f"_local_{name}"), F.lit(0))
        out = (out.withColumn(name, F.when(total > 0, value))
               .withColumn(f"{name}_n", total.cast("long")))
    drop = [_CHUNK, "_local_pos", "_off_pos", "_row", "_first_row"]
    for name in sums:
        drop += [f"_v_{name}", f"_local_{name}", f"_local_{name}_n", f"_off_{name}", f"_off_{name}_n"]
    return out.drop(*drop)


def ntile_from_position(position: Column, total: Column, n: int) -> Column:
    """``ntile(n)`` from a 1-based position and the row count: groups whose sizes
    differ by at most one, larger groups first."""
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((position - 1 - big) / F.greatest(q, F.lit(1))) + 1).cast("int")
