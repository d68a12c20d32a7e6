"""Incremental loads: high-water marks, upserts and insert-if-absent.

All of them are joins and aggregations, so they scale with the data: the
latest row per key is picked with one ``max(struct(...))`` aggregation (partial
aggregation runs before the shuffle, so a hot key costs no more than a cold one)
instead of a window that would gather a key's rows into one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The floor of the high-water mark when the target is empty.
FLOOR = _dt.datetime(1900, 1, 1)


def rows_since(source: DataFrame, mark: Column | _dt.datetime | None, ts: str) -> DataFrame:
    """Rows of ``source`` strictly newer than ``mark`` (floored at 1900-01-01)."""
    if mark is None:
        mark = FLOOR
    if not isinstance(mark, Column):
        mark = F.lit(mark).cast("timestamp")
    return source.where(F.col(ts) > F.greatest(mark, F.lit(FLOOR).cast("timestamp")))


def latest_mark(target: DataFrame | None, ts: str) -> _dt.datetime:
    """The target's latest ``ts``, or the floor when it is empty or absent.

    One small aggregation job; its single value parameterises the next scan, so
    the source filter is pushed down to the file scan.
    """
    if target is None:
        return FLOOR
    value = target.agg(F.max(ts)).first()[0]
    return max(value, FLOOR) if value is not None else FLOOR


def latest_per_key(source: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), then by the other
    columns in their order. Rows with a NULL key column are each kept as they are."""
    cols = source.columns
    rest = [c for c in cols if c not in keys and c not in order]
    has_null_key = F.lit(False)
    for k in keys:
        has_null_key = has_null_key | F.col(k).isNull()
    keyed = source.where(~has_null_key)
    unkeyed = source.where(has_null_key)
    best = (keyed.groupBy(*keys)
            .agg(F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
            .select(*cols))
    return best.unionByName(unkeyed)


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
                 order: list[str]) -> DataFrame:
    """Update matching keys and insert new ones; nothing is deleted.

    The latest source row per key (by ``order``) wins; target rows whose key the
    source does not hold are kept, and so are rows with a NULL key column (they
    never match).
    """
    winners = latest_per_key(source, keys, order)
    if target is None:
        return winners
    target = target.select(*source.columns)
    kept = target.join(winners.select(*keys).where(
        F.lit(True) if not keys else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))).distinct(),
        keys, "left_anti")
    return kept.unionByName(winners)


def insert_if_absent(target: DataFrame | None, source: DataFrame, keys: list[str],
                     order: list[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: per key the first source row (by
    ``order``, NULL first) is inserted unless the target already holds the key.
    Rows with a NULL key column are not inserted."""
    cols = source.columns
    rest = [c for c in cols if c not in keys and c not in order]
    keyed = source.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    first = (keyed.groupBy(*keys)
             .agg(F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first"))
             .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest])
             .select(*cols))
    if target is None:
        return first
    target = target.select(*cols)
    return target.unionByName(first.join(target.select(*keys), keys, "left_anti"))
