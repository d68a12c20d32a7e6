"""Declarative data-quality checks evaluated in one pass over a table.

A suite is a list of :class:`Check`. Every row-level check of a suite becomes
one conditional count inside a single aggregation, so a suite of fifty checks
costs one scan (with partial aggregation before the shuffle), not fifty. Type
checks read the schema only. The report has one row per check: ``check``,
``column_name`` (NULL for the table as a whole), ``failures``, ``passed`` and
``severity``. Text is compared with number ranges by its digits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


@dataclass(frozen=True)
class Check:
    """One declared test.

    ``kind`` is 'not_null', 'accepted_values', 'regex', 'between', 'type' or
    'row_count'. ``severity`` 'error' makes :func:`enforce` fail the load;
    'warning' only reports.
    """

    kind: str
    column: str | None = None
    values: tuple = ()
    pattern: str | None = None
    low: float | None = None
    high: float | None = None
    dtype: str = "integer"
    severity: str = "error"
    name: str = field(default="")


def not_null(col: str, **kw) -> Check:
    return Check("not_null", col, **kw)


def accepted_values(col: str, values, **kw) -> Check:
    return Check("accepted_values", col, values=tuple(values), **kw)


def regex(col: str, pattern: str, **kw) -> Check:
    return Check("regex", col, pattern=pattern, **kw)


def between(col: str, low=None, high=None, **kw) -> Check:
    return Check("between", col, low=low, high=high, **kw)


def of_type(col: str, dtype: str = "integer", **kw) -> Check:
    return Check("type", col, dtype=dtype, **kw)


def row_count(low=1, high=None, **kw) -> Check:
    return Check("row_count", None, low=low, high=high, **kw)


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_number(value) -> str:
    return repr(float(value)) if isinstance(value, float) else str(int(value))


def _failure_sql(df: DataFrame, chk: Check) -> str:
    """SQL text of the aggregate that counts a check's failures.

    Suites are built as SQL text so a whole suite costs one expression parse,
    not one JVM call per function.
    """
    c = f"`{chk.column}`" if chk.column is not None else None
    if chk.kind == "not_null":
        return f"count_if({c} IS NULL)"
    if chk.kind == "accepted_values":
        values = ", ".join(_sql_text(str(v)) for v in chk.values)
        return f"count_if(NOT ({c} IN ({values})))"
    if chk.kind == "regex":
        return f"count_if(NOT (CAST({c} AS STRING) RLIKE {_sql_text(chk.pattern)}))"
    if chk.kind == "between":
        if isinstance(df.schema[chk.column].dataType, T.StringType):
            c = f"try_cast(regexp_replace({c}, '[^0-9]', '') AS DOUBLE)"
        conds = []
        if chk.low is not None:
            conds.append(f"{c} < {_sql_number(chk.low)}")
        if chk.high is not None:
            conds.append(f"{c} > {_sql_number(chk.high)}")
        return f"count_if({' OR '.join(conds) or 'false'})"
    if chk.kind == "row_count":
        conds = []
        if chk.low is not None:
            conds.append(f"count(1) < {_sql_number(chk.low)}")
        if chk.high is not None:
            conds.append(f"count(1) > {_sql_number(chk.high)}")
        return f"CASE WHEN {' OR '.join(conds) or 'false'} THEN 1 ELSE 0 END"
    if chk.kind == "type":
        dtype = df.schema[chk.column].dataType
        ok = isinstance(dtype, _INTEGER_TYPES) if chk.dtype == "integer" else dtype.simpleString() == chk.dtype
        return "0" if ok else "1"
    raise ValueError(f"unknown check kind {chk.kind!r}")


def run_checks(df: DataFrame, suite: list[Check]) -> DataFrame:
    """Evaluate ``suite`` over ``df`` in one aggregation; one report row per check."""
    one = df.agg(*[F.expr(f"CAST({_failure_sql(df, chk)} AS BIGINT) AS f{i}") for i, chk in enumerate(suite)])
    structs = ", ".join(
        f"named_struct('check', {_sql_text(chk.kind)}, 'column_name', {'CAST(NULL AS STRING)' if chk.column is None else _sql_text(chk.column)}, "
        f"'failures', f{i}, 'severity', {_sql_text(chk.severity)})"
        for i, chk in enumerate(suite))
    report = one.selectExpr(f"inline(array({structs}))")
    return report.selectExpr("check", "column_name", "failures", "failures = 0 AS passed", "severity")


class ChecksFailed(RuntimeError):
    """Raised when an error-severity check of a suite fails."""


def enforce(report: DataFrame, what: str = "table") -> DataFrame:
    """Fail with :class:`ChecksFailed` when an error-severity check failed.

    The report is tiny (one row per check), so it is collected.
    """
    rows = report.collect()
    failed = [r for r in rows if not r["passed"] and r["severity"] == "error"]
    if failed:
        listing = ", ".join(f"{r['check']}({r['column_name'] or 'table'})={r['failures']}" for r in failed)
        raise ChecksFailed(f"{what}: {len(failed)} check(s) failed: {listing}")
    return report


def primary_key_report(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Rows, rows with a NULL key column and distinct non-NULL keys held by more
    than one row. Two aggregations: per key, then over the per-key counts."""
    null_cond = F.lit(False)
    for k in keys:
        null_cond = null_cond | F.col(k).isNull()
    per_key = (df.withColumn("_null", null_cond)
               .groupBy(*keys, "_null").agg(F.count(F.lit(1)).alias("_n")))
    out = per_key.agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("null_keys"),
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("duplicate_keys"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("null_keys"), F.lit(0)).cast("long").alias("null_keys"),
        F.col("duplicate_keys").cast("long").alias("duplicate_keys"),
    ).withColumn("passed", (F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0))
