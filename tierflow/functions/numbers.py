"""Strict number parsing from text.

``try_cast`` alone is too lenient for landing files (it trims, accepts '12d'
and 'Infinity'), so every parser first checks the text against a pattern and
only then casts. Values that do not fit become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions._cache import reusable

from tierflow.functions.text import _col, clean_text

_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _guarded(c: Column, pattern: str, dtype: str) -> Column:
    return F.when(c.rlike(pattern), c.try_cast(dtype))


@reusable
def parse_int(c: Column | str, dtype: str = "int", clean: bool = True) -> Column:
    """Optional sign and digits give that integer; anything else (``2003.0``, ``1.234``) is NULL.

    Out-of-range values are NULL too.
    """
    c = clean_text(c) if clean else _col(c)
    return _guarded(c, _INT, dtype)


@reusable
def parse_int_point_zero(c: Column | str, dtype: str = "int", clean: bool = True) -> Column:
    """Digits, optionally followed by '.0' (``1990.0``), give that integer; else NULL."""
    c = clean_text(c) if clean else _col(c)
    return F.when(c.rlike(r"^[0-9]+(\.0)?$"), F.regexp_replace(c, r"\.0$", "").try_cast(dtype))


@reusable
def parse_decimal(c: Column | str, dtype: str = "double", clean: bool = True) -> Column:
    """A decimal number written with a point; anything else is NULL."""
    c = clean_text(c) if clean else _col(c)
    return _guarded(c, _DECIMAL, dtype)


@reusable
def parse_locale_decimal(c: Column | str, dtype: str = "double", clean: bool = True) -> Column:
    """Decimal comma with thousands points: delete '.', turn ',' into '.', then parse.

    '1.234,56' gives 1234.56, '17,96' gives 17.96 and '4.5' gives 45.0.
    """
    c = F.translate(F.replace(clean_text(c) if clean else _col(c), F.lit("."), F.lit("")), ",", ".")
    return _guarded(c, _DECIMAL, dtype)


@reusable
def parse_point_decimal_strict(c: Column | str, dtype: str = "double") -> Column:
    """Unclean text with a decimal point and an optional leading '-'; else NULL ('12,50' is NULL)."""
    c = _col(c)
    return _guarded(c, r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$", dtype)


@reusable
def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half up at ``scale`` decimals from the exact decimal value of ``c``."""
    return F.round(_col(c).cast("decimal(38,18)"), scale).cast("double")


@reusable
def exact_sum(c: Column | str) -> Column:
    """Sum of doubles through a wide decimal, so the result does not depend on row order."""
    return F.sum(_col(c).cast("decimal(38,10)")).cast("double")


@reusable
def exact_avg(c: Column | str) -> Column:
    """Mean through a wide decimal (order-independent)."""
    return F.avg(_col(c).cast("decimal(38,10)")).cast("double")
