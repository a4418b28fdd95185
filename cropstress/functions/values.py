"""Missing-value and clamping rules as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col) -> Column:
    """True for null or NaN."""
    c = _c(col)
    return c.isNull() | F.isnan(c)


def nan_to_null(col) -> Column:
    """NaN becomes null; Spark orders NaN above every number, so remove it before
    any comparison."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def missing_as_zero(col) -> Column:
    """Null or NaN read as 0.0."""
    return F.coalesce(F.nanvl(_c(col), F.lit(None).cast("double")), F.lit(0.0))


def clamp_non_negative(col) -> Column:
    """The larger of 0 and the value; null stays null."""
    c = _c(col)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def precip_reading(col) -> Column:
    """Precipitation as the metric job reads it: missing as 0, negatives as 0."""
    return clamp_non_negative(missing_as_zero(col))


def reading(variable_col, value_col, clamp_variable: str = "precip") -> Column:
    """Value read with missing as 0, and clamped at 0 for ``clamp_variable``."""
    v = missing_as_zero(value_col)
    return F.when(_c(variable_col) == F.lit(clamp_variable), clamp_non_negative(v)).otherwise(v)
