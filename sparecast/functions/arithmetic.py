"""Null-aware arithmetic and aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller differences are floating-point noise and must not affect threshold comparisons.
TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so they do not propagate into aggregates."""
    return F.when(F.abs(value) < math.inf, value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100


def row_count() -> Column:
    """Aggregate: count the rows."""
    return F.count(F.lit(1))


def total(value: Column | str) -> Column:
    """Aggregate: sum the values, returning 0 instead of null when there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def share(condition: Column) -> Column:
    """Aggregate: return the fraction of rows where the condition is true, ignoring nulls."""
    return F.avg(condition.cast("int"))


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: check for more than one distinct value. Unlike variance, this is unaffected by rounding error."""
    return F.min(value) < F.max(value)
