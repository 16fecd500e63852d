"""Numeric expressions. Throughout the library, NaN and infinity are treated as missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(*names: str) -> Column:
    """Check that every named column is finite, using range comparisons that allow predicate pushdown."""
    predicates = (
        f"{name} IS NOT NULL AND {name} > double('-inf') AND {name} < double('inf')"
        for name in names
    )
    return F.expr(" AND ".join(predicates))


def finite(name: str) -> Column:
    """Replace NaN and infinity with null in the named column."""
    return F.when(is_finite(name), F.col(name)).alias(name)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null when the denominator is 0."""
    return F.try_divide(numerator, denominator)


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def travel_budget(
    threshold_minutes: float, waiting_minutes: str = "waiting_minutes"
) -> Column:
    """Return the minutes available for travel after subtracting the waiting allowance from the threshold."""
    return F.lit(float(threshold_minutes)) - F.col(waiting_minutes)


def range_start(name: str, first_id: int, width: int) -> Column:
    """Return the start of the half-open range containing an id. Ranges are aligned to ``first_id``."""
    return F.expr(f"{name} - pmod({name} - ({first_id}L), {width})")
