"""Exact decimal means and rounding (half away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, scale: int, precision: int = 10) -> Column:
    """Round a decimal half away from zero and fix its type to decimal(precision, scale)."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def mean_half_up(c, scale: int, precision: int = 10) -> Column:
    """Aggregate: sum of non-NULL values / their count, rounded half away from zero; NULL if none.

    Spark's ``avg`` of a decimal first rounds to a fixed scale, which can move a half-way
    case; the exact quotient avoids that.
    """
    c = F.col(c) if isinstance(c, str) else c
    n = F.count(c)
    return F.when(n > 0, F.round(F.sum(c) / n, scale)).cast(f"decimal({precision},{scale})")
