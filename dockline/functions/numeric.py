"""Rounding that behaves the same on every engine the reports are checked against."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    The value is scaled, rounded to a whole number and scaled back, so a double
    such as 1.005 (stored just below 1.005) rounds to 1.0 rather than to the
    1.01 its decimal spelling suggests.
    """
    if places == 0:
        return F.round(col.cast("double"), 0)
    scale = 10.0**places
    return F.round(col.cast("double") * F.lit(scale), 0) / F.lit(scale)


def clear_negative_zero(col: Column) -> Column:
    """Turn -0.0 into 0.0 (IEEE addition of +0.0 drops the sign of zero)."""
    return col + F.lit(0.0)
