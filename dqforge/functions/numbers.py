"""Rounding and share helpers used by every reported figure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(c: Column, places: int = 2) -> Column:
    """Round half to even on the decimal value, as reports show it.

    The value is first scaled and rounded to six places, so a figure whose exact
    decimal value is a tie (31.315) but whose binary value falls just short
    (31.314999999999998) still rounds as a tie.
    """
    scale = 10.0 ** places
    return F.bround(F.round(c.cast("double") * scale, 6), 0) / scale


def share(count: Column, total: Column) -> Column:
    """100 * count / total, unrounded; 0 for an empty table."""
    return F.coalesce(F.try_divide(count.cast("double") * 100.0, total.cast("double")), F.lit(0.0))


def percentage(count: Column, total: Column) -> Column:
    """Share of all rows rounded to two decimals, ties to even."""
    return round_even(share(count, total), 2)
