"""Date reading by an ordered list of formats, the first real calendar date winning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# Formats tried when a date text is repaired, in order of preference.
REPAIR_FORMATS = (
    "yyyy-M-d", "M-d-yyyy", "d-M-yyyy", "M/d/yyyy", "d/M/yyyy", "M.d.yyyy", "d.M.yyyy",
    "MMM d, yyyy",
)

# Formats the catalog accepts when it labels a text column as a date.
CATALOG_FORMATS = ("yyyy-M-d", "M-d-yyyy", "d-M-yyyy", "M/d/yyyy", "d/M/yyyy", "d.M.yyyy", "MMM d, yyyy")


def parse_with(c: Column, fmt: str) -> Column:
    """Date when the trimmed text is a real calendar date in ``fmt``, else null."""
    return F.try_to_date(strip_ws(c), fmt)


def first_date(c: Column, formats=REPAIR_FORMATS) -> Column:
    """The date read by the first format that gives a real calendar date."""
    return F.coalesce(*[parse_with(c, f) for f in formats])


def first_format(c: Column, formats=REPAIR_FORMATS) -> Column:
    """Name of the first format that reads the value, or null."""
    out = F.lit(None).cast("string")
    for f in reversed(formats):
        out = F.when(parse_with(c, f).isNotNull(), F.lit(f)).otherwise(out)
    return out


def us_date(c: Column, formats=REPAIR_FORMATS) -> Column:
    """The value rewritten as MM/dd/yyyy, or kept unchanged when no format reads it."""
    return F.coalesce(F.date_format(first_date(c, formats), "MM/dd/yyyy"), c)
