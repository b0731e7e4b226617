"""Masking of personal data in texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _WS, CATALOG_EMAIL, CATALOG_PHONE, CATALOG_SSN, CHECK_CARD, ascii_pattern, has_match

#: What is masked, in this order, and by which label.
LABELS = (
    (CATALOG_EMAIL, "[EMAIL]"),
    (CHECK_CARD, "[CARD]"),
    (CATALOG_SSN, "[SSN]"),
    (CATALOG_PHONE, "[PHONE]"),
    (ascii_pattern(r"\b\d{3}[-.]\d{4}\b"), "[PHONE]"),
)


def widened(pattern: str) -> str:
    """A pattern for the matches of another, widened to the white space around them and joined where they then overlap.

    It can only begin after white space, so a long word is searched once and not from each of its letters.
    """
    part = f"[^{_WS}]*?(?:{pattern})"
    return f"(?<![^{_WS}]){part}(?:{part})*+[^{_WS}]*+"


def masked(value: Column) -> Column:
    """The text with emails, card numbers, social security numbers and phone numbers replaced by labels; all else stays."""
    for pattern, label in LABELS:
        value = F.when(has_match(value, pattern), F.regexp_replace(value, widened(pattern), F.lit(label).cast("string"))).otherwise(value)
    return value
