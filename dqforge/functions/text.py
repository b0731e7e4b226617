"""Text expressions shared by the checks, the catalog inference and the repair jobs.

Every helper returns a JVM-side Column expression, so it stays inside whole-stage
codegen. Patterns use ASCII character classes and explicit ASCII word boundaries,
because Java's ``\\b`` counts accented letters as word characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The null-like tokens a delimited-text reader turns into missing values (the
# pandas defaults): compared whole and case-sensitively.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Unicode white space as Python's str.isspace() defines it.
_WS = "\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
BLANK_RE = f"^[{_WS}]+$"

_WORD = "A-Za-z0-9_"
_BOUNDARY = f"(?:(?<=[{_WORD}])(?![{_WORD}])|(?<![{_WORD}])(?=[{_WORD}]))"


def ascii_pattern(pattern: str) -> str:
    """Rewrite ``\\b`` and ``\\d`` in a pattern into explicit ASCII classes."""
    return pattern.replace("\\b", _BOUNDARY).replace("\\d", "[0-9]")


# A word boundary next to a digit is simply "no word character on the other side".
_NOT_AFTER_WORD = f"(?<![{_WORD}])"
_NOT_BEFORE_WORD = f"(?![{_WORD}])"

# Patterns of the catalog inference (sensitive and encoded columns, units).
CATALOG_EMAIL = ascii_pattern(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b")
CATALOG_PHONE = ascii_pattern(r"\(?\d{3}\)?[\s.-]?\d{3}[\s.-]?\d{4}")
CATALOG_SSN = _NOT_AFTER_WORD + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _NOT_BEFORE_WORD
CATALOG_ENCODED = r"^[A-Za-z0-9+/=]{8,}\z"
# A unit after any character that is no part of a word: see has_unit.
CATALOG_UNITS = r"\W(?:m(?:eter|ile)?|k[gm]|cm|ft|lbs|inches)(?!\w)"

# Patterns of the profile checks on flagged columns.
CHECK_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}"
CHECK_CARD = _NOT_AFTER_WORD + r"[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}" + _NOT_BEFORE_WORD
CHECK_PHONE = _NOT_AFTER_WORD + r"[0-9]{3}[-.]?[0-9]{3}[-.]?[0-9]{4}" + _NOT_BEFORE_WORD
CHECK_HEX = r"^[A-Fa-f0-9]{32,}\z"
CHECK_BASE64 = r"^[A-Za-z0-9+/]{32,}={0,2}\z"

# Currency: symbols anywhere, or a number beside a currency code or word.
CURRENCY_SYMBOLS = "$€£¥₹"
_MONEY_WORDS = "usd|eur|gbp|jpy|inr|dollars?|euros?|pounds?|rupees?|yen"
# Tells whether a text holds an amount, not where it ends: one digit beside the word is enough. It starts at symbols and digits only and
# looks at the letter next to them first, so long texts and long numbers take little time.
CURRENCY_VALUE = (
    f"(?i)[{CURRENCY_SYMBOLS}0-9](?:(?<=[{CURRENCY_SYMBOLS}])"
    f"|,* ?(?=[degijpruy])(?:{_MONEY_WORDS})(?![a-z])"
    f"|(?<=[denoprsy ][0-9])(?<=(?<![a-z])(?:{_MONEY_WORDS}) ?[0-9]))"
)

# Money text with grouped thousands, after symbols are removed.
MONEY_FORMAT = r"^[0-9]{1,3}(,[0-9]{3})*(\.[0-9]{2})?\z"
MONEY_SYMBOLS = "$€£₹"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def has_match(c: Column, pattern: str) -> Column:
    """``c rlike pattern``, skipping the regex when a cheap necessary condition fails.

    Email patterns need an '@', the other personal-data patterns a digit. The money pattern has its own.
    Long free-text values rarely pass the guard, so most never reach the regex.
    """
    if pattern == CURRENCY_VALUE:
        return c.rlike(pattern)
    if "@" in pattern:
        return c.contains("@") & c.rlike(pattern)
    if "[0-9]" in pattern:
        return c.rlike("[0-9]") & c.rlike(pattern)
    return c.rlike(pattern)


def has_unit(c: Column) -> Column:
    """Whether a text carries a unit of measure as a word of its own."""
    return F.concat(F.lit(" "), F.lower(c)).rlike(CATALOG_UNITS)


def qcol(name: str) -> Column:
    """Column by exact name, safe for dots, spaces and brackets."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_name(name: str) -> str:
    """Trim a header and collapse inner white-space runs into one space."""
    return re.sub(r"\s+", " ", name.strip())


def clean_name_expr(c: Column) -> Column:
    """Column form of :func:`clean_name`."""
    return F.regexp_replace(F.regexp_replace(c, f"[{_WS}]+", " "), f"^ | $", "")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^[{_WS}]+|[{_WS}]+$", "")


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType))


def is_number(dtype: T.DataType) -> bool:
    return is_integral(dtype) or is_fractional(dtype)


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """Null, a NaN float, or a text equal to one of the null tokens."""
    if is_text(dtype):
        return c.isNull() | c.isin(*NULL_TOKENS)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(c: Column, dtype: T.DataType) -> Column:
    """The value with missing values turned into null (NaN and -0.0 made canonical)."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c + F.lit(0.0))
    if is_text(dtype):
        return F.when(~c.isin(*NULL_TOKENS), c)
    return c


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Render a value as text: integers as digits, doubles in plain decimal with a fraction."""
    if is_text(dtype):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        d = c.cast("double")
        s = d.cast("string")
        plain = F.regexp_replace(
            s.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?)0+$", "$1"
        )
        plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
        return F.when(s.contains("E"), F.coalesce(plain, s)).otherwise(s)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")
