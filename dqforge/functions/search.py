"""Count the texts that hold a pattern, for many columns and patterns in one pass over the rows.

Java's regular expressions try a pattern anew at every character. Arrow's read a text once, whatever the pattern, so long notes
cost little and no text takes more time than its length. They know no lookarounds; the patterns here find the same texts as those of
:mod:`dqforge.functions.text` without them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from . import text as tx


def one_pass(pattern: str) -> str:
    """A pattern of the text module, whose lookarounds all stand for word boundaries, in Arrow's notation."""
    for java, arrow in ((tx._BOUNDARY, r"\b"), (tx._NOT_AFTER_WORD, r"\b"), (tx._NOT_BEFORE_WORD, r"\b"), (r"\s", r" \t\n\x0b\f\r")):
        pattern = pattern.replace(java, arrow)
    return re.sub(r"\\u([0-9a-f]{4})", r"\\x{\1}", pattern)


def _any_case(pattern: str) -> str:
    """ASCII letters in both cases; ignoring case would also take letters such as the long s for theirs."""
    return re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", pattern)


def whole(texts: Sequence[str], any_case: bool = False) -> str:
    """Texts that are one of the given ones."""
    listed = "|".join(map(re.escape, texts))
    return rf"\A(?:{_any_case(listed) if any_case else listed})\z"


_MONEY = _any_case(tx._MONEY_WORDS)
MONEY = rf"[{tx.CURRENCY_SYMBOLS}]|[0-9],* ?(?:{_MONEY})(?:[^A-Za-z]|\z)|(?:\A|[^A-Za-z])(?:{_MONEY}) ?[0-9]"
# The Kelvin sign is a k in lower case, and a capital I with a dot begins with an i.
_UNITS = _any_case("m(?:eter|ile)?|k(?:g|m)|cm|ft|lbs|inches").replace("[kK]", r"[kK\x{212A}]")
UNITS = rf"(?:\A|[^0-9A-Za-z_\x{{212A}}])(?:{_UNITS})(?:\z|[^0-9A-Za-z_\x{{212A}}\x{{130}}])"
NULL_TOKEN = whole(tx.NULL_TOKENS)
BLANK = one_pass(tx.BLANK_RE)


def search_texts(df: DataFrame, texts: Sequence[Column], patterns: Sequence[Sequence[str]]) -> DataFrame:
    """(i, total, nulls, longest, hits): per task and text column, its rows, nulls, longest text and the texts that hold each of its patterns."""
    patterns = [list(p) for p in patterns]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, nulls, longest, hits = 0, [0] * len(patterns), [None] * len(patterns), [[0] * len(p) for p in patterns]
        for batch in batches:
            total += batch.num_rows
            for i, column in enumerate(batch.columns):
                nulls[i] += column.null_count
                length = pc.max(pc.utf8_length(column)).as_py()
                longest[i] = length if longest[i] is None else max(longest[i], length or 0)
                for k, pattern in enumerate(patterns[i]):
                    hits[i][k] += pc.sum(pc.match_substring_regex(column, pattern)).as_py() or 0
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(patterns)), pa.int32()), pa.array([total] * len(patterns), pa.int64()), pa.array(nulls, pa.int64()),
                 pa.array(longest, pa.int64()), pa.array(hits, pa.list_(pa.int64()))], names=["i", "total", "nulls", "longest", "hits"])

    named = df.select(*[c.cast("string").alias(f"t{i}") for i, c in enumerate(texts)])
    return named.mapInArrow(search, "i int, total long, nulls long, longest long, hits array<long>")
