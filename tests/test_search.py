"""Searching texts in one pass finds what the column patterns find, and long texts take no longer than their length."""

import random
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from dqforge.functions import search as sr
from dqforge.functions import text as tx
from dqforge.operators import catalog as cg
from dqforge.operators import checks as chk
from dqforge.sources.tables import ORDER_FILE, ORDER_ROW, Dataset

JAVA = (tx.CATALOG_EMAIL, tx.CATALOG_PHONE, tx.CATALOG_SSN, tx.CATALOG_ENCODED, tx.BLANK_RE,
        tx.CHECK_EMAIL, tx.CHECK_CARD, tx.CHECK_PHONE, tx.CHECK_HEX, tx.CHECK_BASE64)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of pieces that the patterns look for, and of letters that change in other ways than ASCII ones."""
    rng = random.Random(5)
    parts = ["ann", "@", "mail.test", ".", "555", "123", "4567", "45", "-", "-", " ", " ", " ", "(", ")", "_", "1234", "5678", "c3f4b8b4461b52e6", "/", "=", "\n", "\x0b",
             "\x85", "\u3000", "\u212a", "\u0130", "\u017f", "é", "kg", "KM", "m", "lbs", "lb", "ile", "Inches", "USD", "yen", "dollar", "s", "5", ",", "€", "|",
             "123-45-6789", "a@b.cd", "1234-5678 1234"]
    return [*tx.NULL_TOKENS, *cg.DEFAULT_VALUES, "YES", "No", "ye\u017f", *("".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(15000)),
            *("".join(rng.choices(" \t\n\x1c\x85\xa0\u2003", k=3)) for _ in range(50)), *("".join(rng.choices("abcdef0123456789+/", k=40)) + "=" * (i % 4) for i in range(50)),
            *("".join(rng.choices("abCD0123", k=rng.randint(30, 34))) + "\n" * (i % 2) for i in range(50))]


def test_one_pass_finds_the_same_texts(spark, texts):
    t = F.col("t")
    pairs = [*((t.rlike(p), sr.one_pass(p)) for p in JAVA), (t.rlike(tx.CURRENCY_VALUE), sr.MONEY), (tx.has_unit(t), sr.UNITS),
             (t.isin(*tx.NULL_TOKENS), sr.NULL_TOKEN), (F.lower(t).isin(*cg.DEFAULT_VALUES), sr.whole(cg.DEFAULT_VALUES, any_case=True))]
    rows = spark.createDataFrame([(x,) for x in texts], "t string").select("t", *[found.alias(f"p{i}") for i, (found, _) in enumerate(pairs)]).collect()
    column = pa.array([r["t"] for r in rows])
    for i, (_, pattern) in enumerate(pairs):
        found = pc.match_substring_regex(column, pattern).to_pylist()
        assert any(found), pattern
        assert [(pattern, r["t"]) for r, hit in zip(rows, found) if r[f"p{i}"] != hit] == []


def test_long_texts_take_no_longer_than_their_length(spark):
    """A made-up text of many words joined by dots, which might each begin an address."""
    df = spark.range(1).select(F.lit("a.parquet").alias(ORDER_FILE), F.col("id").alias(ORDER_ROW), F.concat(F.lit("@ "), F.repeat(F.lit("a."), F.lit(300_000))).alias("note"))
    ds, start = Dataset("t", df), time.monotonic()
    assert cg.column_facts(ds, {"sensitive"})[0]["sensitive"] is False
    assert chk.count_checks(ds, {"sensitive": ["note"]}).first()["count"] == 0
    assert time.monotonic() - start < 20
