"""Patterns on texts, compared with plain definitions of what they look for."""

import random
import re
import time

from pyspark.sql import functions as F

from dqforge.functions.text import CURRENCY_VALUE, has_match, has_unit

AMOUNT = r"[0-9][0-9,]*(?:\.[0-9]+)?"
MONEY = "usd|eur|gbp|jpy|inr|dollars?|euros?|pounds?|rupees?|yen"
IS_MONEY = re.compile(f"[$€£¥₹]|{AMOUNT} ?(?:{MONEY})(?![A-Za-z])|(?<![A-Za-z])(?:{MONEY}) ?{AMOUNT}", re.I | re.A)
IS_UNIT = re.compile(r"\b(?:kg|lbs|m|cm|inches|ft|meter|km|mile)\b", re.A)


def test_money_and_units_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    parts = [*MONEY.replace("s?", "").split("|"), "dollars", "Euros", "USD", "Yen", "kg", "KM", "m", "cm", "mile", "meter", "inches", "ft", "lbs",
             *" " * 12, *"0123456789", *",,..", "-", "_", "é", "\n", "s", "x", "$", "₹"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(20000)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", has_match(F.col("t"), CURRENCY_VALUE), has_unit(F.col("t"))).collect()
    assert [(t, bool(IS_MONEY.search(t)), bool(IS_UNIT.search(t.lower()))) for t in texts] == [tuple(r) for r in got]
    assert 2000 < sum(r[1] for r in got) < 18000 and 2000 < sum(r[2] for r in got) < 18000


def test_long_numbers_are_searched_for_money_in_one_pass(spark):
    start = time.monotonic()
    assert not spark.range(1).select(has_match(F.repeat(F.lit("7"), F.lit(200_000)), CURRENCY_VALUE)).first()[0]
    assert time.monotonic() - start < 20
