"""Masking against a version that collects matches, widens them and merges intervals; all personal data here is made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from dqforge import jobs
from dqforge.functions import masking
from tests import small_zone as sz

WORD = r"(?:(?<=[A-Za-z0-9_])(?![A-Za-z0-9_])|(?<![A-Za-z0-9_])(?=[A-Za-z0-9_]))"
KINDS = [(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b", "[EMAIL]"), (r"\b[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}\b", "[CARD]"),
         (r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "[SSN]"), (r"\(?[0-9]{3}\)?[ \t\n\r\f\v.-]?[0-9]{3}[ \t\n\r\f\v.-]?[0-9]{4}", "[PHONE]"),
         (r"\b[0-9]{3}[-.][0-9]{4}\b", "[PHONE]")]


def _brute(text):
    for pattern, label in KINDS:
        spans = []
        for m in re.finditer(pattern.replace(r"\b", WORD), text):
            start, end = m.span()
            while start and not text[start - 1].isspace():
                start -= 1
            while end < len(text) and not text[end].isspace():
                end += 1
            if spans and start < spans[-1][1]:
                spans[-1][1] = max(end, spans[-1][1])
            else:
                spans.append([start, end])
        for start, end in reversed(spans):
            text = text[:start] + label + text[end:]
    return text


def _texts():
    rng = random.Random(8)
    parts = ["ann@mail.example", "4111 1111 1111 1111", "078-05-1120", "(400) 994-5960", "555-1234", "4009945960", "x", "é", ",", "/", " ", " ", " ", "\n", "12", "@", "-", "."]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(3000)]


def test_masks_equal_merged_intervals(spark):
    texts = ["call +1 400 994 5960.", "N/A", "", "a@b.co,c@d.co e@f.co", "5551234567/(400) 994 5960 x", *_texts()]
    once = spark.createDataFrame([(t,) for t in texts], "t string").select("t", masking.masked(F.col("t")).alias("m"))
    rows = once.select("t", "m", masking.masked(F.col("m")).alias("again")).collect()
    assert rows[0].m == "call +1 [PHONE]"
    for r in rows:
        assert r.m == _brute(r.t) == r.again


@pytest.mark.parametrize("text, masked", [("a@b.co," * 20_000, "[EMAIL]"), ("x" * 200_000 + "@1", None), ("555-123-4567 " * 20_000, "[PHONE] " * 20_000)])
def test_very_long_texts(spark, text, masked):
    assert spark.createDataFrame([(text,)], "t string").select(masking.masked(F.col("t"))).first()[0] == (masked or text)


def test_masked_zone(spark, tmp_path):
    root = sz.write(spark, tmp_path / "zone")
    found = {(r.column_name, r.masked_value): r.row_count for r in jobs.publish_masked_zone(spark, root).collect()}
    assert found[("product_name", "Malvene")] == 3 and found[("product_name", None)] == 1 and ("supplier_id", "S1") in found
    assert {c for c, _ in found} == {"product_name", "supplier_id"} and sum(found.values()) == 2 * len(sz.QUANTITY)
