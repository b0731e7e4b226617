"""Blocked fuzzy matching against a brute-force scan of every dictionary entry."""

import math
import re

from dqforge.operators import matching as mt


def _norm(s):
    return re.sub(r"[^a-z0-9]+", " ", s.lower()).strip()


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _sim(a, b):
    return 100.0 * (1.0 - _lev(a, b) / max(len(a), len(b)))


def _score(a, b):
    sa, sb = " ".join(sorted(a.split(" "))), " ".join(sorted(b.split(" ")))
    short, long_ = sorted((a, b), key=len)
    ratio = len(long_) / len(short)
    partial = 90.0 if len(short) >= 3 and short in long_ and 1.5 <= ratio <= 8 else 0.0
    return math.floor(max(_sim(a, b), 0.95 * _sim(sa, sb), partial) + 0.5)


# Made-up dictionary entries and names for the test, with repeats, nulls and junk.
DICTIONARY = [
    (1, "Celsta"), (2, "Celstanetrin"), (3, "Moxralnelox"), (4, "Vatecel"), (5, None), (6, "Celsta"),
    (7, "Zorxi XR"), (8, "Amoxa-Clav 500"), (9, "Lexsta"), (10, "Ralne"), (11, "  "), (12, "Prava Sodium"),
]
NAMES = [
    "Celsta", " celsta  ", "CELSTANETRIN", "Celstanetrn", "Moxralnelx", "Vatecel 10 mg", "Zorxi", "XR Zorxi",
    "Clav Amoxa 500", "Lexsta XR", "qqqqqq", "ab", "Sodium Prava", "Pravastatin", "!!!", "", None, "R4lne",
]


def test_blocked_matches_equal_brute_force(spark):
    dictionary = spark.createDataFrame(DICTIONARY, "entry_no bigint, drug_name string")
    values = spark.createDataFrame([(n,) for n in NAMES], "product_name string")
    got = {r["product_name"]: (r["best_entry_no"], r["best_score"], r["corrected_name"])
           for r in mt.corrections(values, dictionary, "product_name", least=0).collect()}
    entries = [(no, name, _norm(name)) for no, name in DICTIONARY if name is not None and _norm(name)]
    want = {}
    for name in {n for n in NAMES if n is not None and _norm(n)}:
        best = max(((_score(_norm(name), norm), -no, dname) for no, dname, norm in entries))
        score, neg, dname = best
        want[name] = (-neg, score, dname if score > 80 else name)
    assert got == want


def test_real_stock_names_equal_brute_force(spark, data_root):
    import os

    root = os.path.join(data_root, "sf0.001")
    dictionary = spark.read.parquet(os.path.join(root, "drug_dictionary.parquet"))
    stock = spark.read.parquet(os.path.join(root, "stock_lines.parquet"))
    got = {r["product_name"]: (r["best_entry_no"], r["best_score"])
           for r in mt.corrections(stock, dictionary, "product_name", least=0).collect()}
    good = {r["product_name"]: (r["best_entry_no"], r["best_score"])
            for r in mt.corrections(stock, dictionary, "product_name").collect()}
    entries = [(r["entry_no"], _norm(r["drug_name"])) for r in dictionary.collect()
               if r["drug_name"] is not None and _norm(r["drug_name"])]
    names = {r[0] for r in stock.select("product_name").collect() if r[0] is not None and _norm(r[0])}
    want = {}
    for name in names:
        score, neg = max((_score(_norm(name), norm), -no) for no, norm in entries)
        want[name] = (-neg, score)
    assert got == want
    assert good == {n: w for n, w in want.items() if w[1] > mt.ACCEPT_ABOVE}


def test_ties_go_to_the_smallest_entry_whatever_their_size(spark):
    long = "".join("abcdefghij"[(i * i + i // 7) % 10] for i in range(250))
    dictionary = spark.createDataFrame([(2**50, "Zorxa"), (2**45, "Zorxb"), (9, long), (4, long[:-1] + "z")], "entry_no bigint, drug_name string")
    values = spark.createDataFrame([("Zorxi",), (long,)], "product_name string")
    got = {r["product_name"]: (r["best_entry_no"], r["best_score"]) for r in mt.corrections(values, dictionary, "product_name", least=0).collect()}
    assert got == {"Zorxi": (2**45, 80), long: (4, 100)}


def test_common_trigrams_bring_no_pairs_together(spark):
    from pyspark.sql import functions as F

    # Made-up names that all end alike.
    names = [f"{a}{b}{c} tab" for a in ("qu", "zo", "ki", "wa", "he", "ru") for b in ("xx", "vo", "my", "di", "ga", "le") for c in ("pf", "sn", "jt", "ob")]
    entries = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "entry_no long, drug_name string")
    lookup = mt.dictionary_lookup_names(entries).select(F.col("norm_name").alias("d_norm")).withColumn("d_sorted", mt.sorted_words(F.col("d_norm")))
    typed = lookup.select(F.col("d_norm").alias("norm"), F.col("d_sorted").alias("sorted"))
    pairs = mt._candidates(typed, lookup, mt.ACCEPT_ABOVE + 1)
    assert pairs.where("norm = d_norm").count() == len(names)
    assert pairs.count() < len(names) ** 2 / 3


def test_new_entries_update_matches_as_a_full_match_would(spark):
    entries = [(no, name) for no, name in DICTIONARY] + [(20, "Celstanetrn"), (21, "Celsta"), (22, "Lexsta X"), (23, None), (24, "Qqqqqx")]
    schema = "entry_no bigint, drug_name string"
    values = spark.createDataFrame([(n,) for n in NAMES], "product_name string")
    old, added = spark.createDataFrame(entries[:12], schema), spark.createDataFrame(entries[12:], schema)
    for least in (0, mt.ACCEPT_ABOVE + 1):
        full = mt.corrections(values, old.union(added), "product_name", least).collect()
        known = mt.corrections(values, old, "product_name", least)
        got = mt.with_new_entries(known, values, added, "product_name", least).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, full))
