"""Repairs and checks on small rows built here, including odd rows."""

from pyspark.sql import functions as F

from dqforge.operators import checks as chk
from dqforge.operators import repair as rp
from dqforge.sources.tables import ORDER_FILE, ORDER_ROW, Dataset


def _dataset(spark, rows, schema, name="t"):
    df = spark.createDataFrame([(f"f{i // 4}.parquet", i % 4, *r) for i, r in enumerate(rows)],
                               f"{ORDER_FILE} string, {ORDER_ROW} long, " + schema)
    return Dataset(name, df.repartition(3))


def test_dates_read_month_first_then_day_first(spark):
    df = spark.createDataFrame([(v,) for v in ["12-31-2025", "31-12-2025", "15-01-2026", "01-06-2025",
                                               " 2024-1-5 ", "Jan 5, 2024", "jan 05, 2024", "31-02-2024",
                                               "N/A", "", None, "5.6.2024"]], "d string")
    got = {r["original"]: r["normalized"] for r in rp.normalize_dates(df, "d").collect()}
    assert got["12-31-2025"] == got["31-12-2025"] == "12/31/2025"
    assert got["15-01-2026"] == "01/15/2026" and got["01-06-2025"] == "01/06/2025"
    assert got[" 2024-1-5 "] == got["Jan 5, 2024"] == got["jan 05, 2024"] == "01/05/2024"
    assert got["5.6.2024"] == "05/06/2024"
    assert got["31-02-2024"] == "31-02-2024" and got["N/A"] == "N/A" and got[""] == "" and got[None] is None
    again = {r["original"]: r["normalized"] for r in rp.normalize_dates(
        spark.createDataFrame([(v,) for v in got.values()], "d string"), "d").collect()}
    assert all(k == v for k, v in again.items())


def test_first_row_per_value_in_stored_order(spark):
    rows = [("b", 1), ("a", 2), ("b", 3), (None, 4), ("NA", 5), ("a", 6), ("c", 7), (None, 8)]
    ds = _dataset(spark, rows, "k string, n int")
    kept, steps = rp.dedup_unique_columns(ds, ["k"])
    assert sorted(r["n"] for r in kept.df.collect()) == [1, 2, 4, 7]
    assert steps == [("k", 1, 8, 4)]


def test_sequential_dedup_is_not_a_composite_key(spark):
    rows = [("x", 1), ("y", 1), ("x", 2), ("z", 3)]
    ds = _dataset(spark, rows, "a string, b int")
    kept, steps = rp.dedup_unique_columns(ds, ["a", "b"])
    assert sorted((r["a"], r["b"]) for r in kept.df.collect()) == [("x", 1), ("z", 3)]
    assert [s[3] for s in steps] == [1, 1]


def test_capping_keeps_nulls_and_stays_in_fences(spark):
    rows = [(float(v),) for v in [24, 10, 1000, 12, 20, 14, 22, 16, 18]] + [(None,)]
    ds = _dataset(spark, rows, "q double")
    fences = rp.numeric_fences(ds)
    assert fences["q"] == (2.0, 34.0)  # quartiles 14 and 22
    capped = [r["q"] for r in rp.cap_columns(ds, fences).df.collect()]
    assert None in capped and max(v for v in capped if v is not None) == 34.0
    assert rp.capped_counts(ds, fences).first()["values_capped"] == 1


def test_null_and_duplicate_checks_on_odd_values(spark):
    rows = [("a",), (" ",), ("\t",), ("NA",), (None,), ("a",), ("None",), ("b",)]
    ds = _dataset(spark, rows, "v string")
    nulls = chk.count_checks(ds, {"mandatory": ["v"]}).first()
    assert nulls["count"] == 5 and nulls["percentage"] == 62.5 and nulls["detail"] == "(5 null values)"
    dup = chk.duplicate_check_rows(chk.duplicate_counts(ds, ["v"])).first()
    # 'a' twice, and the missing group (NA, None, null) three times.
    assert dup["count"] == 5 and dup["duplicate_values"] == 1


def test_money_classes(spark):
    vals = ["$1,234.50", "1234.50", "2.5", "-3", "0", "abc", "¥5", None, "524", "N/A"]
    df = spark.createDataFrame([(v,) for v in vals], "m string")
    got = dict(zip(vals, [r[0] for r in df.select(chk.money_class(F.col("m"))).collect()]))
    assert got == {"$1,234.50": "valid", "1234.50": "invalid", "2.5": "invalid", "-3": "negative", "0": "zero",
                   "abc": "invalid", "¥5": "invalid", None: None, "524": "valid", "N/A": None}
