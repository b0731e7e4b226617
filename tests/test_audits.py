"""Audits on small rows built here."""

from datetime import datetime, timezone

from dqforge.operators import audits as au


def test_late_arrivals_count_whole_utc_days(spark):
    rows = [
        (1, "01-01-2024", datetime(2024, 1, 31, 23, 59, tzinfo=timezone.utc)),   # 30 days: not late
        (1, "2024-01-01", datetime(2024, 2, 1, 0, 0, tzinfo=timezone.utc)),      # 31 days: late
        (1, "31-02-2024", datetime(2024, 3, 1, tzinfo=timezone.utc)),            # unreadable date
        (2, None, datetime(2024, 3, 1, tzinfo=timezone.utc)),
    ]
    df = spark.createDataFrame(rows, "pharmacy_code long, encounter_date string, loaded_at timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {r["pharmacy_code"]: tuple(r)[1:] for r in au.late_arrivals(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {1: (3, 2, 1, 31), 2: (1, 0, 0, None)}


def test_orphans_count_rows_and_values(spark):
    from pyspark.sql import functions as F

    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("N/A",), ("z",)], "k string")
    parent = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    missing = F.col("k").isNull() | F.col("k").isin("N/A")
    r = au.orphans(child, F.col("k"), missing, parent, F.col("k"), "rel").first()
    assert (r["child_rows"], r["null_rows"], r["orphan_rows"], r["orphan_values"]) == (6, 2, 1, 1)
