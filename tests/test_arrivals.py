from datetime import date, datetime

from pyspark.sql import functions as F

from dqforge.plans import arrivals
from dqforge.plans.profile import profile_zone

SCHEMA = "id string, quantity long, price double, note string, at timestamp"


def _rows(month, n, bad=0):
    return [(f"{month}-{k % (n - bad)}", 10 ** 6 if k == 3 else k % 5, k / 4 if k % 7 else None, None if k % 3 == 0 else "x", datetime(2024, month, 1 + k % 28, 23)) for k in range(n)]


def test_months_are_those_of_utc(spark):
    df = spark.createDataFrame([(0,), (-1,), (1706745599,)], "s long").select(F.timestamp_seconds("s").alias("at"))
    assert [r[0] for r in df.select(arrivals.month_of("at")).collect()] == [date(1970, 1, 1), date(1969, 12, 1), date(2024, 1, 1)]
