"""A lasting history of a dataset's quality, one score per month of arrival."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.quantiles import numeric_value
from ..functions.text import is_number, present, qcol
from ..operators import rules as rl
from ..session import stored
from ..sources.store import latest_version, replace
from ..sources.tables import Dataset
from .profile import flagged_lists, profile_tables

SCORES = ("overall_score", "completeness", "uniqueness", "validity", "outliers", "consistency")


def month_of(arrival: str) -> F.Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(arrival)) / 86_400_000_000).cast("int"))
    return F.trunc(day, "month")


def _profile_months(ds: Dataset, rows: DataFrame, used: list[str], rules: DataFrame):
    """The profile of each month's rows alone; a month counts as a dataset of its own."""
    value = lambda c: (numeric_value(c) if is_number(ds.dtype(c)) else F.lit(None).cast("double")).alias("number")
    entries = [F.struct(F.lit(c).alias("column_name"), present(qcol(c), ds.dtype(c)).cast("string").alias("value"), value(c)) for c in used]
    cells = (rows.withColumn("row", F.monotonically_increasing_id()).select(F.col("_month").cast("string").alias("dataset"), "row", F.inline(F.array(*entries))))
    months = rows.groupBy(F.col("_month").cast("string").alias("dataset")).agg(F.count(F.lit(1)).alias("total_rows"))
    width = F.lit(len(ds.columns))
    tables = months.select("dataset", F.lit(ds.name).alias("file_name"), "total_rows", width.alias("total_columns"), width.alias("unique_columns"))
    every = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(is_number(ds.dtype(c))).alias("numeric"))
                      for i, c in enumerate(ds.columns)])
    status = months.select(F.lit("arrivals").alias("zone"), "dataset", F.lit("profiled").alias("status"), F.lit(None).cast("string").alias("error"))
    return profile_tables(cells, months.select("dataset", F.inline(every)), tables, rules, "arrivals", status)


def score_months(ds: Dataset, arrival: str, rules: DataFrame, history: str) -> DataFrame:
    """Scores of the rows that arrived in each month, and the change from the latest earlier month with rows.

    ``history`` is a lasting table keyed by month. A month is scored again only if its rows or the rules have changed, which
    a sum over hashes of its rows tells. Months whose rows are gone stay in the history, but are not returned. Without rules for the dataset there are no rows.
    """
    spark = ds.df.sparkSession
    flags = flagged_lists(rules, rl.headers_df(spark, [ds])).get(ds.name, {})
    known = {r[0].lower() for r in rules.select(F.trim("file_name")).distinct().collect() if r[0]}
    schema = f"month date, total_rows bigint, {', '.join(f'{s} double' for s in SCORES)}, state string"
    if ds.name.lower() not in known:
        return spark.createDataFrame([], schema.replace("state string", "change double"))
    used = [c for c in ds.columns if is_number(ds.dtype(c)) or any(c in names for names in flags.values())]
    rows = ds.df.select(month_of(arrival).alias("_month"), *[qcol(c) for c in used]).where("_month IS NOT NULL")
    rule_state = hashlib.sha256(repr(sorted(flags.items())).encode()).hexdigest()[:16]
    hashed = F.sum(F.pmod(F.xxhash64(*[qcol(c) for c in used]), F.lit(1 << 32)).cast("decimal(38,0)"))
    months = stored(rows.groupBy(F.col("_month").alias("month")).agg(F.count(F.lit(1)).alias("n"), hashed.alias("h"))
                    .select("month", "n", F.concat_ws("/", F.lit(rule_state), "n", "h").alias("state")), "months")
    latest = latest_version(spark, history)
    past = spark.read.parquet(latest) if latest else spark.createDataFrame([], schema)
    changed = months.join(past, ["month", "state"], "left_anti")
    if not changed.isEmpty():
        again = rows.join(changed.select(F.col("month").alias("_month")), "_month", "left_semi")
        score = _profile_months(ds, again, used, rules).score
        new = changed.join(score.withColumn("month", F.col("dataset").cast("date")), "month").select("month", F.col("n").alias("total_rows"), *SCORES, "state")
        past = replace(past.join(changed, "month", "left_anti").unionByName(new), history)
    change = F.bround(F.col("overall_score") - F.lag("overall_score").over(Window.orderBy("month")), 1)
    return past.join(months, "month", "left_semi").select("month", "total_rows", *SCORES, change.alias("change"))
