"""Repairs: date normalisation, outlier capping, first-row deduplication, date filling.

First-row deduplication keeps, per value, the row that comes first in stored
order. A window partitioned by the value would put a hot value (a third of the
rows) in one task; instead the first position per value comes from a grouped
``min`` (partially aggregated before the shuffle) and the kept rows are found
by a semi-join on their unique positions, which shuffles evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import REPAIR_FORMATS, us_date
from ..functions.quantiles import numeric_value
from ..functions.text import NULL_TOKENS, is_number, present, qcol
from ..session import stored
from .checks import null_like
from ..sources.tables import ORDER_FILE, ORDER_ROW, Dataset
from .stats import quartile_fences


def normalize_dates(df: DataFrame, column: str) -> DataFrame:
    """One row per distinct value, null included: original, MM/DD/YYYY form (or kept), rows."""
    c = qcol(column)
    return (df.groupBy(c.alias("original")).agg(F.count(F.lit(1)).alias("rows"))
            .select("original", us_date(F.col("original"), REPAIR_FORMATS).alias("normalized"), "rows"))


def numeric_fences(ds: Dataset, columns: list[str] | None = None) -> dict:
    """IQR fences per numeric column: {column: (lower, upper)} from exact quartiles."""
    cols = [c for c in ds.columns if is_number(ds.dtype(c))] if columns is None else columns
    _, fences = quartile_fences(ds.df, cols)
    return {c: (v[3], v[4]) for c, v in fences.items()}


def capped(c: Column, lo: float | None, hi: float | None) -> Column:
    """The value as a double clamped to [lo, hi]; nulls (and NaN) stay as they are."""
    v = c.cast("double")
    if lo is None:
        return v
    return (F.when(F.isnan(v), v).when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi))
            .otherwise(v))


def cap_columns(ds: Dataset, fences: dict) -> Dataset:
    """The dataset with each fenced column clamped (as double), columns in their order."""
    out = [capped(qcol(c), *fences[c]).alias(c) if c in fences else qcol(c) for c in ds.df.columns]
    return Dataset(ds.name, ds.df.select(*out))


def capped_counts(ds: Dataset, fences: dict) -> DataFrame:
    """Per fenced column: the fences and the number of values the capping changes."""
    aggs, entries = [], []
    for i, (c, (lo, hi)) in enumerate(fences.items()):
        v = numeric_value(c)
        cond = (v < F.lit(lo)) | (v > F.lit(hi)) if lo is not None else F.lit(False)
        aggs.append(F.count_if(cond).alias(f"n{i}"))
        entries.append(F.struct(F.lit(ds.name).alias("dataset"), F.lit(c).alias("column_name"),
                                F.lit(lo).cast("double").alias("lower_fence"),
                                F.lit(hi).cast("double").alias("upper_fence"),
                                F.col(f"n{i}").cast("bigint").alias("values_capped")))
    if not entries:
        return ds.df.sparkSession.createDataFrame(
            [], "dataset string, column_name string, lower_fence double, upper_fence double, values_capped bigint")
    return ds.df.agg(*aggs).select(F.inline(F.array(*entries)))


def keep_first(ds: Dataset, column: str) -> Dataset:
    """Rows that come first in stored order for their value; missing values are one value."""
    key = present(qcol(column), ds.dtype(column))
    firsts = (ds.df.groupBy(key.alias("_k"))
              .agg(F.min(F.struct(F.col(ORDER_FILE), F.col(ORDER_ROW))).alias("_o"))
              .select(F.col(f"_o.{ORDER_FILE}").alias("_f"), F.col(f"_o.{ORDER_ROW}").alias("_r")))
    kept = ds.df.join(firsts, (F.col(ORDER_FILE) == F.col("_f")) & (F.col(ORDER_ROW) == F.col("_r")), "left_semi")
    return Dataset(ds.name, kept)


def rule_violations(ds: Dataset, mandatory: list[str], unique: list[str]) -> DataFrame:
    """The data columns with ``violations``: the rules that a row breaks, sorted and joined by '; '.

    Every row of a repeated value breaks its unique rule, the first included; missing values are one value.
    """
    df = ds.df
    broken = [F.when(null_like(qcol(c), ds.dtype(c)), F.lit(f"mandatory:{c}")) for c in mandatory]
    for i, c in enumerate(unique):
        value = present(qcol(c), ds.dtype(c)).cast("string")
        key = F.coalesce(F.concat(F.lit("="), value), F.lit("missing"))
        repeated = ds.df.groupBy(key.alias(f"_k{i}")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(f"_k{i}")
        repeated = stored(repeated, "repeated")  # read from a table, so that Spark can split the rows of a frequent value among tasks
        df = df.join(repeated, key == F.col(f"_k{i}"), "left")
        broken.append(F.when(F.col(f"_k{i}").isNotNull(), F.lit(f"unique:{c}")))
    rules = F.array_sort(F.array_compact(F.array(*broken))) if broken else F.array().cast("array<string>")
    return df.select(*[qcol(c) for c in ds.columns], F.array_join(rules, "; ").alias("violations"))


def dedup_unique_columns(ds: Dataset, columns: list[str], cut_lineage: bool = True):
    """Keep first rows per value of each column in turn; returns (dataset, [(column, ord, before, removed)])."""
    steps = []
    current = ds
    before = current.df.count() if columns else None
    for i, c in enumerate(columns, start=1):
        nxt = keep_first(current, c)
        if cut_lineage and i < len(columns):
            nxt = Dataset(nxt.name, stored(nxt.df, "kept"))
        after = nxt.df.count()
        steps.append((c, i, before, before - after))
        before, current = after, nxt
    return current, steps


def fill_missing_dates(df: DataFrame, column: str, start: str = "2010-01-01", end: str = "2023-12-31",
                       seed_cols=None) -> Column:
    """The date text, or for a missing one (null, empty, null token) a date in [start, end] as MM/DD/YYYY.

    The filler date is a hash of the row's own values, so a rerun gives the same dates.
    """
    c = qcol(column)
    missing = c.isNull() | c.isin(*NULL_TOKENS)
    days = F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start))) + 1
    seed = F.xxhash64(*(seed_cols or [F.col(x) for x in df.columns]))
    filler = F.date_format(F.date_add(F.to_date(F.lit(start)), F.pmod(seed, days).cast("int")), "MM/dd/yyyy")
    return F.when(missing, filler).otherwise(c)


def outlier_rows(ds: Dataset, fences: dict, keep: list[str]) -> DataFrame:
    """One row per (row, measure) whose value lies strictly outside the measure's fences."""
    entries = []
    for c, (lo, hi) in fences.items():
        if lo is None:
            continue
        v = numeric_value(c)
        side = F.when(v < F.lit(lo), F.lit("low")).when(v > F.lit(hi), F.lit("high"))
        entries.append(F.when(side.isNotNull(), F.struct(F.lit(c).alias("column_name"), v.alias("value"),
                                                          side.alias("side"))))
    if not entries:
        entries = [F.lit(None).cast("struct<column_name:string,value:double,side:string>")]
    return (ds.df.select(*keep, F.explode(F.array(*entries)).alias("o")).where(F.col("o").isNotNull())
            .select(*keep, "o.column_name", "o.value", "o.side"))


def outside_any(fences: dict) -> Column:
    """True when any fenced value lies strictly outside its fences."""
    cond = F.lit(False)
    for c, (lo, hi) in fences.items():
        if lo is None:
            continue
        v = numeric_value(c)
        cond = cond | F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))
    return cond


# Reference SQL (DuckDB, tables as views): each distinct expiry date and its MM/DD/YYYY form.
NORMALIZE_DATES_SQL = """
SELECT expiry_date AS original,
       coalesce(strftime(coalesce(""" + ", ".join(
    f"try_strptime(trim(expiry_date), '{p}')" for p in
    ("%Y-%m-%d", "%m-%d-%Y", "%d-%m-%Y", "%m/%d/%Y", "%d/%m/%Y", "%m.%d.%Y", "%d.%m.%Y", "%b %d, %Y")) + """),
                         '%m/%d/%Y'), expiry_date) AS normalized,
       count(*) AS rows
FROM stock_lines GROUP BY expiry_date
"""
