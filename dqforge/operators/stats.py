"""Numeric profile of a dataset: measure selection, statistics, IQR outliers, correlations.

The profile of one dataset takes a handful of aggregation passes whatever the
number of columns: one for distinct counts (measure selection), the quantile
search of :mod:`dqforge.functions.quantiles`, one for moments, and one for
outlier counts and all pairwise correlations. Only per-column summaries reach
the driver; the result tables are built from them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import round_even
from ..functions.quantiles import exact_quantiles, numeric_value
from ..functions.text import is_number, present, qcol
from ..sources.tables import Dataset

# Name fragments that mark a numeric column as an identifier, not a measure.
ID_HINTS = (
    "id", "code", "number", "num", "identifier", "reference", "zip", "postal", "year", "month",
    "day", "phone", "mobile", "fax", "index", "sequence", "seq", "version", "revision", "batch",
)
# Name fragments that suggest a money column.
MONEY_HINTS = (
    "price", "amount", "cost", "fee", "charge", "payment", "salary", "wage", "income", "expense",
    "revenue", "$", "£", "€", "₹", "usd", "eur", "gbp", "inr",
)


def numeric_columns(ds: Dataset) -> list[str]:
    """Integer and floating columns, booleans excluded, in schema order."""
    return [c for c in ds.columns if is_number(ds.dtype(c))]


def id_like(name: str) -> bool:
    low = name.lower()
    return any(h in low for h in ID_HINTS)


def money_named(name: str) -> bool:
    low = name.lower()
    return any(h in low for h in MONEY_HINTS)


def measure_screen(ds: Dataset) -> DataFrame:
    """Per numeric column: distinct non-null values, all rows, and whether it is a measure."""
    cols = numeric_columns(ds)
    schema = "dataset string, column_name string, distinct_values bigint, total_rows bigint, analyzable boolean"
    if not cols:
        return ds.df.sparkSession.createDataFrame([], schema)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_distinct(present(qcol(c), ds.dtype(c))).alias(f"d{i}") for i, c in enumerate(cols)]
    entries = [
        F.struct(
            F.lit(ds.name).alias("dataset"), F.lit(c).alias("column_name"),
            F.col(f"d{i}").cast("bigint").alias("distinct_values"),
            F.col("_n").cast("bigint").alias("total_rows"),
            (F.lit(not id_like(c)) & (F.col(f"d{i}") != F.col("_n"))).alias("analyzable"),
        )
        for i, c in enumerate(cols)
    ]
    return ds.df.agg(*aggs).select(F.inline(F.array(*entries)))


def analyzable_columns(ds: Dataset) -> list[str]:
    """Measure columns of a dataset, in schema order.

    A column of values that all differ is no measure. Distinct values are counted exactly only where a
    sketch does not settle that.
    """
    cols = [c for c in numeric_columns(ds) if not id_like(c)]
    if not cols:
        return []
    value = {c: present(qcol(c), ds.dtype(c)) for c in cols}
    rough = ds.df.agg(F.count(F.lit(1)), *[F.approx_count_distinct(value[c], 0.02) for c in cols]).first()
    close = [c for c, d in zip(cols, rough[1:]) if d >= 0.8 * rough[0]]
    exact = ds.df.agg(*[F.count_distinct(value[c]) for c in close]).first() if close else []
    keys = {c for c, d in zip(close, exact) if d == rough[0]}
    return [c for c in cols if c not in keys]


@dataclass
class NumericProfile:
    """Per-column summaries of a dataset's measures (unrounded)."""

    dataset: str
    total_rows: int
    columns: list[str]
    moments: dict[str, dict] = field(default_factory=dict)
    quartiles: dict[str, dict[float, float | None]] = field(default_factory=dict)
    outliers: dict[str, int] = field(default_factory=dict)
    correlations: list[tuple[str, str, float]] = field(default_factory=list)

    def fences(self, column: str, k: float = 1.5) -> tuple[float | None, float | None]:
        q = self.quartiles.get(column, {})
        q1, q3 = q.get(0.25), q.get(0.75)
        if q1 is None or q3 is None:
            return None, None
        iqr = q3 - q1
        return q1 - k * iqr, q3 + k * iqr


def quartile_fences(df: DataFrame, columns: list[str], k: float = 1.5):
    """Exact quartiles and IQR fences per column: {column: (q1, median, q3, lower, upper)}."""
    counts, qs = exact_quantiles(df, columns)
    out = {}
    for c in columns:
        q1, med, q3 = qs[c][0.25], qs[c][0.5], qs[c][0.75]
        if q1 is None:
            out[c] = (None, None, None, None, None)
        else:
            out[c] = (q1, med, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return counts, out


def _corr_inputs(a: str, b: str):
    va, vb = numeric_value(a), numeric_value(b)
    both = va.isNotNull() & vb.isNotNull()
    return F.when(both, va), F.when(both, vb)


def numeric_profile(ds: Dataset, columns: list[str] | None = None) -> NumericProfile:
    """Moments, exact quartiles, outlier counts and strong correlations of the measures.

    The first pass screens every numeric column (distinct count) and takes the
    moments of all of them, so measure selection costs no extra scan.
    """
    df = ds.df
    numeric = numeric_columns(ds) if columns is None else list(columns)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(numeric):
        v = numeric_value(c)
        aggs += [F.count(v).alias(f"cnt{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
        if columns is None and not id_like(c):
            aggs.append(F.count_distinct(present(qcol(c), ds.dtype(c))).alias(f"d{i}"))
    first = df.agg(*aggs).first()
    total = int(first["_n"])
    if columns is None:
        keep = [i for i, c in enumerate(numeric) if not id_like(c) and first[f"d{i}"] != total]
    else:
        keep = list(range(len(numeric)))
    cols = [numeric[i] for i in keep]
    prof = NumericProfile(ds.name, total, cols)
    for i in keep:
        prof.moments[numeric[i]] = {k: first[f"{k}{i}"] for k in ("mean", "std", "min", "max")}
    if not cols:
        return prof
    _, prof.quartiles = exact_quantiles(df, cols, extent={
        numeric[i]: (int(first[f"cnt{i}"]), first[f"min{i}"], first[f"max{i}"]) for i in keep})

    aggs = []
    for i, c in enumerate(cols):
        lo, hi = prof.fences(c)
        v = numeric_value(c)
        if lo is None:
            aggs.append(F.lit(0).alias(f"out{i}"))
        else:
            aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"out{i}"))
    pairs = list(combinations(range(len(cols)), 2))
    for j, (a, b) in enumerate(pairs):
        xa, xb = _corr_inputs(cols[a], cols[b])
        r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
        aggs.append(r.alias(f"r{j}"))
    row = df.agg(*aggs).first()
    for i, c in enumerate(cols):
        prof.outliers[c] = int(row[f"out{i}"])
    for j, (a, b) in enumerate(pairs):
        r = row[f"r{j}"]
        if r is not None and r == r and abs(r) > 0.7:
            prof.correlations.append((cols[a], cols[b], float(r)))
    return prof


STATS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("column_name", T.StringType()),
    *[T.StructField(k, T.DoubleType()) for k in ("mean", "median", "std", "min", "max", "q1", "q3")],
])


def stats_table(spark: SparkSession, profiles: list[NumericProfile]) -> DataFrame:
    """Descriptive statistics rounded to two decimals, one row per measure."""
    rows = []
    for p in profiles:
        for c in p.columns:
            m, q = p.moments[c], p.quartiles.get(c, {})
            rows.append((p.dataset, c, _f(m["mean"]), _f(q.get(0.5)), _f(m["std"]), _f(m["min"]),
                         _f(m["max"]), _f(q.get(0.25)), _f(q.get(0.75))))
    df = spark.createDataFrame(rows, STATS_SCHEMA)
    return df.select("dataset", "column_name",
                     *[round_even(F.col(k), 2).alias(k) for k in ("mean", "median", "std", "min", "max", "q1", "q3")])


def outliers_table(spark: SparkSession, profiles: list[NumericProfile]) -> DataFrame:
    """Values outside the IQR fences, as a share of all rows, with the rounded fences."""
    rows = []
    for p in profiles:
        for c in p.columns:
            lo, hi = p.fences(c)
            rows.append((p.dataset, c, p.outliers.get(c, 0), p.total_rows, _f(lo), _f(hi)))
    schema = ("dataset string, column_name string, count bigint, total bigint, "
              "lower_bound double, upper_bound double")
    df = spark.createDataFrame(rows, schema)
    from ..functions.numbers import percentage

    return df.select("dataset", "column_name", "count",
                     percentage(F.col("count"), F.col("total")).alias("percentage"),
                     round_even(F.col("lower_bound"), 2).alias("lower_bound"),
                     round_even(F.col("upper_bound"), 2).alias("upper_bound"))


def correlations_table(spark: SparkSession, profiles: list[NumericProfile]) -> DataFrame:
    """Pairs of measures with |r| above 0.7, r rounded to two decimals."""
    rows = [(p.dataset, a, b, r) for p in profiles for a, b, r in p.correlations]
    df = spark.createDataFrame(rows, "dataset string, column1 string, column2 string, correlation double")
    return df.select("dataset", "column1", "column2", round_even(F.col("correlation"), 2).alias("correlation"))


def _f(x):
    return None if x is None else float(x)


def money_name_table(spark: SparkSession, datasets: list[Dataset]) -> DataFrame:
    """Per column: whether its name suggests money."""
    rows = [(ds.name, c, money_named(c)) for ds in datasets for c in ds.columns]
    return spark.createDataFrame(rows, "dataset string, column_name string, money_name boolean")


# Reference SQL (DuckDB, tables as views). Measures of the pharmacy datasets
# and the helper that rounds half to even on the decimal value.
_R2 = "round_even(round(({x}) * 100, 6), 0) / 100"
_MEASURES = (("patients", "age"), ("stock_lines", "quantity"), ("stock_lines", "price_usd"),
             ("dispense_events", "quantity"), ("dispense_events", "unit_price"))
_NUMERIC = (("patients", "age"), ("prescriptions", "medication_id"), ("stock_lines", "item_id"),
            ("stock_lines", "quantity"), ("stock_lines", "price_usd"), ("dispense_events", "pharmacy_code"),
            ("dispense_events", "quantity"), ("dispense_events", "unit_price"))

ANALYZABLE_NUMERIC_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dataset, '{c}' AS column_name,
       count(DISTINCT CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN {c} END) AS distinct_values,
       count(*) AS total_rows,
       {'false' if id_like(c) else f"count(DISTINCT CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN {c} END) <> count(*)"} AS analyzable
FROM {t}""" for t, c in _NUMERIC)

DESCRIPTIVE_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dataset, '{c}' AS column_name,
       {_R2.format(x=f'avg(CAST({c} AS DOUBLE))')} AS mean,
       {_R2.format(x=f'quantile_cont(CAST({c} AS DOUBLE), 0.5)')} AS median,
       {_R2.format(x=f'stddev_samp(CAST({c} AS DOUBLE))')} AS std,
       {_R2.format(x=f'min(CAST({c} AS DOUBLE))')} AS min,
       {_R2.format(x=f'max(CAST({c} AS DOUBLE))')} AS max,
       {_R2.format(x=f'quantile_cont(CAST({c} AS DOUBLE), 0.25)')} AS q1,
       {_R2.format(x=f'quantile_cont(CAST({c} AS DOUBLE), 0.75)')} AS q3
FROM {t}""" for t, c in _MEASURES)

IQR_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dataset, '{c}' AS column_name, count(*) FILTER (WHERE v < lo OR v > hi) AS count,
       {_R2.format(x='100.0 * count(*) FILTER (WHERE v < lo OR v > hi) / count(*)')} AS percentage,
       {_R2.format(x='any_value(lo)')} AS lower_bound, {_R2.format(x='any_value(hi)')} AS upper_bound
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM {t}) x,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3
            FROM {t})) f""" for t, c in _MEASURES)
