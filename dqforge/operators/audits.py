"""Audits across datasets: late arrivals, personal data, orphans, repeats, date formats, sketches.

Joins between a child table and its parent run on distinct keys: the child is
first counted per key (partial aggregation absorbs hot keys), so no task ever
holds all rows of a heavy key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import REPAIR_FORMATS, first_date, first_format
from ..functions.numbers import share
from ..functions.quantiles import numeric_value
from ..functions.text import (
    BLANK_RE, CATALOG_EMAIL, CATALOG_PHONE, CATALOG_SSN, CHECK_CARD, NULL_TOKENS, has_match, is_text,
    present, qcol,
)
from ..sources.tables import Dataset

# Personal-data kinds and the pattern that finds each.
PERSONAL_KINDS = (
    ("email", CATALOG_EMAIL),
    ("phone", CATALOG_PHONE),
    ("ssn", CATALOG_SSN),
    ("card", CHECK_CARD),
)
MICROS_PER_DAY = 86_400_000_000


def late_arrivals(df: DataFrame, date_col: str = "encounter_date", loaded_col: str = "loaded_at",
                  key: str = "pharmacy_code", late_days: int = 30) -> DataFrame:
    """Per key: rows, rows with a readable date, rows arriving more than ``late_days`` after it, max lag."""
    day = first_date(qcol(date_col), REPAIR_FORMATS)
    start = F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
    lag = F.floor((F.unix_micros(qcol(loaded_col)) - start) / F.lit(MICROS_PER_DAY)).cast("bigint")
    return (df.select(qcol(key).alias(key), lag.alias("lag"))
            .groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.count("lag").alias("dated_rows"),
                              F.count_if(F.col("lag") > late_days).alias("late_rows"),
                              F.max("lag").alias("max_lag_days")))


def personal_data(ds: Dataset) -> DataFrame:
    """Per text column and kind: non-missing values holding a match, and their share of all rows."""
    text_cols = [c for c in ds.columns if is_text(ds.dtype(c))]
    schema = "dataset string, column_name string, kind string, values bigint, share double"
    if not text_cols:
        return ds.df.sparkSession.createDataFrame([], schema)
    aggs, entries = [F.count(F.lit(1)).alias("_n")], []
    for i, c in enumerate(text_cols):
        v = present(qcol(c), ds.dtype(c))
        for kind, pattern in PERSONAL_KINDS:
            aggs.append(F.count_if(has_match(v, pattern)).alias(f"{kind}{i}"))
            entries.append(F.struct(F.lit(ds.name).alias("dataset"), F.lit(c).alias("column_name"),
                                    F.lit(kind).alias("kind"), F.col(f"{kind}{i}").cast("bigint").alias("values"),
                                    share(F.col(f"{kind}{i}"), F.col("_n")).alias("share")))
    return ds.df.agg(*aggs).select(F.inline(F.array(*entries))).where(F.col("values") > 0)


def orphans(child: DataFrame, child_key: Column, child_missing: Column, parent: DataFrame,
            parent_key: Column, relation: str) -> DataFrame:
    """Child rows whose non-missing key matches no parent key, as counts."""
    per_key = (child.select(F.when(~child_missing, child_key).alias("k"))
               .groupBy("k").agg(F.count(F.lit(1)).alias("n")))
    parents = parent.select(parent_key.alias("k")).where(F.col("k").isNotNull()).distinct()
    matched = per_key.join(parents.withColumn("_p", F.lit(True)), "k", "left")
    orphan = F.col("k").isNotNull() & F.col("_p").isNull()
    return matched.agg(
        F.sum("n").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    ).select(F.lit(relation).alias("relation"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("child_rows", "null_rows", "orphan_rows", "orphan_values")])


def exact_duplicates(ds: Dataset) -> DataFrame:
    """Total, distinct and repeated rows, groups of repeats and the largest group."""
    groups = ds.data.groupBy(*[qcol(c) for c in ds.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("groups"), F.max("_n").alias("largest_group"),
    ).select(F.lit(ds.name).alias("dataset"), F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
             F.col("distinct_rows").cast("bigint"),
             (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
             F.col("groups").cast("bigint"), F.coalesce(F.col("largest_group"), F.lit(0)).cast("bigint").alias("largest_group"))


def date_formats(df: DataFrame, dataset: str, column: str) -> DataFrame:
    """Values of a text date column counted by the first format that reads them."""
    c = qcol(column)
    missing = c.isNull() | c.isin(*NULL_TOKENS) | c.rlike(BLANK_RE)
    klass = F.when(missing, F.lit("missing")).otherwise(F.coalesce(first_format(c, REPAIR_FORMATS),
                                                                   F.lit("unreadable")))
    return (df.groupBy(klass.alias("format")).agg(F.count(F.lit(1)).alias("values"))
            .select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"), "format",
                    F.col("values").cast("bigint")))


def approx_distinct(ds: Dataset, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-missing values per column.

    Values are sketched in long form, one (column, value-as-text) pair per cell,
    grouped by column: one sketch per column keeps generated code small
    whatever the width of the table, and partial aggregation merges sketches
    before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), present(qcol(c), ds.dtype(c)).cast("string").alias("v"))
                      for i, c in enumerate(ds.columns)])
    sketches = (ds.df.select(F.explode(pairs).alias("p"))
                .groupBy(F.col("p.i").alias("i"))
                .agg(F.approx_count_distinct("p.v", rsd).alias("approx_distinct"),
                     F.count(F.lit(1)).alias("total_rows")))
    names = ds.df.sparkSession.createDataFrame(list(enumerate(ds.columns)), "i int, column_name string")
    return names.join(sketches, "i").select(
        F.lit(ds.name).alias("dataset"), "column_name", F.col("approx_distinct").cast("bigint"),
        F.col("total_rows").cast("bigint"), (F.col("approx_distinct") >= F.col("total_rows") * 0.95).alias("likely_unique"))


def approx_fences(ds: Dataset, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Sketch quartiles (rank error at most n / accuracy), fences, and exact counts outside them."""
    spark = ds.df.sparkSession
    schema = ("dataset string, column_name string, n bigint, q1 double, median double, q3 double, "
              "lower_fence double, upper_fence double, outliers bigint")
    if not columns:
        return spark.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(columns):
        v = numeric_value(c)
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    row = ds.df.agg(*aggs).first()
    fences = {}
    for i, c in enumerate(columns):
        q = row[f"q{i}"]
        if q is None:
            fences[c] = (None, None, None, None, None)
        else:
            q1, med, q3 = (float(x) for x in q)
            fences[c] = (q1, med, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    outs = []
    for i, c in enumerate(columns):
        lo, hi = fences[c][3], fences[c][4]
        v = numeric_value(c)
        outs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"o{i}") if lo is not None
                    else F.lit(0).alias(f"o{i}"))
    orow = ds.df.agg(*outs).first()
    rows = [(ds.name, c, int(row[f"n{i}"]), *fences[c], int(orow[f"o{i}"])) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB, tables as views).
EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dataset, sum(n) AS total_rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE n > 1) AS groups, max(n) AS largest_group
FROM (SELECT COLUMNS(*), count(*) AS n FROM {t} GROUP BY ALL)""" for t in ("patients", "prescriptions",
                                                                           "stock_lines", "dispense_events"))

ORPHAN_REFERENCE_CHECK_SQL = """
WITH rx AS (SELECT customer_id, medication_id FROM prescriptions),
tokens(t) AS (VALUES ('') , ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
  ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
c AS (SELECT CASE WHEN customer_id IN (SELECT t FROM tokens) THEN NULL ELSE customer_id END AS k FROM rx),
p AS (SELECT DISTINCT customer_id AS k FROM patients
      WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT t FROM tokens)),
m AS (SELECT CASE WHEN isnan(medication_id) THEN NULL ELSE medication_id END AS k FROM rx),
s AS (SELECT DISTINCT CAST(item_id AS DOUBLE) AS k FROM stock_lines WHERE item_id IS NOT NULL)
SELECT 'customer' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE c.k IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.k IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.k) FILTER (WHERE c.k IS NOT NULL AND p.k IS NULL) AS orphan_values
FROM c LEFT JOIN p ON c.k = p.k
UNION ALL
SELECT 'medication', count(*), count(*) FILTER (WHERE m.k IS NULL),
       count(*) FILTER (WHERE m.k IS NOT NULL AND s.k IS NULL),
       count(DISTINCT m.k) FILTER (WHERE m.k IS NOT NULL AND s.k IS NULL)
FROM m LEFT JOIN s ON m.k = s.k
"""

# Date formats as DuckDB strptime patterns, in the order the repair tries them.
_DUCK_FORMATS = (("yyyy-M-d", "%Y-%m-%d"), ("M-d-yyyy", "%m-%d-%Y"), ("d-M-yyyy", "%d-%m-%Y"),
                 ("M/d/yyyy", "%m/%d/%Y"), ("d/M/yyyy", "%d/%m/%Y"), ("M.d.yyyy", "%m.%d.%Y"),
                 ("d.M.yyyy", "%d.%m.%Y"), ("MMM d, yyyy", "%b %d, %Y"))


def _format_class_sql(col: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in NULL_TOKENS)
    whens = " ".join(f"WHEN try_strptime(trim({col}), '{p}') IS NOT NULL THEN '{name}'" for name, p in _DUCK_FORMATS)
    return (f"CASE WHEN {col} IS NULL OR {col} IN ({tokens}) OR regexp_full_match({col}, '\\s+') THEN 'missing' "
            f"{whens} ELSE 'unreadable' END")


DATE_FORMAT_MIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, '{c}' AS column_name, {_format_class_sql(c)} AS format, count(*) AS values "
    f"FROM {t} GROUP BY 3" for t, c in (("prescriptions", "date_issued"), ("stock_lines", "expiry_date"),
                                        ("dispense_events", "encounter_date")))


def _first_date_sql(col: str) -> str:
    return "coalesce(" + ", ".join(f"try_strptime(trim({col}), '{p}')" for _, p in _DUCK_FORMATS) + ")"


LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (
  SELECT pharmacy_code,
         floor((epoch_us(loaded_at) - epoch_us(CAST({_first_date_sql('encounter_date')} AS DATE))) / 86400000000.0)
           AS lag
  FROM dispense_events)
SELECT pharmacy_code, count(*) AS rows, count(lag) AS dated_rows, count(*) FILTER (WHERE lag > 30) AS late_rows,
       CAST(max(lag) AS BIGINT) AS max_lag_days
FROM d GROUP BY pharmacy_code
"""
