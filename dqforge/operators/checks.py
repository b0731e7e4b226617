"""Rule-driven checks on flagged columns, shape and drift of a dataset, and money text.

Each dataset is read once per check family: the null, sensitive and encrypted
counts of all flagged columns come from one search of their texts, and the duplicate
counts of all unique-flagged columns from one shuffle of (column, value) pairs
with map-side partial counts, so a hot value never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import search as sr
from ..functions.numbers import percentage
from ..functions.text import (
    BLANK_RE, CHECK_BASE64, CHECK_CARD, CHECK_EMAIL, CHECK_HEX, CHECK_PHONE, DECIMAL_NUMBER,
    MONEY_FORMAT, MONEY_SYMBOLS, NULL_TOKENS, clean_name, is_missing, is_text, present, qcol,
    strip_ws,
)
from ..sources.tables import Dataset

CHECK_DETAIL = {
    "mandatory": "null values",
    "unique": "duplicate values",
    "sensitive": "sensitive values",
    "encrypted": "encrypted values",
}


def _rows(agg: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn one aggregated row into one row per entry struct."""
    return agg.select(F.inline(F.array(*entries)))


def null_like(c: Column, dtype) -> Column:
    """Missing, or text made only of white space."""
    cond = is_missing(c, dtype)
    if is_text(dtype):
        cond = cond | c.rlike(BLANK_RE)
    return cond


# What each check looks for in texts; a text counts once for every pattern it holds.
_SENSITIVE = tuple(map(sr.one_pass, (CHECK_EMAIL, CHECK_CARD, CHECK_PHONE)))
_TEXT_CHECKS = {"mandatory": (sr.NULL_TOKEN, sr.BLANK), "sensitive": _SENSITIVE, "encrypted": (CHECK_HEX, CHECK_BASE64)}


def _counted(ds: Dataset, checks: dict[str, list[str]]) -> DataFrame:
    """One row with the null, sensitive and encrypted counts, named by check and index, and all rows as ``_total``."""
    columns = list(dict.fromkeys(c for check in _TEXT_CHECKS for c in checks.get(check, [])))
    texts, patterns, aggs = [], [], []
    for i, name in enumerate(columns):
        dtype, found = ds.dtype(name), []
        texts.append(qcol(name) if is_text(dtype) else F.when(~is_missing(qcol(name), dtype), F.lit("")))
        for check, wanted in _TEXT_CHECKS.items():
            if name not in checks.get(check, []):
                continue
            count = F.col("nulls") if check == "mandatory" else F.lit(0)
            if is_text(dtype):
                count = sum((F.get("hits", F.lit(len(found) + k)) for k in range(len(wanted))), count)
                found += wanted
            n = F.coalesce(F.sum(F.when(F.col("i") == i, count)), F.lit(0))
            aggs += [n.alias(f"{check}_{k}") for k, c in enumerate(checks[check]) if c == name]
        patterns.append(found)
    total = F.coalesce(F.sum(F.when(F.col("i") == 0, F.col("total"))), F.lit(0)).alias("_total")
    return sr.search_texts(ds.df, texts, patterns).agg(total, *aggs)


def _check_entry(dataset: str, check: str, name: str, count: Column, total: Column) -> Column:
    if check == "mandatory":
        detail = F.format_string("(%d null values)", count)
    else:
        detail = F.lit(f"({CHECK_DETAIL[check]})")
    return F.struct(
        F.lit(dataset).alias("dataset"), F.lit(check).alias("check_type"),
        F.lit(name).alias("column_name"), count.cast("bigint").alias("count"),
        percentage(count, total).alias("percentage"), total.cast("bigint").alias("total_records"),
        detail.alias("detail"),
    )


CHECK_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("percentage", T.DoubleType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("detail", T.StringType()),
])


def count_checks(ds: Dataset, checks: dict[str, list[str]]) -> DataFrame:
    """Null, sensitive and encrypted checks of one dataset as checks rows (one scan)."""
    entries = []
    for check in ("mandatory", "sensitive", "encrypted"):
        for i, name in enumerate(checks.get(check, [])):
            entries.append(_check_entry(ds.name, check, name, F.col(f"{check}_{i}"), F.col("_total")))
    if not entries:
        return ds.df.sparkSession.createDataFrame([], CHECK_SCHEMA)
    return _rows(_counted(ds, checks), entries)


def duplicate_counts(ds: Dataset, columns: list[str]) -> DataFrame:
    """Per unique-flagged column: rows in groups of two or more, and repeated non-missing values.

    Missing values form one group. One shuffle serves all columns; partial
    aggregation collapses repeated values before it.
    """
    spark = ds.df.sparkSession
    schema = "dataset string, column_name string, count bigint, duplicate_values bigint, total_records bigint"
    if not columns:
        return spark.createDataFrame([], schema)
    pairs = F.array(*[
        F.struct(F.lit(i).alias("i"),
                 present(qcol(c), ds.dtype(c)).cast("string").alias("v"))
        for i, c in enumerate(columns)
    ])
    groups = (ds.df.select(F.explode(pairs).alias("p"))
              .groupBy("p.i", "p.v").agg(F.count(F.lit(1)).alias("n")))
    per = groups.groupBy("i").agg(
        F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("rows"),
        F.count(F.when(F.col("n") > 1, F.col("v"))).alias("vals"),
        F.sum("n").alias("total_records"),
    )
    names = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "i int, column_name string")
    return names.join(per, "i", "left").select(
        F.lit(ds.name).alias("dataset"), "column_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("vals"), F.lit(0)).cast("bigint").alias("duplicate_values"),
        F.coalesce(F.col("total_records"), F.lit(0)).cast("bigint").alias("total_records"),
    )


def duplicate_check_rows(dup: DataFrame) -> DataFrame:
    """Duplicate counts with their share of all rows and the detail text."""
    return dup.select(
        "dataset", "column_name", "count", "duplicate_values",
        percentage(F.col("count"), F.col("total_records")).alias("percentage"),
        "total_records",
        F.format_string("(%d duplicate values)", F.col("duplicate_values")).alias("detail"),
    )


def rule_checks(ds: Dataset, checks: dict[str, list[str]]) -> DataFrame:
    """All four checks of one dataset as one checks table."""
    counted = count_checks(ds, checks)
    dup = duplicate_check_rows(duplicate_counts(ds, checks.get("unique", [])))
    dup = dup.select("dataset", F.lit("unique").alias("check_type"), "column_name", "count",
                     "percentage", "total_records", "detail")
    return counted.unionByName(dup)


def table_shape(ds: Dataset) -> DataFrame:
    """Rows, delivered columns and distinct delivered column names."""
    cols = ds.columns
    return ds.df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(ds.name).alias("dataset"), F.col("total_rows").cast("bigint"),
        F.lit(len(cols)).cast("int").alias("total_columns"),
        F.lit(len(set(cols))).cast("int").alias("unique_columns"),
    )


def schema_drift(bound_rules: DataFrame, headers: DataFrame) -> DataFrame:
    """Rule columns missing from the data and data columns without a rule, per dataset with rules."""
    rule_cols = bound_rules.select("dataset", "column_name").distinct()
    data_cols = headers.where("kept").select("dataset", F.col("clean_name").alias("column_name"))
    with_rules = rule_cols.select("dataset").distinct()
    data_cols = data_cols.join(with_rules, "dataset", "left_semi")
    missing = rule_cols.join(data_cols, ["dataset", "column_name"], "left_anti") \
        .withColumn("status", F.lit("missing"))
    extra = data_cols.join(rule_cols, ["dataset", "column_name"], "left_anti") \
        .withColumn("status", F.lit("additional"))
    return missing.unionByName(extra).distinct()


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Clean headers and keep only the first of columns whose cleaned names collide."""
    names = df.columns
    positional = df.toDF(*[f"_p{i}" for i in range(len(names))])
    seen, keep = set(), []
    for i, n in enumerate(names):
        c = clean_name(n)
        if c not in seen:
            seen.add(c)
            keep.append(F.col(f"_p{i}").alias(c))
    return positional.select(*keep)


def null_token_counts(ds: Dataset) -> DataFrame:
    """Per text column: values equal to a null token, and values null or a token."""
    text_cols = [c for c in ds.columns if is_text(ds.dtype(c))]
    schema = "dataset string, column_name string, tokens bigint, nulls_after bigint"
    if not text_cols:
        return ds.df.sparkSession.createDataFrame([], schema)
    aggs, entries = [], []
    for i, c in enumerate(text_cols):
        aggs += [F.count_if(qcol(c).isin(*NULL_TOKENS)).alias(f"t{i}"),
                 F.count_if(is_missing(qcol(c), ds.dtype(c))).alias(f"m{i}")]
        entries.append(F.struct(F.lit(ds.name).alias("dataset"), F.lit(c).alias("column_name"),
                                F.col(f"t{i}").cast("bigint").alias("tokens"),
                                F.col(f"m{i}").cast("bigint").alias("nulls_after")))
    return _rows(ds.df.agg(*aggs), entries)


def money_format_valid(c: Column) -> Column:
    """Null is valid; otherwise trimmed text without $ € £ ₹ must show grouped thousands."""
    cleaned = F.translate(strip_ws(c), MONEY_SYMBOLS, "")
    return c.isNull() | cleaned.rlike(MONEY_FORMAT)


def currency_format_valid(df: DataFrame, column: str) -> DataFrame:
    """One row per distinct value, null included, with its row count and validity."""
    v = qcol(column)
    return (df.groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select("value", "rows", money_format_valid(F.col("value")).alias("valid")))


def money_class(c: Column) -> Column:
    """Class of a money text: invalid, negative, zero, valid; null for skipped values."""
    cleaned = strip_ws(F.regexp_replace(F.translate(c, MONEY_SYMBOLS, ""), ",", ""))
    number = cleaned.try_cast("double")
    is_num = cleaned.rlike(DECIMAL_NUMBER) & number.isNotNull()
    return (F.when(c.isNull() | c.isin(*NULL_TOKENS), F.lit(None))
            .when(~is_num, F.lit("invalid"))
            .when(number < 0, F.lit("negative"))
            .when(number == 0, F.lit("zero"))
            .when(~money_format_valid(c), F.lit("invalid"))
            .otherwise(F.lit("valid")))


def currency_check(df: DataFrame, column: str) -> DataFrame:
    """Counts of invalid, negative and zero money values and their shares of all rows."""
    k = money_class(qcol(column))
    agg = df.agg(
        F.count_if(k == "invalid").alias("invalid_count"),
        F.count_if(k == "negative").alias("negative_count"),
        F.count_if(k == "zero").alias("zero_count"),
        F.count(F.lit(1)).alias("total_records"),
    )
    t = F.col("total_records")
    return agg.select(
        F.lit(column).alias("column_name"),
        *[F.col(c).cast("bigint").alias(c) for c in ("invalid_count", "negative_count", "zero_count")],
        t.cast("bigint").alias("total_records"),
        percentage(F.col("invalid_count"), t).alias("invalid_pct"),
        percentage(F.col("negative_count"), t).alias("negative_pct"),
        percentage(F.col("zero_count"), t).alias("zero_pct"),
    )


__all__ = [
    "CHECK_SCHEMA", "count_checks", "duplicate_counts", "duplicate_check_rows", "rule_checks",
    "table_shape", "schema_drift", "drop_duplicate_columns", "null_token_counts",
    "currency_format_valid", "currency_check", "money_class", "money_format_valid",
]


# Reference SQL (DuckDB, tables as views).
TABLE_SHAPE_SQL = """
SELECT 'patients' AS dataset, count(*) AS total_rows, 6 AS total_columns, 6 AS unique_columns FROM patients
UNION ALL SELECT 'prescriptions', count(*), 6, 6 FROM prescriptions
UNION ALL SELECT 'stock_lines', count(*), 8, 8 FROM stock_lines
UNION ALL SELECT 'dispense_events', count(*), 25, 25 FROM dispense_events
"""

_MONEY_STRIPPED = "replace(replace(replace(replace({c}, '$', ''), '€', ''), '£', ''), '₹', '')"

CURRENCY_FORMAT_VALID_SQL = f"""
SELECT claim_amount AS value, count(*) AS rows,
       claim_amount IS NULL OR regexp_full_match({_MONEY_STRIPPED.format(c='trim(claim_amount)')},
                                                 '[0-9]{{1,3}}(,[0-9]{{3}})*(\\.[0-9]{{2}})?') AS valid
FROM dispense_events GROUP BY claim_amount
"""

CURRENCY_CHECK_SQL = f"""
WITH v AS (
  SELECT claim_amount AS raw,
         trim(replace({_MONEY_STRIPPED.format(c='claim_amount')}, ',', '')) AS cleaned
  FROM dispense_events),
k AS (
  SELECT CASE
    WHEN raw IS NULL OR raw IN ({", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)}) THEN NULL
    WHEN NOT regexp_full_match(cleaned, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 'invalid'
    WHEN CAST(cleaned AS DOUBLE) < 0 THEN 'negative'
    WHEN CAST(cleaned AS DOUBLE) = 0 THEN 'zero'
    WHEN NOT regexp_full_match({_MONEY_STRIPPED.format(c='trim(raw)')}, '[0-9]{{1,3}}(,[0-9]{{3}})*(\\.[0-9]{{2}})?')
      THEN 'invalid'
    ELSE 'valid' END AS k FROM v)
SELECT 'claim_amount' AS column_name,
       count(*) FILTER (WHERE k = 'invalid') AS invalid_count,
       count(*) FILTER (WHERE k = 'negative') AS negative_count,
       count(*) FILTER (WHERE k = 'zero') AS zero_count,
       count(*) AS total_records,
       round_even(round(100.0 * count(*) FILTER (WHERE k = 'invalid') / count(*) * 100, 6), 0) / 100 AS invalid_pct,
       round_even(round(100.0 * count(*) FILTER (WHERE k = 'negative') / count(*) * 100, 6), 0) / 100 AS negative_pct,
       round_even(round(100.0 * count(*) FILTER (WHERE k = 'zero') / count(*) * 100, 6), 0) / 100 AS zero_pct
FROM k
"""

# Columns of the pharmacy datasets by kind, for the reference SQL below.
_DATASET_COLUMNS = {
    "patients": (("customer_id", "text"), ("name", "text"), ("age", "float"), ("gender", "text"),
                 ("phone_number", "text"), ("email", "text")),
    "prescriptions": (("prescription_id", "text"), ("customer_id", "text"), ("medication_id", "float"),
                      ("dosage", "text"), ("date_issued", "text"), ("prescribed_by", "text")),
    "stock_lines": (("item_id", "int"), ("product_name", "text"), ("category", "text"), ("sub_category", "text"),
                    ("quantity", "int"), ("price_usd", "float"), ("expiry_date", "text"), ("supplier_id", "text")),
    "dispense_events": tuple((c, "text") for c in (
        "license_code", "pharmacy_name", "sales_type", "encounter_number", "encounter_date", "order_id",
        "dispence_id", "drug_code", "drug_name")) + (("pharmacy_code", "int"), ("quantity", "int"),
                                                     ("unit_price", "float"), ("loaded_at", "other"))
    + tuple((c, "text") for c in (
        "claim_amount", "patient_email", "patient_phone", "member_ssn", "policy_number", "diagnosis_code",
        "claim_status", "is_refill", "patient_weight", "record_hash", "record_status", "notes")),
}
_TOKENS_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _missing_sql(col: str, kind: str) -> str:
    if kind == "text":
        return f"({col} IS NULL OR {col} IN ({_TOKENS_SQL}))"
    if kind == "float":
        return f"({col} IS NULL OR isnan({col}))"
    return f"({col} IS NULL)"


NORMALIZE_NULL_TOKENS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, '{c}' AS column_name, count(*) FILTER (WHERE {c} IN ({_TOKENS_SQL})) AS tokens, "
    f"count(*) FILTER (WHERE {_missing_sql(c, k)}) AS nulls_after FROM {t}"
    for t, cols in _DATASET_COLUMNS.items() for c, k in cols if k == "text")

INFER_MANDATORY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c, k)}) AS missing, "
    f"count(*) FILTER (WHERE {_missing_sql(c, k)}) = 0 AS is_mandatory FROM {t}"
    for t, cols in _DATASET_COLUMNS.items() for c, k in cols)

SCHEMA_DRIFT_SQL = """
WITH d(dataset) AS (VALUES ('patients'), ('prescriptions'), ('stock_lines'), ('dispense_events')),
r AS (SELECT DISTINCT d.dataset,
             regexp_replace(regexp_replace(c.column_name, '\\s+', ' ', 'g'), '^ | $', '', 'g') AS column_name
      FROM column_rules c JOIN d ON lower(trim(c.file_name)) = lower(d.dataset)),
t AS (SELECT table_name AS dataset, column_name FROM information_schema.columns
      WHERE table_name IN (SELECT dataset FROM r))
SELECT dataset, column_name, 'missing' AS status FROM (SELECT * FROM r EXCEPT SELECT * FROM t)
UNION ALL
SELECT dataset, column_name, 'additional' FROM (SELECT * FROM t EXCEPT SELECT * FROM r)
"""


def _null_check_sql() -> str:
    from .rules import FLAGGED_COLUMNS_SQL

    cells = " UNION ALL ".join(
        f"SELECT '{t}' AS dataset, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT "
        f"(SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE v)"
        for t in _DATASET_COLUMNS)
    totals = " UNION ALL ".join(f"SELECT '{t}' AS dataset, count(*) AS n FROM {t}" for t in _DATASET_COLUMNS)
    return f"""
WITH flagged AS ({FLAGGED_COLUMNS_SQL}),
cells AS ({cells}),
totals AS ({totals}),
counts AS (
  SELECT c.dataset, c.column_name,
         count(*) FILTER (WHERE v IS NULL OR v IN ({_TOKENS_SQL}) OR regexp_full_match(v, '\\s+')) AS count
  FROM cells c JOIN flagged f ON f.dataset = c.dataset AND f.column_name = c.column_name
  WHERE f.check_type = 'mandatory' GROUP BY 1, 2)
SELECT counts.dataset, column_name, count,
       round_even(round(100.0 * count / n * 100, 6), 0) / 100 AS percentage, n AS total_records,
       '(' || count || ' null values)' AS detail
FROM counts JOIN totals USING (dataset)
"""


NULL_CHECK_SQL = _null_check_sql()


def _duplicate_check_sql() -> str:
    from .rules import FLAGGED_COLUMNS_SQL

    cells = " UNION ALL ".join(
        f"SELECT '{t}' AS dataset, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT "
        f"(SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE v)"
        for t in _DATASET_COLUMNS)
    totals = " UNION ALL ".join(f"SELECT '{t}' AS dataset, count(*) AS n FROM {t}" for t in _DATASET_COLUMNS)
    return f"""
WITH flagged AS ({FLAGGED_COLUMNS_SQL}),
cells AS ({cells}),
totals AS ({totals}),
groups AS (
  SELECT c.dataset, c.column_name, CASE WHEN v IN ({_TOKENS_SQL}) THEN NULL ELSE v END AS k, count(*) AS g
  FROM cells c JOIN flagged f ON f.dataset = c.dataset AND f.column_name = c.column_name
  WHERE f.check_type = 'unique' GROUP BY 1, 2, 3),
counts AS (
  SELECT dataset, column_name, coalesce(sum(g) FILTER (WHERE g > 1), 0) AS count,
         count(*) FILTER (WHERE g > 1 AND k IS NOT NULL) AS duplicate_values
  FROM groups GROUP BY 1, 2)
SELECT counts.dataset, column_name, count, duplicate_values,
       round_even(round(100.0 * count / n * 100, 6), 0) / 100 AS percentage, n AS total_records,
       '(' || duplicate_values || ' duplicate values)' AS detail
FROM counts JOIN totals USING (dataset)
"""


DUPLICATE_CHECK_SQL = _duplicate_check_sql()


def _encrypted_check_sql() -> str:
    from .rules import FLAGGED_COLUMNS_SQL

    kinds = " UNION ALL ".join(f"SELECT '{t}' AS dataset, '{c}' AS column_name, '{k}' AS kind"
                               for t, cols in _DATASET_COLUMNS.items() for c, k in cols)
    cells = " UNION ALL ".join(
        f"SELECT '{t}' AS dataset, column_name, nullif(v, chr(0)) AS v FROM (UNPIVOT "
        f"(SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE v)"
        for t in _DATASET_COLUMNS)
    totals = " UNION ALL ".join(f"SELECT '{t}' AS dataset, count(*) AS n FROM {t}" for t in _DATASET_COLUMNS)
    return f"""
WITH flagged AS ({FLAGGED_COLUMNS_SQL} ),
kinds AS ({kinds}),
cells AS ({cells}),
totals AS ({totals}),
targets AS (SELECT f.dataset, f.column_name, k.kind FROM flagged f JOIN kinds k USING (dataset, column_name)
            WHERE f.check_type = 'encrypted'),
counts AS (
  SELECT t.dataset, t.column_name,
         CASE WHEN any_value(t.kind) <> 'text' THEN 0 ELSE
           count(*) FILTER (WHERE c.v NOT IN ({_TOKENS_SQL}) AND regexp_full_match(c.v, '[A-Fa-f0-9]{{32,}}'))
           + count(*) FILTER (WHERE c.v NOT IN ({_TOKENS_SQL}) AND regexp_full_match(c.v, '[A-Za-z0-9+/]{{32,}}={{0,2}}'))
         END AS count
  FROM targets t JOIN cells c USING (dataset, column_name) GROUP BY 1, 2)
SELECT counts.dataset, column_name, count,
       round_even(round(100.0 * count / n * 100, 6), 0) / 100 AS percentage, n AS total_records,
       '(encrypted values)' AS detail
FROM counts JOIN totals USING (dataset)
"""


ENCRYPTED_VALUE_CHECK_SQL = _encrypted_check_sql()
