"""The rule set: a column catalog whose flags say which checks apply to which column.

A saved rule set holds hand-entered text flags (``Yes``, ``Y``, `` TRUE``, ``1``,
``No``, empty, null). These operators parse them into booleans, apply a
person's cell edits, bind rule rows to datasets by file name and list the
columns each check runs on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_name, clean_name_expr, strip_ws
from ..sources.tables import Dataset

# The eleven catalog flag fields, in catalog order.
FLAGS = (
    "is_numeric", "is_mandatory", "is_unique", "is_primary_key", "is_foreign_key",
    "auto_gen", "default_flag", "sensitive", "encrypted", "currency", "measurement",
)
# Texts read as "yes" after trimming and upper-casing.
YES_TOKENS = ("YES", "Y", "TRUE", "1")
# Checks of the profile and the flag each one reads.
CHECK_FLAGS = (
    ("mandatory", "is_mandatory"),
    ("unique", "is_unique"),
    ("sensitive", "sensitive"),
    ("encrypted", "encrypted"),
)


def parse_flag(c) -> F.Column:
    """True for YES, Y, TRUE or 1 (trimmed, any case); false otherwise, null included."""
    return F.coalesce(F.upper(strip_ws(c)).isin(*YES_TOKENS), F.lit(False))


def _clean_keys(rules: DataFrame) -> DataFrame:
    return (rules
            .withColumn("file_name", strip_ws(F.col("file_name")))
            .withColumn("column_name", clean_name_expr(F.col("column_name"))))


def normalize_rule_flags(rules: DataFrame, flags=("is_mandatory", "is_unique", "sensitive", "encrypted")) -> DataFrame:
    """Parse text flags into booleans and clean file and column names; one row per rule row."""
    out = _clean_keys(rules)
    return out.select(
        "source_name", "file_name", "column_name", F.col("column_sequence").cast("int"),
        *[parse_flag(F.col(f)).alias(f) for f in flags],
    )


def fill_catalog_flags(rules: DataFrame) -> DataFrame:
    """Replace null or empty flag cells with 'No', keeping every other text exactly."""
    return rules.select(
        "source_name", "file_name", "column_name", F.col("column_sequence").cast("int"),
        *[F.when(F.col(f).isNull() | (F.col(f) == ""), F.lit("No")).otherwise(F.col(f)).alias(f)
          for f in FLAGS],
    )


def _edit_key(df: DataFrame) -> DataFrame:
    return (df.withColumn("_k_source", strip_ws(F.col("source_name")))
              .withColumn("_k_file", F.lower(strip_ws(F.col("file_name"))))
              .withColumn("_k_column", clean_name_expr(F.col("column_name"))))


def edits_in_force(edits: DataFrame) -> DataFrame:
    """One row per edited (source, file, column, field): the latest edit, yes winning ties."""
    keyed = _edit_key(edits).where(F.col("field").isin(*FLAGS))
    return (keyed.groupBy("_k_source", "_k_file", "_k_column", "field")
            .agg(F.max(F.struct(F.col("edited_at"), parse_flag(F.col("new_value")).alias("v"))).alias("e"))
            .select("_k_source", "_k_file", "_k_column", "field", F.col("e.v").alias("v")))


def apply_catalog_edits(rules: DataFrame, edits: DataFrame, flags=FLAGS) -> DataFrame:
    """Clean boolean rules: parse the flags, then let a person's edits override cells.

    Edits match by trimmed source name, trimmed file name ignoring case and
    cleaned column name. The latest edit of a cell counts; edits that match no
    rule row or name an unknown field change nothing.
    """
    base = _edit_key(rules).select(
        "source_name", strip_ws(F.col("file_name")).alias("file_name"),
        clean_name_expr(F.col("column_name")).alias("column_name"),
        F.col("column_sequence").cast("int").alias("column_sequence"),
        "_k_source", "_k_file", "_k_column",
        *[parse_flag(F.col(f)).alias(f) for f in FLAGS],
    )
    wide = (edits_in_force(edits).groupBy("_k_source", "_k_file", "_k_column")
            .pivot("field", list(FLAGS)).agg(F.first("v")))
    wide = wide.select("_k_source", "_k_file", "_k_column",
                       *[F.col(f).alias(f"_e_{f}") for f in FLAGS])
    joined = base.join(wide, ["_k_source", "_k_file", "_k_column"], "left")
    return joined.select(
        "source_name", "file_name", "column_name", "column_sequence",
        *[F.coalesce(F.col(f"_e_{f}"), F.col(f)).alias(f) for f in flags],
    )


def unmatched_edits(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits whose (source, file, column) matches no rule row, or whose field is unknown."""
    keys = _edit_key(rules).select("_k_source", "_k_file", "_k_column").distinct()
    keyed = _edit_key(edits)
    missing = keyed.join(keys, ["_k_source", "_k_file", "_k_column"], "left_anti")
    unknown = keyed.where(~F.col("field").isin(*FLAGS))
    cols = ["source_name", "file_name", "column_name", "field", "new_value", "edited_at"]
    return missing.select(*cols).unionByName(unknown.select(*cols)).distinct()


def dataset_names_df(spark: SparkSession, names) -> DataFrame:
    schema = T.StructType([T.StructField("dataset", T.StringType(), False)])
    return spark.createDataFrame([(n,) for n in names], schema)


def bind_rules(rules: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rule rows with the dataset they belong to (trimmed file name equal ignoring case)."""
    r = rules.withColumn("_k_file", F.lower(strip_ws(F.col("file_name"))))
    d = datasets.withColumn("_k_file", F.lower(F.col("dataset")))
    return r.join(F.broadcast(d), "_k_file", "inner").drop("_k_file")


def rules_for_dataset(rules: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per dataset: bound rule rows, their sorted distinct sources, and whether it is profiled."""
    bound = bind_rules(rules, datasets)
    per = bound.groupBy("dataset").agg(
        F.count("*").alias("rule_rows"),
        F.array_sort(F.collect_set(strip_ws(F.col("source_name")))).alias("sources"),
    )
    out = datasets.join(per, "dataset", "left")
    return out.select(
        "dataset",
        F.coalesce(F.col("rule_rows"), F.lit(0)).cast("bigint").alias("rule_rows"),
        F.coalesce(F.col("sources"), F.array().cast("array<string>")).alias("sources"),
        (F.coalesce(F.col("rule_rows"), F.lit(0)) > 0).alias("profiled"),
    )


def headers_df(spark: SparkSession, datasets: list[Dataset]) -> DataFrame:
    """One row per delivered column: position, original and cleaned name, and whether it is kept."""
    rows = []
    for ds in datasets:
        seen = set()
        for i, name in enumerate(ds.columns, start=1):
            clean = clean_name(name)
            rows.append((ds.name, i, name, clean, clean not in seen))
            seen.add(clean)
    schema = T.StructType([
        T.StructField("dataset", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("original_name", T.StringType(), False),
        T.StructField("clean_name", T.StringType(), False),
        T.StructField("kept", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def flagged_columns(rules: DataFrame, headers: DataFrame) -> DataFrame:
    """Per dataset and check, the distinct flagged rule columns present in the data, in catalog order."""
    datasets = headers.select("dataset").distinct()
    bound = bind_rules(rules, datasets)
    stacked = bound.select(
        "dataset", "column_name", "column_sequence",
        F.explode(F.array(*[
            F.when(F.col(flag), F.lit(check)) for check, flag in CHECK_FLAGS
        ])).alias("check_type"),
    ).where(F.col("check_type").isNotNull())
    kept = headers.where("kept").select("dataset", F.col("clean_name").alias("column_name"))
    present = stacked.join(kept, ["dataset", "column_name"], "left_semi")
    per = present.groupBy("dataset", "check_type", "column_name").agg(
        F.min("column_sequence").alias("_seq"))
    w = Window.partitionBy("dataset", "check_type").orderBy("_seq", "column_name")
    return per.select("dataset", "check_type", "column_name",
                      F.row_number().over(w).cast("int").alias("ord"))


# Reference SQL (DuckDB, tables as views) for the rule-set operators above.
NORMALIZE_RULE_FLAGS_SQL = """
SELECT source_name,
       regexp_replace(file_name, '^\\s+|\\s+$', '', 'g') AS file_name,
       regexp_replace(regexp_replace(column_name, '\\s+', ' ', 'g'), '^ | $', '', 'g') AS column_name,
       CAST(column_sequence AS INTEGER) AS column_sequence,
       coalesce(upper(trim(is_mandatory)) IN ('YES', 'Y', 'TRUE', '1'), false) AS is_mandatory,
       coalesce(upper(trim(is_unique)) IN ('YES', 'Y', 'TRUE', '1'), false) AS is_unique,
       coalesce(upper(trim(sensitive)) IN ('YES', 'Y', 'TRUE', '1'), false) AS sensitive,
       coalesce(upper(trim(encrypted)) IN ('YES', 'Y', 'TRUE', '1'), false) AS encrypted
FROM column_rules
"""

FILL_CATALOG_FLAGS_SQL = "SELECT source_name, file_name, column_name, CAST(column_sequence AS INTEGER) AS column_sequence, " + ", ".join(
    f"CASE WHEN {f} IS NULL OR {f} = '' THEN 'No' ELSE {f} END AS {f}" for f in FLAGS) + " FROM column_rules"

RULES_FOR_DATASET_SQL = """
WITH d(dataset) AS (VALUES ('patients'), ('prescriptions'), ('stock_lines'), ('dispense_events')),
b AS (SELECT d.dataset, trim(r.source_name) AS s
      FROM d JOIN column_rules r ON lower(trim(r.file_name)) = lower(d.dataset))
SELECT d.dataset, CAST(count(b.s) AS BIGINT) AS rule_rows,
       coalesce(list_sort(list_distinct(list(b.s) FILTER (WHERE b.s IS NOT NULL))), []) AS sources,
       count(b.s) > 0 AS profiled
FROM d LEFT JOIN b ON d.dataset = b.dataset
GROUP BY d.dataset
"""

_YES_SQL = "coalesce(upper(trim({c})) IN ('YES', 'Y', 'TRUE', '1'), false)"
_CLEAN_SQL = "regexp_replace(regexp_replace({c}, '\\s+', ' ', 'g'), '^ | $', '', 'g')"

APPLY_CATALOG_EDITS_SQL = f"""
WITH e AS (
  SELECT trim(source_name) AS k_s, lower(trim(file_name)) AS k_f, {_CLEAN_SQL.format(c='column_name')} AS k_c, field,
         max(({{'t': edited_at, 'v': {_YES_SQL.format(c='new_value')}}})).v AS v
  FROM rule_edits GROUP BY 1, 2, 3, 4),
w AS (
  SELECT k_s, k_f, k_c, """ + ", ".join(f"max(v) FILTER (WHERE field = '{f}') AS e_{f}" for f in FLAGS) + f"""
  FROM e GROUP BY 1, 2, 3)
SELECT r.source_name, regexp_replace(r.file_name, '^\\s+|\\s+$', '', 'g') AS file_name,
       {_CLEAN_SQL.format(c='r.column_name')} AS column_name, CAST(r.column_sequence AS INTEGER) AS column_sequence,
       """ + ", ".join(f"coalesce(w.e_{f}, {_YES_SQL.format(c='r.' + f)}) AS {f}" for f in FLAGS) + f"""
FROM column_rules r LEFT JOIN w
  ON w.k_s = trim(r.source_name) AND w.k_f = lower(trim(r.file_name))
 AND w.k_c = {_CLEAN_SQL.format(c='r.column_name')}
"""

FLAGGED_COLUMNS_SQL = f"""
WITH rules AS ({APPLY_CATALOG_EDITS_SQL}),
d(dataset) AS (VALUES ('patients'), ('prescriptions'), ('stock_lines'), ('dispense_events')),
b AS (SELECT d.dataset, r.* FROM rules r JOIN d ON lower(trim(r.file_name)) = lower(d.dataset)),
f AS (""" + " UNION ALL ".join(
    f"SELECT dataset, '{check}' AS check_type, column_name, column_sequence FROM b WHERE {flag}"
    for check, flag in CHECK_FLAGS) + """),
h AS (SELECT table_name AS dataset, column_name FROM information_schema.columns),
p AS (SELECT f.dataset, f.check_type, f.column_name, min(f.column_sequence) AS seq
      FROM f JOIN h ON f.dataset = h.dataset AND f.column_name = h.column_name GROUP BY 1, 2, 3)
SELECT dataset, check_type, column_name,
       CAST(row_number() OVER (PARTITION BY dataset, check_type ORDER BY seq, column_name) AS INTEGER) AS ord
FROM p
"""
