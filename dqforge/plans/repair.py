"""Repair a zone: fix names, normalise dates, cap outliers, drop repeats, write curated tables.

Per dataset the plan is one lazy chain of narrow steps plus the name-correction
join. Where names or dates are mended or rows removed, it is stored once, so the counts of
the manifest and the write reuse it. Capping alone costs less than to write and read all rows once more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import REPAIR_FORMATS, us_date
from ..functions.quantiles import numeric_value
from ..functions.text import is_number, qcol
from ..operators import matching as mt
from ..operators import repair as rp
from ..operators import rules as rl
from ..session import stored
from ..sources.tables import ORDER_COLUMNS, Dataset
from .profile import cleaned, flagged_lists

NAME_COLUMN = "product_name"
DATE_COLUMN = "expiry_date"

MANIFEST_SCHEMA = ("dataset string, rows_in bigint, rows_out bigint, names_changed bigint, "
                   "dates_changed bigint, values_capped bigint, rows_removed bigint")


def repair_dataset(ds: Dataset, dictionary: DataFrame, unique_columns: list[str],
                   name_column: str = NAME_COLUMN, date_column: str = DATE_COLUMN):
    """Repair one dataset; returns (curated dataset, manifest row, date change log, dedup steps)."""
    cols = ds.columns
    df = ds.df
    marks = []
    numeric = [c for c in cols if is_number(ds.dtype(c))]
    fences = rp.numeric_fences(ds, numeric)
    if name_column in cols:
        fixes = stored(mt.corrections(df, dictionary, name_column), "corrections")
        f = fixes.select(F.col("product_name").alias("_k"), F.col("corrected_name").alias("_fix"))
        df = (df.join(f, qcol(name_column) == F.col("_k"), "left")
              .withColumn("_name_changed", F.coalesce(F.col("_fix") != qcol(name_column), F.lit(False)))
              .withColumn(name_column, F.coalesce(F.col("_fix"), qcol(name_column)))
              .drop("_k", "_fix"))
        marks.append("_name_changed")
    if date_column in cols:
        new = us_date(qcol(date_column), REPAIR_FORMATS)
        df = (df.withColumn("_old_date", qcol(date_column))
              .withColumn(date_column, new)
              .withColumn("_date_changed", F.coalesce(qcol(date_column) != F.col("_old_date"), F.lit(False))))
        marks.append("_date_changed")
    capped_marks = []
    for i, c in enumerate(numeric):
        lo, hi = fences[c]
        if lo is None:
            continue
        v = numeric_value(c)
        df = df.withColumn(f"_cap{i}", F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False)))
        capped_marks.append(f"_cap{i}")
    df = rp.cap_columns(Dataset(ds.name, df), fences).df
    unique_columns = [c for c in unique_columns if c in cols]
    if marks or unique_columns:
        df = stored(df, "repaired")

    counts = df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        *[F.count_if(F.col(m)).alias(m) for m in marks],
        (sum((F.count_if(F.col(m)) for m in capped_marks), F.lit(0)) if capped_marks else F.lit(0))
        .alias("values_capped"),
    ).first().asDict()
    changes = None
    if "_date_changed" in marks:
        changes = (df.where("_date_changed").groupBy(F.col("_old_date").alias("old"), qcol(date_column).alias("new"))
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(ds.name).alias("dataset"), F.lit(date_column).alias("column_name"),
                           "old", "new", "rows"))
    keep = cols + [c for c in ORDER_COLUMNS if c in df.columns]
    stage = Dataset(ds.name, df.select(*[qcol(c) for c in keep]))
    curated, steps = rp.dedup_unique_columns(stage, unique_columns)
    rows_out = curated.df.count() if steps else counts["rows_in"]
    manifest = (ds.name, counts["rows_in"], rows_out, counts.get("_name_changed", 0),
                counts.get("_date_changed", 0), counts["values_capped"], counts["rows_in"] - rows_out)
    return curated, manifest, changes, steps


def repair_zone(spark: SparkSession, datasets: list[Dataset], rules: DataFrame, dictionary: DataFrame,
                out_dir: str) -> dict[str, str]:
    """Repair every dataset, write curated tables, the manifest and the date change log."""
    headers = rl.headers_df(spark, datasets)
    flags = flagged_lists(rules, headers)
    manifest, logs, dedup = [], [], []
    for ds in datasets:
        clean = cleaned(ds)
        unique = flags.get(ds.name, {}).get("unique", [])
        curated, row, changes, steps = repair_dataset(clean, dictionary, unique)
        curated.data.write.mode("overwrite").parquet(f"{out_dir}/curated/{ds.name}.parquet")
        manifest.append(row)
        if changes is not None:
            logs.append(changes)
        dedup += [(ds.name, c, o, b, r) for c, o, b, r in steps]
    schema = "dataset string, column_name string, old string, new string, rows bigint"
    log = reduce(lambda a, b: a.unionByName(b), logs) if logs else spark.createDataFrame([], schema)
    log.write.mode("overwrite").parquet(f"{out_dir}/date_changes")
    spark.createDataFrame(dedup, "dataset string, column_name string, ord int, rows_before bigint, "
                                 "rows_removed bigint").write.mode("overwrite").parquet(f"{out_dir}/dedup_steps")
    # The manifest comes last: its presence marks the zone as complete.
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return {"curated": f"{out_dir}/curated", "manifest": f"{out_dir}/manifest",
            "date_changes": f"{out_dir}/date_changes", "dedup_steps": f"{out_dir}/dedup_steps"}
