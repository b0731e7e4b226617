"""A running profile of every delivered column, to which a new delivery adds at the cost of reading only itself.

Each file's columns are summed up once: counts, sums and extremes, a HyperLogLog sketch of the values and a KLL sketch of the numbers.
Summaries add up, so the profile of all deliveries comes from the summaries alone. Sketches keep their error: distinct values are off by about 1%
and ranks by about 0.3%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.landing import discover_datasets
from ..sources.store import complete_versions, next_version
from .deliveries import KEY, open_deliveries

#: Size of the sketches: 2**14 slots for distinct values, and KLL's k.
SLOTS, K = 14, 1000
#: Parts of equal share into which a column's numbers are cut to count outliers.
STEPS = 1000


def summaries(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A summary per column of each readable CSV file, and all CSV files with their errors."""
    deliveries = open_deliveries(delivered.join(discover_datasets(delivered).where("extension = 'csv'").select("path"), "path", "left_semi"))
    per = deliveries.cells.groupBy(*KEY).agg(
        F.count("value").alias("filled"), F.count("number").alias("numbers"), F.hll_sketch_agg("value", SLOTS).alias("values"),
        F.sum("number").alias("sum"), F.min("number").alias("min"), F.max("number").alias("max"), F.kll_sketch_agg_double("number", K).alias("ranks"))
    numeric = (F.col("numbers") == F.col("filled")) & (F.col("numbers") > 0)
    files = deliveries.readable.select(F.col("path").alias("dataset"), "source_folder", "file_name", "total_rows")
    columns = deliveries.headers.join(files, "dataset").join(per, KEY, "left").select(
        F.col("dataset").alias("path"), "source_folder", F.col("file_name").alias("dataset"), "column_name", "total_rows",
        (F.col("total_rows") - F.coalesce("filled", F.lit(0))).alias("missing"), F.when(F.col("filled") > 0, F.col("values")).alias("values"),
        *[F.when(numeric, F.col(c)).alias(c) for c in ("numbers", "sum", "min", "max", "ranks")])
    return columns, deliveries.files.select("path", "error")


def combined(columns: DataFrame) -> DataFrame:
    """One profile per source folder, dataset and column name over all summaries. Measures cover the files where the column is numeric."""
    key = ["source_folder", "dataset", "column_name"]
    merged = columns.groupBy(*key).agg(
        F.count(F.lit(1)).alias("files"), F.sum("total_rows").alias("total_rows"), F.sum("missing").alias("missing"),
        F.hll_union_agg("values").alias("values"), F.coalesce(F.sum("numbers"), F.lit(0)).alias("n"), (F.sum("sum") / F.sum("numbers")).alias("mean"),
        F.min("min").alias("min_value"), F.max("max").alias("max_value"), F.kll_merge_agg_double("ranks").alias("ranks"))
    some, ranks = F.col("n") > 0, F.col("ranks")
    quartiles = [F.when(some, F.kll_sketch_get_quantile_double(ranks, F.lit(p).cast("double"))).alias(name) for name, p in (("q1", .25), ("median", .5), ("q3", .75))]
    known = merged.select("*", *quartiles)
    width = F.col("q3") - F.col("q1")
    # The numbers in steps of equal share; those outside the fences tell the share of outliers.
    steps = F.kll_sketch_get_quantile_double(ranks, F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)]))
    outside = F.size(F.filter(steps, lambda x: (x < F.col("q1") - 1.5 * width) | (x > F.col("q3") + 1.5 * width))) / STEPS
    distinct = F.when(F.col("total_rows") > F.col("missing"), F.hll_sketch_estimate("values")).otherwise(0)
    return known.select(*key, "files", "total_rows", "missing", distinct.cast("long").alias("approx_distinct"), "n", "mean", "min_value", "max_value",
                        "q1", "median", "q3", F.when(some, F.round(outside * F.col("n")).cast("long")).alias("outliers"))


def maintain(delivered: DataFrame, store: str) -> DataFrame:
    """Add the files of (path, content) that ``store`` does not know yet, and return the profile over all it knows.

    Every run with new files adds a part to the store; a part counts once it is complete. Files that cannot be read are noted there with their error
    and not read again.
    """
    spark = delivered.sparkSession
    parts = complete_versions(spark, store, "profile/_SUCCESS")
    new = delivered.join(spark.read.parquet(*[f"{p}/files" for p in parts]), "path", "left_anti") if parts else delivered
    new = new.where(F.col("path").endswith(".csv"))
    if not parts or not new.isEmpty():
        columns, files = summaries(new)
        parts.append(next_version(spark, store))
        columns.write.parquet(f"{parts[-1]}/columns")
        files.write.parquet(f"{parts[-1]}/files")
        # Merged sketches depend on chance within their error, so the profile is stored and stays the same until files arrive.
        combined(spark.read.parquet(*[f"{p}/columns" for p in parts])).write.parquet(f"{parts[-1]}/profile")
    return spark.read.parquet(f"{parts[-1]}/profile")
