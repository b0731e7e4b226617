"""Profile of a small table from rules to score, worked out by hand."""

from pyspark.sql import functions as F

from dqforge.operators import rules as rl
from dqforge.plans.profile import profile_zone
from dqforge.sources.tables import ORDER_FILE, ORDER_ROW, Dataset

# Made-up shelf counts. Sorted, places 2.25, 4.5 and 6.75 hold 4.25, 6 and 7.75, so the fences are -1 and 13.
COUNT = [3, 4, 4, 5, 6, 6, 7, 8, 40, 60]
# Made-up weights: quartiles 1.125 and 1.875, nothing outside the fences.
WEIGHT = [1.0, 2.0, 1.0, 1.5, 1.5, 1.5, 2.0, 1.0, 1.5, 2.0]


def _stock(spark):
    rows = [("shelf.csv", i, f"Ware {i}", f"Row {i // 2}", COUNT[i], WEIGHT[i]) for i in range(10)]
    schema = f"{ORDER_FILE} string, {ORDER_ROW} long, `Ware Name` string, `Shelf Row` string, Count long, `Weight (g)` double"
    return Dataset("Shelf_Count", spark.createDataFrame(rows, schema))


def _rules(spark):
    unique = {"Ware Name", "Shelf Row"}
    rows = [("Fernhill Depot", " shelf_count ", c, i + 1, "Yes", "Yes" if c in unique else "No", "Yes" if c == "Count" else "No", "No")
            for i, c in enumerate(["Ware Name", "Shelf Row", "Count", "Weight (g)"])]
    raw = spark.createDataFrame(rows, "source_name string, file_name string, column_name string, column_sequence int, "
                                      "is_mandatory string, is_unique string, sensitive string, encrypted string")
    for f in rl.FLAGS:
        if f not in raw.columns:
            raw = raw.withColumn(f, F.lit(None).cast("string"))
    edits = spark.createDataFrame([], "source_name string, file_name string, column_name string, field string, "
                                      "new_value string, edited_at timestamp")
    return rl.apply_catalog_edits(raw, edits)


def test_shelf_profile_scores(spark):
    prof = profile_zone(spark, [_stock(spark)], _rules(spark), "raw")
    out = {r["column_name"]: r for r in prof.outliers.collect()}
    assert (out["Count"]["count"], out["Count"]["percentage"], out["Weight (g)"]["count"]) == (2, 20.0, 0)
    assert (out["Count"]["lower_bound"], out["Count"]["upper_bound"]) == (-1.0, 13.0)
    stats = {r["column_name"]: r for r in prof.stats.collect()}
    assert [stats["Count"][k] for k in ("mean", "q1", "median", "q3")] == [14.3, 4.25, 6.0, 7.75]
    assert [stats["Weight (g)"][k] for k in ("mean", "q1", "median", "q3")] == [1.5, 1.12, 1.5, 1.88]
    rules = sorted((r["column_name"], r["rule"]) for r in prof.recommendations.collect())
    assert rules == [("Count", "high_outliers"), ("Count", "large_gaps"), ("Count", "right_skew"), ("Weight (g)", "mean_equals_median")]
    # Shelf rows all occur twice: repeats in 0% and 100% of the rows. Outliers: 20% and 0%. Four pieces of advice.
    assert prof.score.first().asDict() == {"dataset": "Shelf_Count", "overall_score": 8.5, "completeness": 10.0, "uniqueness": 5.0,
                                           "validity": 9.0, "outliers": 9.0, "consistency": 9.2}
    assert prof.correlations.count() == 0
    assert {r["column_name"]: r["count"] for r in prof.checks.where("check_type = 'sensitive'").collect()} == {"Count": 0}
