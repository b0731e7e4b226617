"""Advice rules and the 0-to-10 quality score of a profiled dataset.

Advice rules read the rounded statistics; each one that fires adds a row and
lowers the consistency component. The score combines the two-decimal check
percentages, the outlier shares and the number of correlations and advice rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import round_even

# Component weights of the overall score.
WEIGHTS = (
    ("completeness", 0.25),
    ("uniqueness", 0.20),
    ("validity", 0.20),
    ("outliers", 0.15),
    ("consistency", 0.20),
)
# One fixed advice message per score component below 9.
SCORE_ADVICE = {
    "completeness": "Fill or repair missing values in mandatory columns.",
    "uniqueness": "Remove repeated values from columns that must be unique.",
    "validity": "Review values outside the interquartile fences of numeric measures.",
    "outliers": "Cap or investigate extreme values of numeric measures.",
    "consistency": "Review skewed, constant or strongly correlated measures flagged by the advice rules.",
}


def _rule(name: str, cond: Column, message: Column) -> Column:
    return F.when(cond, F.struct(F.lit(name).alias("rule"), message.alias("message")))


def stat_recommendations(stats: DataFrame) -> DataFrame:
    """Rules on each rounded statistics row, one row per rule that fires."""
    c = F.col
    name, low = c("column_name"), F.lower(c("column_name"))
    price = low.endswith("price") | low.endswith("price_usd")
    right = c("mean") > c("median") * 1.5
    iqr = c("q3") - c("q1")

    def fmt(text: str) -> Column:
        return F.format_string(text, name)

    rules = F.array(
        _rule("constant", c("std") == 0, fmt("%s has no variation (standard deviation 0).")),
        _rule("negative_quantity", (name == "quantity") & (c("min") < 0),
              fmt("%s has negative quantities.")),
        _rule("negative_price", price & (c("min") < 0), fmt("%s has negative prices.")),
        _rule("zero_price", price & (c("max") == 0), fmt("%s has only zero prices.")),
        _rule("invalid_age", (name == "age") & ((c("min") < 0) | (c("max") > 120)),
              fmt("%s has ages outside 0 to 120.")),
        _rule("mean_equals_median", (c("mean") == c("median")) & (c("std") > 0),
              fmt("%s has equal mean and median; check for imputed values.")),
        _rule("high_extreme", c("max") > c("mean") + c("std") * 3,
              fmt("%s has values above mean + 3 standard deviations.")),
        _rule("low_extreme", c("min") < c("mean") - c("std") * 3,
              fmt("%s has values below mean - 3 standard deviations.")),
        _rule("right_skew", right, fmt("%s is right-skewed (mean above 1.5 x median).")),
        _rule("left_skew", (~right) & (c("median") > c("mean") * 1.5),
              fmt("%s is left-skewed (median above 1.5 x mean).")),
        _rule("large_gaps", (iqr > 0) & ((c("max") - c("min")) > iqr * 10),
              fmt("%s has a range over 10 x its interquartile range.")),
    )
    fired = stats.select("dataset", "column_name", F.explode(rules).alias("r")).where(F.col("r").isNotNull())
    return fired.select("dataset", F.col("r.rule").alias("rule"), "column_name",
                        F.lit(None).cast("string").alias("other_column"), F.col("r.message").alias("message"))


def outlier_recommendations(outliers: DataFrame) -> DataFrame:
    """High outliers above 10 percent, moderate above 5."""
    pct = F.col("percentage")
    rule = F.when(pct > 10, F.lit("high_outliers")).when(pct > 5, F.lit("moderate_outliers"))
    return outliers.where(rule.isNotNull()).select(
        "dataset", rule.alias("rule"), "column_name", F.lit(None).cast("string").alias("other_column"),
        F.format_string("%s has %.2f%% outliers.", F.col("column_name"), pct).alias("message"))


def correlation_recommendations(corr: DataFrame) -> DataFrame:
    """Very strong above 0.95, strong above 0.7, on the rounded absolute r."""
    r = F.abs(F.col("correlation"))
    rule = F.when(r > 0.95, F.lit("very_strong_correlation")).when(r > 0.7, F.lit("strong_correlation"))
    return corr.where(rule.isNotNull()).select(
        "dataset", rule.alias("rule"), F.col("column1").alias("column_name"),
        F.col("column2").alias("other_column"),
        F.format_string("%s and %s are correlated (r = %.2f).", F.col("column1"), F.col("column2"),
                        F.col("correlation")).alias("message"))


def recommendations(stats: DataFrame, outliers: DataFrame, corr: DataFrame) -> DataFrame:
    return (stat_recommendations(stats).unionByName(outlier_recommendations(outliers))
            .unionByName(correlation_recommendations(corr)))


def _clamp(c: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(10.0), c))


def score_components(datasets: DataFrame, checks: DataFrame, outliers: DataFrame,
                     corr: DataFrame, recs: DataFrame) -> DataFrame:
    """Unrounded, clamped components per dataset; a component without input is 10."""
    def avg_pct(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("dataset").agg(F.avg("percentage").alias(alias))

    comp = avg_pct(checks.where(F.col("check_type") == "mandatory"), "_null")
    uniq = avg_pct(checks.where(F.col("check_type") == "unique"), "_dup")
    outl = avg_pct(outliers, "_out")
    ncorr = corr.groupBy("dataset").agg(F.count(F.lit(1)).alias("_corr"))
    nrec = recs.groupBy("dataset").agg(F.count(F.lit(1)).alias("_rec"))
    out = datasets.select("dataset")
    for part in (comp, uniq, outl, ncorr, nrec):
        out = out.join(part, "dataset", "left")
    validity = _clamp(10 - F.coalesce(F.col("_out"), F.lit(0.0)) / 10)
    return out.select(
        "dataset",
        _clamp(10 - F.coalesce(F.col("_null"), F.lit(0.0)) / 10).alias("completeness"),
        _clamp(10 - F.coalesce(F.col("_dup"), F.lit(0.0)) / 10).alias("uniqueness"),
        validity.alias("validity"),
        validity.alias("outliers"),
        _clamp(10 - 0.5 * F.coalesce(F.col("_corr"), F.lit(0)) - 0.2 * F.coalesce(F.col("_rec"), F.lit(0)))
        .alias("consistency"),
    )


def quality_score(components: DataFrame) -> DataFrame:
    """Weighted overall score and the five components, all rounded to one decimal."""
    overall = sum((F.col(name) * w for name, w in WEIGHTS), F.lit(0.0))
    return components.select(
        "dataset", round_even(overall, 1).alias("overall_score"),
        *[round_even(F.col(name), 1).alias(name) for name, _ in WEIGHTS],
    )


def score_recommendations(components: DataFrame) -> DataFrame:
    """One row per dataset and component below 9, with its fixed advice."""
    advice = F.create_map(*[x for k, v in SCORE_ADVICE.items() for x in (F.lit(k), F.lit(v))])
    stacked = components.select(
        "dataset",
        F.explode(F.array(*[F.struct(F.lit(n).alias("component"), F.col(n).alias("value")) for n, _ in WEIGHTS]))
        .alias("s"))
    return stacked.where(F.col("s.value") < 9).select(
        "dataset", F.col("s.component").alias("component"), advice[F.col("s.component")].alias("message"))


def quality_loss(checks: DataFrame, outliers: DataFrame, corr: DataFrame, recs: DataFrame) -> DataFrame:
    """What each finding takes from its dataset's unrounded overall score: dataset, finding, column_name, other_column, points.

    Percentages are averaged over a dataset's rows of the same kind. Correlations and advice together take no more than the consistency component has.
    """
    weight = dict(WEIGHTS)

    def by_share(df: DataFrame, finding: str, part: float) -> DataFrame:
        rows = df.groupBy("dataset").agg(F.count(F.lit(1)).alias("_n"))
        return df.join(rows, "dataset").select("dataset", F.lit(finding).alias("finding"), "column_name", F.lit(None).cast("string").alias("other_column"),
                                               (F.col("percentage") * part / 10 / F.col("_n")).alias("points"))

    advice = recs.select("dataset", F.col("rule").alias("finding"), "column_name", "other_column", F.lit(0.2 * weight["consistency"]).alias("points"))
    pairs = corr.select("dataset", F.lit("correlation").alias("finding"), F.col("column1").alias("column_name"), F.col("column2").alias("other_column"),
                        F.lit(0.5 * weight["consistency"]).alias("points"))
    consistency = advice.unionByName(pairs)
    taken, most = consistency.groupBy("dataset").agg(F.sum("points").alias("_all")), F.lit(10 * weight["consistency"])
    consistency = consistency.join(taken, "dataset").withColumn("points", F.col("points") * F.least(F.lit(1.0), most / F.col("_all"))).drop("_all")
    return (by_share(checks.where("check_type = 'mandatory'"), "nulls", weight["completeness"])
            .unionByName(by_share(checks.where("check_type = 'unique'"), "duplicates", weight["uniqueness"]))
            .unionByName(by_share(outliers, "outliers", weight["validity"] + weight["outliers"])).unionByName(consistency).where("points > 0"))
