"""Profile a zone: bind rules, run checks and statistics, advise and score each dataset.

The driver collects only rules, flagged column lists and per-column summaries.
Every table of the profile is a DataFrame; :func:`write_profile` writes them to a
report folder, one table per section plus the long report partitioned by zone
and dataset.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import checks as chk
from ..operators import rules as rl
from ..operators import scoring as sc
from ..operators import stats as st
from ..operators import table_sets as ts
from ..session import stored
from ..sources.tables import RAW_DATASETS, Dataset, read_zone


def union_all(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else empty


def cleaned(ds: Dataset) -> Dataset:
    """The dataset with cleaned headers and only the first of colliding names."""
    return Dataset(ds.name, chk.drop_duplicate_columns(ds.df))


def flagged_lists(rules: DataFrame, headers: DataFrame) -> dict[str, dict[str, list[str]]]:
    """{dataset: {check: [columns in catalog order]}}, from one collect of the (small) rule set.

    Same result as :func:`dqforge.operators.rules.flagged_columns`, computed on
    the driver because the rule set has one row per catalogued column.
    """
    kept = {}
    for h in headers.where("kept").select("dataset", "clean_name").collect():
        kept.setdefault(h["dataset"].lower(), (h["dataset"], set()))[1].add(h["clean_name"])
    best: dict[tuple, int] = {}
    for r in rules.select("file_name", "column_name", "column_sequence",
                          *[flag for _, flag in rl.CHECK_FLAGS]).collect():
        key = (r["file_name"] or "").strip().lower()
        if key not in kept or r["column_name"] not in kept[key][1]:
            continue
        for check, flag in rl.CHECK_FLAGS:
            if r[flag]:
                k = (kept[key][0], check, r["column_name"])
                seq = r["column_sequence"]
                if k not in best or (seq is not None and (best[k] is None or seq < best[k])):
                    best[k] = seq
    out: dict[str, dict[str, list[str]]] = {}
    for (ds, check, col), seq in sorted(best.items(), key=lambda kv: (kv[0][0], kv[0][1],
                                                                     kv[1] if kv[1] is not None else 1 << 62,
                                                                     kv[0][2])):
        out.setdefault(ds, {}).setdefault(check, []).append(col)
    return out


def profiled_names(rules: DataFrame, names: DataFrame) -> list[str]:
    wanted = {r[0].lower(): r[0] for r in names.collect()}
    found = {(r[0] or "").strip().lower() for r in rules.select("file_name").distinct().collect()}
    return [wanted[k] for k in wanted if k in found]


@dataclass
class ZoneProfile:
    """All result tables of one profiled zone."""

    zone: str
    shape: DataFrame
    drift: DataFrame
    checks: DataFrame
    stats: DataFrame
    outliers: DataFrame
    correlations: DataFrame
    recommendations: DataFrame
    components: DataFrame
    score: DataFrame
    flagged: DataFrame
    status: DataFrame
    numeric: list = field(default_factory=list)

    def sections(self) -> dict[str, DataFrame]:
        return {
            "shape": self.shape, "drift": self.drift, "checks": self.checks, "stats": self.stats,
            "outliers": self.outliers, "correlations": self.correlations,
            "recommendations": self.recommendations, "score": self.score, "flagged": self.flagged,
        }


def open_zone(spark: SparkSession, root: str, names=RAW_DATASETS) -> tuple[list[Dataset], dict[str, str]]:
    """The datasets of a zone that can be opened, and the error of each that cannot."""
    found, failed = [], {}
    for name in names:
        try:
            found += read_zone(spark, root, [name])
        except Exception as exc:  # recorded in the status table
            failed[name] = str(exc)
    return found, failed


def profile_zone(spark: SparkSession, datasets: list[Dataset], rules: DataFrame, zone: str = "raw",
                 failed: dict[str, str] | None = None) -> ZoneProfile:
    """Profile every dataset that has rules; others are recorded as skipped.

    A dataset that cannot be read or checked gets a status of failed, with the error, and
    does not stop the others. ``failed`` names datasets that could not even be opened.
    """
    names = rl.dataset_names_df(spark, [d.name for d in datasets])
    headers = rl.headers_df(spark, datasets)
    profiled = set(profiled_names(rules, names))
    flags = flagged_lists(rules, headers)
    status_rows = [(zone, name, "failed", error) for name, error in (failed or {}).items()]
    numeric, ok, checked = [], [], []
    for ds in datasets:
        if ds.name not in profiled:
            status_rows.append((zone, ds.name, "skipped", "no rules for this dataset"))
            continue
        try:
            clean = cleaned(ds)
            profile = st.numeric_profile(clean)
            checks = stored(chk.rule_checks(clean, flags.get(clean.name, {})), "checks")
            numeric.append(profile)
            checked.append(checks)
            ok.append(clean)
            status_rows.append((zone, ds.name, "profiled", None))
        except Exception as exc:  # recorded in the status table
            status_rows.append((zone, ds.name, "failed", str(exc)))
    status = spark.createDataFrame(status_rows, "zone string, dataset string, status string, error string")
    ok_names = rl.dataset_names_df(spark, [d.name for d in ok])

    # Shape counts the delivered names, before headers are cleaned; the row
    # count comes from the numeric pass, which already read every row.
    totals = {p.dataset: p.total_rows for p in numeric}
    shape = spark.createDataFrame(
        [(d.name, totals[d.name], len(d.columns), len(set(d.columns))) for d in datasets if d.name in totals],
        "dataset string, total_rows bigint, total_columns int, unique_columns int")
    bound = rl.bind_rules(rules, ok_names)
    drift = chk.schema_drift(bound, headers.join(ok_names, "dataset", "left_semi"))
    checks = union_all(checked, spark.createDataFrame([], chk.CHECK_SCHEMA))
    stats = st.stats_table(spark, numeric)
    outliers = st.outliers_table(spark, numeric)
    corr = st.correlations_table(spark, numeric)
    recs = sc.recommendations(stats, outliers, corr)
    components = sc.score_components(ok_names, checks, outliers, corr, recs)
    score = sc.quality_score(components)
    flagged = rl.flagged_columns(rules, headers).join(ok_names, "dataset", "left_semi")
    return ZoneProfile(zone, shape, drift, checks, stats, outliers, corr, recs, components, score,
                       flagged, status, numeric)


def profile_tables(cells: DataFrame, columns: DataFrame, tables: DataFrame, rules: DataFrame, zone: str, status: DataFrame) -> ZoneProfile:
    """Profile many tables at once, with as many Spark jobs for a thousand tables as for one.

    ``cells`` and ``columns`` are as in :mod:`dqforge.operators.table_sets`. ``tables`` has (dataset, file_name, total_rows, total_columns,
    unique_columns); rules are those of the file name. Tables without rules are left out.
    """
    bound = stored(ts.bound_rules(rules, tables), "rules")
    tables = stored(tables.join(bound.select("dataset").distinct(), "dataset", "left_semi"), "tables")
    columns = stored(columns.join(tables, "dataset", "left_semi"), "columns")
    flags = stored(ts.flagged(bound, columns), "flags")
    numeric = columns.where("numeric").select(*ts.KEY, F.lit(True).alias("_numeric"))
    flat = cells.join(tables.select("dataset"), "dataset", "left_semi").join(numeric, ts.KEY, "left")
    cells = stored(flat.withColumn("number", F.when(F.col("_numeric"), F.col("number"))).drop("_numeric"), "cells")
    checks = stored(ts.rule_checks(cells, flags, tables), "checks")
    stats, outliers = (stored(df, "measures") for df in ts.measures(cells, columns, tables))
    corr = stored(ts.correlations(cells, stats), "correlations")
    stats = stats.drop("position")
    recs = sc.recommendations(stats, outliers, corr)
    components = sc.score_components(tables, checks, outliers, corr, recs)
    headers = columns.select("dataset", F.col("column_name").alias("clean_name"), F.lit(True).alias("kept"))
    drift = chk.schema_drift(bound.select(*ts.KEY), headers)
    shape = tables.select("dataset", "total_rows", "total_columns", "unique_columns")
    return ZoneProfile(zone, shape, drift, checks, stats, outliers, corr, recs, components, sc.quality_score(components), flags, status)


# Report layout: the column and item of each section, and its fields.
_REPORT_KEYS = {
    "shape": (None, None),
    "drift": ("column_name", "status"),
    "checks": ("column_name", "check_type"),
    "stats": ("column_name", None),
    "outliers": ("column_name", None),
    "correlations": ("column1", "column2"),
    "recommendations": ("column_name", "rule"),
    "score": (None, None),
    "flagged": ("column_name", "check_type"),
}

def long_section(df: DataFrame, zone: str, section: str) -> DataFrame:
    """One row per source row and per non-key field of a section table."""
    col_key, item_key = _REPORT_KEYS[section]
    keys = {"dataset", "other_column", col_key, item_key} - {None}
    fields = [f for f in df.schema.fields if f.name not in keys]
    if section == "drift":
        fields = [f for f in df.schema.fields if f.name == "status"]
    entries = []
    for f in fields:
        numeric = isinstance(f.dataType, (T.NumericType, T.BooleanType))
        entries.append(F.struct(
            F.lit(f.name).alias("metric"),
            (F.col(f.name).cast("double") if numeric else F.lit(None).cast("double")).alias("num_value"),
            (F.lit(None).cast("string") if numeric else F.col(f.name).cast("string")).alias("text_value"),
        ))
    col_expr = F.col(col_key).cast("string") if col_key else F.lit(None).cast("string")
    other = F.col("other_column") if "other_column" in df.columns else F.lit(None).cast("string")
    item_expr = F.col(item_key).cast("string") if item_key else F.lit(None).cast("string")
    return df.select(
        F.lit(zone).alias("zone"), "dataset", F.lit(section).alias("section"),
        col_expr.alias("column_name"), item_expr.alias("item"), other.alias("other_column"), F.explode(F.array(*entries)).alias("e"),
    ).select("zone", "dataset", "section", "column_name", "item", "other_column", "e.metric", "e.num_value", "e.text_value")


def quality_report(profile: ZoneProfile) -> DataFrame:
    """Every profile result of a zone as one long table."""
    parts = [long_section(df, profile.zone, name) for name, df in profile.sections().items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def write_profile(profile: ZoneProfile, out_dir: str, partitions=("zone", "dataset")) -> dict[str, str]:
    """Write each section table, the status table and the long report (in ``partitions``); returns their paths.

    The score is computed from the written check, outlier, correlation and
    advice tables, so the checks run once.
    """
    spark = profile.status.sparkSession
    paths = {}
    for name in ("shape", "drift", "checks", "stats", "outliers", "correlations", "recommendations", "flagged"):
        path = f"{out_dir}/{profile.zone}/{name}"
        profile.sections()[name].write.mode("overwrite").parquet(path)
        paths[name] = path
    saved = {n: spark.read.parquet(p) for n, p in paths.items()}
    names = saved["shape"].select("dataset")
    components = sc.score_components(names, saved["checks"], saved["outliers"], saved["correlations"],
                                     saved["recommendations"])
    for name, df in (("score", sc.quality_score(components)), ("status", profile.status)):
        path = f"{out_dir}/{profile.zone}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    report = reduce(lambda a, b: a.unionByName(b), [
        long_section(spark.read.parquet(paths[n]), profile.zone, n) for n in profile.sections()])
    paths["report"] = f"{out_dir}/report"
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(paths["report"]))
    return paths
