"""Runnable jobs: each takes a Spark session and the folder holding the tables.

The folder holds one Parquet table per name: the raw datasets (``patients``,
``prescriptions``, ``stock_lines``, ``dispense_events``), the saved rule set
(``column_rules``), a person's edits (``rule_edits``), the source master, the
drug dictionary, the stored drug pages and the landing-zone listing. Jobs that
write results put them under ``spark.checkpoint.dir``: reports in a fresh folder per run, and
the curated zone, the rule table, the drug dictionary and the streams' tables where later runs find them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import checks as chk
from .operators import rules as rl
from .operators import scoring as sc
from .operators import stats as st
from .plans import profile as pf
from .session import new_output_dir, stored
from .functions.text import qcol
from .sources.store import (input_state, is_current, lasting_dir, latest_version, mark_inputs, next_version, replace,
                            upsert_log)
from .sources.tables import RAW_DATASETS, Dataset, read_table, read_zone


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


#: What the curated zone is made from.
REPAIR_INPUTS = (*RAW_DATASETS, "column_rules", "rule_edits", "drug_dictionary")


def load_rules(spark: SparkSession, root: str, merged: bool = False) -> DataFrame:
    """The saved rule set with a person's edits applied; ``merged`` takes the rule table as ``upsert_catalog_rows`` left it, if it has run."""
    latest = latest_version(spark, lasting_dir(spark, "rules", root)) if merged else None
    if latest:
        return spark.read.parquet(latest)
    return rl.apply_catalog_edits(read_table(spark, root, "column_rules"), read_table(spark, root, "rule_edits"))


def load_dictionary(spark: SparkSession, root: str, grown: bool = False) -> DataFrame:
    """The drug dictionary; ``grown`` takes it with all records harvested from stored pages so far."""
    latest = latest_version(spark, lasting_dir(spark, "drug_dictionary", root)) if grown else None
    return spark.read.parquet(latest) if latest else read_table(spark, root, "drug_dictionary")


def raw_zone(spark: SparkSession, root: str) -> list[Dataset]:
    return read_zone(spark, root, RAW_DATASETS)


def clean_zone(spark: SparkSession, root: str) -> list[Dataset]:
    return [pf.cleaned(d) for d in raw_zone(spark, root)]


def _flags(spark: SparkSession, root: str, datasets: list[Dataset]):
    return pf.flagged_lists(load_rules(spark, root), rl.headers_df(spark, datasets))


# ---------------------------------------------------------------- rule set


def normalize_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """Text flags of the saved rule set parsed into booleans, names cleaned."""
    return rl.normalize_rule_flags(read_table(spark, root, "column_rules"))


def fill_catalog_flags(spark: SparkSession, root: str) -> DataFrame:
    """Empty flag cells of the saved rule set filled with 'No'."""
    return rl.fill_catalog_flags(read_table(spark, root, "column_rules"))


def apply_catalog_edits(spark: SparkSession, root: str) -> DataFrame:
    """Clean boolean rules with edits applied; writes them and the edits that matched nothing."""
    rules = read_table(spark, root, "column_rules")
    edits = read_table(spark, root, "rule_edits")
    out = new_output_dir(spark, "apply_catalog_edits")
    rl.apply_catalog_edits(rules, edits).write.mode("overwrite").parquet(f"{out}/rules")
    rl.unmatched_edits(rules, edits).write.mode("overwrite").parquet(f"{out}/unmatched_edits")
    return spark.read.parquet(f"{out}/rules")


def rules_for_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Rule rows bound to each raw dataset by file name; datasets without rules are skipped."""
    return rl.rules_for_dataset(load_rules(spark, root), rl.dataset_names_df(spark, RAW_DATASETS))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned header of every delivered column and whether it survives name collisions."""
    return rl.headers_df(spark, raw_zone(spark, root))


def drop_duplicate_columns(spark: SparkSession, root: str) -> DataFrame:
    """stock_lines with cleaned headers and only the first of colliding columns."""
    return chk.drop_duplicate_columns(read_table(spark, root, "stock_lines"))


def flagged_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and check, the flagged rule columns present in the data."""
    return rl.flagged_columns(load_rules(spark, root), rl.headers_df(spark, raw_zone(spark, root)))


# ---------------------------------------------------------------- checks


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and distinct column names of each raw dataset."""
    return _union([chk.table_shape(d) for d in raw_zone(spark, root)])


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rule columns missing from the data and data columns without a rule."""
    zone = raw_zone(spark, root)
    names = rl.dataset_names_df(spark, [d.name for d in zone])
    return chk.schema_drift(rl.bind_rules(load_rules(spark, root), names), rl.headers_df(spark, zone))


def _single_check(spark: SparkSession, root: str, check: str) -> DataFrame:
    zone = clean_zone(spark, root)
    flags = _flags(spark, root, zone)
    frames = [chk.count_checks(d, {check: flags.get(d.name, {}).get(check, [])}) for d in zone]
    return _union(frames).drop("check_type")


def null_check(spark: SparkSession, root: str) -> DataFrame:
    """Null-like values in each mandatory-flagged column."""
    return _single_check(spark, root, "mandatory")


def sensitive_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Emails, card numbers and phone numbers in each sensitive-flagged text column."""
    return _single_check(spark, root, "sensitive")


def encrypted_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Hash-like and base64-like values in each encrypted-flagged text column."""
    return _single_check(spark, root, "encrypted")


def duplicate_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing a value with another row in each unique-flagged column."""
    zone = clean_zone(spark, root)
    flags = _flags(spark, root, zone)
    return _union([chk.duplicate_check_rows(chk.duplicate_counts(d, flags.get(d.name, {}).get("unique", [])))
                   for d in zone])


def rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """The four rule checks of every dataset as one checks table."""
    zone = clean_zone(spark, root)
    flags = _flags(spark, root, zone)
    return _union([chk.rule_checks(d, flags.get(d.name, {})) for d in zone])


def normalize_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Null-like tokens per text column that become missing values."""
    return _union([chk.null_token_counts(d) for d in raw_zone(spark, root)])


def currency_format_valid(spark: SparkSession, root: str) -> DataFrame:
    """Validity of each distinct claim amount text as grouped-thousands money."""
    return chk.currency_format_valid(read_table(spark, root, "dispense_events"), "claim_amount")


def currency_check(spark: SparkSession, root: str) -> DataFrame:
    """Invalid, negative and zero claim amounts with their shares of all rows."""
    return chk.currency_check(read_table(spark, root, "dispense_events"), "claim_amount")


# ---------------------------------------------------------------- statistics


def analyzable_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which numeric columns are measures for statistics and outliers."""
    return _union([st.measure_screen(d) for d in clean_zone(spark, root)])


def currency_named_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose names suggest money."""
    return st.money_name_table(spark, raw_zone(spark, root))


def _numeric(spark: SparkSession, root: str):
    return [st.numeric_profile(d) for d in clean_zone(spark, root)]


def descriptive_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean, median, deviation, extremes and quartiles of each measure."""
    return st.stats_table(spark, _numeric(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the interquartile fences of each measure."""
    return st.outliers_table(spark, _numeric(spark, root))


def strong_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of measures with Pearson |r| above 0.7."""
    return st.correlations_table(spark, _numeric(spark, root))


def profile_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Advice rules that fire on statistics, outliers and correlations."""
    profiles = _numeric(spark, root)
    return sc.recommendations(st.stats_table(spark, profiles), st.outliers_table(spark, profiles),
                              st.correlations_table(spark, profiles))


def _raw_profile(spark: SparkSession, root: str, merged: bool = False) -> pf.ZoneProfile:
    datasets, failed = pf.open_zone(spark, root)
    return pf.profile_zone(spark, datasets, load_rules(spark, root, merged), "raw", failed)


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    """0-to-10 score of each profiled raw dataset."""
    return _raw_profile(spark, root).score


def score_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Score components below 9 with their advice."""
    return sc.score_recommendations(_raw_profile(spark, root).components)


def explain_quality_loss(spark: SparkSession, root: str) -> DataFrame:
    """Points of the overall score that each dataset loses to each column and finding."""
    profile = _raw_profile(spark, root)
    return sc.quality_loss(stored(profile.checks, "checks"), profile.outliers, profile.correlations, profile.recommendations)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The long report of the raw zone, written partitioned by zone and dataset."""
    out = new_output_dir(spark, "quality_report")
    paths = pf.write_profile(_raw_profile(spark, root), out)
    return spark.read.parquet(paths["report"]).select(
        "zone", "dataset", "section", "column_name", "item", "other_column", "metric", "num_value", "text_value")


def profile_raw_zone(spark: SparkSession, root: str, merged_rules: bool = False) -> DataFrame:
    """Profile and score every raw dataset; writes all profile tables and the report.

    ``merged_rules`` also checks columns that have rules only since ``upsert_catalog_rows`` inferred them.
    """
    out = new_output_dir(spark, "profile_raw_zone")
    paths = pf.write_profile(_raw_profile(spark, root, merged_rules), out)
    return spark.read.parquet(paths["score"])


def score_monthly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Score of the dispense rows that arrived in each month; keeps a history in which only changed months are scored again."""
    from .plans.arrivals import score_months

    events = pf.cleaned(read_zone(spark, root, ["dispense_events"])[0])
    return score_months(events, "loaded_at", load_rules(spark, root), lasting_dir(spark, "monthly_scores", root))


def quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Dataset scores rolled up to the source that delivers them."""
    rules = load_rules(spark, root)
    score = _raw_profile(spark, root).score
    names = rl.dataset_names_df(spark, RAW_DATASETS)
    source = (rl.bind_rules(rules, names).groupBy("dataset")
              .agg(F.min(F.trim(F.col("source_name"))).alias("source_name")))
    joined = score.join(source, "dataset")
    return joined.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.avg("overall_score").alias("avg_score"),
        F.min("overall_score").alias("min_score"),
        F.min(F.struct("overall_score", "dataset"))["dataset"].alias("worst_dataset"),
    )


# ---------------------------------------------------------------- catalog inference


def _facts(spark: SparkSession, root: str, facts, datasets=None) -> DataFrame:
    from .operators import catalog as cg

    return cg.facts_table(spark, datasets or raw_zone(spark, root), facts)


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Catalog data type of every column, and whether it is numeric."""
    return _facts(spark, root, {"types"}).select("dataset", "column_name", "data_type", "is_numeric")


def infer_mandatory_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns without any missing value."""
    return _facts(spark, root, {"missing"}).select("dataset", "column_name", "missing", "is_mandatory")


def infer_unique_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose values are all present and all different."""
    return _facts(spark, root, {"distinct"}).select(
        "dataset", "column_name", "distinct_values", "total_rows", "is_unique")


def infer_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Single columns that are mandatory and unique."""
    return _facts(spark, root, {"distinct"}).select("dataset", "column_name", "is_primary_key")


def infer_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Columns sharing at least one value with another column of the same dataset."""
    from .operators import catalog as cg

    return _union([cg.foreign_key_overlaps(d) for d in raw_zone(spark, root)])


def infer_auto_generated(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns that count up by one from each stored row to the next."""
    return (_facts(spark, root, {"auto_gen"}).where(F.col("data_type").isin("int", "float"))
            .select("dataset", "column_name", "auto_gen"))


def infer_default_flags(spark: SparkSession, root: str) -> DataFrame:
    """Columns holding any yes/no-like value."""
    return _facts(spark, root, {"default"}).select("dataset", "column_name", "is_default")


def infer_sensitive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns where any value holds an email, a phone number or a social security number."""
    return _facts(spark, root, {"sensitive"}).select("dataset", "column_name", "sensitive")


def infer_encoded_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns where any value is eight or more base64 characters and nothing else."""
    return _facts(spark, root, {"encrypted"}).select("dataset", "column_name", "encrypted")


def infer_currency_columns(spark: SparkSession, root: str) -> DataFrame:
    """Text columns where any value expresses an amount of money."""
    return _facts(spark, root, {"currency"}).select("dataset", "column_name", "currency")


def infer_measurement_columns(spark: SparkSession, root: str) -> DataFrame:
    """Text columns where any value carries a unit of measure as a word."""
    return _facts(spark, root, {"measurement"}).select("dataset", "column_name", "measurement")


def column_extent(spark: SparkSession, root: str) -> DataFrame:
    """Longest text length of text columns, largest value of numeric columns."""
    return _facts(spark, root, {"extent"}).select("dataset", "column_name", "max_length", "max_value")


def head_sample_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Types and the mandatory and unique flags inferred from each dataset's first 100 stored rows."""
    from .operators import catalog as cg

    sample = [cg.head_sample(d, 100) for d in raw_zone(spark, root)]
    return _facts(spark, root, {"types", "distinct"}, sample).select(
        "dataset", "column_name", F.col("total_rows").alias("sample_rows"), "data_type",
        "is_mandatory", "is_unique")


def discover_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Data files of the landing-zone listing with source folder and dataset name."""
    from .sources.landing import discover_datasets as discover

    return discover(read_table(spark, root, "landing_files"))


def attach_source_info(spark: SparkSession, root: str) -> DataFrame:
    """Catalog files with the source master row of their folder."""
    from .sources import landing as ld

    files = ld.discover_datasets(read_table(spark, root, "landing_files"))
    return ld.attach_source_info(files, read_table(spark, root, "source_master"))


def assign_catalog_ids(spark: SparkSession, root: str) -> DataFrame:
    """file_id of each catalog file within its source."""
    from .sources import landing as ld

    files = ld.discover_datasets(read_table(spark, root, "landing_files"))
    return ld.assign_catalog_ids(files, read_table(spark, root, "source_master"))


def read_with_encoding_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every delivered CSV file, read as UTF-8 or, where that fails, as Latin-1."""
    from .sources.delivered import read_csv_files

    return read_csv_files(read_table(spark, root, "delivered_files"))


def read_xlsx_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the first sheet of every delivered workbook, named by its header row."""
    from .sources.delivered import read_workbooks

    return read_workbooks(read_table(spark, root, "delivered_files"))


def _deliveries(spark: SparkSession, root: str):
    from .plans.deliveries import open_deliveries

    return open_deliveries(read_table(spark, root, "delivered_files"))


def profile_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every delivered CSV file that has rules; writes all profile tables and a status per file."""
    from .plans.deliveries import profile_files

    deliveries = _deliveries(spark, root)
    paths = pf.write_profile(profile_files(deliveries, load_rules(spark, root)), new_output_dir(spark, "profile_landing_files"), ["zone"])
    names = deliveries.files.select("path", F.col("file_name").alias("dataset"), "total_rows")
    return names.join(spark.read.parquet(paths["score"]).withColumnRenamed("dataset", "path"), "path")


def catalog_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The column catalog of every delivered file of a known source; writes it to the rule store, and a status per file."""
    from .plans.deliveries import catalog_files

    catalog, status = catalog_files(_deliveries(spark, root), read_table(spark, root, "source_master"))
    status.write.parquet(f"{new_output_dir(spark, 'catalog_landing_files')}/status")
    return replace(catalog, lasting_dir(spark, "landing_rules", root)).drop("file_name")


def refresh_curated_zone(spark: SparkSession, root: str) -> DataFrame:
    """Repair new deliveries and let each replace the curated table of its source and dataset; returns the manifest."""
    from .plans.deliveries import refresh_zone

    manifest = refresh_zone(read_table(spark, root, "delivered_files"), read_table(spark, root, "drug_dictionary"), load_rules(spark, root),
                            lasting_dir(spark, "delivered_zone", root))
    return manifest.select("source_folder", "dataset", "path", "deliveries", "rows_in", "rows_out", "names_changed", "dates_changed",
                           "values_capped", "rows_removed")


def track_delivery_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Columns that appear, vanish or change type from one delivery of a source's file to the next."""
    from .plans.deliveries import schema_changes

    return schema_changes(_deliveries(spark, root), read_table(spark, root, "delivered_files"))


def maintain_delivery_profiles(spark: SparkSession, root: str) -> DataFrame:
    """A running profile of every delivered column; reads only files that have no summary yet."""
    from .plans.delivery_profiles import maintain

    return maintain(read_table(spark, root, "delivered_files"), lasting_dir(spark, "delivery_profiles", root))


def _dataset_sources(spark: SparkSession, datasets) -> DataFrame:
    from .sources.tables import DATASET_FOLDERS

    return spark.createDataFrame([(d.name, DATASET_FOLDERS[d.name]) for d in datasets],
                                 "dataset string, source_folder string")


def inferred_catalog(spark: SparkSession, root: str, datasets=None) -> DataFrame:
    """The inferred 23-field catalog of the raw zone (all rows read)."""
    from .operators import catalog as cg

    datasets = datasets or raw_zone(spark, root)
    facts = cg.facts_table(spark, datasets, cg.CATALOG_FACTS)
    return cg.build_catalog(facts, _dataset_sources(spark, datasets), read_table(spark, root, "source_master"))


def build_column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Infer the catalog of every raw dataset and write it to the catalog's lasting table."""
    table, state = lasting_dir(spark, "catalog", root), input_state(spark, root, ["source_master", *RAW_DATASETS])
    catalog = replace(inferred_catalog(spark, root), table)
    mark_inputs(spark, latest_version(spark, table), state)
    return catalog


def infer_lookup_columns(spark: SparkSession, root: str) -> DataFrame:
    """For each column, the key column of another dataset that its values refer to; fills the catalog's lookup column.

    The stored catalog is inferred anew only if the tables have changed since.
    """
    from .operators import catalog as cg

    zone = raw_zone(spark, root)
    flags = _flags(spark, root, clean_zone(spark, root))
    found = stored(cg.lookup_columns(zone, {d.name: flags.get(d.name, {}).get("unique", []) for d in zone}), "lookups")
    table, state = lasting_dir(spark, "catalog", root), input_state(spark, root, ["source_master", *RAW_DATASETS])
    if not is_current(spark, latest_version(spark, table), state):
        build_column_catalog(spark, root)
    catalog = spark.read.parquet(latest_version(spark, table))
    names = found.select(F.col("dataset").alias("file_name"), "column_name", F.concat_ws(".", "lookup_dataset", "lookup_column").alias("_found"))
    filled = catalog.join(names, ["file_name", "column_name"], "left").withColumn("lookup_column", F.nullif("_found", F.lit("")))
    replace(filled.select(*catalog.columns), table)
    mark_inputs(spark, latest_version(spark, table), state)
    return found


def similar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Catalog columns whose names occur in several files, with all their file ids."""
    from .operators import catalog as cg

    datasets = raw_zone(spark, root)
    facts = cg.facts_table(spark, datasets, {"types"})
    cat = cg.build_catalog(facts, _dataset_sources(spark, datasets), read_table(spark, root, "source_master"))
    return cat.select("file_name", "column_name", "similar_columns", "similar_columns_file_id")


def upsert_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """Merge the inferred catalog into the stored rule table; returns each rule's key, status and main flags."""
    from .operators import catalog as cg

    saved = load_rules(spark, root)
    inferred = stored(inferred_catalog(spark, root), "catalog")
    table = lasting_dir(spark, "rules", root)
    merged, latest = stored(cg.merged_rules(saved, inferred), "rules"), latest_version(spark, table)
    if latest:  # rules of files that are not among these stay as they are
        file = F.lower(F.trim("file_name")).alias("_file")
        others = spark.read.parquet(latest).withColumn("_file", file).join(merged.select(file).distinct(), "_file", "left_anti")
        merged = merged.unionByName(others.select(*merged.columns))
    replace(merged, table)
    return cg.upsert_catalog(saved, inferred)


# ---------------------------------------------------------------- repair


def dictionary_lookup_names(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary names in matching form, each once with its earliest entry."""
    from .operators import matching as mt

    return mt.dictionary_lookup_names(read_table(spark, root, "drug_dictionary"))


def fuzzy_correct_names(spark: SparkSession, root: str, grown: bool = False) -> DataFrame:
    """Best match of every distinct stock product name in the dictionary (the grown one, if asked for), and the corrected name."""
    from .operators import matching as mt

    return mt.corrections(read_table(spark, root, "stock_lines"), load_dictionary(spark, root, grown),
                          "product_name", least=0)


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stock expiry date rewritten as MM/DD/YYYY where a format reads it."""
    from .operators import repair as rp

    return rp.normalize_dates(read_table(spark, root, "stock_lines"), "expiry_date")


def cap_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Fences and capped-value counts of every numeric column; writes the capped datasets."""
    from .operators import repair as rp

    out = new_output_dir(spark, "cap_outliers")
    frames = []
    for ds in clean_zone(spark, root):
        fences = rp.numeric_fences(ds)
        rp.cap_columns(ds, fences).data.write.mode("overwrite").parquet(f"{out}/capped/{ds.name}.parquet")
        frames.append(rp.capped_counts(ds, fences))
    return _union(frames)


def dedup_unique_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed per unique-flagged column, one column after another; writes the deduplicated datasets."""
    from .operators import repair as rp

    zone = clean_zone(spark, root)
    flags = _flags(spark, root, zone)
    out = new_output_dir(spark, "dedup_unique_columns")
    rows = []
    for ds in zone:
        cols = flags.get(ds.name, {}).get("unique", [])
        if not cols:
            continue
        kept, steps = rp.dedup_unique_columns(ds, cols)
        kept.data.write.mode("overwrite").parquet(f"{out}/dedup/{ds.name}.parquet")
        rows += [(ds.name, c, o, b, r) for c, o, b, r in steps]
    return spark.createDataFrame(
        rows, "dataset string, column_name string, ord int, rows_before bigint, rows_removed bigint")


def fill_missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dispense rows with missing encounter dates filled by a date in 2010 to 2023."""
    from .operators import repair as rp

    df = read_table(spark, root, "dispense_events")
    filled = rp.fill_missing_dates(df, "encounter_date", seed_cols=["dispence_id", "loaded_at"])
    return df.select("dispence_id", "loaded_at", filled.alias("encounter_date"))


def quarantine_outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dispense rows with a measure outside its fences; writes clean and quarantined rows apart."""
    from .operators import repair as rp

    ds = pf.cleaned(read_zone(spark, root, ["dispense_events"])[0])
    fences = rp.numeric_fences(ds, st.analyzable_columns(ds))
    out = new_output_dir(spark, "quarantine_outlier_rows")
    bad = rp.outside_any(fences)
    ds.data.where(~bad).write.mode("overwrite").parquet(f"{out}/clean")
    ds.data.where(bad).write.mode("overwrite").parquet(f"{out}/quarantine")
    return rp.outlier_rows(ds, fences, ["dispence_id", "loaded_at"])


def publish_masked_zone(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each masked column; writes a copy of every dataset with personal data in sensitive columns masked."""
    from .functions.masking import masked
    from .functions.text import clean_name, is_text

    zone = raw_zone(spark, root)
    flags = _flags(spark, root, clean_zone(spark, root))
    out = new_output_dir(spark, "publish_masked_zone")
    empty = spark.createDataFrame([], "dataset string, column_name string, masked_value string, row_count bigint")
    counts = [empty]
    for ds in zone:
        names = [clean_name(c) for c in ds.columns]
        hidden = {c: n for i, (c, n) in enumerate(zip(ds.columns, names))
                  if n in flags.get(ds.name, {}).get("sensitive", []) and n not in names[:i] and is_text(ds.dtype(c))}
        copy = ds.data.select(*[masked(qcol(c)).alias(c) if c in hidden else qcol(c) for c in ds.columns])
        copy.write.parquet(f"{out}/{ds.name}.parquet")
        if hidden:
            values = F.array(*[F.struct(F.lit(n).alias("column_name"), qcol(c).alias("masked_value")) for c, n in hidden.items()])
            counts.append(spark.read.parquet(f"{out}/{ds.name}.parquet").select(F.inline(values)).groupBy("column_name", "masked_value")
                          .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(ds.name).alias("dataset"), "column_name", "masked_value", "row_count"))
    return _union(counts)


def quarantine_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each dataset by the mandatory and unique rules they break; writes clean and quarantined rows apart."""
    from .operators import repair as rp

    zone = clean_zone(spark, root)
    flags = _flags(spark, root, zone)
    out = new_output_dir(spark, "quarantine_rule_violations")
    counts = []
    for ds in zone:
        rules = flags.get(ds.name, {})
        rows = stored(rp.rule_violations(ds, rules.get("mandatory", []), rules.get("unique", [])), "violations")
        rows.where("violations = ''").drop("violations").write.parquet(f"{out}/clean/{ds.name}.parquet")
        rows.where("violations <> ''").write.parquet(f"{out}/quarantine/{ds.name}.parquet")
        counts.append(rows.groupBy("violations").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(ds.name).alias("dataset"), "violations", "row_count"))
    return _union(counts)


def _repair(spark: SparkSession, root: str, rules: DataFrame, out: str, grown: bool = False) -> dict:
    from .plans import repair as rz

    return rz.repair_zone(spark, raw_zone(spark, root), rules, load_dictionary(spark, root, grown), out)


def repair_raw_zone(spark: SparkSession, root: str, grown: bool = False) -> DataFrame:
    """Repair every raw dataset into the curated zone; returns the manifest. ``grown`` corrects names by the grown dictionary."""
    state = input_state(spark, root, REPAIR_INPUTS)
    out = next_version(spark, lasting_dir(spark, "curated_zone", root))
    paths = _repair(spark, root, load_rules(spark, root), out, grown)
    mark_inputs(spark, out, state)
    return spark.read.parquet(paths["manifest"])


def _profile_curated(spark: SparkSession, folder: str, rules: DataFrame) -> pf.ZoneProfile:
    datasets, failed = pf.open_zone(spark, folder)
    return pf.profile_zone(spark, datasets, rules, "curated", failed)


def profile_curated_zone(spark: SparkSession, root: str) -> DataFrame:
    """Profile the curated zone as the last repair left it; returns its scores.

    Repairs first if no repair has run since the raw data, the rules or the dictionary changed.
    """
    zone = lasting_dir(spark, "curated_zone", root)
    if not is_current(spark, latest_version(spark, zone, "manifest/_SUCCESS"), input_state(spark, root, REPAIR_INPUTS)):
        repair_raw_zone(spark, root)
    latest = latest_version(spark, zone, "manifest/_SUCCESS")
    profile = _profile_curated(spark, f"{latest}/curated", load_rules(spark, root))
    paths = pf.write_profile(profile, new_output_dir(spark, "profile_curated_zone"))
    return spark.read.parquet(paths["score"])


def curate_and_rescore(spark: SparkSession, root: str) -> DataFrame:
    """Catalog, edits, raw score, repair, curated score, and the change per dataset."""
    out = new_output_dir(spark, "curate_and_rescore")
    catalog = inferred_catalog(spark, root)
    catalog.write.mode("overwrite").parquet(f"{out}/catalog")
    as_rules = spark.read.parquet(f"{out}/catalog").withColumnRenamed("is_default", "default_flag")
    for f in rl.FLAGS:
        as_rules = as_rules.withColumn(f, F.col(f).cast("string"))
    rules = rl.apply_catalog_edits(as_rules, read_table(spark, root, "rule_edits"))
    rules.write.mode("overwrite").parquet(f"{out}/rules")
    rules = spark.read.parquet(f"{out}/rules")
    datasets, failed = pf.open_zone(spark, root)
    raw = pf.profile_zone(spark, datasets, rules, "raw", failed)
    raw_paths = pf.write_profile(raw, f"{out}/report")
    cur = _profile_curated(spark, _repair(spark, root, rules, f"{out}/repair")["curated"], rules)
    cur_paths = pf.write_profile(cur, f"{out}/report")
    r = spark.read.parquet(raw_paths["score"]).select("dataset", F.col("overall_score").alias("raw_score"))
    c = spark.read.parquet(cur_paths["score"]).select("dataset", F.col("overall_score").alias("curated_score"))
    cmp = r.join(c, "dataset").select("dataset", "raw_score", "curated_score",
                                      F.bround(F.col("curated_score") - F.col("raw_score"), 1).alias("change"))
    cmp.write.mode("overwrite").parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")


def dictionary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose drug name matches the dictionary exactly, only fuzzily, or not at all."""
    from .operators import matching as mt

    dictionary = read_table(spark, root, "drug_dictionary")
    lookup = mt.dictionary_lookup_names(dictionary).select("norm_name", F.lit(True).alias("known"))
    frames = []
    for name, col in (("stock_lines", "product_name"), ("dispense_events", "drug_name")):
        # Rows are counted per name first, so a frequent name is one row in the joins.
        names = stored(read_table(spark, root, name).groupBy(qcol(col).alias("name")).agg(F.count(F.lit(1)).alias("n")), "names")
        fixes = mt.corrections(names, dictionary, "name").select(F.col("product_name").alias("name"), "best_score")
        found = names.withColumn("norm_name", mt.normalize_name(F.col("name"))).join(lookup, "norm_name", "left").join(fixes, "name", "left")
        kind = (F.when(F.coalesce("norm_name", F.lit("")) == "", "null_name").when(F.col("known"), "exact")
                .when(F.col("best_score").isNotNull(), "fuzzy").otherwise("unmatched"))
        rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
        frames.append(found.agg(rows(F.lit(True)).alias("rows"), *[rows(kind == k).alias(k) for k in ("exact", "fuzzy", "unmatched", "null_name")])
                      .select(F.lit(name).alias("dataset"), "*"))
    return _union(frames)


# ---------------------------------------------------------------- stored pages


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    from .operators import pages as pg

    return pg.parse_pages(pg.stored_pages(read_table(spark, root, "drug_pages")))


def _parsed_once(spark: SparkSession, root: str) -> DataFrame:
    """Parsed pages for jobs that read them several times."""
    return stored(_parsed(spark, root), "parsed_pages")


def latest_page_fetch(spark: SparkSession, root: str) -> DataFrame:
    """One row per url: its latest fetch, the number of fetches, and whether it failed."""
    from .operators import pages as pg

    return pg.latest_page_fetch(read_table(spark, root, "drug_pages"))


def extract_nav_links(spark: SparkSession, root: str) -> DataFrame:
    """Paging links of the first paging nav of each stored page, resolved against the site root."""
    from .operators import pages as pg

    return pg.nav_links(_parsed(spark, root)).select("url", "position", "link")


def expand_nav_links(spark: SparkSession, root: str) -> DataFrame:
    """Secondary paging links found one hop from each first-level paging link."""
    from .operators import pages as pg

    parsed = _parsed_once(spark, root)
    level1 = pg.nav_links(parsed).select("link")
    return pg.expand_links(level1, parsed).select(F.col("link").alias("source_url"), "position",
                                                  F.col("found").alias("link"))


def extract_list_links(spark: SparkSession, root: str) -> DataFrame:
    """Detail links of the first two-column list of each stored page, prefixed with the site origin."""
    from .operators import pages as pg

    return pg.list_links(_parsed(spark, root))


def extract_drug_details(spark: SparkSession, root: str) -> DataFrame:
    """Drug name, generic name and class of each stored page."""
    from .operators import pages as pg

    return pg.drug_records(_parsed(spark, root))


def _two_levels(parsed: DataFrame, level1: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number level-1 links by (page_id, position) and their one-hop expansions after them."""
    from .operators import pages as pg

    l1 = pg.number_rows(level1.withColumnRenamed("position", "l1_pos"), ["page_id"], ["l1_pos"], "l1_seq")
    l2 = pg.expand_links(l1, parsed)
    l2 = pg.number_rows(l2, ["l1_seq"], ["position"], "l2_local")
    n1 = l1.count()
    return l1, l2.withColumn("l2_seq", F.col("l2_local") + F.lit(n1))


def combine_link_lists(spark: SparkSession, root: str) -> DataFrame:
    """First- and second-level paging links as one ordered list, repeats kept."""
    from .operators import pages as pg

    parsed = _parsed_once(spark, root)
    l1, l2 = _two_levels(parsed, pg.nav_links(parsed))
    return (l1.select(F.col("l1_seq").alias("seq"), F.lit(1).alias("level"), "link")
            .unionByName(l2.select(F.col("l2_seq").alias("seq"), F.lit(2).alias("level"),
                                   F.col("found").alias("link"))))


def _collected_links(spark: SparkSession, root: str):
    from .operators import pages as pg

    parsed = _parsed_once(spark, root)
    starts = pg.start_pages(parsed)
    l1, l2 = _two_levels(parsed, pg.nav_links(starts))
    links = (l1.select(F.col("l1_seq").alias("seq"), F.lit(1).alias("level"), F.col("url").alias("source_url"),
                       F.col("l1_pos").alias("position"), "link")
             .unionByName(l2.select(F.col("l2_seq").alias("seq"), F.lit(2).alias("level"),
                                    F.col("link").alias("source_url"), "position", F.col("found").alias("link"))))
    return parsed, links


def collect_drug_links(spark: SparkSession, root: str) -> DataFrame:
    """Navigation links of the index pages and one hop further; writes the link list, one url per line."""
    _, links = _collected_links(spark, root)
    out = new_output_dir(spark, "collect_drug_links")
    links.write.mode("overwrite").parquet(f"{out}/links")
    saved = spark.read.parquet(f"{out}/links")
    saved.orderBy("seq").select("link").write.mode("overwrite").text(f"{out}/link_list")
    return saved.select("level", "source_url", "position", "link")


def _harvest(spark: SparkSession, root: str) -> DataFrame:
    from .operators import pages as pg

    parsed, links = _collected_links(spark, root)
    lists = pg.list_links(parsed).select(F.col("url").alias("_page"), F.col("position").alias("d_pos"),
                                         F.col("link").alias("detail"))
    details = links.select(F.col("seq").alias("c_seq"), "link").join(lists, F.col("link") == F.col("_page"))
    latest = pg.latest_page_fetch(read_table(spark, root, "drug_pages")).where(~F.col("failed"))
    found = details.join(latest.select(F.col("url").alias("detail")), "detail", "left_semi")
    found = found.join(pg.drug_records(parsed).withColumnRenamed("url", "detail"), "detail")
    return pg.number_rows(found, ["c_seq"], ["d_pos"], "n")


def harvest_drug_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Drug records of detail pages reached from the index pages, appended to the dictionary.

    The store also keeps records of earlier harvests whose pages are gone, numbered after these.
    """
    from .operators import pages as pg

    dictionary = read_table(spark, root, "drug_dictionary").select("entry_no", "drug_name", "generic_name",
                                                                   "drug_class")
    top = dictionary.agg(F.coalesce(F.max("entry_no"), F.lit(0))).first()[0]
    new = _harvest(spark, root).select((F.col("n") + F.lit(top)).alias("entry_no"), "drug_name",
                                       "generic_name", "drug_class")
    table, fields = lasting_dir(spark, "drug_dictionary", root), ["drug_name", "generic_name", "drug_class"]
    found, latest = stored(dictionary.unionByName(new), "dictionary"), latest_version(spark, table)
    last = found.agg(F.coalesce(F.max("entry_no"), F.lit(0))).first()[0]
    grown = found
    if latest:
        gone = spark.read.parquet(latest).select(*fields).subtract(found.select(*fields))
        grown = found.unionByName(pg.number_rows(gone, fields, [], "n").select((F.col("n") + last).alias("entry_no"), *fields))
    return replace(grown, table).where(F.col("entry_no") <= last)


def harvest_and_correct_names(spark: SparkSession, root: str) -> DataFrame:
    """Corrections of stock and dispense names before and after the dictionary grows by the harvested records.

    Writes the grown dictionary to its store, and both datasets with names corrected by it.
    """
    from .operators import matching as mt

    old, grown = read_table(spark, root, "drug_dictionary"), harvest_drug_dictionary(spark, root)
    added = grown.where(F.col("entry_no") > old.agg(F.coalesce(F.max("entry_no"), F.lit(0))).first()[0])
    out = new_output_dir(spark, "harvest_and_correct_names")
    frames = []
    for dataset, column in (("stock_lines", "product_name"), ("dispense_events", "drug_name")):
        df = read_table(spark, root, dataset)
        names = stored(df.where(mt.normalize_name(qcol(column)) != "").groupBy(qcol(column).alias("name"))
                       .agg(F.count(F.lit(1)).alias("row_count")), "names")
        before = stored(mt.corrections(names, old, "name"), "old_corrections")
        after = stored(mt.with_new_entries(before, names, added, "name"), "new_corrections")
        fixes = after.select(F.col("product_name").alias("_name"), F.col("corrected_name").alias("_fix"))
        (df.join(fixes, qcol(column) == F.col("_name"), "left").withColumn(column, F.coalesce("_fix", qcol(column)))
         .select(*[qcol(c) for c in df.columns]).write.parquet(f"{out}/{dataset}.parquet"))
        for label, found in (("old_correction", before), ("new_correction", after)):
            found = found.select(F.col("product_name").alias("name"), F.col("corrected_name").alias(label))
            names = names.join(found, "name", "left").withColumn(label, F.coalesce(label, "name"))
        frames.append(names.select(F.lit(dataset).alias("dataset"), "name", "row_count", "old_correction", "new_correction"))
    return _union(frames)


def reachable_drug_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages reachable from the index pages, with their hop distance."""
    from .operators import pages as pg

    return pg.reachable(_parsed_once(spark, root))


# ---------------------------------------------------------------- graph


def source_graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Source, file and column nodes of the rule set's graph."""
    from .operators import graph as gr

    return gr.graph_nodes(read_table(spark, root, "column_rules"))


def source_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed source-to-file and file-to-column edges; writes the node and edge tables."""
    from .operators import graph as gr

    rules = read_table(spark, root, "column_rules")
    out = new_output_dir(spark, "source_graph")
    gr.graph_nodes(rules).write.mode("overwrite").parquet(f"{out}/nodes")
    gr.graph_edges(rules).write.mode("overwrite").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def column_name_components(spark: SparkSession, root: str) -> DataFrame:
    """Families of files connected through shared column names."""
    from .operators import graph as gr

    return gr.file_components(gr.graph_edges(read_table(spark, root, "column_rules")))


# ---------------------------------------------------------------- audits


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per pharmacy, dispense rows that arrived more than 30 days after their encounter."""
    from .operators import audits as au

    return au.late_arrivals(read_table(spark, root, "dispense_events"))


def sensitive_data_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Emails, phones, social security and card numbers per text column of every dataset."""
    from .operators import audits as au

    return _union([au.personal_data(d) for d in raw_zone(spark, root)])


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Prescriptions that refer to missing patients or stock items."""
    from .functions.text import is_missing, present
    from .operators import audits as au
    from pyspark.sql import types as T

    rx = read_table(spark, root, "prescriptions")
    patients = read_table(spark, root, "patients")
    stock = read_table(spark, root, "stock_lines")
    cust = au.orphans(rx, F.col("customer_id"), is_missing(F.col("customer_id"), T.StringType()),
                      patients, present(F.col("customer_id"), T.StringType()), "customer")
    med = au.orphans(rx, F.col("medication_id").cast("double"),
                     is_missing(F.col("medication_id"), T.DoubleType()),
                     stock, F.col("item_id").cast("double"), "medication")
    return cust.unionByName(med)


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fully repeated rows in each dataset."""
    from .operators import audits as au

    return _union([au.exact_duplicates(d) for d in raw_zone(spark, root)])


def mine_column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of each dataset determine others, with the rows that break it and the gaps it could fill."""
    from .operators import dependencies as dp

    return _union([dp.column_dependencies(d) for d in raw_zone(spark, root)])


def date_format_mix(spark: SparkSession, root: str) -> DataFrame:
    """Values of each text date column by the format that reads them."""
    from .operators import audits as au

    cols = (("prescriptions", "date_issued"), ("stock_lines", "expiry_date"), ("dispense_events", "encounter_date"))
    return _union([au.date_formats(read_table(spark, root, t), t, c) for t, c in cols])


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct values per column, to pre-screen key candidates."""
    from .operators import audits as au

    return _union([au.approx_distinct(d) for d in raw_zone(spark, root)])


def approx_quartile_fences(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quartiles and fences of each measure, with exact outlier counts."""
    from .operators import audits as au

    return _union([au.approx_fences(d, st.analyzable_columns(d)) for d in clean_zone(spark, root)])


# ---------------------------------------------------------------- streaming


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    from .sources.tables import table_path
    from .streaming import dispense as sd

    path = table_path(root, name)
    return sd.read_stream(spark, sd.single_file_stream_path(path), spark.read.parquet(path).schema)


def stream_dedup_dispense(spark: SparkSession, root: str) -> DataFrame:
    """Current version per dispense id, kept by a checkpointed stream in an upserted table."""
    from .streaming import dispense as sd

    out = lasting_dir(spark, "stream_dedup_dispense", root)
    agg = sd.dispense_versions(_stream(spark, root, "dispense_events"))
    sd.run_available(agg.writeStream.outputMode("update").foreachBatch(sd.batch_log_writer(f"{out}/log")),
                     f"{out}/checkpoint")
    return upsert_log(spark, f"{out}/log", f"{out}/table", "dispence_id").select("dispence_id", *sd.DEDUP_COLUMNS, "versions")


def stream_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows and defects per arrival day, updated as dispense rows stream in."""
    from .streaming import dispense as sd

    out = lasting_dir(spark, "stream_quality_by_day", root)
    agg = sd.day_quality(_stream(spark, root, "dispense_events"))
    sd.run_available(agg.writeStream.outputMode("update").foreachBatch(sd.batch_log_writer(f"{out}/log")),
                     f"{out}/checkpoint")
    cur = upsert_log(spark, f"{out}/log", f"{out}/table", "day")
    return cur.select("day", *[F.col(c).cast("bigint") for c in
                               ("rows", "missing_status", "bad_date", "email_rows", "missing_hash")])


def stream_curate_dispense(spark: SparkSession, root: str) -> DataFrame:
    """Arriving dispense rows repaired into a curated folder partitioned by arrival day."""
    from .streaming import dispense as sd

    out = lasting_dir(spark, "stream_curate_dispense", root)
    dictionary = read_table(spark, root, "drug_dictionary")
    stream = _stream(spark, root, "dispense_events")
    sd.run_available(stream.writeStream.foreachBatch(sd.curate_writer(f"{out}/curated", dictionary)),
                     f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/curated").select("dispence_id", "loaded_at", "drug_name",
                                                       "encounter_date", "claim_amount")


def stream_harvest_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Drug records of detail pages appended as pages are fetched, exactly once across restarts."""
    from .streaming import dispense as sd
    from .streaming import pages as sp

    out = lasting_dir(spark, "stream_harvest_dictionary", root)
    records = sp.detail_records(_stream(spark, root, "drug_pages"))
    sd.run_available(records.writeStream.format("parquet").option("path", f"{out}/records").outputMode("append"),
                     f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/records")
