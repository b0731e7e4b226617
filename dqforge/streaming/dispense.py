"""Streaming jobs over arriving dispense rows and fetched pages.

Stateful results (current version per dispense id, counts per arrival day) are
Structured Streaming aggregations whose state lives in the checkpointed state
store. Each micro-batch's updated keys are written by ``foreachBatch`` into an
upsert log partitioned by batch id, overwriting only that batch's partition, so
a batch replayed after a failure replaces itself instead of adding rows. After
a run, the new batches are merged into the stored table, which has one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.dates import REPAIR_FORMATS, first_date, us_date
from ..functions.text import CHECK_EMAIL, DECIMAL_NUMBER, has_match, MONEY_SYMBOLS, NULL_TOKENS, strip_ws
from ..operators import matching as mt

MICROS_PER_DAY = 86_400_000_000


def single_file_stream_path(path: str) -> str:
    """A glob naming one file, so a file stream source can watch a table stored as one file."""
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream; each micro-batch takes all new files, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def batch_log_writer(table: str, partition_cols=()):
    """foreachBatch function writing a batch to its own partition(s), replacing any earlier attempt."""
    def write(df: DataFrame, batch_id: int) -> None:
        # Rows of a partition come together first, so that each gets a few files instead of one per task.
        rows = df.hint("rebalance", *partition_cols) if partition_cols else df
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols, "batch_id").parquet(table))
    return write


def run_available(query_builder, checkpoint: str):
    """Run a stream over everything available now, then stop (restartable from its checkpoint)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ------------------------------------------------------------ current version per dispense id

DEDUP_COLUMNS = ("pharmacy_code", "encounter_number", "drug_name", "quantity", "claim_status", "loaded_at")


def dispense_versions(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the current version of each dispense id and its number of distinct rows.

    The latest loaded_at wins; among ties the greatest claim_status, then the greatest of the other fields.
    ``versions`` counts distinct full rows (by a 64-bit hash of the row).
    """
    # Hashes skip nulls, so which columns are null is hashed as well.
    row_hash = F.xxhash64(*[F.col(c) for c in stream.columns], *[F.col(c).isNull() for c in stream.columns])
    # Rows still tied after loaded_at go by the output fields, nulls last, so the kept version does not depend on
    # the order of arrival. Structs compare field by field with nulls smallest, and text by code point.
    order = F.struct("loaded_at", "claim_status", "drug_name", "encounter_number", "pharmacy_code", "quantity")
    return (stream.where(F.col("dispence_id").isNotNull()).groupBy("dispence_id")
            .agg(F.max(order).alias("m"), F.size(F.collect_set(row_hash)).alias("versions"))
            .select("dispence_id", *[F.col(f"m.{c}").alias(c) for c in DEDUP_COLUMNS],
                    F.col("versions").cast("bigint")))


# ------------------------------------------------------------ counts per arrival day


def day_quality(stream: DataFrame) -> DataFrame:
    """Streaming aggregation of rows and defects per UTC arrival day."""
    status = F.col("claim_status")
    date = F.col("encounter_date")
    bad_date = date.isNotNull() & first_date(date, REPAIR_FORMATS).isNull()
    return (stream.groupBy(utc_day(F.col("loaded_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(status.isNull() | status.isin(*NULL_TOKENS)).alias("missing_status"),
                 F.count_if(bad_date).alias("bad_date"),
                 F.count_if(has_match(F.col("patient_email"), CHECK_EMAIL)).alias("email_rows"),
                 F.count_if(F.col("record_hash").isNull()).alias("missing_hash")))


# ------------------------------------------------------------ curated dispense rows


def money_value(c: Column) -> Column:
    """Money text without $ € £ ₹ and commas, trimmed, as a double when it is a decimal number."""
    cleaned = strip_ws(F.regexp_replace(F.translate(c, MONEY_SYMBOLS, ""), ",", ""))
    return F.when(cleaned.rlike(DECIMAL_NUMBER), cleaned.try_cast("double"))


def curate_batch(batch: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Repair one batch of dispense rows: dictionary names, US dates, numeric claim amounts."""
    fixes = mt.corrections(batch, dictionary, "drug_name").select(F.col("product_name").alias("_k"),
                                                                   F.col("corrected_name").alias("_fix"))
    fixed = batch.join(fixes, F.col("drug_name") == F.col("_k"), "left")
    return fixed.select(
        "dispence_id", "loaded_at", F.coalesce(F.col("_fix"), F.col("drug_name")).alias("drug_name"),
        us_date(F.col("encounter_date"), REPAIR_FORMATS).alias("encounter_date"),
        money_value(F.col("claim_amount")).alias("claim_amount"),
        utc_day(F.col("loaded_at")).alias("day"),
    )


def curate_writer(table: str, dictionary: DataFrame):
    write = batch_log_writer(table, ("day",))

    def run(df: DataFrame, batch_id: int) -> None:
        write(curate_batch(df, dictionary), batch_id)
    return run


# Reference SQL (DuckDB, tables as views, UTC session) for the final state of the streams.
STREAM_QUALITY_BY_DAY_SQL = """
SELECT CAST(loaded_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE claim_status IS NULL OR claim_status IN (""" + ", ".join(
    "'" + t + "'" for t in NULL_TOKENS) + """)) AS missing_status,
       count(*) FILTER (WHERE encounter_date IS NOT NULL AND coalesce(""" + ", ".join(
    f"try_strptime(trim(encounter_date), '{p}')" for p in
    ("%Y-%m-%d", "%m-%d-%Y", "%d-%m-%Y", "%m/%d/%Y", "%d/%m/%Y", "%m.%d.%Y", "%d.%m.%Y", "%b %d, %Y")) + """) IS NULL)
         AS bad_date,
       count(*) FILTER (WHERE regexp_matches(patient_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Z|a-z]{2,}'))
         AS email_rows,
       count(*) FILTER (WHERE record_hash IS NULL) AS missing_hash
FROM dispense_events GROUP BY 1
"""

STREAM_DEDUP_DISPENSE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM dispense_events WHERE dispence_id IS NOT NULL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY dispence_id) AS versions,
         row_number() OVER (PARTITION BY dispence_id ORDER BY loaded_at DESC, claim_status DESC NULLS LAST,
           drug_name DESC NULLS LAST, encounter_number DESC NULLS LAST, pharmacy_code DESC NULLS LAST,
           quantity DESC NULLS LAST) AS n
  FROM rows)
SELECT dispence_id, pharmacy_code, encounter_number, drug_name, quantity, claim_status, loaded_at, versions
FROM ranked WHERE n = 1
"""
