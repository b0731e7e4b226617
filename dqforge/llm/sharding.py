"""Weighted rendezvous sharding: a record's key and the list of shards decide where it goes.

Every shard draws a number for the key from a hash of both, an exponential
variable whose rate is the shard's weight; the smallest number wins. A shard wins
in proportion to its weight, and one that is added takes rows only into itself,
since the numbers of the others stay the same. Nothing is shuffled to find the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
#: Parts into which each shard is cut to number its rows.
PARTS = 4096


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key; a null key is a key like any other.

    A shard of weight 0 gets no rows; some weight must be above 0.
    """
    if min(weights, default=0) < 0 or max(weights, default=0) <= 0:
        raise ValueError("weights must be 0 or more, with one above 0")
    key = F.col(key) if isinstance(key, str) else key
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / 2**53
            draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(rows: DataFrame, order: Sequence[str], parts: int = PARTS) -> DataFrame:
    """``rows`` with a column ``slot`` that numbers each shard's rows from 0 without gaps.

    Each shard is cut into parts by a hash of the ``order`` columns. Parts are counted, the
    counts give every part its first number, and rows are numbered within their part, so
    that no task holds a whole shard. Equal rows share a part.
    """
    names = rows.columns
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
             .select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy("shard", "_part").orderBy(*order)
    return (rows.withColumn("_row", F.row_number().over(within) - 1).join(first, ["shard", "_part"])
            .select(*names, (F.col("_first") + F.col("_row")).alias("slot")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal weight for all documents, by doc_id, with each row's slot in its shard.

    ``grown_shard`` is where the row goes once there are nine.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = (spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                    F.lit("key").alias("law"), shard_of("doc_id", [1] * SHARDS).alias("shard"),
                    shard_of("doc_id", [1] * (SHARDS + 1)).alias("grown_shard")))
    return with_slots(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
