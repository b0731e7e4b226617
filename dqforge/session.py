"""Shared folders for job outputs, intermediate tables and streaming checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession, lasting: bool = False) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Spark gives each application a folder of its own in there; ``lasting`` asks for the one that all share.
    In local mode, where one machine does everything, a temporary folder stands in for a missing setting.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d and lasting:
        d = d.rstrip("/").rpartition("/")[0]
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and spark.sparkContext.master.partition("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dqforge-"))
        return shared_dir(spark, lasting)
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/dqforge/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once, written to the shared folder and read from there.

    Cuts lineage as ``checkpoint()`` does, but computes the rows once instead of
    twice and keeps them in columns, so later readers take only what they need.
    """
    path = new_output_dir(df.sparkSession, f"stored/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """At least so many shuffle partitions for the actions inside, so that a task's share of a large table stays small."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(least, int(before))))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
