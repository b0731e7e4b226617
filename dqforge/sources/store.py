"""Tables that last from one run of a job to the next, replaced as a whole.

A stored table is a folder of numbered versions. A new version is written beside the
old one and counts once its marker file is there, so readers never see half a
table, a job may read the table it replaces, and a failed run changes nothing. Old
versions stay for readers that still use them; removing them is left to the folder's retention rule.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from .tables import table_path


def lasting_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder that belongs to a job and the folder of tables it works on, the same in every run."""
    return f"{shared_dir(spark, lasting=True)}/dqforge/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def _versions(spark: SparkSession, table: str, marker: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/v*/{marker}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    depth = marker.count("/") + 2
    return sorted(str(f.getPath()).split("/")[-depth] for f in found)


def latest_version(spark: SparkSession, table: str, marker: str = "_SUCCESS") -> str | None:
    """Folder of the newest complete version, or None."""
    found = _versions(spark, table, marker)
    return f"{table}/{found[-1]}" if found else None


def complete_versions(spark: SparkSession, table: str, marker: str = "_SUCCESS") -> list[str]:
    """Folders of all complete versions, oldest first, for tables to which every version adds rows."""
    return [f"{table}/{v}" for v in _versions(spark, table, marker)]


def next_version(spark: SparkSession, table: str) -> str:
    """Folder for a new version; versions that were never completed are passed over."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/v*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return f"{table}/v{max([int(f.getPath().getName()[1:]) for f in found], default=0) + 1:09d}"


def replace(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the table's content and return it as stored."""
    path = next_version(df.sparkSession, table)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_state(spark: SparkSession, root: str, tables: Iterable[str]) -> str:
    """A digest of the tables' files (names, sizes and times of change), which tells whether a stored result is still theirs."""
    seen = []
    for name in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            seen.append((name, f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:16]


def mark_inputs(spark: SparkSession, version: str, state: str) -> None:
    """Note in a version's folder which inputs it was made from."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/_inputs_{state}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True).close()


def is_current(spark: SparkSession, version: str | None, state: str) -> bool:
    """Whether a version was made from inputs in that state."""
    if version is None:
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/_inputs_{state}")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def upsert_log(spark: SparkSession, log: str, table: str, key: str) -> DataFrame:
    """Bring a table up to date with a log of changed rows and return it.

    The log is partitioned by batch_id; the latest row of a key is in force. Only batches that the
    table has not seen are read, and without any the table stays as it is.
    """
    rows = spark.read.parquet(log).withColumn("batch_id", F.col("batch_id").cast("long"))
    latest = latest_version(spark, table)
    if latest:
        old = spark.read.parquet(latest)
        rows = rows.where(F.col("batch_id") > old.agg(F.max("batch_id")).first()[0])
        if rows.isEmpty():
            return old
        rows = old.unionByName(rows)
    newest = F.max_by(F.struct(*rows.columns), F.col("batch_id"))
    return replace(rows.groupBy(key).agg(newest.alias("r")).select("r.*"), table)
