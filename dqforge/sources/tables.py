"""Datasets of a zone: a DataFrame plus its delivered column names and stored order.

A dataset keeps two hidden columns, the source file's path and the row position in
that file, so jobs that depend on row order (first-row deduplication, sampling,
sequence detection) can sort by "files by path, then rows by position" without a
global sort of the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_FILE = "_dq_file"
ORDER_ROW = "_dq_row"
ORDER_COLUMNS = (ORDER_FILE, ORDER_ROW)

# The raw datasets of the pharmacy landing zone, and the folder each source delivers into.
RAW_DATASETS = ("patients", "prescriptions", "stock_lines", "dispense_events")
DATASET_FOLDERS = {
    "patients": "Larkspur Pharmacy",
    "prescriptions": "Larkspur Pharmacy",
    "stock_lines": "Larkspur Pharmacy",
    "dispense_events": "Tidewater Drug",
}


@dataclass(frozen=True)
class Dataset:
    """One dataset of a zone."""

    name: str
    df: DataFrame

    @property
    def columns(self) -> list[str]:
        return [c for c in self.df.columns if c not in ORDER_COLUMNS]

    @property
    def data(self) -> DataFrame:
        """The data columns only."""
        from ..functions.text import qcol

        return self.df.select(*[qcol(c) for c in self.columns])

    def dtype(self, column: str):
        return self.df.schema[column].dataType


def with_stored_order(df: DataFrame) -> DataFrame:
    """Attach file path and row position of a file-based scan.

    The whole path, since files of different partition folders can share a name.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(ORDER_FILE),
        F.col("_metadata.row_index").alias(ORDER_ROW),
    )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def read_dataset(spark: SparkSession, path: str, name: str) -> Dataset:
    """A Parquet dataset with its stored order attached."""
    return Dataset(name, with_stored_order(spark.read.parquet(path)))


def read_zone(spark: SparkSession, root: str, names=RAW_DATASETS) -> list[Dataset]:
    """The datasets of a zone folder, in the given order."""
    return [read_dataset(spark, table_path(root, n), n) for n in names]
