"""Files in folders: CSV with an encoding fallback, dictionaries, link lists and catalog files.

Each CSV file is checked for valid UTF-8 by reading its lines as raw text
(Spark keeps the bytes) and aggregating ``is_valid_utf8`` per file. Files that
pass are read as UTF-8; the others are reread whole as Latin-1. Files of one
encoding are read by one ``read.csv`` call, so the read stays parallel. Files whose
bytes lie in a table, and workbooks, are read by ``delivered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"


def _plain_path() -> Column:
    """The path of the file being read, as readers take it; the metadata column has it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def file_encodings(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, encoding) per file: UTF-8 when every line is valid UTF-8, else Latin-1."""
    lines = spark.read.text(paths).select(_plain_path().alias("path"),
                                          F.is_valid_utf8("value").alias("ok"))
    return (lines.groupBy("path").agg(F.bool_and("ok").alias("ok"))
            .select("path", F.when(F.col("ok"), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding")))


def read_csv_with_fallback(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files with a header as text columns, each in the encoding that decodes it.

    Adds ``source_file`` and ``encoding``. The files must share their header.
    """
    enc = {r["path"]: r["encoding"] for r in file_encodings(spark, paths).collect()}
    frames = []
    for encoding in (UTF8, LATIN1):
        group = [p for p, e in enc.items() if e == encoding]
        if group:
            df = (spark.read.option("header", True).option("encoding", encoding).option("multiLine", True)
                  .option("escape", '"').csv(group))
            frames.append(df.select("*", _plain_path().alias("source_file"),
                                    F.lit(encoding).alias("encoding")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_file_bytes(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(path, content) of the files below a folder, for the readers of ``delivered``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(folder))
    return files.select("path", "content")


# ------------------------------------------------------------ dictionary, link lists, catalog files

DICTIONARY_SCHEMA = "`Drug Name` string, `Generic Name` string, `Drug Class` string"


def read_dictionary_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Drug records from JSON (one array per file, or JSON Lines with ``multi_line=False``).

    Returns drug_name, generic_name, drug_class; all nullable.
    """
    df = spark.read.schema(DICTIONARY_SCHEMA).option("multiLine", multi_line).json(path)
    return df.select(F.col("`Drug Name`").alias("drug_name"), F.col("`Generic Name`").alias("generic_name"),
                     F.col("`Drug Class`").alias("drug_class"))


def write_dictionary_json(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append drug records as JSON Lines under the dictionary's field names."""
    (records.select(F.col("drug_name").alias("Drug Name"), F.col("generic_name").alias("Generic Name"),
                    F.col("drug_class").alias("Drug Class"))
     .write.mode(mode).json(path))


def read_link_list(spark: SparkSession, path: str, drop_blank: bool = True) -> DataFrame:
    """One trimmed url per line of the text files under ``path``."""
    lines = spark.read.text(path).select(F.trim(F.col("value")).alias("url"))
    return lines.where(F.col("url") != "") if drop_blank else lines


def write_link_list(links: DataFrame, path: str, order_col: str | None = None) -> None:
    """Write the ``link`` column one url per line (range-partitioned by ``order_col`` when given)."""
    out = links.orderBy(order_col) if order_col else links
    out.select("link").write.mode("overwrite").text(path)


# Catalog headers in files and the flag columns written as Yes/No.
CATALOG_HEADERS = (
    ("source_id", "Source Id"), ("source_name", "Source Name"), ("source_type", "Source Type"),
    ("file_type", "File Type"), ("file_id", "File ID"), ("file_name", "File Name"),
    ("column_name", "Column Name"), ("column_sequence", "Column Sequence"),
    ("similar_columns", "Similar Columns"), ("similar_columns_file_id", "Similar Columns File ID"),
    ("data_type", "Data Type"), ("is_numeric", "Is Numeric"), ("is_mandatory", "Is Mandatory"),
    ("is_unique", "Is Unique"), ("is_primary_key", "Is Primary Key"), ("is_foreign_key", "Is Foreign Key"),
    ("lookup_column", "Lookup Column"), ("auto_gen", "Auto Gen"), ("is_default", "Default"),
    ("sensitive", "Sensitive"), ("encrypted", "Encrypted"), ("currency", "Currency"),
    ("measurement", "Measurement"),
)


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """The catalog as CSV with its file headers; boolean flags become Yes/No."""
    cols = []
    for name, header in CATALOG_HEADERS:
        c = F.col(name)
        if dict(catalog.dtypes).get(name) == "boolean":
            c = F.when(c, F.lit("Yes")).when(~c, F.lit("No"))
        cols.append(c.cast("string").alias(header))
    catalog.select(*cols).write.mode("overwrite").option("header", True).csv(path)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """A catalog CSV back as snake_case text columns (flags stay text until parsed as rules)."""
    df = spark.read.option("header", True).option("escape", '"').csv(path)
    return df.select(*[F.col(f"`{header}`").alias(name) for name, header in CATALOG_HEADERS])
