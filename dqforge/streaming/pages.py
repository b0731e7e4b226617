"""Streaming harvest of drug records from pages as they are fetched.

Pages are parsed inside the stream (``mapInPandas`` works on streaming
DataFrames) and appended by the file sink, whose commit log makes the append
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import pages as pg


def detail_records(stream: DataFrame) -> DataFrame:
    """One drug record per fetch of a '/drug/' page with html."""
    path = F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/[^?#]*)", 1)
    pages = stream.where(path.contains("/drug/") & F.col("html").isNotNull())
    return pg.parse_pages(pages).select("page_id", "url", "drug_name", "generic_name", "drug_class")
