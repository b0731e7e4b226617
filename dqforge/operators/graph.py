"""Source-to-file-to-column graph of a rule set, and families of files linked by column names.

Node ids carry their type, and file ids their source, so equal names of
different kinds or sources stay apart. Files that share a column name are linked through
the smallest file id of that column, so a common column adds one link per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_name_expr, strip_ws
from .components import connected_components


def _names(rules: DataFrame) -> DataFrame:
    return rules.select(strip_ws(F.col("source_name")).alias("source"), strip_ws(F.col("file_name")).alias("file"),
                        clean_name_expr(F.col("column_name")).alias("column"))


def graph_nodes(rules: DataFrame) -> DataFrame:
    """Source, file and column nodes with typed ids."""
    n = _names(rules)
    sources = n.select(F.concat(F.lit("source:"), "source").alias("node_id"), F.lit("source").alias("node_type"),
                       F.col("source").alias("label"))
    files = n.select(F.concat(F.lit("file:"), "source", F.lit("/"), "file").alias("node_id"),
                     F.lit("file").alias("node_type"), F.col("file").alias("label"))
    cols = n.select(F.concat(F.lit("column:"), "column").alias("node_id"), F.lit("column").alias("node_type"),
                    F.col("column").alias("label"))
    return sources.unionByName(files).unionByName(cols).distinct()


def graph_edges(rules: DataFrame) -> DataFrame:
    """contains_file edges from sources to files and has_column edges from files to columns."""
    n = _names(rules)
    file_id = F.concat(F.lit("file:"), "source", F.lit("/"), "file")
    contains = n.select(F.concat(F.lit("source:"), "source").alias("src"), file_id.alias("dst"),
                        F.lit("contains_file").alias("edge_type"))
    has = n.select(file_id.alias("src"), F.concat(F.lit("column:"), "column").alias("dst"),
                   F.lit("has_column").alias("edge_type"))
    return contains.unionByName(has).distinct()


def file_components(edges: DataFrame) -> DataFrame:
    """Per file node: the smallest file id of its component (files linked through shared columns) and its size."""
    has = edges.where(F.col("edge_type") == "has_column")
    first = has.groupBy("dst").agg(F.min("src").alias("b"))
    label = connected_components(has.join(first, "dst").select(F.col("src").alias("a"), "b"))
    sizes = label.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return label.join(sizes, "component").select(F.col("node").alias("node_id"), "component",
                                                 F.col("size").cast("bigint"))


# Reference SQL (DuckDB, tables as views).
_NAMES_SQL = """
SELECT trim(source_name) AS source, trim(file_name) AS file,
       regexp_replace(regexp_replace(column_name, '\\s+', ' ', 'g'), '^ | $', '', 'g') AS col
FROM column_rules
"""

SOURCE_GRAPH_NODES_SQL = f"""
WITH n AS ({_NAMES_SQL})
SELECT DISTINCT 'source:' || source AS node_id, 'source' AS node_type, source AS label FROM n
UNION SELECT DISTINCT 'file:' || source || '/' || file, 'file', file FROM n
UNION SELECT DISTINCT 'column:' || col, 'column', col FROM n
"""

SOURCE_GRAPH_EDGES_SQL = f"""
WITH n AS ({_NAMES_SQL})
SELECT DISTINCT 'source:' || source AS src, 'file:' || source || '/' || file AS dst, 'contains_file' AS edge_type FROM n
UNION SELECT DISTINCT 'file:' || source || '/' || file, 'column:' || col, 'has_column' FROM n
"""
