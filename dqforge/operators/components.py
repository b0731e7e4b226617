"""Connected components of an edge table, by hooking to smaller neighbours and contracting.

Every node hooks to its smallest neighbour if that is smaller than itself. The
resulting trees are flattened by pointer doubling, so a chain of n nodes takes
about log2(n) joins, and the links are rewritten between the tree roots. This
repeats until no link is left. Nodes only ever move to smaller ids, so each
component ends at its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest node reachable.

    Links have no direction; repeats and links from a node to itself are allowed,
    links with a null end are ignored.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = stored(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = None
    while found is None or not links.isEmpty():
        root = _flattened(links)
        if found is None:
            found = root
        else:
            moved = root.select(F.col("node").alias("component"), F.col("root").alias("to"))
            found = (found.withColumnRenamed("root", "component").join(moved, "component", "left")
                     .select("node", F.coalesce("to", "component").alias("root")))
        found = stored(found, "found")
        at_a = root.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        at_b = root.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = stored(links.where("a <> b").join(at_a, "a").join(at_b, "b").where("ra <> rb")
                       .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    return found.withColumnRenamed("root", "component")


def _flattened(links: DataFrame) -> DataFrame:
    """(node, root): each node's tree root after hooking every node to its smallest neighbour."""
    ways = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(links.select("b", "a"))
    parent = stored(ways.groupBy("node").agg(F.min("to").alias("to"))
                    .select("node", F.least("node", "to").alias("root")), "parents")
    while True:
        above = parent.select(F.col("node").alias("root"), F.col("root").alias("above"))
        up = stored(parent.join(above, "root").select("node", F.col("above").alias("root"),
                                                      (F.col("above") != F.col("root")).alias("moved")), "parents")
        parent = up.select("node", "root")
        if up.where("moved").isEmpty():
            return parent
