"""Stored web pages of a drug index site: latest fetches, links, drug records, reachability.

Each stored page is parsed once, on the executors, into its paging links, its
secondary paging links, its list links and its drug fields. Everything after
that (following links, ordering, numbering, reachability) is joins and
aggregations on those rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import html as hx
from ..session import stored

SITE_ROOT = "https://www.medindex.example/"
SITE_ORIGIN = "https://www.medindex.example"

PARSED_SCHEMA = ("url string, page_id long, fetched_at timestamp, nav array<string>, nav2 array<string>, "
                 "list array<string>, drug_name string, generic_name string, drug_class string")


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """One row per url: its latest fetch (larger page_id on ties), fetch count, and whether it failed."""
    latest = F.max(F.struct("fetched_at", "page_id", F.col("html").isNull().alias("failed")))
    return (pages.groupBy("url").agg(latest.alias("m"), F.count(F.lit(1)).alias("fetches"))
            .select("url", F.col("m.page_id").alias("page_id"), F.col("m.fetched_at").alias("fetched_at"),
                    "fetches", F.col("m.failed").alias("failed")))


def stored_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each url, kept only when its html is present."""
    latest = latest_page_fetch(pages).where(~F.col("failed")).select("page_id")
    return pages.join(latest, "page_id", "left_semi").select("url", "page_id", "fetched_at", "html")


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for url, pid, ts, html in zip(b["url"], b["page_id"], b["fetched_at"], b["html"]):
            root = hx.parse(html)
            name, generic, klass = hx.drug_details(root)
            rows.append((url, pid, ts, hx.paging_links(root), hx.secondary_paging_links(root),
                         hx.list_links(root), name, generic, klass))
        yield pd.DataFrame(rows, columns=["url", "page_id", "fetched_at", "nav", "nav2", "list", "drug_name",
                                          "generic_name", "drug_class"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parsed fields of each page row with html (one Python pass per Arrow batch)."""
    return pages.where(F.col("html").isNotNull()).select("url", "page_id", "fetched_at", "html") \
        .mapInPandas(_parse_batches, PARSED_SCHEMA)


def _resolve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        b = b.copy()
        b["link"] = [hx.resolve(SITE_ROOT, h) for h in b["href"]]
        yield b.drop(columns=["href"])


def resolve_links(df: DataFrame) -> DataFrame:
    """Resolve column ``href`` against the site root into ``link`` (other columns kept)."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name != "href")
    return df.mapInPandas(_resolve_batches, schema + ", link string")


def nav_links(parsed: DataFrame) -> DataFrame:
    """(url, page_id, position, link) of the first paging nav of each page."""
    rows = parsed.select("url", "page_id", F.posexplode("nav").alias("p", "href"))
    return resolve_links(rows.select("url", "page_id", (F.col("p") + 1).cast("int").alias("position"), "href"))


def secondary_links(parsed: DataFrame) -> DataFrame:
    """(url, position, link) of the 'ddc-paging ddc-mgb-2' nav of each page."""
    rows = parsed.select("url", F.posexplode("nav2").alias("p", "href"))
    return resolve_links(rows.select("url", (F.col("p") + 1).cast("int").alias("position"), "href"))


def list_links(parsed: DataFrame) -> DataFrame:
    """(url, position, link) of the first two-column list of each page, origin prefixed."""
    rows = parsed.select("url", F.posexplode("list").alias("p", "href"))
    return rows.select("url", (F.col("p") + 1).cast("int").alias("position"),
                       F.concat(F.lit(SITE_ORIGIN), F.col("href")).alias("link"))


def expand_links(links: DataFrame, parsed: DataFrame) -> DataFrame:
    """Follow each link occurrence one hop: (link columns..., position, found link) of the secondary nav."""
    sec = secondary_links(parsed).select(F.col("url").alias("_target"), F.col("position").alias("position"),
                                         F.col("link").alias("found"))
    return links.join(sec, links["link"] == sec["_target"], "inner").drop("_target")


def drug_records(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", "drug_name", "generic_name", "drug_class")


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "seq") -> DataFrame:
    """Consecutive numbers from 1 in (group, order) order without sorting all rows in one task.

    Rows are range-partitioned on the ordering keys and numbered within their
    partition; each partition's offset is the running total of the partition
    row counts, a table with one row per partition. The partitioned rows are
    stored so the counts and the numbers see the same partitions.
    """
    keys = [*group_cols, *order_cols]
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    placed = stored(df.repartitionByRange(parts, *keys).withColumn("_pid", F.spark_partition_id()), "numbered")
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*keys)))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    ow = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(ow), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_off", "_local", "_pid"))


def start_pages(pages: DataFrame) -> DataFrame:
    """Index pages: url path of a part prefix followed by /alpha/."""
    path = F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/[^?#]*)", 1)
    return pages.where(path.rlike(r"^/[^/]+/alpha/"))


def reachable(parsed: DataFrame) -> DataFrame:
    """Every stored page reachable from the index pages, with the fewest hops."""
    edges = (nav_links(parsed).select("url", "link")
             .unionByName(secondary_links(parsed).select("url", "link"))
             .unionByName(list_links(parsed).select("url", "link"))).distinct()
    edges = stored(edges, "page_links")
    valid = parsed.select("url").distinct()
    reached = start_pages(parsed).select("url").distinct().withColumn("hops", F.lit(0))
    frontier = reached.select("url")
    hop = 0
    while True:
        hop += 1
        nxt = (frontier.join(edges, "url").select(F.col("link").alias("url")).distinct()
               .join(valid, "url", "left_semi").join(reached.select("url"), "url", "left_anti"))
        nxt = stored(nxt, "frontier")
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt.withColumn("hops", F.lit(hop)))
        reached = stored(reached, "reached")
        frontier = nxt
    return reached


# Reference SQL (DuckDB, tables as views).
LATEST_PAGE_FETCH_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at,
       count(*) AS fetches, arg_max(html IS NULL, (fetched_at, page_id)) AS failed
FROM drug_pages GROUP BY url
"""
