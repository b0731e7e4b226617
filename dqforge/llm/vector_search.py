"""Exact top-k search by inner product over a vector-approximation file.

**Index.** Each component of a vector falls into one of ``CELLS`` cells of its dimension. One byte a component names the
cell, and the cell's edges bound the component. The edges come from a bounded sample; only speed depends on it, since the
outermost cells reach to the smallest and the largest component of all vectors.

**Search.** Queries and vectors are dealt into groups, and each pair of groups is one piece of work for Spark to shuffle.
A task holds the queries of a group and streams the vectors past them. The cells of a slice of vectors give every
score's bounds. Exact vectors are then read in order of their upper bounds, until no vector left can reach a query's
kth best score. Each piece sends on k rows a query, and the best k of those are the result.

Of equal vectors only the k + 1 with the smallest ids are searched: one can be the query itself, and the others
outrank all further copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored

TOP = 5
#: Cells per dimension; at most 256, so that a cell's number takes one byte.
CELLS = 64
#: Vectors from which the inner edges of the cells are taken.
SAMPLE = 4096
#: Queries that a task holds, and vectors that one piece of work compares them with.
QUERIES = 4096
VECTORS = 1 << 20
#: Vectors whose bounds are computed at once.
SLICE = 1024
_ITEM = "node long, tie long, dim int, vector array<long>, cells binary"
_LAST = np.iinfo(np.int64).max


def cell_edges(sample: np.ndarray, low: float, high: float, cells: int = CELLS) -> np.ndarray:
    """(dimension, cells + 1) edges with about equally many sampled components in every cell."""
    edges = np.quantile(sample, np.linspace(0, 1, cells + 1), axis=0).T
    edges[:, 0], edges[:, -1] = low, high
    return np.maximum.accumulate(edges, axis=1)


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dim)


def _approximate(edges: dict[int, np.ndarray]):
    """Adds the cell numbers of each vector, one byte a component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims).tolist():
                rows = batch.filter(pa.array(dims == dim))
                values = _matrix(rows.column("vector"), dim).astype(np.float64)
                codes = np.stack([np.searchsorted(e[1:-1], v, "right") for e, v in zip(edges[dim], values.T)], axis=1)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * dim
                cells = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(codes.astype(np.uint8).tobytes())])
                yield pa.RecordBatch.from_arrays([*rows.columns, cells], names=[*rows.schema.names, "cells"])
    return run


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of matching rows; those beyond 64 bits become the nearest number of 64 bits."""
    reach = [int(max(-int(m.min(initial=0)), int(m.max(initial=0)))) for m in (queries, vectors)]
    if reach[0] * reach[1] * queries.shape[1] < 2**63:
        return np.einsum("ij,ij->i", queries, vectors)
    wide = (queries.astype(object) * vectors.astype(object)).sum(axis=1)
    return np.array([min(max(int(x), -_LAST - 1), _LAST) for x in wide], np.int64)


class Search:
    """The best ``k`` vectors so far for each query of a group."""

    def __init__(self, nodes: np.ndarray, queries: np.ndarray, edges: np.ndarray, k: int):
        order = np.argsort(nodes)
        self.nodes, self.queries, self.edges, self.k = nodes[order], queries[order], edges, k
        self.plain = self.queries.astype(np.float64)
        self.margin = np.abs(self.plain) @ np.abs(edges).max(axis=1) * 1e-12  # room for rounding
        self.certain = np.full(len(nodes), -np.inf)  # the kth best score
        self.best = np.zeros((4, 0), np.int64)  # query, score, tie, node
        self.read = 0

    def _keep(self, at: np.ndarray, scores: np.ndarray, ties: np.ndarray, nodes: np.ndarray) -> None:
        rows = np.concatenate([self.best, np.stack([at, scores, ties, nodes])], axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], ~rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.best, place = rows[:, place < self.k], place[place < self.k]
        last = self.best[:, place == self.k - 1]
        self.certain[last[0]] = last[1]

    def add(self, nodes: np.ndarray, ties: np.ndarray, vectors: np.ndarray, cells: np.ndarray) -> None:
        """Compare a slice of vectors with all queries."""
        every = np.arange(self.edges.shape[0])
        low, high = self.edges[every, cells], self.edges[every, cells.astype(np.int64) + 1]
        middle, spread = self.plain @ ((low + high) / 2).T, np.abs(self.plain) @ ((high - low) / 2).T + self.margin[:, None]
        upper, lower = middle + spread, middle - spread
        own = np.searchsorted(self.nodes, nodes)
        own[own == len(self.nodes)] = 0
        same = np.flatnonzero(self.nodes[own] == nodes)
        upper[own[same], same] = lower[own[same], same] = -np.inf
        floor = self.certain
        if len(nodes) > self.k:
            floor = np.maximum(floor, np.partition(lower, -self.k, axis=1)[:, -self.k])
        at, what = np.nonzero((upper >= floor[:, None]) & (upper > -np.inf))
        bound = upper[at, what]
        order = np.lexsort((-bound, at))
        at, what, bound = at[order], what[order], bound[order]
        wave = self.k
        while len(at):  # the next vectors of every query that is not certain yet
            place = np.arange(len(at)) - np.searchsorted(at, at)
            now = place < wave
            self.read += int(now.sum())
            self._keep(at[now], _exact(self.queries[at[now]], vectors[what[now]]), ties[what[now]], nodes[what[now]])
            left = ~now & (bound >= self.certain[at])
            at, what, bound, wave = at[left], what[left], bound[left], wave * 2

    def result(self) -> pa.RecordBatch:
        at, scores, ties, nodes = self.best
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.nodes[at], ties, nodes, scores)], names=["query", "tie", "node", "score"])


def _search(edges: dict[int, np.ndarray], k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by piece of work; within one, the queries come before the vectors."""
        key, parts, search = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            keys = [batch.column(c).to_numpy() for c in ("dim", "asked", "part", "kind")]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in keys], axis=0)) + 1
            for s, e in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                rows, here = batch.slice(s, e - s), tuple(int(c[s]) for c in keys[:3])
                if here != key:
                    if search:
                        yield search.result()
                    key, parts, search = here, [], None
                dim = here[0]
                nodes, vectors = rows.column("node").to_numpy(), _matrix(rows.column("vector"), dim)
                if not keys[3][s]:
                    parts.append((nodes, vectors))
                    continue
                if search is None and parts:
                    search, parts = Search(*(np.concatenate(p) for p in zip(*parts)), edges[dim], k), []
                if search:
                    ties, cells = rows.column("tie").to_numpy(), rows.column("cells")
                    cells = np.frombuffer(b"".join(cells.to_pylist()), np.uint8).reshape(-1, dim)
                    for i in range(0, len(rows), SLICE):
                        search.add(*(x[i:i + SLICE] for x in (nodes, ties, vectors, cells)))
        if search:
            yield search.result()
    return run


def top_matches(vectors: DataFrame, is_query: F.Column, k: int = TOP, cells: int = CELLS, queries: int = QUERIES,
                part: int = VECTORS) -> DataFrame:
    """The ``k`` best matches of each query among all other rows of (vec_id, vector): query_id, rank, vec_id and score.

    ``vector`` holds whole numbers (array<long>) and the score is their inner product. Equal scores go to the
    smaller vec_id, a missing vec_id last. Rows without a vector, with a null component or without any take no part, and
    vectors meet only those of their own length. A query with fewer than k others has fewer rows, one without others
    none. Rows that repeat a vec_id count as rows of their own. Other columns are ignored.
    """
    if k < 1 or not 1 < cells <= 256:
        raise ValueError("k must be 1 or more, and there can be 2 to 256 cells")
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
    points = stored(vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable)
                    .select(F.monotonically_increasing_id().alias("node"), F.coalesce("vec_id", F.lit(_LAST)).alias("tie"),
                            F.size("vector").alias("dim"), "vector", "asks"), "points")
    low, high = points.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if low is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sizes = {r.dim: r for r in points.groupBy("dim").agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).collect()}
    sample: dict[int, list] = {}
    for r in points.select("dim", "vector").orderBy(F.xxhash64("vector"), "node").limit(SAMPLE).collect():
        sample.setdefault(r.dim, []).append(r.vector)
    edges = {d: cell_edges(np.array(sample.get(d, [[low] * d, [high] * d]), np.float64), low, high, cells) for d in sizes}

    copies = Window.partitionBy("vector").orderBy("tie", "node")
    first = points.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy", "asks")
    index = stored(first.mapInArrow(_approximate(edges), _ITEM), "approximations")

    # Pieces of work: enough to keep every core busy, and no larger than the limits.
    asked = -(-max(s.queries for s in sizes.values()) // queries) or 1
    parts = max(-(-max(s.rows for s in sizes.values()) // part), -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // asked))
    number = lambda n, salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries_ = (points.where("asks").drop("asks").withColumn("cells", F.lit(None).cast("binary"))
                .withColumn("asked", number(asked, 1)).withColumn("part", every(parts)).withColumn("kind", F.lit(0)))
    candidates = index.withColumn("asked", every(asked)).withColumn("part", number(parts, 2)).withColumn("kind", F.lit(1))
    group = ["dim", "asked", "part"]
    found = (queries_.unionByName(candidates).repartition(*group).sortWithinPartitions(*group, "kind")
             .mapInArrow(_search(edges, k), "query long, tie long, node long, score long"))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "tie", "node")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = points.where("asks").select(F.col("node").alias("query"), F.col("tie").alias("query_id"))
    known = lambda c: F.when(F.col(c) != _LAST, F.col(c))
    return best.join(named, "query").select(known("query_id").alias("query_id"), "rank", known("tie").alias("vec_id"), "score")


def whole_steps(embedding: F.Column, steps: int = 256) -> F.Column:
    """Each component x as floor(steps * x); null for vectors that are null or hold a null or non-finite component."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(embedding, lambda x: F.floor(F.when(~F.isnan(x), x.cast("double")) * steps)))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by whole-number inner product, of every embedding whose vec_id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_steps(F.col("embedding")).alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0)


# Reference SQL (DuckDB, tables as views): every query against every other vector.
SEARCH_EMBEDDINGS_SQL = """
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v FROM embeddings
           WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (SELECT q.vec_id AS query_id, c.vec_id, CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
      FROM v q JOIN v c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v) WHERE q.vec_id % 50 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM s QUALIFY rank <= 5
"""
