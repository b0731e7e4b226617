"""Near-duplicate embeddings by an exact metric range join over pivot cells.

Vectors of one label link when their cosine is at least a threshold. On the unit
sphere that is a range join: cosine c is the distance sqrt(2 - 2c).

**Cells.** Some vectors serve as pivots, and each vector lives in the cell of its nearest pivot. A
neighbour within distance r can live in another cell only if, by the triangle inequality,
it is at most 2r farther from that cell's pivot than from its own; between two
pivots this tightens to the distance from the plane half way between them. Each vector is
copied to the cells it can have neighbours in, so every vector meets all its
neighbours in its own cell, and cells are joined independently.

**Blocks.** Cells with more than ``CELL`` vectors of their own are cut into blocks that each meet the whole
cell. A task holds the vectors of one block and streams the rest past them. It writes a count per vector
and the links that keep groups connected, never all pairs.

Equal vectors are one point with a weight, so a vector that occurs a million times is compared once.
In data without any clusters the bound rules out few cells, and the join nears a comparison of all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stored

MIN_COSINE = 0.98
#: Vectors that a task holds while the others of the cell stream past.
CELL = 2000
MAX_PIVOTS = 1024
#: Room for rounding when cells are chosen; links themselves are decided by the cosine alone.
SLACK = 1e-6


def _unit(column: pa.Array, dim: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def homes_and_visits(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's own cell, and which cells (columns) it must be copied to."""
    square = np.maximum(0, 2 - 2 * vectors @ pivots.T)
    home = square.argmin(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    visits = square - square[np.arange(len(home)), home][:, None] <= 2 * (radius + SLACK) * apart + SLACK
    return home, visits


def _place(pivots: dict[int, np.ndarray], radius: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims).tolist():
                rows = batch.filter(pa.array(dims == dim))
                if dim in pivots:
                    home, visits = homes_and_visits(_unit(rows.column("embedding"), dim), pivots[dim], radius)
                else:
                    home, visits = np.zeros(len(rows), int), np.ones((len(rows), 1), bool)
                at, cell = np.nonzero(visits)
                yield pa.RecordBatch.from_arrays(
                    [*rows.take(pa.array(at)).columns, pa.array(cell.astype(np.int32)), pa.array(home[at] == cell)],
                    names=[*batch.schema.names, "cell", "own"])
    return run


class _Block:
    """The vectors of one block, how many others link to each, and which of them are connected."""

    def __init__(self, min_cosine: float):
        self.min_cosine, self.parts, self.links = min_cosine, [], []
        self.vectors = None

    def add(self, nodes: np.ndarray, vectors: np.ndarray) -> None:
        self.parts.append((nodes, vectors))

    def meet(self, nodes: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> None:
        if self.vectors is None:
            if not self.parts:
                return
            self.nodes, self.vectors = (np.concatenate([p[k] for p in self.parts]) for k in (0, 1))
            self.count, self.group = np.zeros(len(self.nodes), np.int64), np.arange(len(self.nodes))
        near = self.vectors @ vectors.T >= self.min_cosine
        self.count += near @ weights
        for k in np.flatnonzero(near.any(axis=0)).tolist():
            groups = self.group[near[:, k]]
            low = groups.min()
            if (groups != low).any():
                self.group[np.isin(self.group, groups)] = low
            self.links.append((nodes[k], self.nodes[low]))

    def result(self) -> pa.RecordBatch:
        """(a, b, n): links with n = 0, and for each vector a row a = b with its count."""
        if self.vectors is None:
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, names=["a", "b", "n"])
        ends = np.array(self.links, np.int64).reshape(-1, 2)
        a = np.concatenate([self.nodes, self.nodes, ends[:, 0]])
        b = np.concatenate([self.nodes, self.nodes[self.group], ends[:, 1]])
        n = np.concatenate([self.count, np.zeros(len(a) - len(self.nodes), np.int64)])
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], names=["a", "b", "n"])


def _join(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; within a group, the block's own vectors come before those it meets."""
        key, block = None, None
        for batch in batches:
            if not len(batch):
                continue
            keys = [batch.column(c).to_numpy() for c in ("label", "dim", "cell", "block", "visit")]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in keys], axis=0)) + 1
            for s, e in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                rows, here = batch.slice(s, e - s), tuple(int(c[s]) for c in keys[:4])
                if here != key:
                    if block:
                        yield block.result()
                    key, block = here, _Block(min_cosine)
                nodes, vectors = rows.column("node").to_numpy(), _unit(rows.column("embedding"), here[1])
                if keys[4][s]:
                    block.meet(nodes, rows.column("weight").to_numpy(), vectors)
                else:
                    block.add(nodes, vectors)
        if block:
            yield block.result()
    return run


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell: int = CELL,
                    max_pivots: int = MAX_PIVOTS) -> DataFrame:
    """Per row of (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other rows linked directly and ``component_id`` is the smallest
    vec_id reachable over links. Rows link only within a label and a number of dimensions. Vectors that
    are null, empty, zero or hold a null, infinite or undefined component, and those without a label, link with nothing.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("the least cosine must be above 0 and at most 1")
    radius = float(np.sqrt(2 - 2 * min_cosine))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    points = stored(rows.where("usable").groupBy("label", "embedding")
                    .agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("first"))
                    .withColumn("dim", F.size("embedding")).withColumn("node", F.monotonically_increasing_id()), "points")

    most = points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    chosen = (points.select("dim", "embedding").orderBy(F.xxhash64("embedding"), "node")
              .limit(min(max_pivots, -(-most // cell))).collect())
    pivots = {d: np.array([r.embedding for r in chosen if r.dim == d], np.float64) for d in {r.dim for r in chosen}}
    pivots = {d: p / np.linalg.norm(p, axis=1, keepdims=True) for d, p in pivots.items()}

    item = "node long, label long, dim int, weight long, embedding array<double>"
    placed = stored(points.select("node", "label", "dim", "weight", F.col("embedding").cast("array<double>").alias("embedding"))
                    .mapInArrow(_place(pivots, radius), f"{item}, cell int, own boolean"), "placed")
    blocks = (placed.where("own").groupBy("label", "dim", "cell")
              .agg(F.ceil(F.count(F.lit(1)) / cell).cast("int").alias("blocks")))
    group = ["label", "dim", "cell"]
    sized = placed.join(blocks, group)
    own = sized.where("own").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("visit", F.lit(0))
    met = sized.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("visit", F.lit(1))
    met = own.unionByName(met).drop("blocks", "own")
    found = stored(met.repartition(*group, "block").sortWithinPartitions(*group, "block", "visit")
                   .mapInArrow(_join(min_cosine), "a long, b long, n long"), "links")

    counts = found.where("n > 0").select(F.col("a").alias("node"), (F.col("n") - 1).alias("n_links"))
    groups = connected_components(found.where("a <> b")).select("node", F.col("component").alias("group"))
    # Both sides of the join on groups are stored, so Spark can split a very large group among tasks.
    known = stored(points.select("node", "first").join(counts, "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")), "grouped")
    smallest = stored(known.groupBy("group").agg(F.min("first").alias("smallest")), "smallest")
    known = points.select("node", "label", "embedding").join(known.join(smallest, "group").select("node", "n_links", "smallest"), "node").drop("node")
    linked = rows.where("usable").join(known, ["label", "embedding"]).select(
        "vec_id", "n_links", F.col("smallest").alias("component_id"))
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: vec_id, n_links, component_id and kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
