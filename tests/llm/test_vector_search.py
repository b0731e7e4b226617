import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from dqforge.llm import vector_search as vs


def _rows(spread=100):
    """Made-up vectors: groups of near copies, many equal ones, ties, odd lengths and unusable ones."""
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(20):
        centre = rng.integers(-spread, spread, 6)
        rows += [(centre + rng.integers(-3, 4, 6)).tolist() for _ in range(int(rng.integers(1, 20)))]
    rows += [rows[0]] * 30 + [[1, 2], [2, 1], [0, 0], [7], None, [], [None] * 6]
    order = rng.permutation(len(rows)).tolist()
    return [(i, rows[j]) for i, j in enumerate(order)] + [(5, rows[1]), (None, rows[2])]


def _brute(rows, k, every):
    fine = [(i, v) for i, v in rows if v and None not in v]
    out = []
    for place, (i, q) in enumerate(fine):
        if i is not None and i % every == 0:
            scores = [(-sum(a * b for a, b in zip(q, v)), float("inf") if j is None else j)
                      for other, (j, v) in enumerate(fine) if other != place and len(v) == len(q)]
            out += [(i, n, None if j == float("inf") else j, -s) for n, (s, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread, k, cells, queries, part", [(100, 5, 64, 4096, 1 << 20), (100, 3, 2, 7, 10), (2**33, 5, 256, 50, 40)])
def test_matches_equal_brute_force(spark, spread, k, cells, queries, part):
    rows = _rows(spread)
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("node", F.lit("a column of the caller"))
    found = vs.top_matches(df, F.col("vec_id") % 5 == 0, k, cells, queries, part).collect()
    want = _brute(rows, k, 5)
    if spread > 2**31:
        want = [(*r[:3], min(max(r[3], -2**63), 2**63 - 1)) for r in want]
        found, want = sorted((r[0], r[1], r[3]) for r in found), [(r[0], r[1], r[3]) for r in want]
    assert sorted(map(tuple, found)) == want


def test_few_exact_vectors_are_read():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(1024, 32)) * 40).astype(np.int64)
    edges = vs.cell_edges(vectors.astype(float), vectors.min(), vectors.max())
    cells = np.stack([np.searchsorted(e[1:-1], v, "right") for e, v in zip(edges, vectors.T)], axis=1).astype(np.uint8)
    search = vs.Search(np.arange(50), vectors[:50], edges, 5)
    search.add(np.arange(1024), np.arange(1024), vectors, cells)
    assert search.read < 50 * 1024 * 0.05
    exact = vectors[:50] @ vectors.T
    exact[np.arange(50), np.arange(50)] = -2**60
    assert (search.best[1].reshape(50, 5) == -np.sort(-exact, axis=1)[:, :5]).all()


def test_components_become_whole_steps(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([None, 1.0],), (None,), ([float("inf")],), ([],)]
    df = spark.createDataFrame(rows, "e array<float>")
    assert [r[0] for r in df.select(vs.whole_steps(F.col("e"))).collect()] == [[128, -1], None, None, None, None, []]


def test_empty_table(spark):
    assert vs.top_matches(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).count() == 0


def test_embeddings_equal_reference_sql(spark, sf001):
    duckdb.sql(f"CREATE OR REPLACE VIEW embeddings AS SELECT * FROM '{sf001}/embeddings.parquet'")
    want = duckdb.sql(vs.SEARCH_EMBEDDINGS_SQL).fetchall()
    assert len(want) > 10 and sorted(map(tuple, vs.search_embeddings(spark, sf001).collect())) == sorted(want)
