import numpy as np
import pytest

from dqforge.llm import embedding_dedup as ed


def _rows(dims=8):
    """Made-up vectors: clusters of near copies, exact copies, scaled copies, lone vectors and unusable ones."""
    rng = np.random.default_rng(6)
    rows = []
    for _ in range(12):
        centre = rng.normal(size=dims)
        for _ in range(int(rng.integers(1, 25))):
            rows.append((centre + rng.normal(size=dims) * rng.choice([0, 0.05, 0.12]), int(rng.integers(0, 2))))
    rows += [(rng.normal(size=dims), 1) for _ in range(60)]
    rows += [(rows[3][0] * 7, rows[3][1])] + [(rows[3][0], rows[3][1])] * 5
    rows = [(900 - i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    odd = [None, [], [0.0] * dims, [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] + [0.0] * (dims - 1)]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd + odd)]
    return rows + [(3000, rows[3][1], None), (3001, rows[3][1], None), (3002, [1.0, 0.0], 1), (3003, [1.0, 0.01], 1)]


def _brute(rows):
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or []], np.float64)
        n = np.linalg.norm(v)
        return v / n if len(v) and np.isfinite(n) and n > 0 else None
    units = [unit(v) if label is not None else None for _, v, label in rows]
    near = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and len(a) == len(b)
             and rows[i][2] == rows[j][2] and a @ b >= .98] for i, a in enumerate(units)]
    first = [r[0] for r in rows]
    for _ in rows:
        first = [min([first[i], *(first[j] for j in near[i])]) for i in range(len(rows))]
    return sorted((r[0], len(n), f, r[0] == f) for r, n, f in zip(rows, near, first))


@pytest.mark.parametrize("cell, pivots", [(2000, 1024), (9, 1024), (5, 3)])
def test_links_equal_brute_force(spark, cell, pivots):
    rows = _rows()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = ed.near_duplicates(df, cell=cell, max_pivots=pivots).collect()
    assert sorted(map(tuple, found)) == _brute(rows)


def test_cells_far_away_are_not_visited():
    rng = np.random.default_rng(7)
    pivots = np.eye(16)[:8]
    vectors = pivots[rng.integers(0, 8, 500)] + rng.normal(size=(500, 16)) * 0.02
    home, visits = ed.homes_and_visits(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), pivots, 0.2)
    assert visits[np.arange(500), home].all() and visits.sum() == 500


def test_empty_table(spark):
    assert ed.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
