"""Exact quantiles against NumPy, for skewed, repeated and extreme values."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dqforge.functions.quantiles import exact_quantiles

PROBS = (0.25, 0.5, 0.75)


def _check(spark, *columns):
    names = [f"x{i}" for i in range(len(columns))]
    rows = [tuple(None if x is None else float(x) for x in row) for row in zip(*columns)]
    counts, got = exact_quantiles(spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)), names)
    for name, values in zip(names, columns):
        v = np.array([x for x in values if x is not None and x == x], dtype=float)
        assert counts[name] == len(v)
        for p in PROBS:
            assert got[name][p] == (pytest.approx(float(np.quantile(v, p)), rel=1e-12, abs=1e-300) if len(v) else None)


def test_many_values_with_a_hot_one_and_far_outliers(spark):
    rng = np.random.default_rng(7)
    n = 30_000
    prices = rng.exponential(30.0, n)
    prices[: n // 3] = 42.0
    prices[-5:] = [9e10, 1e300, -1e300, 5e-324, 0.0]
    close = 1.0 + np.arange(n) * 2.0**-52  # neighbouring doubles
    _check(spark, prices, rng.permutation(close), rng.integers(0, 3, n).astype(float))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-1e200, 1e200), st.integers(-50, 50)), min_size=1, max_size=60))
def test_random_columns_match_numpy(spark, values):
    _check(spark, values)


def test_infinite_values_take_their_place(spark):
    inf = float("inf")
    _, got = exact_quantiles(spark.createDataFrame([(x,) for x in (-inf, 1.0, 2.0, 3.0, inf)], "x double"), ["x"])
    assert got["x"] == {0.25: 1.0, 0.5: 2.0, 0.75: 3.0}
