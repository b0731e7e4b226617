import pytest

from dqforge.operators.components import connected_components


def _answer(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_ends_at_its_smallest_node(spark):
    chain = [(i, i + 1) for i in range(500)]
    assert _answer(spark, chain) == {i: 0 for i in range(501)}


@pytest.mark.parametrize("links, want", [
    ([], {}),
    ([(3, 3)], {3: 3}),
    ([(9, 1), (9, 2), (9, 3), (9, 3), (3, 9)], {1: 1, 2: 1, 3: 1, 9: 1}),
    ([(1, 100), (100, 2), (2, 101), (101, 3), (7, 8), (None, 5)], {1: 1, 2: 1, 3: 1, 100: 1, 101: 1, 7: 7, 8: 7}),
])
def test_small_graphs(spark, links, want):
    assert _answer(spark, links) == want
