import itertools
import random

import pytest
from pyspark.sql import functions as F

from dqforge.llm import mixing


def test_quotas_share_the_excess_again():
    assert mixing.quotas({"a": 10, "b": 100, "c": 1000}, {"a": 5, "b": 2, "c": 1}, 1110) == pytest.approx(
        {"a": 30, "b": 300, "c": 780})
    assert mixing.quotas({"a": 0}, {"a": 1}, 0) == {"a": 0}
    assert mixing.quotas({}, {}, 0) == {}


def _most(patterns, need, copies):
    """Largest possible flow, by trying every cut."""
    best = None
    for n in range(len(need) + 1):
        for inside in itertools.combinations(need, n):
            cut = sum(v for s, v in need.items() if s not in inside)
            cut += sum(copies * w for members, w in patterns if members & set(inside))
            best = cut if best is None else min(best, cut)
    return best


def test_flow_fills_quotas_with_the_fewest_repetitions():
    rng = random.Random(4)
    for _ in range(200):
        names = "abcde"[:rng.randint(1, 5)]
        patterns = [(frozenset(rng.sample(names, rng.randint(1, len(names)))), rng.randint(0, 30)) for _ in range(rng.randint(1, 8))]
        need = {s: rng.randint(0, 60) for s in names}
        given = mixing.route(patterns, need)
        assert all(0 <= g <= 3 * w for g, (_, w) in zip(given, patterns))
        for copies in (1, 2, 3):
            assert sum(min(g, copies * w) for g, (_, w) in zip(given, patterns)) == _most(patterns, need, copies)


def _docs(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(0, 90)), rng.choice(["b", "b", "b", "b", "é", "a", None]), 7) for i in range(2000)]
    rows += [(5000, None, "a", 7), (5001, "", "empty", 7), (5002, "w " * 3000, "b", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)


def test_documents_meet_their_targets(spark, tmp_path):
    docs = _docs(spark).drop("size")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = mixing.mix_documents(spark, str(tmp_path)).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(found) == 2003
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert all(r.source_size == sizes[r.source] for r in found)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert target == pytest.approx(mixing.quotas(sizes, dict(zip(order, (5, 2, 1, 5, 2))), sum(sizes.values())))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 2
    again = mixing.mix_documents(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)


def test_overlapping_sources_are_mixed_together(spark):
    docs = _docs(spark).drop("size").withColumn("sources", F.when(F.col("doc_id") % 3 == 0, F.array(F.lit("x"), "source"))
                                                .when(F.col("doc_id") % 3 == 1, F.array("source")))
    rows = mixing.with_keys(docs, F.col("sources"))
    rules, sizes, quota = mixing.mix(rows, weights={"x": 3, "b": 1, None: 1})
    taken = rows.join(rules, "pattern").agg(F.sum(F.col("size") * mixing.copies())).first()[0]
    assert quota["a"] == 0 and abs(taken - sum(quota.values())) <= 20


def test_rows_are_repeated_with_their_own_columns(spark):
    docs = _docs(spark)
    found = mixing.mixed(docs)
    assert found.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()}
    assert set(counts.values()) <= {1, 2, 3} and counts[5000] >= 1
    assert mixing.mixed(docs.limit(0)).count() == 0
