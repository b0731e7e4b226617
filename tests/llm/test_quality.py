import random
import zlib

import numpy as np
import pytest

from dqforge.llm import quality


def _text(rng, good):
    """Made-up prose; bad text repeats words or shouts symbols."""
    words = ["".join(rng.choice("aeiounrtls") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(5, 60))]
    if good:
        return " ".join(words) + "."
    return " ".join(f"{w}$$$" for w in words) if rng.random() < .5 else " ".join(w for w in words[:4] for _ in range(20))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, i % 5 > 0), int(i % 5 > 0)) for i in range(500)]
    docs = spark.createDataFrame([(i, t, 9.5, "s") for i, t, _ in rows] + [(900, None, 1.0, None), (901, "", 1.0, "s"),
                                                                         (None, rows[1][1], 1.0, "s"), (1, rows[1][1], 9.5, "s")],
                                 "doc_id long, text string, score double, source string").repartition(4)
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows] + [(None, 1, 0), (2, None, 0), (3, 0, 0), (3, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels, {i: q for i, _, q in rows}


def test_held_out_documents_are_told_apart(spark, tables):
    docs, labels, truth = tables
    model = quality.fit(docs, labels)
    found = quality.score(docs, model, "good").select("doc_id", quality.held_out().alias("out"), "good").collect()
    assert len(found) == 504
    for r in found:
        assert 0 <= r.good <= 1
        assert r.out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
    right = [(r.good >= .7) == (truth[r.doc_id] == 1) for r in found if r.out and r.doc_id in truth]
    assert len(right) > 80 and np.mean(right) >= .97


def test_bad_text_goes_and_columns_stay(tables):
    docs, labels, truth = tables
    kept = quality.keep_good_text(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {900, 901, None} <= set(ids) and ids.count(1) == 2
    assert np.mean([truth.get(i, 1) for i in ids]) > .98


def test_without_labels_every_text_is_kept(spark, tables):
    docs, labels, _ = tables
    assert quality.keep_good_text(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_good_text(docs.limit(0), labels).count() == 0


def test_long_texts_are_read_to_their_end():
    start = "plain words go on " * 70_000
    assert sum(map(len, quality.features(start + "zq"))) > sum(map(len, quality.features(start)))
    assert sum(map(len, quality.features("x" * (quality.PIECE + 5)))) > quality.PIECE
