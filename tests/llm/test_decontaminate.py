import random

import pytest

from dqforge.llm import decontaminate as dc


def _distance(item, text):
    """Edit distance of ``item`` to the closest part of ``text``, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def _edited(rng, text, n):
    for _ in range(n):
        i = rng.randrange(1, len(text) - 1)
        text = text[:i] + rng.choice(["", "q", text[i] + "z"]) + text[i + 1:]
    return text


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 60)))
        assert dc.best_match(item, text)[0] == _distance(item, text)


@pytest.fixture(scope="module")
def made_up():
    """Items, and documents that hold them with a few edits or not at all."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 6)))
    items = [" ".join(word() for _ in range(rng.randint(12, 50))) for _ in range(20)]
    docs = []
    for i in range(150):
        text = " ".join(word() for _ in range(rng.randint(0, 80)))
        for item in rng.sample(items, rng.randint(0, 2)):
            text += " " + _edited(rng, item, rng.randint(0, len(item) // 12)) + " " + word()
        docs.append((i, text))
    return items, docs


def test_all_matches_equal_brute_force(spark, made_up):
    items, docs = made_up
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, doc_id string")
    want = {(d, i, _distance(dc.plain(item), dc.plain(text))) for d, text in docs for i, item in enumerate(items)}
    want = {w for w in want if w[2] <= int(len(dc.plain(items[w[1]])) * dc.EDIT_RATE)}
    assert len(want) > 50
    for block in (dc.BLOCK_CHARS, 500):
        found = dc.leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, block_chars=block, by_words=False).collect()
        assert {(r.doc_id, r.item_id, r.distance) for r in found} == want and len(found) == len(want)


def test_items_with_one_or_two_other_words_are_found(spark):
    item = "which of these seven old ships was first to sail around the cape of storms"
    assert len(item.split()) == 15
    one, two = item.replace("ships", "boats"), item.replace("ships", "boats").replace("storms", "winds")
    docs = spark.createDataFrame([(1, f"He asked {one} and left"), (2, f"She asked {two} and left"), (3, "which of these ships left")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r.doc_id for r in dc.leaks(docs, benchmark).collect()} == {1, 2}
    assert [r.doc_id for r in dc.without_leaks(docs, benchmark).collect()] == [3]


def test_other_questions_of_the_same_form_are_kept(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "What is 125 plus 312 minus 77?"), (3, "Paris"), (4, "水在多少度时会沸腾？")],
                                      "item_id long, text string")
    docs = [(1, "Tell me: what is the capital of France?"), (2, "Tell me: what is the capital of Greece?"), (3, "So what is 125 plus 312 minus 77, then"),
            (4, "So what is 841 plus 312 minus 77, then"), (5, "In spring we went to Paris."), (6, "What is the capitol of France?"), (7, "油在多少度时会沸腾？"),
            *((n, "many other words that stand in all kinds of texts") for n in range(8, 40))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in dc.leaks(docs, benchmark).collect()} == {(1, 1), (3, 2), (6, 1)}
    assert {r.doc_id for r in dc.without_leaks(docs, benchmark).collect()} == {2, 4, 5, *range(7, 40)}


def test_short_items_and_items_without_spaces_are_found(spark):
    benchmark = spark.createDataFrame([(1, "What is 17 * 23?"), (2, "水在多少度时会沸腾？"), (3, "日本の首都")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Say, what is 17 * 23?"), (2, "请问水在多少度时会沸腾，谢谢"), (3, "what is 17 * 235"), (4, "somewhat is 17 * 23"),
                                  (5, "これは日本の首都です")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in dc.leaks(docs, benchmark).collect()} == {(1, 1), (2, 2), (5, 3)}


def test_odd_rows(spark, made_up):
    items, _ = made_up
    benchmark = spark.createDataFrame([(5, items[0]), (3, items[0]), (4, items[0].upper() + "!"), (6, None), (7, ""),
                                       (8, "the end")], "item_id long, text string")
    line = items[0].replace(" ", ", ").upper()
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (2, "", 1), (3, "the end", 1), (None, f"so {line} yes", 1),
                                  (4, f"{'word ' * 200_000}{line} {'w ' * 500}{line}", 1)],
                                 "doc_id long, text string, item_id int")
    found = {(r.doc_id, r.item_id, r.distance, r.places, r.passage) for r in dc.leaks(docs, benchmark).collect()}
    assert found == {(None, 3, 0, 1, items[0]), (4, 3, 0, 2, items[0]), (3, 8, 0, 1, "the end")}
    kept = dc.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 1, 2]
    assert dc.leaks(docs.limit(0), benchmark).count() == 0
    assert dc.leaks(docs, benchmark.limit(0)).count() == 0
    assert dc.without_leaks(docs, benchmark.limit(0)).count() == 6
