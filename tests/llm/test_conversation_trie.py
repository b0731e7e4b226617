import hashlib
import random

import pytest

from dqforge.llm import conversation_trie as ct

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")


def brute(talks):
    """Every opening of {conv_id: [(role, text)]} by comparing whole lists of turns."""
    nodes = sorted({tuple(t[:d]) for t in talks.values() for d in range(len(t) + 1)}, key=len)
    members = {n: [c for c, t in talks.items() if tuple(t[:len(n)]) == n] for n in nodes}
    below = {n: [m for m in nodes if m[:len(n)] == n] for n in nodes}
    children = {n: [m for m in below[n] if len(m) == len(n) + 1] for n in nodes}
    ends = {n: ",".join(str(c) for c in sorted(members[n]) if len(talks[c]) == len(n)) for n in nodes}
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]),
                   sum(not children[m] for m in below[n]), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[n] if m),
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n in nodes)


def _talks(seed, count=60):
    """Made-up conversations over few words, so that many openings and whole conversations coincide."""
    rng = random.Random(seed)
    talks = {c: [("user", rng.choice(["a", "bé", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 17]))] for c in rng.sample(range(-20, 900), count)}
    first = [("user", "hello")] * 6
    return talks | {1000 + i: first[:i % 5 + 2] + [("assistant", str(i))] * (i % 3) for i in range(40)}


@pytest.mark.parametrize("turns, ids", [(1 << 20, 10_000), (20, 2)])
def test_tree_equals_brute_force(spark, monkeypatch, turns, ids):
    monkeypatch.setattr(ct, "TURNS", turns)
    monkeypatch.setattr(ct, "IDS", ids)
    talks = _talks(1)
    rows = [(c, i if i else None, r, t or None, "a column of the caller") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    found = ct.prefix_tree(df, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    assert sorted(tuple(r[c] for c in COLUMNS) for r in found.collect()) == brute(talks)


def test_fat_binary_search_finds_where_a_conversation_leaves():
    rng = random.Random(2)
    digest = lambda steps: b"".join(hashlib.blake2b(bytes(steps[:d + 1]), digest_size=ct.DIGEST).digest() for d in range(len(steps)))
    trie, known = ct.Trie(), []
    for i in range(400):
        steps = [rng.randrange(2) for _ in range(rng.randrange(40))] if i % 3 or not known else rng.choice(known)[:rng.randrange(40)] + [i % 2]
        _, depth = trie.exit_node(digest(steps))
        assert depth == max((next((d for d, (a, b) in enumerate(zip(k, steps)) if a != b), min(len(k), len(steps))) for k in known), default=0)
        trie.add(i, digest(steps), ct.np.arange(1, len(steps) + 1))
        known.append(steps)


@pytest.mark.parametrize("low, high, number", [(0, 1, 1), (0, 7, 4), (4, 7, 6), (6, 7, 7), (3, 9, 8), (8, 11, 10)])
def test_fattest_number(low, high, number):
    assert ct.fattest(low, high) == number


def test_missing_ids_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert ct.prefix_tree(spark.createDataFrame([], schema)).count() == 0
    assert ct.prefix_tree(spark.createDataFrame([(None, 1, "user", "x")], schema)).count() == 0
