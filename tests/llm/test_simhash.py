import numpy as np
import xxhash

from dqforge.llm import simhash


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(keys, prints, bits=4):
    """Brute force: smallest key reachable for every row."""
    best = list(keys)
    changed = True
    while changed:
        changed = False
        for i, p in enumerate(prints):
            for j, q in enumerate(prints):
                if bin(p ^ q).count("1") <= bits and best[j] < best[i]:
                    best[i], changed = best[j], True
    return best


def test_fingerprints_follow_the_definition():
    for text in (None, "", " \n\t", "One", "one TWO three", "Ärger a b c d é x\v1 2 3", "x " * 3000 + "end", "A B C D E F G" * 40):
        assert simhash.fingerprint((text or "").encode()) == _plain_fingerprint(text)


def test_every_value_has_an_anchor_and_linked_values_share_one():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a.copy()
    for k in range(len(b)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            b[k] ^= np.uint64(1) << np.uint64(bit)
    (ra, pa), (rb, pb) = simhash.anchors(a), simhash.anchors(b)
    shared = {int(r) for r, _ in set(zip(ra.tolist(), pa.tolist())) & set(zip(rb.tolist(), pb.tolist()))}
    assert shared == set(range(len(a)))
    assert np.bincount(ra).max() <= 33


def _texts():
    base = " ".join(f"w{i}" for i in range(300))
    near = [base.replace(f"w{i} ", "other ") for i in (5, 90, 200)]
    return [None, "", "one", "One", "quite another text about nothing at all", base, base, *near,
            " ".join(f"v{i}" for i in range(5000))]


def test_groups_equal_brute_force(spark):
    texts = _texts()
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)] + [(100, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    keys = [r[0] for r in rows]
    assert got == sorted(zip(keys, _components(keys, [_plain_fingerprint(r[1]) for r in rows])))


def test_blocks_of_a_crowded_anchor_lose_no_link(spark):
    rng = np.random.default_rng(2)
    prints = {12345}
    while len(prints) < 150:
        prints.add(12345 ^ sum(1 << int(b) for b in rng.choice(60, rng.integers(1, 6), replace=False)))
    prints |= {int(x) for x in rng.integers(0, 2**62, 50)}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    from dqforge.operators.components import connected_components
    want = _components(sorted(prints), sorted(prints))
    for block in (7, 20_000):
        links = simhash.near_links(df, block=block)
        found = {r.node: r.component for r in connected_components(links).collect()}
        assert [found.get(p, p) for p in sorted(prints)] == want


def test_first_copies_stay(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, "alone here now yes")],
                                 "doc_id long, text string")
    kept = sorted((r.doc_id is None, r.doc_id) for r in simhash.keep_first_copies(docs).collect())
    firsts = set(_components(range(len(texts)), [_plain_fingerprint(t) for t in texts]))
    assert kept == [(False, i) for i in sorted(firsts)] + [(True, None)]


def test_different_texts_with_null_or_equal_ids_stay(spark):
    texts = ["red boats sail far out at sea", "nobody knows how old this tower is", "seven cooks bake bread before dawn", "rain fell on the empty road"]
    rows = [(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (None, texts[3]), (9, texts[2]), (None, texts[0])]
    kept = simhash.keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(rows[:4], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []


def test_columns_of_the_caller_stay(spark):
    docs = spark.createDataFrame([(1, "one text", "a"), (2, "one text", "b"), (3, "something else", "c")], "doc_id long, text string, _row string")
    assert sorted(map(tuple, simhash.keep_first_copies(docs).collect())) == [(1, "one text", "a"), (3, "something else", "c")]
