import random
import re

from dqforge.llm import license_scan

MIT, APACHE, GPL = "mit license", "apache license", "general public license"


def _plain(text):
    """Phrase places by looking at every word."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for label, phrase in (("mit", MIT), ("apache", APACHE), ("gpl", GPL))
             for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_equal_a_word_by_word_search(spark):
    rng = random.Random(8)
    bits = ["MIT", "License", "apache", "general", "public", "license", "Über", "Kit", "x-", "2.0", " ", "\n", "the", "\U0001F600"]
    texts = [" ".join(rng.choice(bits) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "---", "mit-license", "(MIT License)" * 3000, "mitlicense", "word " * 100_000 + "apache license"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(7, texts[7], "clash"), (7, texts[8], "clash"), (None, "MIT license", "clash")]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, labels string").repartition(3)).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found), key=str)
    assert got == sorted(((i, *_plain(t)) for i, t, _ in rows), key=str)
    assert all(0 <= r.score <= 1 and (r.score == 1) >= (r.n_base > 0) for r in found)


def test_notices_are_found_with_small_changes(spark):
    bsd = next(t.text for t in license_scan.NOTICES if t.label == "bsd")
    words = bsd.split()
    texts = {
        1: f"Some code. {bsd}: one, two.",
        2: "x " * 50 + " ".join(words[:9] + ["always"] + words[9:15] + words[16:]),
        3: " ".join(reversed(words)),
        4: " ".join(words[:8]) + " something else " + " ".join(words[12:14]),
        5: "This work is licensed under CC BY-NC 4.0.",
        6: "Licensed under the Apache License, Version 2.0.",
        7: "under the GNU General Public License, version 3",
        8: "the terms of this and the use of it in any form",
    }
    found = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: r.labels for i, r in found.items()} == {
        1: "bsd", 2: "bsd", 3: "", 4: "", 5: "cc-by-nc", 6: "apache,apache-2.0", 7: "gpl", 8: ""}
    assert found[1].score == 1 and .8 <= found[2].score < 1 and found[4].score == 0
    assert [(s.start, s.end) for s in found[1].spans] == [(2, 1 + len(words))]


def test_creative_commons_versions_and_passages_from_license_bodies(spark):
    texts = {
        1: ("Licensed under CC BY-SA 3.0", "cc-by-sa"),
        2: ("a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
        3: ("CC-BY 2.5, see below", "cc-by"),
        4: ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", "cc-by-nc-nd"),
        5: ("cc by post, 4 copies", ""),
        6: ("THE SOFTWARE IS PROVIDED 'AS IS', WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES "
            "OF MERCHANTABILITY, FITNESS", "mit"),
        7: ("The work is provided as is and any warranty is express", ""),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan(docs).collect()} == {i: label for i, (_, label) in texts.items()}


def test_empty_table(spark):
    assert license_scan.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
