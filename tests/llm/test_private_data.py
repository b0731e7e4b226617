import hashlib
import random
import re

from dqforge.llm import private_data as pd

# All personal data in this file is made up for the tests.


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _plain(text):
    """Spans by the plain patterns and checks."""
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((0, *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _texts():
    rng = random.Random(9)
    bits = ["ann.b@mail.example", "x@y", "a@b.c_d@e.f", "@", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6", "007.0.0.255", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "5500005555555559", "+1 (212) 555-0100", "+12", "+44 20 7946 0958 12345678", "é", "\U0001F600", "word",
            " ", " ", "-", "7", "  ", ".", "\n"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 14))) for _ in range(1500)]
    return texts + [None, "", "1 " * 20_000, "9" * 50_000, "a" * 50_000 + "@", "x@" + "a." * 20_000 + "b", "+1" + "(" * 30_000]


def test_values_equal_the_plain_patterns(spark):
    rows = [(i, t, "clash") for i, t in enumerate(_texts())] + [(3, "ann@b.c", "clash"), (3, "ann@b.c", "clash"), (None, "ann@b.c", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string").repartition(4)
    found = pd.find_private(docs).collect()
    got = sorted(((r.doc_id, [tuple(s) for s in r.found if s.kind != pd.TERM]) for r in found), key=str)
    assert got == sorted(((i, _plain(t)) for i, t, _ in rows), key=str)


def test_terms_that_name_a_value_are_found_and_masked(spark):
    said = ["ask", "call", "mail", "reach", "find", "write to", "try", "see"]
    rows = [(i, f"Today you can {verb} Zebulon at zeb@mail.example about number {i}") for i, verb in enumerate(said)]
    rows += [(100 + i, f"Today you can about it {i} times, or at number {i + 5}") for i in range(400)]
    rows += [(900 + i, rows[9][1] + " to quixotic@mail.example from Karelia") for i in range(9)] + [(950, "Zebulon was here"), (951, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [rows[[x[0] for x in rows].index(r.doc_id)][1][s.start:s.end] for s in r.found] for r in pd.find_private(docs).collect()}
    assert found[0] == ["zeb@mail.example", "Zebulon"] and found[100] == [] and found[950] == []
    assert found[900] == ["quixotic@mail.example"]  # one text, however many copies
    clean = {r.doc_id: r.text for r in pd.masked(docs).collect()}
    assert clean[0] == "Today you can ask  at [EMAIL] about number 0"
    assert clean[950] == "Zebulon was here" and clean[951] is None and len(clean) == len(rows)


def test_a_name_in_the_same_signature_of_different_texts_is_found(spark):
    signed = "With kind regards from the old office at the harbour, yours ever, Zebulon zeb@mail.example"
    rows = [(i, f"Letter {i} is about boats. {signed}") for i in range(5)] + [(100 + i, f"Letter {i} is about trees.") for i in range(200)]
    found = {r.doc_id: r.found for r in pd.find_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[:5]:
        assert "Zebulon" in [text[s.start:s.end] for s in found[i] if s.kind == pd.TERM]


def test_query_columns(spark, tmp_path):
    docs = spark.createDataFrame([(1, "é a@b.c +1 212 555 0100"), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in pd.spans_of_documents(spark, str(tmp_path)).collect()}
    assert found[1].spans == "email:2:7,phone:8:23" and (found[1].n_email, found[1].n_ip, found[1].n_phone) == (1, 0, 1)
    assert found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()
    assert found[2].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pd.find_private(docs).count() == 0 and pd.masked(docs).count() == 0
