import hashlib
import json

from hypothesis import given
from hypothesis import strategies as st

from dqforge.llm import chat

# All chat turns in this file are made up for the tests.


@given(st.text(st.sampled_from("<\\/turn> a"), max_size=40), st.text(max_size=8))
def test_any_text_comes_back(text, role):
    assert chat.unescape(chat.escape(text)) == text
    head = f"<turn {chat.quote(role, safe='')}>\n"
    assert chat.parse(f"{head}{chat.escape(text)}</turn>\n") == (role, text)


def _turns(spark, *bodies):
    rows = [(1, i, b if b is None or isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    found = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, part long, body string")).collect()
    return [(r.part, r.turn, r.role, r.text) for r in sorted(found, key=lambda r: (r.part, r.turn))]


def test_layouts_become_the_same_turns(spark):
    two = [("user", "Hi"), ("assistant", "Yes")]
    bodies = [
        {"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Yes"}], "id": 5},
        {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yes"}], "meta": {"lang": ["en"]}},
        {"prompt": "Hi", "completion": "Yes"},
        {"response": "Yes", "prompt": "Hi"},
        {"instruction": "Hi", "input": "", "output": "Yes"},
        {"instruction": "Hi", "output": "Yes", "source": None},
    ]
    assert _turns(spark, *bodies) == [(i, n, *turn) for i in range(len(bodies)) for n, turn in enumerate(two)]


def test_no_text_is_lost(spark):
    call = {"role": "assistant", "content": None, "tool_calls": [{"function": {"name": "add", "arguments": "1, 2"}}]}
    known = [{"prompt": "Hi", "answer": "Yes"}, {"prompt": "Hi", "chosen": "Yes", "rejected": "No"},
             {"system": "Be kind", "messages": [{"role": "user", "content": "Hi"}]}, {"messages": [{"role": "user", "content": "Hi"}, call]}]
    assert _turns(spark, *known) == [
        (0, 0, "user", "Hi"), (0, 1, "assistant", "Yes"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Yes"), (2, 0, "system", "Be kind"), (2, 1, "user", "Hi"),
        (3, 0, "user", "Hi"), (3, 1, "assistant", json.dumps(call["tool_calls"]))]
    unknown = [{"prompt": "Hi", "reply": "Yes"}, {"messages": [{"role": "user", "content": "Hi", "thought": "Hm"}]}, {"prompt": "Hi", "completion": "Yes", "notes": ["x"]}]
    assert _turns(spark, *unknown) == [(i, 0, None, json.dumps(u)) for i, u in enumerate(unknown)]
    assert _turns(spark, {"prompt": "Hi", "reply": " ", "model": "m", "metadata": {"by": "x"}}) == [(0, 0, "user", "Hi")]


def test_odd_records_are_shown_as_they_are(spark):
    bodies = [None, "", "{broken", "[1]", {}, {"other": 1}, {"role": "user", "text": None},
              {"system": "Be kind", "instruction": "Add", "input": "1 2", "output": 3}]
    assert _turns(spark, *bodies) == [
        (0, 0, None, None), (1, 0, None, ""), (2, 0, None, "{broken"), (3, 0, None, "[1]"), (4, 0, None, "{}"),
        (5, 0, None, '{"other": 1}'), (6, 0, "user", ""), (7, 0, "system", "Be kind"), (7, 1, "user", "Add\n\n1 2"), (7, 2, "assistant", "3")]


def test_digests_are_those_of_the_turns(spark):
    said = {1: [("user", "a <turn x> é"), ("assistant", "</turn>\n"), ("assistant", "\\")], 2: [("system", "")],
            None: [("assistant", "x" * 300_000)]}
    rows = [(c, i, 0, "single turn", role, text, "extra") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, f"{chat.TURNS}, segment string").repartition(4)
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    assert set(found) == set(said)
    for conv, all_turns in said.items():
        learned = "".join(t for role, t in all_turns if role == "assistant")
        r = found[conv]
        assert r.n_turns == len(all_turns) and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in all_turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.formatted_chars >= sum(len(t) for _, t in all_turns)
    assert chat.read_back(chat.format_turns(turns.limit(0))).count() == 0
