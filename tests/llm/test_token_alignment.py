import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dqforge.llm import token_alignment as ta

HOME = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(HOME, ta.BYTE_BPE), os.path.join(HOME, ta.PIECES)
pytestmark = pytest.mark.skipif(not HOME, reason="TOKENIZER_DIR names no folder")

# Made-up texts: plain, odd characters, markers that tokenizers use, white space, long runs.
TEXTS = ["The cat sat on the mat.", "The cat sat again, again and again.", "Größe: 12,5 µm² — naïve façade", "汉字とカナ", "🙂🙃 ok",
         "▁marked▁", "<s> <|endoftext|> </s> <0x41>", "", None, " ", "\t\n  x", "a" * 3000, "The cat sat on the mat.",
         "ﬁne １２ ½", "é combined", "\r\n\x00\x07", "word " * 500]


def _brute(texts):
    """Token by token, without vectors or hashes."""
    a_model = Tokenizer.from_file(FILES[0])
    a_model.encode_special_tokens = True
    b_model, byte = sentencepiece.SentencePieceProcessor(model_file=FILES[1]), ta._byte_of()
    found = []
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(byte[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode())
                 for i in b_model.encode(text) for p in [b_model.id_to_piece(i)]]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                ends = [np.cumsum([len(t) for _, t in x]).tolist() for x in (a, b)]
                last = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append([[i for (i, _), e in zip(x, at) if last < e <= end] for x, at in zip((a, b), ends)])
                    last = end
        found.append(groups)
    count = Counter((a[-1], b[-1]) for groups in found for a, b in groups)
    best = {b: max(n for (_, x), n in count.items() if x == b) for _, b in count}
    join = lambda ids: ",".join(map(str, ids))
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(count[a[-1], b[-1]] == best[b[-1]] for a, b in g),
             sum(count[a[-1], b[-1]] for a, b in g), ";".join(f"{join(a)}|{join(b)}" for a, b in g)) for g in found]


@pytest.mark.parametrize("chunk", [1 << 21, 30])
def test_alignment_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(ta, "CHUNK", chunk)
    monkeypatch.setattr(ta, "TALLY", chunk)
    rows = [(i, text, "a column of the caller") for i, text in enumerate(TEXTS)]
    found = ta.align(spark.createDataFrame(rows, "doc_id int, text string, pairs string").repartition(3), *FILES).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == _brute(TEXTS)


def test_long_white_space_is_encoded():
    ids = ta.Tokenizers(*FILES).encode(" " * 700_000 + "end")
    assert all(len(x) for x in ids)


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**48, 50_000))
    place = ta.PerfectHash(keys)
    assert (np.sort(place(keys)) == np.arange(len(keys))).all()
    assert (place(np.setdiff1d(keys + 1, keys)) == -1).all()
    assert (ta.PerfectHash(keys[:0])(keys[:3]) == -1).all()


def test_empty_table(spark):
    assert ta.align(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
