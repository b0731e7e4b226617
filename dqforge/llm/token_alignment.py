"""Alignment of two tokenizers over a corpus: which tokens of one end where tokens of the other end, and how often.

A space and a text are cut by a byte-level BPE (A) and by a SentencePiece model (B). The places where tokens of both end
cut the text into groups; the last A and the last B token of a group form a link.

1. **Tokens.** Every text is encoded once, and its ids are stored. Each task also tallies its links by pair of ids.
2. **Counts.** The tasks' pairs are merged along a tree. A minimal perfect hash gives each pair a place of its own, so counts
   are dense vectors, which are summed along a tree as well.
3. **Look-up.** The stored ids are aligned again, and each link looks up its pair's count. Stored keys prove that a place
   belongs to the pair.

Both tokens of a link end at the same byte, so one is an ending of the other. A token has no more endings than
bytes, so the pairs are fewer than the bytes of both vocabularies (under a million for 80,000 tokens) however
large the corpus is. That bounds the hash, the vectors and what is sent to the tasks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import stored

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: How a byte-level BPE of this kind cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are encoded or aligned at once.
CHUNK = 1 << 21
#: Links that a task tallies at once.
TALLY = 1 << 21


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_bpe: str, pieces: str):
        with open(byte_bpe, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary, byte = model["vocab"], _byte_of()
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{byte_bpe}: token ids must rise in the order of merges")
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
        self._fast = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._steady = Tokenizer.from_file(byte_bpe)
        self._steady.encode_special_tokens = True
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a[i] = token
        size = range(self._pieces.get_piece_size())
        names = [self._pieces.id_to_piece(i) for i in size]
        self.b = [bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(size, names)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none if their bytes do not give back a space and the text."""
        whole = " " + text
        try:
            a = self._fast.encode_to_numpy(whole, disallowed_special=())
        except ValueError:  # very long runs of white space; the other library gives the same ids, more slowly
            a = np.array(self._steady.encode(whole, add_special_tokens=False).ids)
        b = self._pieces.encode(text, num_threads=1)
        data = whole.encode()
        if b"".join(map(self.b.__getitem__, b)) != data or b"".join(map(self.a.__getitem__, a.tolist())) != data:
            a, b = a[:0], []
        return a.astype(_dtype(self.a)), np.array(b, _dtype(self.b))


@lru_cache(maxsize=1)
def _load(byte_bpe: str, pieces: str) -> Tokenizers:
    return Tokenizers(byte_bpe, pieces)


def _dtype(vocabulary: list[bytes]) -> np.dtype:
    return np.min_scalar_type(len(vocabulary))


class Alignment:
    """Groups and links of several texts, whose ids follow each other in ``a`` and ``b``."""

    def __init__(self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray):
        ends_a, ends_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
        total = int(ends_a[-1]) if len(a) else 0
        at_a, at_b = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
        at_a[ends_a], at_b[ends_b] = True, True
        self.a, self.b = a, b
        self.shared_a, self.shared_b = at_b[ends_a], at_a[ends_b]  # tokens that end a group
        self.last_a, self.last_b = np.flatnonzero(self.shared_a), np.flatnonzero(self.shared_b)

    def pairs(self) -> np.ndarray:
        return self.a[self.last_a].astype(np.int64) << 32 | self.b[self.last_b].astype(np.int64)

    def spelled(self) -> np.ndarray:
        """Tokens in the order in which groups are written: 4 * id, + 2 for those of B, + 1 for the last of a group."""
        out = np.empty(len(self.a) + len(self.b), np.int64)
        group_a, group_b = np.cumsum(self.shared_a) - self.shared_a, np.cumsum(self.shared_b) - self.shared_b
        first_b = np.concatenate([[0], self.last_b + 1])
        out[np.arange(len(self.a)) + first_b[group_a]] = self.a.astype(np.int64) * 4 + self.shared_a
        out[np.arange(len(self.b)) + self.last_a[group_b] + 1] = self.b.astype(np.int64) * 4 + 2 + self.shared_b
        return out


class PerfectHash:
    """Numbers 0 to n - 1 for n different keys.

    Keys fall into twice as many slots as there are keys. One alone in its slot gets the next number, the others try again with
    another hash. ``keys`` in order of their numbers prove whether a key belongs to the set.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels = np.empty(len(keys), np.int64), []
        given, rest = 0, keys
        while len(rest):
            slot = self._slot(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(slot, minlength=2 * len(rest)) == 1
            number = np.where(alone, given + np.cumsum(alone) - 1, -1).astype(np.int32)
            placed = alone[slot]
            self.keys[number[slot[placed]]] = rest[placed]
            self.levels.append(number)
            given, rest = given + int(placed.sum()), rest[~placed]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(slots)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for unknown ones."""
        out, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, number in enumerate(self.levels):
            found = number[self._slot(keys[rest], level, len(number))]
            out[rest] = found
            rest = rest[found < 0]
        found = np.flatnonzero(out >= 0)
        out[found[self.keys[out[found]] != keys[found]]] = -1
        return out


def _tallied(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(pairs, return_inverse=True)
    return keys, np.bincount(at, counts, len(keys)).astype(np.int64)


def _sizes(tokens: list[bytes]) -> np.ndarray:
    return np.array([len(t) for t in tokens], np.int64)


def _encode(paths: tuple[str, str]):
    """Ids per document, and a last row per task with its tally of pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _load(*paths)
        sizes = _sizes(both.a), _sizes(both.b)
        tally, waiting = (np.empty(0, np.int64), np.empty(0, np.int64)), []

        def rows(ids: list, encoded: list, pairs: bytes | None = None, counts: bytes | None = None) -> pa.RecordBatch:
            columns = [pa.array(ids, pa.int64()), *(pa.array([e[k].tobytes() for e in encoded], pa.binary()) for k in (0, 1)),
                       *(pa.array([x] * len(ids), pa.binary()) for x in (pairs, counts))]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "a", "b", "pairs", "counts"])

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pairs = np.concatenate([tally[0], *waiting])
            return _tallied(pairs, np.concatenate([tally[1], np.ones(len(pairs) - len(tally[0]), np.int64)]))

        for batch in batches:
            ids, encoded, held = [], [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                ids.append(doc)
                encoded.append(both.encode(text) if text else (np.empty(0, _dtype(both.a)), np.empty(0, _dtype(both.b))))
                held += len(text or "")
                if held >= CHUNK or len(ids) == len(batch):
                    waiting.append(Alignment(*(np.concatenate(x) for x in zip(*encoded)), *sizes).pairs())
                    yield rows(ids, encoded)
                    ids, encoded, held = [], [], 0
                    if sum(map(len, waiting)) >= TALLY:
                        tally, waiting = merged(), []
            if ids:
                waiting.append(Alignment(*(np.concatenate(x) for x in zip(*encoded)), *sizes).pairs())
                yield rows(ids, encoded)
        pairs, counts = merged()
        yield rows([None], [(pairs[:0], pairs[:0])], pairs.tobytes(), counts.tobytes())
    return run


OUTPUT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def _look_up(paths: tuple[str, str], known) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _load(*paths)
        place, counts, best = known.value
        sizes = _sizes(both.a), _sizes(both.b)
        names = [b""] * (4 * max(len(both.a), len(both.b)))
        for i in range(len(names) // 4):
            names[4 * i:4 * i + 4] = (b"%d%c" % (i, c) for c in b",|,;")
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            a, b = ([np.frombuffer(x.as_buffer(), _dtype(v)) for x in batch.column(c)] for c, v in (("a", both.a), ("b", both.b)))
            start = 0
            while start < len(ids):
                end, held = start, 0
                while end < len(ids) and held < CHUNK:
                    held, end = held + 4 * len(a[end]), end + 1
                yield chunk(ids[start:end], a[start:end], b[start:end], sizes, names, place, counts, best)
                start = end

    def chunk(ids, a, b, sizes, names, place, counts, best) -> pa.RecordBatch:
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        aligned = Alignment(np.concatenate(a), np.concatenate(b), *sizes)
        doc = np.searchsorted(np.cumsum(n_a), aligned.last_a, "right")  # of each group
        at = place(aligned.pairs())
        per_doc = lambda values: np.bincount(doc, values, len(ids)).astype(np.int64)
        links = np.bincount(doc, minlength=len(ids))
        high = np.zeros(len(ids), np.int64)
        np.add.at(high, doc, np.where(at >= 0, counts[at], 0))  # whole numbers, unlike weighted bincount
        spelled, ends = aligned.spelled(), np.cumsum(n_a + n_b).tolist()
        text = [b"".join(map(names.__getitem__, spelled[s:e].tolist()))[:-1] for s, e in zip([0, *ends], ends)]
        columns = [ids, n_a, n_b, links, links, per_doc(best[at] & (at >= 0)), high]
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(text, pa.binary()).cast(pa.string())],
                                          names=[c.split()[0] for c in OUTPUT.split(", ")])
    return run


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def align(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Per row of (doc_id, text): its tokens, groups and links, and how often its links' pairs occur in the whole corpus.

    ``n_best`` counts links whose pair is the commonest of its B token (ties included), ``count_sum`` adds the pairs' counts, and
    ``groups`` spells the groups: ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that a tokenizer does not give
    back byte by byte, have no tokens: zeros and an empty text. Repeated rows count each time. Other columns are
    ignored. Both files must lie at the same path on every machine.
    """
    spark, paths = docs.sparkSession, (byte_bpe, pieces)
    encoded = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encode(paths), "doc_id long, a binary, b binary, pairs binary, counts binary"), "tokens")
    tallies = encoded.where("pairs IS NOT NULL").select("pairs", "counts").rdd
    keys = tallies.map(lambda r: _numbers(r.pairs)).treeAggregate(np.empty(0, np.int64), np.union1d, np.union1d)
    place = spark.sparkContext.broadcast(PerfectHash(keys))

    def add(total: np.ndarray, row) -> np.ndarray:
        total = total.copy()
        total[place.value(_numbers(row.pairs))] += _numbers(row.counts)
        return total

    counts = tallies.treeAggregate(np.zeros(len(keys), np.int64), add, np.add)
    token = place.value.keys & 0xFFFFFFFF
    highest = np.zeros(int(token.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, token, counts)
    # The last place stands for unknown pairs.
    known = spark.sparkContext.broadcast((place.value, np.append(counts, 0), np.append(counts == highest[token], False)))
    return encoded.where("pairs IS NULL").select("doc_id", "a", "b").mapInArrow(_look_up(paths, known), OUTPUT)


def align_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment figures of all documents, with a SHA-256 of the spelled groups instead of their text.

    ``tokenizers`` is the folder of the two tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align(spark.read.parquet(f"{folder}/documents.parquet"), f"{home}/{BYTE_BPE}", f"{home}/{PIECES}")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select(*[c for c in found.columns if c != "groups"], digest.alias("groups_sha256"))
