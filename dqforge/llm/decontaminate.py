"""Benchmark decontamination: find test items in documents up to a share of edits.

Texts are compared as lower-case words joined by single spaces, without
punctuation. An item of m characters may differ by ``m * EDIT_RATE`` edits, rounded down
to k. It is split into k + 1 pieces: by the pigeonhole principle any passage within
k edits holds at least one piece unchanged. By the same principle, if the pieces are halved again and again,
one unchanged piece lies in parts that all have fewer edits than pieces.
Rolling hashes find all pieces of all items in a single pass over the documents, the parts of up to
two, four and eight pieces around them are compared for many places at once, and where all are near enough, Myers'
bit-parallel algorithm measures the edit distance between the whole item and the text.

Documents are never shuffled. Test items go to the tasks in blocks of
at most ``BLOCK_CHARS`` characters, and documents are read once per block, so a
benchmark of any size fits into memory.

A passage near an item need not be a leak. Its numbers must be those of the item, and of every seven words after the first one may be another, so
the same question about another country is not taken for the item. Nor does an item prove anything that
texts hold by chance: word counts over all documents tell how many such passages to expect, and items that
can be expected in some text are left out. Both rules are the same for items of any length.

Null and empty items are left out. Items of equal text count once, under the smallest item_id.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDIT_RATE = 0.15
#: An item may have one other word for so many words.
WORDS_PER_CHANGE = 7
#: Passages expected by chance in all documents from which on an item proves no leak.
CHANCE = 0.5
BLOCK_CHARS = 20_000_000

#: Characters of a piece that are hashed, and the odd factor of the hash.
KEY = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Most characters of a part of two, four and eight pieces that is compared before the whole item.
WIDTHS = (16, 32, 64)
#: Characters of text searched at once, parts compared at once, and room around a text for parts that reach beyond it.
SLICE = 1 << 20
CHUNK = 1 << 12
MARGIN = 256

_GAPS = re.compile(r"[\W_]+")
#: Characters of scripts that put no spaces between words.
_UNSPACED = re.compile("[\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str | None) -> str:
    """Lower-case words joined by single spaces."""
    return _GAPS.sub(" ", (text or "").lower()).strip()


def words_of(line: str) -> list[str]:
    """The words of a plain text; each Chinese or Japanese character is one."""
    return _UNSPACED.sub(r" \g<0> ", line).split()


def _same_word(a: str, b: str) -> bool:
    """Equal, or with one typing error in four letters; numbers must be equal."""
    if a == b or any(c.isdigit() for c in a + b) or abs(len(a) - len(b)) > len(a) // 4:
        return a == b
    return max(best_match(a, b)[0], best_match(b, a)[0]) <= len(a) // 4


def says_the_same(item: str, passage: str) -> bool:
    """Whether a passage has the item's numbers, in order, and no more other words than its length allows."""
    words, found = words_of(item), words_of(passage)
    numbers = iter(w for w in found if any(c.isdigit() for c in w))
    if not all(w in numbers for w in words if any(c.isdigit() for c in w)):
        return False
    row = [0] * (len(found) + 1)  # the most words of the item in the order of the passage
    for a in words:
        new = [0]
        for j, b in enumerate(found, 1):
            new.append(max(row[j], new[-1], row[j - 1] + 1 if _same_word(a, b) else 0))
        row = new
    length = sum(0.5 if _UNSPACED.match(w) else 1 for w in words)
    return len(words) - row[-1] <= max(0, int(length - 1) // WORDS_PER_CHANGE)


def best_match(item: str, text: str) -> tuple[int, int]:
    """(distance, end): the smallest edit distance between ``item`` and a part of ``text``, and where that part ends first."""
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, score = full, 0, m
    best = (m, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = same | down
        level = (((same & up) + up) ^ up) | same
        more = down | (full & ~(level | up))
        less = up & level
        if more & top:
            score += 1
        elif less & top:
            score -= 1
            if score < best[0]:
                best = (score, end)
        more, less = more << 1, less << 1
        up = (less | ~(diagonal | more)) & full
        down = more & diagonal
    return best


def _hashes(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(n, hashes of the n characters from each place on) for n up to ``KEY``."""
    found = np.zeros(len(codes) + 1, np.uint64)
    for n in range(1, KEY + 1):
        found = found[:-1] * FACTOR + codes[n - 1:]
        yield n, found


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _parts(piece: int, count: int) -> list[tuple[int, int]]:
    """The parts of up to two, four and eight pieces around a piece, when ``count`` pieces are halved again and again."""
    begin, end, found = 0, count, []
    for most in (8, 4, 2):
        while end - begin > most:
            middle = (begin + end + 2) // 4 * 2  # even, so that all pieces but the last have a partner
            begin, end = (begin, middle) if piece < middle else (middle, end)
        found.insert(0, (begin, end))
    return found


def _fours(low: np.ndarray) -> np.ndarray:
    """The four characters from each place on, as one number."""
    found = low.astype(np.uint32)
    for n in range(1, 4):
        found[:-n] |= low[n:].astype(np.uint32) << np.uint32(8 * n)
    return found


def _near(text: np.ndarray, at: np.ndarray, items: np.ndarray, begin: np.ndarray, length: np.ndarray, edits: np.ndarray,
          bits: int) -> np.ndarray:
    """Whether the part of an item is within its edits of the text around ``at``: ``best_match`` for many parts of up to ``bits`` characters."""
    window = int((length + 2 * edits).max())
    same = items[begin[:, None] + np.arange(bits)][None] == text[(at - edits) + np.arange(window)[:, None]][:, :, None]
    same = np.packbits(same, axis=2, bitorder="little").view(f"u{bits // 8}")[:, :, 0]
    top = (length - 1).astype(same.dtype)
    up, down = np.full_like(same[0], -1 % 2**bits), np.zeros_like(same[0])
    score = length.astype(np.int16)
    best = score.copy()
    for s in same:
        diagonal = s | down
        level = (((s & up) + up) ^ up) | s
        more, less = down | ~(level | up), up & level
        score += (more >> top & 1).astype(np.int16)
        score -= (less >> top & 1).astype(np.int16)
        np.minimum(best, score, out=best)
        more, less = more << 1, less << 1
        up, down = less | ~(diagonal | more), more & diagonal
    return best <= edits


def _whole_words(line: str, begin: int, end: int) -> str:
    """The part of a line, with the words at both ends whole."""
    begin = max(0, begin)
    right = line.find(" ", end)
    return line[line.rfind(" ", 0, begin + 1) + 1:right if right >= 0 else len(line)]


@dataclass
class Index:
    """The pieces of a block of items; their tables are built once in each process that uses them."""

    items: list[tuple[int, str]]
    rate: float = EDIT_RATE
    by_words: bool = True
    _tables: dict | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"items": self.items, "rate": self.rate, "by_words": self.by_words, "_tables": None}

    def edits(self, item: str) -> int:
        return int(len(item) * self.rate)

    def _built(self) -> dict:
        """Pieces by hash, for each hashed length, and the parts of their items that they belong to."""
        if self._tables is None:
            base, pieces, parts, halves = 0, [], [], []
            for n, (_, item) in enumerate(self.items):
                count = self.edits(item) + 1
                cuts = [base + len(item) * i // count for i in range(count + 1)]
                for i in range(count):
                    pieces.append((n, cuts[i], cuts[i] - base, min(KEY, cuts[i + 1] - cuts[i])))
                    # The other piece of the pair keeps its nearer half with one edit, or its farther half, moved by one at most.
                    spans = _parts(i, count)
                    other = sum(spans[0]) - 1 - i
                    half = min(4, (cuts[other + 1] - cuts[other]) // 2) if other != i else 0
                    ends = (cuts[other], cuts[other + 1] - half)
                    halves.append((*(ends if other > i else ends[::-1]), (1 << 8 * half) - 1))
                    parts.append([(cuts[s], cuts[e] - cuts[s], e - s - 1) for s, e in spans])
                base += len(item) + 1
            codes = _codes("\n".join(item for _, item in self.items))
            pieces = np.array(pieces, np.int64).reshape(-1, 4)
            shift = np.uint64(64 - max(16, len(pieces).bit_length() + 4))
            by_length = {}
            for length, hashes in _hashes(codes):
                own = np.flatnonzero(pieces[:, 3] == length)
                if len(own):
                    found = hashes[pieces[own, 1]]
                    order = np.argsort(found, kind="stable")
                    seen = np.zeros(1 << 64 - int(shift), bool)
                    seen[found * FACTOR >> shift] = True
                    by_length[length] = (seen, own[order], *np.unique(found[order], return_index=True, return_counts=True))
            low = np.pad(codes.astype(np.uint8), (0, MARGIN))
            self._tables = {"pieces": pieces, "halves": np.array(halves, np.int64).reshape(-1, 3), "fours": _fours(low), "parts": np.array(parts, np.int64).reshape(-1, len(WIDTHS), 3), "shift": shift,
                            "by_length": by_length, "codes": low}
        return self._tables

    def _candidates(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places, pieces) where a piece stands in the text and the larger parts around it are near enough, too."""
        t = self._built()
        codes = _codes(text)
        low = np.pad(codes.astype(np.uint8), MARGIN)  # other characters of equal low bits only add candidates
        fours = _fours(low)
        for begin in range(0, len(codes), SLICE):
            for length, hashes in _hashes(codes[begin:begin + SLICE + KEY - 1]):
                if length not in t["by_length"]:
                    continue
                seen, own, keys, first, count = t["by_length"][length]
                hashes = hashes[:SLICE]
                at = np.flatnonzero(seen[hashes * FACTOR >> t["shift"]])
                key = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
                equal = keys[key] == hashes[at]
                at, key = at[equal], key[equal]
                n = count[key]
                piece = own[np.repeat(first[key] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                at = np.repeat(at, n) + begin
                near, far, mask = t["halves"][piece].T
                move = at + MARGIN - t["pieces"][piece, 1]
                mask = mask.astype(np.uint32)
                keep = (fours[move + near] ^ t["fours"][near]) & mask == 0
                for by in (-1, 0, 1):
                    keep |= (fours[move + far + by] ^ t["fours"][far]) & mask == 0
                at, piece = at[keep], piece[keep]
                for level, bits in enumerate(WIDTHS):
                    start, size, edits = t["parts"][piece, level].T
                    keep = size > bits
                    small = np.flatnonzero(~keep)
                    place = at + MARGIN - t["pieces"][piece, 1] + start
                    for some in np.split(small, range(CHUNK, len(small), CHUNK)):
                        if len(some):
                            keep[some] = _near(low, place[some], t["codes"], start[some], size[some], edits[some], bits)
                    at, piece = at[keep], piece[keep]
                yield at, piece

    def matches(self, texts: Iterable[str | None]) -> Iterator[tuple[int, int, int, int, str]]:
        """(row, item_id, distance, places, passage) for every item in each text; the passage is the closest one's end."""
        lines: list[str] = []
        first = chars = 0
        for text in texts:
            lines.append(plain(text))
            chars += len(lines[-1])
            if chars >= SLICE:
                yield from self._matches(lines, first)
                first, lines, chars = first + len(lines), [], 0
        yield from self._matches(lines, first)

    def _matches(self, lines: list[str], first: int) -> Iterator[tuple[int, int, int, int, str]]:
        if not self.items or not lines:
            return
        line_starts = np.cumsum([0, *(len(line) + 1 for line in lines)])
        starts: dict[tuple[int, int], list[int]] = {}
        for at, piece in self._candidates("\n".join(lines)):
            rows = np.searchsorted(line_starts, at, "right") - 1
            numbers, _, offsets, _ = self._built()["pieces"][piece].T
            for row, n, b in zip(rows.tolist(), numbers.tolist(), (at - line_starts[rows] - offsets).tolist()):
                starts.setdefault((row, n), []).append(b)
        for (row, n), begins in sorted(starts.items()):
            line, (item_id, item) = lines[row], self.items[n]
            k = self.edits(item)
            found = []
            begins.sort()
            low = high = begins[0]
            for b in [*begins[1:], None]:
                if b is not None and b <= high + len(item):
                    high = b
                    continue
                begin = max(0, low - k)
                part = line[begin:max(0, high + len(item) + k)]
                distance, end = best_match(item, part)
                if distance <= k and (not self.by_words or says_the_same(item, _whole_words(line, begin + end - len(item) - k, begin + end))):
                    found.append((distance, part[max(0, end - len(item)):end]))
                low = high = b
            if found:
                distance, passage = min(found, key=lambda f: f[0])
                yield first + row, item_id, distance, len(found), passage


def expected_by_chance(docs: DataFrame, items: list[str]) -> list[float]:
    """How many passages with the words of each item all documents together should hold if words followed each other at random."""
    known = docs.sparkSession.sparkContext.broadcast({w for item in items for w in words_of(item)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {"": 0}
        for batch in batches:
            for text in batch.column(0):
                words = words_of(plain(text.as_py()))
                counts[""] += len(words)
                for w in filter(known.value.__contains__, words):
                    counts[w] = counts.get(w, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    total = max(1, counts.get("", 0))
    return [total * math.prod(counts.get(w, 0) / total for w in words_of(item)) for item in items]


def indexes(benchmark: DataFrame, docs: DataFrame, rate: float = EDIT_RATE, block_chars: int = BLOCK_CHARS,
            by_words: bool = True) -> Iterator[Broadcast]:
    """The benchmark's items in blocks, each sent to the executors."""
    items = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        known: dict[str, int] = {}
        for r in rows:
            item = plain(r.text)
            if item:
                known[item] = min(r.item_id, known.get(item, r.item_id), key=lambda i: (i is None, i))
        if by_words:
            known = {item: known[item] for item, chance in zip(known, expected_by_chance(docs, list(known))) if chance < CHANCE}
        yield benchmark.sparkSession.sparkContext.broadcast(Index(sorted((i, t) for t, i in known.items()), rate, by_words))


def leaks(docs: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE, block_chars: int = BLOCK_CHARS, by_words: bool = True) -> DataFrame:
    """One row per document row and test item found in it. Without ``by_words``, the share of edits alone decides.

    ``distance`` is the fewest edits between the item and a passage, ``places`` the number of separate
    stretches of text that hold one, ``passage`` the text of the closest. Null and empty documents have none.
    """
    schema = "doc_id long, item_id long, distance int, places int, passage string"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark, docs, rate, block_chars, by_words):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(batch.column(0)[row].as_py(), *m)
                        for row, *m in index.value.matches(t.as_py() for t in batch.column(1))]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                    names=["doc_id", "item_id", "distance", "places", "passage"])
        found = found.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs`` that hold no test item; their columns stay as they are."""
    at = docs.columns.index("text")
    for index in indexes(benchmark, docs, rate):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaked = {row for row, *_ in index.value.matches(t.as_py() for t in batch.column(at))}
                yield batch.filter(pa.array([row not in leaked for row in range(len(batch))], pa.bool_()))
        docs = docs.mapInArrow(run, docs.schema)
    return docs


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items found in the documents: doc_id, item_id, distance, places and the closest passage."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
