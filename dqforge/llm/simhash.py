"""SimHash near-duplicate detection with covering-code anchors.

**Fingerprint.** A text is lower-cased (A-Z), cut into words at ASCII white
space and read as a sequence of word shingles. Each shingle is hashed with
XXH64; a bit of the 64-bit fingerprint is set if more than half of the hashes
set it. A text with fewer words than a shingle is one shingle; a text without
words (null and empty texts too) has fingerprint zero.

**Anchors.** The 64 bits are cut into three blocks of at most 23 bits. The
words of the binary Golay code are the anchors of a block: each 23-bit value
lies within the covering radius of 3 bits of exactly one anchor. Of two
fingerprints that differ in 4 bits or fewer, some two of the three blocks
differ in 2 bits or fewer in total, so a value half way between them is at most
one bit from either. The anchor pair of that half-way value therefore lies
within the radius plus one bit of both fingerprints: each fingerprint is placed at
every pair of anchors that near, up to 33 in all, and any two linked
fingerprints meet at one of them. With 2^24 anchor pairs for each pair of
blocks, unrelated fingerprints rarely meet.

**Comparison.** Each anchor is compared on its own, by a breadth-first walk
that compares one fingerprint at a time with those not reached yet. A dense group
of near copies is used up after a few steps, and only links to a newly reached
fingerprint are written, never all pairs. Anchors with more than ``BLOCK``
fingerprints are cut into blocks and every pair of blocks is compared in a task
of its own, so no task holds more than two blocks.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

#: First bit and width of the three blocks.
BLOCKS = ((0, 21), (21, 21), (42, 22))
BLOCK_PAIRS = ((0, 1), (0, 2), (1, 2))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
#: Fingerprints of one anchor that a task compares at once.
BLOCK = 20_000


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text in UTF-8."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = list(itertools.accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e - 1], SEED) for s, e in zip(starts, ends[words - 1:] or ends[-1:])], np.uint64)
    return majority(hashes)


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of the hashes."""
    ones = np.uint64(0x0101010101010101)
    counts = np.zeros(64, np.int64)
    for k in range(8):
        low = (hashes >> np.uint64(k)) & ones  # eight counters of one byte each
        sums = np.add.reduceat(low, np.arange(0, len(low), 255))
        counts[k::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << b for b in np.flatnonzero(2 * counts > len(hashes)).tolist())


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without its text, with a column ``fingerprint`` (long, the 64 bits)."""
    kept = [c for c in docs.columns if c != text]
    plain = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).cast("binary").alias("fingerprint"))
    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("bigint").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(len(kept))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))],
                                             names=[*kept, "fingerprint"])

    return plain.mapInArrow(run, schema)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: 0 for anchors, else which bits to flip to reach one."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


@functools.cache
def _flips() -> np.ndarray:
    """By remainder: the flips that lead to the nearest anchor (first) and to those one bit farther than the radius.

    Rows are padded with the first entry.
    """
    near: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        flips = np.array([sum(1 << b for b in bits) for bits in itertools.combinations(range(23), weight)], np.int64)
        for flip, rest in zip(flips.tolist(), _remainder(flips).tolist()):
            near[rest].append(flip)
    return np.array([row + row[:1] * (6 - len(row)) for row in near], np.int64)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor pair) for every place where a fingerprint is compared."""
    near = []
    for first, width in BLOCKS:
        part = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        near.append((part[:, None] ^ _flips()[_remainder(part)]) >> 11)  # the upper 12 bits name an anchor
    rows, places = [], []
    for number, (i, j) in enumerate(BLOCK_PAIRS):
        for a, b in [(0, 0), *((k, 0) for k in range(1, 6)), *((0, k) for k in range(1, 6))]:
            new = np.flatnonzero((a == 0) | (near[i][:, a] != near[i][:, 0]) if a else
                                 (b == 0) | (near[j][:, b] != near[j][:, 0]))
            rows.append(new)
            places.append(number << 24 | near[i][new, a] << 12 | near[j][new, b])
    return np.concatenate(rows), np.concatenate(places)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        rows, places = anchors(prints)
        yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(prints[rows].view(np.int64))],
                                         names=["anchor", "fingerprint"])


def walk(left: np.ndarray, right: np.ndarray | None, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect fingerprints within ``bits`` of each other as all such links do.

    With ``right``, only links between the two sides count.
    """
    sides = [left] if right is None else [left, right]
    free = [np.arange(len(s)) for s in sides]
    while len(free[0]) and len(free[-1]):
        waiting = [(0, free[0][0])]
        free[0] = free[0][1:]
        while waiting and any(len(f) for f in free):
            side, at = waiting.pop()
            other = len(sides) - 1 - side
            value, rest = sides[side][at], sides[other][free[other]]
            hit = np.bitwise_count(rest ^ value) <= bits
            if hit.any():
                yield np.full(int(hit.sum()), value), rest[hit]
                waiting += [(other, k) for k in free[other][hit]]
                free[other] = free[other][~hit]


def _compare(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches hold whole runs of equal (anchor, i, j); a run may go on in the next batch."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        key = None

        def links():
            if held:
                value, side = (np.concatenate([h[k] for h in held]) for k in (0, 1))
                if len(value) > 1:
                    yield from walk(value[side == 0], value[side == 1] if side.any() else None, bits)

        out: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(5)]
            if not len(cols[0]):
                continue
            new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in cols[:3]], axis=0)) + 1
            cuts = np.concatenate([[0], new, [len(cols[0])]])
            shared = np.diff(cuts) > 1
            shared[[0, -1]] = True  # these may go on in another batch
            for k in np.flatnonzero(shared).tolist():
                s, e = cuts[k], cuts[k + 1]
                here = tuple(int(c[s]) for c in cols[:3])
                if here != key:
                    out += links()
                    held, key = [], here
                held.append((cols[4][s:e].view(np.uint64), cols[3][s:e]))
            if out:
                yield _links(out)
                out = []
        out += links()
        if out:
            yield _links(out)

    return run


def _links(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([f[k] for f in found]).view(np.int64) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_links(prints: DataFrame, bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``bits`` (at most 4) of each other."""
    if not 0 <= bits <= 4:
        raise ValueError("the anchors cover differences of up to 4 bits")
    placed = stored(prints.select("fingerprint").distinct().mapInArrow(_place, "anchor int, fingerprint long"), "anchors")
    crowded = placed.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("n")).where("n > 1")
    # Blocks i <= j of a crowded anchor meet in one group; any other anchor is the group (0, 0).
    n_blocks = F.coalesce("n", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), n_blocks).cast("int")
    groups = (placed.join(crowded, "anchor", "left").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
              .select("anchor", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      (F.col("own") > F.col("other")).cast("int").alias("side"), "fingerprint"))
    return (groups.repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j")
            .mapInArrow(_compare(bits), "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Every row's key, ``fingerprint`` (long) and ``component_id``, the smallest key reachable over links.

    Rows link when their fingerprints differ in ``bits`` bits or fewer; equal
    fingerprints always link. Repeated rows keep a result row each. Rows with a
    null key get the smallest key of their group, or null if it has none.
    """
    prints = stored(with_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), words=words),
                    "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = connected_components(near_links(prints, bits))
    in_group = groups.select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    # Both sides of the join on groups are stored, so Spark can split a very large group among tasks.
    found = stored(first.join(in_group, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint")), "grouped")
    smallest = stored(found.groupBy("group").agg(F.min("first").alias("component_id")), "smallest")
    by_print = found.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents: doc_id, fingerprint (16 hex digits) and component_id."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: one row of each group stays, the one with the smallest doc_id.

    Rows with a null doc_id come last. Rows are told apart by numbers of their own, so different texts with equal
    or null doc_ids all stay.
    """
    row = "_row"
    while row in docs.columns:  # a name that no column of the caller has
        row += "_"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    groups = near_duplicates(numbered.select(order.alias("order"), "text"), key="order")
    first = groups.where("order = component_id").select(f"order.{row}")
    return numbered.join(first, row, "left_semi").drop(row)
