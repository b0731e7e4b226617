"""The prefix tree of conversations: which openings they share, and what storing each opening once would save.

A conversation is its sequence of turns, and a prefix of it is known by a digest that chains its turns. Texts
themselves are never shuffled.

**Z-fast trie.** Each task puts its conversations, batch by batch, into a compacted trie, where an edge stands for all turns
between two nodes. A hash table finds a node by the digest at its handle: of all depths on the node's edge, the one
divisible by the highest power of two. A conversation finds the edge where it leaves the trie by a fat binary
search over such depths, so a conversation of n turns takes about log2(n) look-ups.

**Merging.** Edges are then expanded to one row per prefix, and the tries' rows add up by digest. No prefix has to be in one
task, however many conversations open with it, and conversations that a task has seen before add no rows.

**Savings.** Turns that a conversation shares with one of a smaller id are stored already. So a subtree saves, for every
member but its smallest, the shared bytes below the subtree's parent. That makes savings a sum over members,
as the number of leaves is, and both come from a second pass through the tries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

DIGEST = 16
ROOT = bytes(DIGEST)
#: Turns that the nodes of one trie may refer to before its rows are passed on and a new trie begins.
TURNS = 1 << 20
#: Conversation ids that are hashed at once.
IDS = 10_000


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """An edge from depth ``top`` (excluded) to ``end``, with sums over the conversations that end at its end."""

    __slots__ = ("path", "ends", "top", "end", "parent", "sums", "smallest")

    def __init__(self, path: bytes, ends: np.ndarray, top: int, end: int, parent: _Node | None):
        self.path, self.ends, self.top, self.end, self.parent = path, ends, top, end, parent
        self.sums, self.smallest = (0, 0, 0), None


class Trie:
    """A compacted trie of conversations, each given by its prefixes' digests."""

    def __init__(self):
        self.root = _Node(b"", np.empty(0, np.int64), 0, 0, None)
        self.nodes, self.handles, self.edges, self.turns = [self.root], {}, {}, 0

    @staticmethod
    def _at(path: bytes, depth: int) -> bytes:
        return path[(depth - 1) * DIGEST:depth * DIGEST]

    def exit_node(self, path: bytes) -> tuple[_Node, int]:
        """The node on whose edge a conversation leaves the trie, and the depth to which they agree."""
        length = len(path) // DIGEST
        node, low, high = self.root, 0, length
        while low < high:  # the deepest node whose handle is a prefix
            depth = fattest(low, high)
            found = self.handles.get(self._at(path, depth))
            if found is None:
                high = depth - 1
            else:
                node, low = found, found.end
        if node.end < length and (node is self.root or self._at(node.path, node.end) == self._at(path, node.end)):
            node = self.edges.get(self._at(path, node.end + 1), node)
        low, high = node.top, min(node.end, length)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self._at(node.path, middle) == self._at(path, middle) else (low, middle - 1)
        return node, low

    def _place(self, node: _Node) -> None:
        self.handles[self._at(node.path, fattest(node.top, node.end))] = node
        self.edges[self._at(node.path, node.top + 1)] = node

    def _grow(self, path: bytes, ends: np.ndarray, top: int, end: int, parent: _Node) -> _Node:
        node = _Node(path, ends, top, end, parent)
        self.nodes.append(node)
        self.turns += end
        self._place(node)
        return node

    def add(self, conversation: int, path: bytes, ends: np.ndarray, shared: int = 0, leaf: int = 0) -> None:
        """``ends`` are the bytes of text up to each turn; ``shared`` and ``leaf`` are added up for all prefixes."""
        node, depth = self.exit_node(path)
        if depth < node.end:  # the edge is cut in two
            del self.handles[self._at(node.path, fattest(node.top, node.end))]
            upper = self._grow(node.path, node.ends, node.top, depth, node.parent)
            node.top, node.parent = depth, upper
            self._place(node)
            node = upper
        if depth < len(path) // DIGEST:
            node = self._grow(path, ends, depth, len(path) // DIGEST, node)
        node.sums = tuple(map(sum, zip(node.sums, (1, shared, leaf))))
        node.smallest = conversation if node.smallest is None else min(node.smallest, conversation)

    def prefixes(self) -> pa.RecordBatch:
        """One row per prefix, from the root: edges expanded, sums over all conversations that begin so."""
        parts: list[tuple] = []
        for node in sorted(self.nodes, key=lambda n: -n.end):
            if node.parent is not None:
                up = node.parent
                up.sums = tuple(map(sum, zip(up.sums, node.sums)))
                up.smallest = node.smallest if up.smallest is None else min(up.smallest, node.smallest)
                for depth in range(node.top + 1, node.end + 1):
                    parts.append((self._at(node.path, depth), self._at(node.path, depth - 1) if depth > 1 else ROOT, depth,
                                  int(node.ends[depth - 2]) if depth > 1 else 0, node.smallest, *node.sums))
        if self.root.smallest is not None:
            parts.append((ROOT, None, 0, 0, self.root.smallest, *self.root.sums))
        columns = list(zip(*parts)) or [()] * 8
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=PREFIX_COLUMNS)


_PREFIX = "node binary, parent binary, depth long, before long, smallest long, n_convs long, shared long, leaves long"
PREFIX_COLUMNS = [c.split()[0] for c in _PREFIX.split(", ")]


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns, sorted by conversation and place, as one row per conversation: digests and byte counts of all prefixes."""
    conversation, last, total, path, ends = None, ROOT, 0, bytearray(), []

    def row() -> pa.RecordBatch:
        counts = np.array(ends, np.int64).tobytes()
        return pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([bytes(path)], pa.binary()),
                                           pa.array([counts], pa.binary()), pa.array([total], pa.int64())],
                                          names=["conv_id", "path", "ends", "bytes"])

    for batch in batches:
        for conv, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size"))):
            if conv != conversation:
                if conversation is not None:
                    yield row()
                conversation, last, total, path, ends = conv, ROOT, 0, bytearray(), []
            if digest is not None:
                last, total = hashlib.blake2b(last + digest, digest_size=DIGEST).digest(), total + size
                path += last
                ends.append(total)
    if conversation is not None:
        yield row()


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = Trie()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "ends", "shared", "leaf"))):
            trie.add(row[0], row[1], np.frombuffer(row[2], np.int64), *row[3:])
            if trie.turns >= TURNS:
                yield trie.prefixes()
                trie = Trie()
    yield trie.prefixes()


def _merged(paths: DataFrame) -> DataFrame:
    """The prefixes of all conversations, from the tries of all tasks."""
    return (paths.mapInArrow(_tries, _PREFIX).groupBy("node")
            .agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("before").alias("before"),
                 F.min("smallest").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "shared", "leaves")]))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids in the order they come in, comma-joined."""
    node, state = None, None
    for batch in batches:
        for here, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
            if here != node:
                if state:
                    yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])
                node, state = here, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def _pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of one node that follow each other, as one text per ``IDS`` of them."""
    node, ids = None, []

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([ids[0]], pa.int64()), pa.array([",".join(map(str, ids))])],
                                          names=["end", "first", "ids"])

    for batch in batches:
        for here, conv in zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (here != node or len(ids) == IDS):
                yield row()
                ids = []
            node = here
            ids.append(conv)
    if ids:
        yield row()


def _end_hashes(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): a hash over the ids of the conversations that end at a prefix, in rising order.

    Ids are packed in many tasks first, so that only the hash itself, which has to see them in order, falls to one.
    """
    ends = paths.select(F.when(F.length("path") > 0, F.expr(f"substring(path, -{DIGEST}, {DIGEST})")).otherwise(F.lit(ROOT)).alias("end"), "conv_id")
    packed = (ends.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id")
              .mapInArrow(_pack_ids, "end binary, first long, ids string"))
    return (packed.repartition("end").sortWithinPartitions("end", "first")
            .mapInArrow(_hash_ids, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in (conv_id, turn, role, text), from the empty one.

    ``conv_id`` is the smallest conversation with that opening, ``depth`` its number of turns and ``parent_conv_id`` the conv_id of the
    opening one turn shorter. ``n_convs`` counts the conversations, ``n_children`` the next longer openings and ``n_leaves`` those
    in the subtree that nothing continues. ``saved_bytes`` is what the subtree's texts take less if each opening is stored
    once. ``ends_sha256`` hashes the ids of the conversations that end there.

    Turns are ordered by ``turn``, null first; equal ones by a hash of role and text, and repeated rows are turns of their own.
    A missing role or text counts as empty, and rows without a conv_id take no part. ``conversations`` may name (by
    conv_id) conversations without turns, which end at the empty opening. Without any conversation there are no rows.
    Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "digest", "size")]
        rows = rows.unionByName(conversations.select("conv_id", *nothing).distinct())
    rows = rows.where("conv_id IS NOT NULL").withColumn("conv_id", F.col("conv_id").cast("long"))
    paths = stored(rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
                   .select("conv_id", "digest", "size").mapInArrow(_chain, "conv_id long, path binary, ends binary, bytes long"), "paths")

    nothing = F.lit(0).cast("long")
    nodes = stored(_merged(paths.select("conv_id", "path", "ends", nothing.alias("shared"), nothing.alias("leaf"))), "prefixes")
    children = stored(nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")), "children")
    # Where a conversation is the smallest, nobody before it has these turns.
    own = (nodes.join(children, "node", "left").groupBy("conv_id")
           .agg(F.min_by("before", "depth").alias("shared"), F.max_by(F.col("n_children").isNull().cast("long"), "depth").alias("leaf")))
    known = paths.join(own, "conv_id", "left").select(
        "conv_id", "path", "ends", F.coalesce("shared", "bytes").alias("shared"), F.coalesce("leaf", nothing).alias("leaf"))
    sums = _merged(known).select("node", F.col("shared").alias("all_shared"), F.col("leaves").alias("n_leaves"))

    full = nodes.drop("shared", "leaves").join(sums, "node").join(own.select("conv_id", "shared"), "conv_id")
    full = full.join(children, "node", "left").join(_end_hashes(paths), "node", "left")
    above = stored(nodes.join(children, "node", "left_semi").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parents")
    saved = F.col("all_shared") - F.col("shared") - (F.col("n_convs") - 1) * F.col("before")
    full = stored(full.select("conv_id", "depth", "parent", "n_convs", F.coalesce("n_children", nothing).alias("n_children"), "n_leaves",
                              saved.alias("saved_bytes"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")), "tree")
    # Both sides are plain tables, so Spark can split a parent with very many children.
    return full.join(above, "parent", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                     "saved_bytes", "ends_sha256")
