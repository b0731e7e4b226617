"""Chat training text from conversations in any known layout.

**Layouts.** A record is a JSON object. Its nested field paths, such as ``messages[].role``, are
hashed to a fingerprint, and the fingerprint selects one of the declared ``LAYOUTS``, which says where the turns are.
The choice is made once per fingerprint. A layout has to account for every field that holds text: as part of a turn, or as one that is left out on
purpose. No text gets lost: a record that no layout accounts for is passed on as it is, for a person to look at.

**Text.** Each turn becomes ``<turn role>``, a line break, its text, ``</turn>`` and a line break. Where a
text itself holds ``<turn`` or ``</turn``, a backslash is put after the ``<``; where it already has backslashes there,
one is added, so reading takes exactly one away again. The loss mask covers the texts of the assistant, without markers.

A formatted conversation is the rows of its turns in order. It never has to fit
into one row, so a conversation of any length is written by many tasks.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

TURNS = "conv_id long, part long, turn int, layout string, role string, text string"
SEGMENTS = "conv_id long, part long, turn int, segment string, loss_start int, loss_chars int"
SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    ``turns`` lists (role, texts): the role is a field path, or a fixed role after ``=``; texts are field paths, joined
    by an empty line. With ``each``, the paths are those of the objects in that array, and ``first`` lists turns of the record itself that
    come before. ``roles`` renames roles. ``without`` names text that is no part of the conversation.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str = ""
    roles: tuple[tuple[str, str], ...] = ()
    first: tuple[tuple[str, tuple[str, ...]], ...] = ()
    without: tuple[str, ...] = ()

    def paths(self) -> frozenset[str]:
        start = f"{self.each}[]." if self.each else ""
        return frozenset(at + p for at, turns in ((start, self.turns), ("", self.first)) for role, texts in turns
                         for p in (role, *texts) if not p.startswith("="))

    def fits(self, fields: frozenset[tuple[str, bool]]) -> bool:
        """Whether a record with these fields has all of the layout's, and no text beside them."""
        mine, names = self.paths(), {p for p, _ in fields}
        known = mine | set(self.without)
        return (all(p in names or any(_below(n, p) for n in names) for p in mine)
                and all(p in known or any(_below(p, k) for k in known) or not IGNORED.isdisjoint(re.split(r"\[\]\.?|\.", p))
                        for p, has_text in fields if has_text))


def _below(path: str, other: str) -> bool:
    return path.startswith((f"{other}.", f"{other}["))


#: Fields that describe a record; text in and below them is never part of a conversation.
IGNORED = frozenset({"id", "lang", "language", "license", "meta", "metadata", "model", "source", "timestamp", "url"})
_FROM_VALUE = (("from", ("value",)),)
_NAMES = (("human", "user"), ("gpt", "assistant"))


#: The first layout with the most fields in a record is used.
LAYOUTS = (
    Layout("messages", (("role", ("content",)),), each="messages"),
    Layout("messages with tool calls", (("role", ("content", "tool_calls")),), each="messages"),
    Layout("messages with system", (("role", ("content",)),), each="messages", first=(("=system", ("system",)),)),
    Layout("from and value", _FROM_VALUE, each="conversations", roles=_NAMES),
    Layout("from and value with system", _FROM_VALUE, each="conversations", roles=_NAMES, first=(("=system", ("system",)),)),
    Layout("single from and value", _FROM_VALUE, roles=_NAMES),
    Layout("single turn", (("role", ("text",)),)),
    Layout("instruction with system", (("=system", ("system",)), ("=user", ("instruction", "input")), ("=assistant", ("output",)))),
    Layout("instruction with input", (("=user", ("instruction", "input")), ("=assistant", ("output",)))),
    Layout("instruction", (("=user", ("instruction",)), ("=assistant", ("output",)))),
    Layout("prompt and completion", (("=user", ("prompt",)), ("=assistant", ("completion",)))),
    Layout("prompt and response", (("=user", ("prompt",)), ("=assistant", ("response",)))),
    Layout("prompt and answer", (("=user", ("prompt",)), ("=assistant", ("answer",)))),
    Layout("question and answer", (("=user", ("question",)), ("=assistant", ("answer",)))),
    Layout("preferred answer", (("=user", ("prompt",)), ("=assistant", ("chosen",))), without=("rejected",)),
    Layout("prompt", (("=user", ("prompt",)),)),
    Layout("completion", (("=assistant", ("completion",)),)),
)


def field_paths(value: object, at: str = "") -> Iterator[tuple[str, bool]]:
    """(path, whether it has text) of all fields below ``value`` that hold neither an object nor an array of objects."""
    waiting = [(value, at)]
    while waiting:
        value, at = waiting.pop()
        if isinstance(value, dict) and value:
            waiting += [(v, f"{at}.{k}" if at else k) for k, v in value.items()]
        elif isinstance(value, list) and value:
            waiting += [(v, f"{at}[]") for v in value]
        else:
            yield at, isinstance(value, str) and bool(value.strip())


def fingerprint(record: object) -> tuple[str, frozenset[tuple[str, bool]]]:
    """The hash of a record's field paths and of which of them have text, and both."""
    fields = frozenset(field_paths(record))
    return hashlib.md5("\n".join(f"{p} {t:d}" for p, t in sorted(fields)).encode("utf-8", "replace")).hexdigest(), fields


def choose(fields: frozenset[tuple[str, bool]]) -> Layout | None:
    fitting = [x for x in LAYOUTS if x.fits(fields)]
    return max(fitting, key=lambda x: len(x.paths()), default=None)


def _text(value: object) -> str:
    if value is None:
        return ""
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def turns_of(record: object, layout: Layout) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn; missing and null fields are empty."""
    renamed = dict(layout.roles)
    items = [(i, layout.turns) for i in (record.get(layout.each) or [] if layout.each else [record])]
    for item, turns in [(record, layout.first), *items]:
        for role, texts in turns:
            name = role[1:] if role.startswith("=") else _text(item.get(role))
            yield renamed.get(name, name), "\n\n".join(t for t in (_text(item.get(p)) for p in texts) if t)


def canonical_turns(records: DataFrame) -> DataFrame:
    """Turns (see ``TURNS``) of records with conv_id, part (the record's place in its conversation) and body (JSON).

    A body that is null, not a JSON object or of no known layout gives one row with a null layout
    and role and the body as its text, for a person to look at.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Layout | None] = {}
        for batch in batches:
            rows = []
            for conv, part, body in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    record = json.loads(body or "null")
                except ValueError:
                    record = None
                layout = None
                if isinstance(record, dict):
                    mark, fields = fingerprint(record)
                    if mark not in known:
                        known[mark] = choose(fields)
                    layout = known[mark]
                if layout is None:
                    rows.append((conv, part, 0, None, None, body))
                else:
                    rows += [(conv, part, n, layout.name, *turn) for n, turn in enumerate(turns_of(record, layout))]
            yield _batch(rows, TURNS)

    return records.select("conv_id", "part", "body").mapInArrow(run, TURNS)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)(/?turn)", r"<\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)(/?turn)", r"<\1\2", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Formatted text (see ``SEGMENTS``) of canonical turns; those without a layout are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, part, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                head, body = f"<turn {quote(role or '', safe='')}>\n", escape(text or "")
                rows.append((conv, part, turn, f"{head}{body}</turn>\n", len(head), len(body) if role == LEARNED_ROLE else 0))
            yield _batch(rows, SEGMENTS)

    return turns.where("layout IS NOT NULL").select("conv_id", "part", "turn", "role", "text").mapInArrow(run, SEGMENTS)


def parse(segment: str) -> tuple[str, str]:
    """(role, text) of one formatted turn."""
    head, _, rest = segment.partition(">\n")
    if not head.startswith("<turn ") or rest.find("</turn>\n") != len(rest) - 8:
        raise ValueError(f"not one formatted turn: {segment[:80]!r}")
    return unquote(head[6:]), unescape(rest[:-8])


def read_back(segments: DataFrame) -> DataFrame:
    """Digests (see ``SUMMARY``) of each conversation's turns and of all text under its loss mask.

    The turns of a conversation are streamed in order, so none has to fit into memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, now = None, None

        def total():
            return (key[0], now["turns"], now["all"].hexdigest(), now["learned"], now["loss"].hexdigest(), now["chars"])

        for batch in batches:
            rows = []
            for conv, segment, start, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss_start", "loss_chars"))):
                if key != (conv,):
                    if key:
                        rows.append(total())
                    key = (conv,)
                    now = {"turns": 0, "all": hashlib.sha256(), "learned": 0, "loss": hashlib.sha256(), "chars": 0}
                role, text = parse(segment)
                learned = unescape(segment[start:start + chars])
                now["all"].update(f"{role}\n{text}\n".encode())
                now["loss"].update(learned.encode())
                now["turns"] += 1
                now["learned"] += len(learned)
                now["chars"] += len(segment)
            yield _batch(rows, SUMMARY)
        if key:
            yield _batch([total()], SUMMARY)

    return (segments.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "segment")
            .mapInArrow(run, SUMMARY))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])
