"""Mix overlapping sources to target weights by a min-cost flow over membership patterns.

Documents that belong to the same set of sources form one pattern, so the flow
sees one node per pattern, however many documents there are. Each pattern can give its words up
to ``MAX_COPIES`` times. Every further copy costs more than the last, so
nothing is repeated while a first copy can still fill a quota, and repetitions spread evenly.
The flow says how many words each pattern gives in all.

Documents are then drawn by a seeded hash of their id: all of a pattern's documents are taken as
often as its words fit in whole, and those below a hash limit once more. A few documents are
added where the limit leaves a gap. The draw is a rule per pattern, so applying it to
the documents needs no shuffle, and it gives the same result in every run.

One row per source and per pattern goes through the driver, never one per document.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
SEED = 11
RULES = "pattern string, whole long, limit long, extra array<long>, gap long"
#: Documents that may be added per pattern to close the gap below its quota.
FILLS = 4


def word_count(text: str) -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def quotas(sizes: Mapping, weights: Mapping, total: float, max_copies: float = MAX_COPIES) -> dict:
    """``total`` shared by weight, none above ``max_copies`` times its source's size; what is above is shared again."""
    done: dict = {}
    open_ = {s: w for s, w in weights.items() if w > 0}
    while open_:
        left = total - sum(done.values())
        unit = max(0.0, left) / sum(open_.values())
        full = [s for s, w in open_.items() if unit * w >= max_copies * sizes[s]]
        if not full:
            done |= {s: unit * w for s, w in open_.items()}
            break
        done |= {s: float(max_copies * sizes[s]) for s in full}
        open_ = {s: w for s, w in open_.items() if s not in full}
    return {s: done.get(s, 0.0) for s in weights}


def route(patterns: Sequence[tuple[frozenset, int]], quota: Mapping, max_copies: int = MAX_COPIES) -> list[int]:
    """Words that each (sources, words) pattern gives, so that quotas are met as far as possible at the least cost.

    Costs lie on the copies alone, so shortest augmenting paths use all first copies before any second.
    """
    number = {s: i for i, s in enumerate(quota)}
    need = [round(q) for q in quota.values()]
    flow = [{number[s]: 0 for s in members if s in number} for members, _ in patterns]
    holders: list[list[int]] = [[] for _ in need]
    for p, serves in enumerate(flow):
        for s in serves:
            holders[s].append(p)
    for copies in range(1, max_copies + 1):
        for start in range(len(patterns)):
            while (room := copies * patterns[start][1] - sum(flow[start].values())) > 0:
                came: dict = {start: None}
                queue, end = deque([start]), None
                while queue and end is None:
                    p = queue.popleft()
                    for s in sorted(flow[p]):
                        if ("s", s) in came:
                            continue
                        came["s", s] = p
                        if need[s] > 0:
                            end = s
                            break
                        for other in holders[s]:  # it could leave this source to us and serve another
                            if other not in came and flow[other][s] > 0:
                                came[other] = s
                                queue.append(other)
                if end is None:
                    break
                path, s = [], end
                while s is not None:
                    p = came["s", s]
                    path.append((p, s, came[p]))
                    s = came[p]
                amount = min([room, need[end], *(flow[p][back] for p, _, back in path if back is not None)])
                for p, s, back in path:
                    flow[p][s] += amount
                    if back is not None:
                        flow[p][back] -= amount
                need[end] -= amount
    return [sum(f.values()) for f in flow]


def draw_rules(rows: DataFrame, wanted: Mapping[str, int]) -> DataFrame:
    """How often to take a pattern's documents: ``whole`` times all, once more up to draw ``limit`` and those in ``extra``.

    ``rows`` has pattern, size and draw (0 to 2^52), ``wanted`` the words to take of each pattern.
    """
    spark, sizes = rows.sparkSession, {r.pattern: r.words for r in _sizes(rows)}
    rules = {p: {"pattern": p, "whole": n // sizes[p] if sizes[p] else 0, "limit": -1, "extra": [],
                 "gap": n % sizes[p] if sizes[p] else 0} for p, n in wanted.items()}

    def table() -> DataFrame:
        """One row per pattern, as they have just come from the driver."""
        return F.broadcast(spark.createDataFrame(list(rules.values()), RULES))

    at = F.shiftright("draw", 40)
    so_far = Window.partitionBy("pattern").orderBy("at")
    edge = (rows.groupBy("pattern", at.alias("at")).agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(so_far)).join(table(), "pattern").where("upto > gap")
            .groupBy("pattern").agg(F.min("at").alias("edge"), F.min(F.col("upto") - F.col("words")).alias("below")))
    for r in edge.collect():
        rules[r.pattern] |= {"limit": (r.edge << 40) - 1, "gap": rules[r.pattern]["gap"] - r.below}
    by_draw = Window.partitionBy("pattern").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    inside = (rows.join(table(), "pattern").where(at == F.shiftright(F.col("limit") + 1, 40))
              .withColumn("upto", F.sum("size").over(by_draw)).where("upto <= gap")
              .groupBy("pattern").agg(F.max("draw").alias("limit"), F.max("upto").alias("upto")))
    for r in inside.collect():
        rules[r.pattern] |= {"limit": r.limit, "gap": rules[r.pattern]["gap"] - r.upto}
    for _ in range(FILLS):
        more = (rows.join(table(), "pattern").where("size > 0 AND size <= gap AND draw > limit")
                .where(~F.array_contains("extra", F.col("draw")))
                .groupBy("pattern").agg(F.max(F.struct("size", "draw")).alias("best")).collect())
        for r in more:
            rule = rules[r.pattern]
            rules[r.pattern] = rule | {"extra": [*rule["extra"], r.best.draw], "gap": rule["gap"] - r.best.size}
    return table()


def _sizes(rows: DataFrame) -> list:
    return rows.groupBy("pattern").agg(F.sum("size").alias("words")).orderBy("pattern").collect()


def with_keys(docs: DataFrame, sources: Column, key: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """``docs`` with pattern (its set of sources), size in words and the draw of its key.

    A null array of sources is the set that holds only the null source.
    """
    members = F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string")))))
    return docs.select("*", F.to_json(members).alias("pattern"), word_count(text).alias("size"),
                       F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 12).alias("draw"))


def copies() -> Column:
    """How often a row with pattern, size and draw is taken, once its pattern's rule is joined to it."""
    more = (F.col("draw") <= F.col("limit")) | F.array_contains("extra", F.col("draw"))
    return (F.col("whole") + more.cast("int")).cast("int")


def mix(rows: DataFrame, weights: Mapping | None = None, total: float | None = None,
        max_copies: int = MAX_COPIES) -> tuple[DataFrame, dict, dict]:
    """Rules for the rows of ``with_keys``, and the size and quota of each source.

    Sources without ``weights`` weigh 5, 2, 1 in turn, by code point with null last; ``total`` words
    (by default, as many as there are) are shared among them. Rows of equal key and sources share their fate.
    """
    rows = stored(rows.select("pattern", "size", "draw"), "mixing")
    patterns = [(r.pattern, frozenset(json.loads(r.pattern)), r.words) for r in _sizes(rows)]
    sizes: dict = {}
    for _, members, words in patterns:
        for s in members:
            sizes[s] = sizes.get(s, 0) + words
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    total = sum(words for *_, words in patterns) if total is None else total
    quota = quotas(sizes, {s: weights.get(s, 0) for s in names}, total, max_copies)
    given = route([(members, words) for _, members, words in patterns], quota, max_copies)
    return draw_rules(rows, {p: n for (p, *_), n in zip(patterns, given)}), sizes, quota


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document so that each source comes to its target: doc_id, size, source_size, target, taken."""
    docs = with_keys(spark.read.parquet(f"{folder}/documents.parquet"), F.array("source")).select(
        "doc_id", "source", "pattern", "size", "draw")
    docs = stored(docs, "mixing")
    rules, sizes, quota = mix(docs)
    known = F.broadcast(spark.createDataFrame([(s, sizes[s], quota[s]) for s in sizes],
                                              "name string, source_size long, target double"))
    return docs.join(rules, "pattern").join(known, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).cast("long").alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix of their sources takes them; their columns stay as they are."""
    keyed = with_keys(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"), F.array("source"))
    rules, *_ = mix(keyed)
    return (keyed.join(rules, "pattern").where(copies() > 0)
            .select("row", F.explode(F.sequence(F.lit(1), copies()))).select("row.*"))
