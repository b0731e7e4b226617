"""Exact interpolated quantiles without holding a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, which does not scale to very large tables. Here each wanted
rank is searched by counting instead: the range that holds it is cut into bins,
one aggregation counts the values of every bin, and the bin with the rank
becomes the next range. A bin's smallest and largest values bound the next range,
and both ends of a range have bins of their own, so every round leaves out at least
two values and at most one part in ``BINS`` of the range's width remains. The
search ends when a bin holds a single value, which repeated values reach at once.

The driver receives one row per bin, whatever the size of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import qcol

BINS = 2048


def numeric_value(name: str) -> Column:
    """The column as a double with NaN turned into null."""
    c = qcol(name).cast("double")
    return F.when(~F.isnan(c), c)


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation in the symmetric form NumPy uses."""
    if a == b:
        return a
    d = b - a
    return b - d * (1.0 - t) if t >= 0.5 else a + d * t


def _bin(v: Column, lo: float, hi: float, by_size: bool) -> Column:
    """Bin of a value between ``lo`` and ``hi``; never falls as values rise.

    ``by_size`` makes bins of equal ratio rather than equal width, for columns whose outliers span many magnitudes.
    """
    def place(x: float) -> float:
        return math.copysign(math.log1p(abs(x)), x) if by_size else x

    at = F.signum(v) * F.log1p(F.abs(v)) if by_size else v
    width = place(hi) - place(lo)
    scale = (BINS - 3) / width if 0 < width < math.inf else 0.0
    inner = F.nanvl((at - F.lit(place(lo))) * F.lit(scale), F.lit(0.0))
    inner = F.floor(F.least(F.greatest(inner, F.lit(0.0)), F.lit(float(BINS - 3)))) + 1
    return F.when(v == F.lit(lo), 0).when(v == F.lit(hi), BINS - 1).otherwise(inner).cast("int")


def _search(df: DataFrame, extent: dict[str, tuple[int, float, float]], ranks: dict[str, set[int]]) -> dict:
    """Value at each (column, rank) of the sorted non-null values."""
    found: dict[tuple[str, int], float] = {}
    # A range: column, smallest and largest value, and how many values lie below it.
    ranges = {(c, *extent[c][1:], 0): set(r) for c, r in ranks.items() if r}
    by_size = True
    while ranges:
        for (c, lo, hi, _), wanted in list(ranges.items()):
            if lo == hi:
                found |= {(c, r): lo for r in wanted}
        ranges = {k: r for k, r in ranges.items() if k[1] != k[2]}
        if not ranges:
            break
        entries = []
        for k, (c, lo, hi, _) in enumerate(ranges):
            v = numeric_value(c)
            entries.append(F.when(v.between(F.lit(lo), F.lit(hi)),
                                  F.struct(F.lit(k).alias("k"), _bin(v, lo, hi, by_size).alias("bin"), v.alias("v"))))
        rows = (df.select(F.explode(F.array(*entries)).alias("e")).where("e IS NOT NULL")
                .groupBy("e.k", "e.bin").agg(F.count(F.lit(1)).alias("n"), F.min("e.v").alias("lo"), F.max("e.v").alias("hi"))
                .collect())
        bins: dict[int, list] = {}
        for r in sorted(rows, key=lambda r: (r["k"], r["bin"])):
            bins.setdefault(r["k"], []).append(r)
        closer: dict = {}
        for k, ((c, _, _, below), wanted) in enumerate(ranges.items()):
            for b in bins[k]:
                inside = {r for r in wanted if below <= r < below + b["n"]}
                if inside:
                    closer.setdefault((c, b["lo"], b["hi"], below), set()).update(inside)
                below += b["n"]
        ranges, by_size = closer, False
    return found


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probs: tuple[float, ...] = (0.25, 0.5, 0.75),
    extent: dict[str, tuple[int, float | None, float | None]] | None = None,
) -> tuple[dict[str, int], dict[str, dict[float, float | None]]]:
    """Counts and exact linearly interpolated quantiles of numeric columns.

    Returns ``(counts, quantiles)`` where ``quantiles[column][p]`` is the value at
    position ``p * (n - 1)`` of the sorted non-null values, or None for an
    all-null column. ``extent`` (count, smallest and largest value of each column) may be passed in
    when an earlier pass already has it.
    """
    columns = list(dict.fromkeys(columns))
    if not columns:
        return {}, {}
    if extent is None:
        row = df.agg(*[f(numeric_value(c)).alias(f"{f.__name__}{i}") for i, c in enumerate(columns)
                       for f in (F.count, F.min, F.max)]).first()
        extent = {c: (row[f"count{i}"], row[f"min{i}"], row[f"max{i}"]) for i, c in enumerate(columns)}
    places = {(c, p): p * (extent[c][0] - 1) for c in columns if extent[c][0] for p in probs}
    ranks: dict[str, set[int]] = {}
    for (c, _), at in places.items():
        ranks.setdefault(c, set()).update({math.floor(at), math.ceil(at)})
    found = _search(df, extent, ranks)
    out: dict[str, dict[float, float | None]] = {c: {p: None for p in probs} for c in columns}
    for (c, p), at in places.items():
        low = math.floor(at)
        out[c][p] = _lerp(found[c, low], found[c, math.ceil(at)], at - low)
    return {c: int(extent[c][0]) for c in columns}, out
