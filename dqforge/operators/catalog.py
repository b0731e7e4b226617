"""Column catalog inference: a data type and rule flags for every column of every dataset.

What the texts of a dataset's columns show comes from one pass over its rows,
looking only for the facts asked for. Some facts need passes of their own:

* date labels need the format of a column's first stored value, then a check
  that every value fits it (two passes over candidate text columns only);
* sequence detection compares each row with the previous one in stored order. Each task
  sums up the rows it reads as runs, and the few runs are then compared where
  they meet, so no row is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import search as sr
from ..functions.dates import CATALOG_FORMATS, first_format, parse_with
from ..functions.quantiles import numeric_value
from ..functions.text import (
    CATALOG_EMAIL, CATALOG_ENCODED, CATALOG_PHONE, CATALOG_SSN, NULL_TOKENS,
    as_text, clean_name_expr, is_fractional, is_integral, is_missing, is_number, is_text, present, qcol,
)
from ..session import shuffle_partitions, stored
from ..sources.tables import ORDER_FILE, ORDER_ROW, Dataset

ALL_FACTS = frozenset({
    "types", "missing", "distinct", "auto_gen", "default", "sensitive", "encrypted", "currency",
    "measurement", "extent",
})
# What the catalog needs: whether a column's values all differ, not how many do.
CATALOG_FACTS = ALL_FACTS - {"distinct", "extent"} | {"unique"}
# Texts that make a column a candidate for a default flag.
DEFAULT_VALUES = ("yes", "no", "true", "false", "1", "0")
# How many cells a task gets at most when different values are counted; it holds their values in memory.
CELLS_PER_TASK = 4_000_000

FACTS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("column_sequence", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_numeric", T.BooleanType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("missing", T.LongType()),
    T.StructField("is_mandatory", T.BooleanType()),
    T.StructField("distinct_values", T.LongType()),
    T.StructField("is_unique", T.BooleanType()),
    T.StructField("is_primary_key", T.BooleanType()),
    T.StructField("auto_gen", T.BooleanType()),
    T.StructField("is_default", T.BooleanType()),
    T.StructField("sensitive", T.BooleanType()),
    T.StructField("encrypted", T.BooleanType()),
    T.StructField("currency", T.BooleanType()),
    T.StructField("measurement", T.BooleanType()),
    T.StructField("max_length", T.LongType()),
    T.StructField("max_value", T.DoubleType()),
])


def base_type(dtype: T.DataType) -> str:
    """Catalog label from the storage type alone ('string' for text until dates are checked)."""
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if is_integral(dtype):
        return "int"
    if is_fractional(dtype):
        return "float"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    if is_text(dtype):
        return "string"
    return "unknown"


def _order_struct() -> F.Column:
    return F.struct(F.col(ORDER_FILE), F.col(ORDER_ROW))


def _bool(c: F.Column) -> F.Column:
    return F.coalesce(F.bool_or(c), F.lit(False))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summaries of rows that follow each other in a file: where a run begins, each column's first and last value (NaN: none), how many
    steps it has between two values, and how many of those are not 1. A task that reads a file in order returns one run per file."""
    run = None  # file, first row, next row, first values, last values, steps, other steps

    def summary() -> pa.RecordBatch:
        file, start, _, first, last, steps, other = run
        columns = [pa.array([file]), pa.array([start], pa.int64()), *(pa.array([x.tolist()], pa.list_(t)) for x, t in (
            (first, pa.float64()), (last, pa.float64()), (steps, pa.int64()), (other, pa.int64())))]
        return pa.RecordBatch.from_arrays(columns, names=["file", "start", "first", "last", "steps", "other"])

    for batch in batches:
        files, rows = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        values = np.stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns[2:]], axis=1)
        cuts = [i for i in range(1, len(rows)) if rows[i] != rows[i - 1] + 1 or files[i] != files[i - 1]]
        for s, e in zip([0, *cuts], [*cuts, len(rows)]):
            if s == e:
                continue
            part = values[s:e]
            if run and (run[0], run[2]) == (files[s], rows[s]):
                part = np.concatenate([run[4][None], part])
            else:
                if run:
                    yield summary()
                none = np.zeros(values.shape[1], np.int64)
                run = [files[s], int(rows[s]), 0, part[0], part[0], none, none]
            both = ~np.isnan(part[1:]) & ~np.isnan(part[:-1])
            with np.errstate(invalid="ignore"):
                other = both & (np.diff(part, axis=0) != 1)
            run = [*run[:2], int(rows[e - 1]) + 1, run[3], part[-1], run[5] + both.sum(axis=0), run[6] + other.sum(axis=0)]
    if run:
        yield summary()


def sequence_steps(ds: Dataset, columns: list[str]) -> dict[str, bool]:
    """auto_gen per numeric column: every step to the next stored row (both present) is +1."""
    if not columns:
        return {}
    vals = [numeric_value(c).alias(f"v{i}") for i, c in enumerate(columns)]
    runs = ds.df.select(F.col(ORDER_FILE), F.col(ORDER_ROW), *vals).mapInArrow(
        _runs, "file string, start long, first array<double>, last array<double>, steps array<long>, other array<long>")
    order = Window.orderBy("file", "start")
    seams = runs.withColumn("before", F.lag("last").over(order))
    aggs = []
    for i in range(len(columns)):
        a, b = F.get("before", F.lit(i)), F.get("first", F.lit(i))
        both = F.coalesce(~F.isnan(a) & ~F.isnan(b), F.lit(False)) & a.isNotNull()
        aggs += [(F.sum(F.get("steps", F.lit(i))) + F.count_if(both)).alias(f"n{i}"),
                 (F.sum(F.get("other", F.lit(i))) + F.count_if(both & (b - a != 1))).alias(f"bad{i}")]
    r = seams.agg(*aggs).first()
    return {c: bool(r[f"n{i}"] and r[f"bad{i}"] == 0) for i, c in enumerate(columns)}


def _distinct_values(ds: Dataset, cols: list[str]) -> DataFrame:
    """(i, d): how many different values, missing ones aside, each column holds.

    Values are told apart by their exact text. Long texts are replaced by a 256-bit digest, so that they are
    not shuffled.
    """
    entries = []
    for i, name in enumerate(cols):
        dtype = ds.dtype(name)
        value = qcol(name) if is_text(dtype) else present(qcol(name), dtype)
        entries.append(F.struct(F.lit(i).alias("i"), F.lit(is_text(dtype)).alias("text"), value.cast("string").alias("v")))
    v = F.col("v")
    key = F.when(F.length(v) > 40, F.concat(F.lit("#"), F.sha2(v.cast("binary"), 256))).otherwise(F.concat(F.lit("="), v))
    return (ds.df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
            .where(v.isNotNull() & ~(F.col("text") & v.isin(*NULL_TOKENS)))
            .select("i", key.alias("key")).distinct().groupBy("i").agg(F.count(F.lit(1)).alias("d")))


def _searched(ds: Dataset, cols: list[str], facts: set[str]) -> dict[int, dict]:
    """Per column index: rows, missing values, and what its texts show. Each value is read once, in one pass over the rows."""
    shown = {"default": [sr.whole(DEFAULT_VALUES, any_case=True)], "encrypted": [sr.one_pass(CATALOG_ENCODED)],
             "sensitive": ["|".join(map(sr.one_pass, (CATALOG_EMAIL, CATALOG_PHONE, CATALOG_SSN)))]}
    shown_by_text = {"currency": [sr.MONEY], "measurement": [sr.UNITS]}
    texts, patterns = [], []
    for name in cols:
        dtype, c = ds.dtype(name), qcol(name)
        plain = facts & shown.keys() or is_text(dtype)
        texts.append(as_text(c, dtype) if plain else F.when(~is_missing(c, dtype), F.lit("")))
        wanted = {**shown, **(shown_by_text if is_text(dtype) else {})}
        tokens = [sr.NULL_TOKEN] if plain and (is_text(dtype) or is_fractional(dtype)) else []
        patterns.append({"miss": tokens, **{f: p for f, p in wanted.items() if f in facts}})
    rows = sr.search_texts(ds.df, texts, [[p for ps in column.values() for p in ps] for column in patterns])
    most = max((sum(map(len, column.values())) for column in patterns), default=0)
    sums = rows.groupBy("i").agg(F.sum("total").alias("total"), F.sum("nulls").alias("nulls"), F.max("longest").alias("len"),
                                 *[F.sum(F.get("hits", F.lit(k))).alias(f"h{k}") for k in range(most)])
    out = {}
    for r in sums.collect():
        hits = iter(r[4:])
        n = {fact: sum(next(hits) for _ in ps) for fact, ps in patterns[r["i"]].items()}
        found = {f: n.get(f, 0) > 0 for f in (*shown, *shown_by_text) if f in facts}
        out[r["i"]] = {"total": r["total"], "miss": r["nulls"] + n["miss"], "len": r["len"], **found}
    return out


def _first_formats(ds: Dataset, columns: list[str]) -> list:
    """Format name of each column's first stored value, by the catalog's ordered format list."""
    if not columns:
        return []
    first = ds.df.select(ORDER_FILE, ORDER_ROW, *map(qcol, columns)).orderBy(ORDER_FILE, ORDER_ROW).limit(1)
    return list(first.select(*[first_format(qcol(c), CATALOG_FORMATS) for c in columns]).first())


def column_facts(ds: Dataset, facts=ALL_FACTS) -> list[dict]:
    """Per-column facts of one dataset, as dicts in schema order."""
    facts = set(facts)
    cols = ds.columns
    per = _searched(ds, cols, facts)
    total = next(iter(per.values()))["total"] if per else ds.df.count()
    numbers = [(i, c) for i, c in enumerate(cols) if is_number(ds.dtype(c))]
    if "extent" in facts and per and numbers:
        for (i, _), largest in zip(numbers, ds.df.agg(*[F.max(numeric_value(c)) for _, c in numbers]).first()):
            per[i]["max"] = largest
    # A column with missing values is not unique, so only the others are counted for that.
    counted = [i for i in range(len(cols)) if "distinct" in facts or "unique" in facts and per and per[i]["miss"] == 0]
    if counted:
        with shuffle_partitions(ds.df.sparkSession, -(-total * len(counted) // CELLS_PER_TASK)):
            distinct = _distinct_values(ds, [cols[i] for i in counted]).collect()
        for r in distinct:
            per[counted[r["i"]]]["dist"] = r["d"]

    date_cols = {}
    if "types" in facts:
        firsts = [(i, name) for i, name in enumerate(cols)
                  if is_text(ds.dtype(name)) and total > 0 and per.get(i, {}).get("miss") == 0]
        fmts = _first_formats(ds, [name for _, name in firsts])
        cand = [(i, name, f) for (i, name), f in zip(firsts, fmts) if f]
        if cand:
            checks = [F.count_if(parse_with(qcol(n), f).isNull()).alias(f"bad{i}") for i, n, f in cand]
            r2 = ds.df.agg(*checks).first()
            date_cols = {n: r2[f"bad{i}"] == 0 for i, n, _ in cand}

    seq = {}
    if "auto_gen" in facts:
        seq = sequence_steps(ds, [c for c in cols if is_number(ds.dtype(c))])

    out = []
    for i, name in enumerate(cols):
        dtype = ds.dtype(name)
        row = per.get(i, {})
        dt = base_type(dtype)
        if dt == "string" and date_cols.get(name):
            dt = "date"
        missing = row.get("miss") if facts & {"missing", "types", "distinct"} else None
        distinct = row.get("dist", 0) if "distinct" in facts else None
        mandatory = None if missing is None else missing == 0
        unique = row.get("dist", 0) == total if facts & {"distinct", "unique"} else None
        out.append({
            "dataset": ds.name, "column_name": name, "column_sequence": i + 1,
            "data_type": dt, "is_numeric": dt in ("int", "float"), "total_rows": total,
            "missing": missing, "is_mandatory": mandatory, "distinct_values": distinct,
            "is_unique": unique,
            "is_primary_key": None if mandatory is None or unique is None else (mandatory and unique),
            "auto_gen": seq.get(name, False) if "auto_gen" in facts else None,
            "is_default": row.get("default"), "sensitive": row.get("sensitive"), "encrypted": row.get("encrypted"),
            "currency": row.get("currency"), "measurement": row.get("measurement"),
            "max_length": row.get("len") if "extent" in facts and is_text(dtype) else None,
            "max_value": row.get("max"),
        })
    return out


def facts_table(spark: SparkSession, datasets: list[Dataset], facts=ALL_FACTS) -> DataFrame:
    """Column facts of several datasets as one DataFrame."""
    rows = [tuple(r[f.name] for f in FACTS_SCHEMA.fields) for ds in datasets for r in column_facts(ds, facts)]
    return spark.createDataFrame(rows, FACTS_SCHEMA)


def head_sample(ds: Dataset, n: int = 100) -> Dataset:
    """The first n rows in stored order, from the first files that hold them.

    Only row numbers below n are read, so the top-k sorts n rows a file instead of the whole table.
    The sample is stored, since several facts are taken from it.
    """
    first = ds.df.where(F.col(ORDER_ROW) < n).orderBy(ORDER_FILE, ORDER_ROW).limit(n)
    return Dataset(ds.name, stored(first, "head"))


def comparable_values(ds: Dataset, places: dict[str, int]) -> DataFrame:
    """(f, k, c): every non-missing value k of the column with place c; values are equal when k and their family f are.

    Numbers compare by value, texts by exact text (long ones by a 256-bit digest), timestamps with timestamps. Columns of other types have no rows.
    """
    entries = []
    for name, place in places.items():
        dtype, c = ds.dtype(name), qcol(name)
        if is_number(dtype):
            family, key = "num", F.when(numeric_value(name) == 0, F.lit("0.0")).otherwise(numeric_value(name).cast("string"))
        elif is_text(dtype):
            text = present(c, dtype)
            family, key = "text", F.when(F.length(text) > 40, F.concat(F.lit("#"), F.sha2(text.cast("binary"), 256))).otherwise(F.concat(F.lit("="), text))
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            family, key = "ts", F.unix_micros(c.cast("timestamp")).cast("string")
        else:
            continue
        entries.append(F.struct(F.lit(family).alias("f"), key.alias("k"), F.lit(place).alias("c")))
    if not entries:
        return ds.df.sparkSession.createDataFrame([], "f string, k string, c int")
    return ds.df.select(F.inline(F.array(*entries))).where(F.col("k").isNotNull())


def _holders(values: DataFrame, columns: int) -> DataFrame:
    """(f, k, holders): each value with the set of columns that hold it, as bits in order of their places, 63 to a number.

    Numbers are merged where they stand, so each task sends a value once, however often and in however many columns it occurs.
    """
    bits = [F.bit_or(F.when(F.floor(F.col("c") / 63) == w, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("c") % 63)).otherwise(F.lit(0).cast("long")))
            for w in range(columns // 63 + 1)]
    return values.groupBy("f", "k").agg(*[b.alias(f"b{w}") for w, b in enumerate(bits)]).select(
        "f", "k", F.array(*[f"b{w}" for w in range(len(bits))]).alias("holders"))


def _places(holders: str, columns: int) -> F.Column:
    """The places of the columns in a set that ``_holders`` gave."""
    return F.filter(F.array(*map(F.lit, range(columns))), lambda i: F.call_function(
        "getbit", F.get(holders, F.floor(i / 63).cast("int")), i % 63) == 1)


def lookup_columns(datasets: list[Dataset], keys: dict[str, list[str]]) -> DataFrame:
    """For each column, the key column of another dataset that holds the largest share of its values.

    ``keys`` lists the key columns per dataset. An index from each value to the columns that hold it finds all inclusions in one
    shuffle: a value brings its columns together with the key columns that have it, which are no more than the datasets have.
    Ties go to the smallest dataset name, then column name.
    """
    spark = datasets[0].df.sparkSession
    columns = [(d.name, c, c in keys.get(d.name, [])) for d in datasets for c in d.columns]
    place = {c[:2]: i for i, c in enumerate(columns)}
    values = reduce(lambda a, b: a.unionByName(b), [comparable_values(d, places={c: place[d.name, c] for c in d.columns}) for d in datasets])
    index = stored(_holders(values, len(columns)).groupBy("holders").agg(F.count(F.lit(1)).alias("n")), "index")
    known = F.array(*[F.struct(F.lit(d).alias("dataset"), F.lit(c).alias("column_name"), F.lit(k).alias("is_key")) for d, c, k in columns])
    held = (index.select("n", F.transform(_places("holders", len(columns)), lambda i: F.get(known, i)).alias("holders"))
            .select("n", "holders", F.explode("holders").alias("c")))
    sizes = held.groupBy("c.dataset", "c.column_name").agg(F.sum("n").alias("distinct"))
    others = F.filter("holders", lambda h: h["is_key"] & (h["dataset"] != F.col("c.dataset")))
    shared = (held.select("n", "c", F.explode(others).alias("key"))
              .groupBy("c.dataset", "c.column_name", F.col("key.dataset").alias("lookup_dataset"), F.col("key.column_name").alias("lookup_column"))
              .agg(F.sum("n").alias("shared")))
    best = F.min(F.struct((-F.col("shared")).alias("s"), "lookup_dataset", "lookup_column")).alias("b")
    names = spark.createDataFrame([(d.name, c) for d in datasets for c in d.columns], "dataset string, column_name string")
    key = ["dataset", "column_name"]
    return names.join(shared.groupBy(*key).agg(best), key, "left").join(sizes, key, "left").select(
        *key, "b.lookup_dataset", "b.lookup_column", (-F.col("b.s") / F.col("distinct")).alias("share"))


def foreign_key_overlaps(ds: Dataset) -> DataFrame:
    """Per column: the sorted other columns sharing at least one non-missing value with it.

    Numbers compare by value, texts by exact text, timestamps with timestamps.
    Each task sends a value once, so hot values never gather in one task.
    """
    spark = ds.df.sparkSession
    names = spark.createDataFrame([(c,) for c in ds.columns], "column_name string")
    empty = F.array().cast("array<string>")
    width, known = len(ds.columns), F.array(*map(F.lit, ds.columns))
    sets = _holders(comparable_values(ds, {c: i for i, c in enumerate(ds.columns)}), width).select("holders").distinct()
    shared = sets.select(F.transform(_places("holders", width), lambda i: F.get(known, i)).alias("cs")).where(F.size("cs") > 1)
    per = (shared.select(F.explode("cs").alias("column_name"), "cs")
           .groupBy("column_name").agg(F.array_distinct(F.flatten(F.collect_set("cs"))).alias("all")))
    per = per.select("column_name", F.array_sort(F.array_remove("all", F.col("column_name"))).alias("overlaps"))
    out = names.join(per, "column_name", "left")
    return out.select(F.lit(ds.name).alias("dataset"), "column_name",
                      F.coalesce(F.col("overlaps"), empty).alias("overlaps"),
                      (F.coalesce(F.size("overlaps"), F.lit(0)) > 0).alias("is_foreign_key"))


def similar_columns(catalog: DataFrame) -> DataFrame:
    """Flag names used by two or more catalog rows and list all their file ids ('; '-joined)."""
    w = Window.partitionBy("column_name")
    ids = F.array_sort(F.collect_list(F.struct("source_id", "file_id")).over(w))
    n = F.count(F.lit(1)).over(w)
    listed = F.array_join(F.transform(ids, lambda s: s["file_id"].cast("string")), "; ")
    return catalog.select("*", (n > 1).alias("_shared"), listed.alias("_ids")).select(
        *[c for c in catalog.columns if c not in ("similar_columns", "similar_columns_file_id")],
        F.col("_shared").alias("similar_columns"),
        F.when(F.col("_shared"), F.col("_ids")).alias("similar_columns_file_id"),
    )


CATALOG_COLUMNS = (
    "source_id", "source_name", "source_type", "file_type", "file_id", "file_name", "column_name",
    "column_sequence", "similar_columns", "similar_columns_file_id", "data_type", "is_numeric",
    "is_mandatory", "is_unique", "is_primary_key", "is_foreign_key", "lookup_column", "auto_gen",
    "is_default", "sensitive", "encrypted", "currency", "measurement",
)


def build_catalog(facts: DataFrame, dataset_sources: DataFrame, master: DataFrame) -> DataFrame:
    """The 23-field catalog: facts of each column, its source and file ids, and name links.

    ``dataset_sources`` maps each dataset to the folder it was delivered in.
    Datasets whose folder matches no source are left out.
    """
    from ..sources.landing import latest_sources

    src = latest_sources(master)
    files = dataset_sources.join(F.broadcast(src), dataset_sources["source_folder"] == src["source_name"], "inner")
    w = Window.partitionBy("source_name").orderBy("dataset")
    files = files.select("dataset", "source_id", "source_name", "source_type", "file_type",
                         F.row_number().over(w).cast("int").alias("file_id"))
    cat = facts.join(files, "dataset", "inner").select(
        "source_id", "source_name", "source_type", "file_type", "file_id",
        F.col("dataset").alias("file_name"), "column_name", "column_sequence",
        F.lit(None).cast("boolean").alias("similar_columns"),
        F.lit(None).cast("string").alias("similar_columns_file_id"),
        "data_type", "is_numeric", "is_mandatory", "is_unique",
        F.lit(False).alias("is_primary_key"), F.lit(False).alias("is_foreign_key"),
        F.lit(None).cast("string").alias("lookup_column"),
        "auto_gen", "is_default", "sensitive", "encrypted", "currency", "measurement",
    )
    return similar_columns(cat).select(*CATALOG_COLUMNS)


def merged_rules(saved: DataFrame, inferred: DataFrame) -> DataFrame:
    """Saved rules as they are, and a rule with all its flags for every inferred column they lack."""
    from .rules import FLAGS

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_file", F.lower(F.trim("file_name"))).withColumn("_column", clean_name_expr(F.col("column_name")))

    new = keyed(inferred.withColumnRenamed("is_default", "default_flag")).join(
        keyed(saved).select("_file", "_column"), ["_file", "_column"], "left_anti")
    return saved.unionByName(new.select("source_name", "file_name", F.col("_column").alias("column_name"), "column_sequence", *FLAGS))


MERGE_FLAGS = ("is_mandatory", "is_unique", "sensitive", "encrypted")


def upsert_catalog(saved: DataFrame, inferred: DataFrame, flags=MERGE_FLAGS) -> DataFrame:
    """Merge an inferred catalog into saved rules keyed by (lower-cased file name, column name).

    Saved rules win where both sides have a key; repeated saved rows merge with
    a flag true if any is. Inferred-only keys are new, saved-only keys are kept
    and marked as having no data.
    """
    from ..functions.text import strip_ws

    clean = clean_name_expr(F.col("column_name")).alias("column_name")
    s = (saved.select(F.lower(strip_ws(F.col("file_name"))).alias("file_name"), clean, *flags)
         .groupBy("file_name", "column_name").agg(*[F.bool_or(f).alias(f"s_{f}") for f in flags])
         .withColumn("_s", F.lit(True)))
    i = (inferred.select(F.lower(strip_ws(F.col("file_name"))).alias("file_name"), clean, *flags)
         .groupBy("file_name", "column_name").agg(*[F.bool_or(f).alias(f"i_{f}") for f in flags])
         .withColumn("_i", F.lit(True)))
    j = s.join(i, ["file_name", "column_name"], "full_outer")
    status = (F.when(F.col("_s") & F.col("_i"), F.lit("matched"))
              .when(F.col("_s"), F.lit("rules_only")).otherwise(F.lit("new")))
    return j.select("file_name", "column_name", status.alias("status"),
                    *[F.when(F.col("_s").isNotNull(), F.col(f"s_{f}")).otherwise(F.col(f"i_{f}")).alias(f)
                      for f in flags])
