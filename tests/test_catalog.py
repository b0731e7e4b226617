"""Catalog facts on small made-up rows, including odd values."""

import random

import pytest

from dqforge.operators import catalog as cg
from dqforge.sources.tables import ORDER_FILE, ORDER_ROW, Dataset

SCHEMA = ("seq long, amount double, d string, who string, note string, flag string, code string, "
          "weight string, gap long")
ROWS = [
    (101, 1.0, "2024-01-05", "ann@mail.test", "pay $5", "Yes", "c3f4b8b4461b52e698f971d4280b1cca", "70 kg", 1),
    (102, 999999999.0, "2024-1-6", "555-123-4567", "5 dollars", "no", "abcdefgh", "70kg", None),
    (103, None, "2024-02-29", "123-45-6789", "fine", None, "ab-cd", "M", 3),
    (104, float("nan"), "2024-12-31", "N/A", None, "0", "abc", "500mg", 4),
]


def _dataset(spark):
    df = spark.createDataFrame([("a.parquet", i, *r) for i, r in enumerate(ROWS)],
                               f"{ORDER_FILE} string, {ORDER_ROW} long, " + SCHEMA)
    return Dataset("t", df.repartition(2))


def test_column_facts(spark):
    facts = {r["column_name"]: r for r in cg.column_facts(_dataset(spark))}
    assert facts["seq"]["data_type"] == "int" and facts["seq"]["auto_gen"] is True
    assert facts["seq"]["is_unique"] and facts["seq"]["is_primary_key"]
    assert facts["gap"]["auto_gen"] is True  # steps next to a null are ignored: 3 -> 4
    assert facts["amount"]["data_type"] == "float" and facts["amount"]["missing"] == 2
    assert facts["amount"]["is_default"] is False  # 1.0 renders as '1.0'
    assert facts["amount"]["encrypted"] is False and facts["amount"]["max_value"] == 999999999.0
    assert facts["d"]["data_type"] == "date"
    assert facts["who"]["sensitive"] is True and facts["who"]["missing"] == 1
    assert facts["note"]["currency"] is True and facts["note"]["sensitive"] is False
    assert facts["flag"]["is_default"] is True and facts["flag"]["is_mandatory"] is False
    assert facts["code"]["encrypted"] is True and facts["code"]["max_length"] == 32
    assert facts["weight"]["measurement"] is True
    assert facts["who"]["distinct_values"] == 3 and facts["who"]["is_unique"] is False


def test_the_catalog_counts_no_values_of_columns_with_missing_ones(spark, monkeypatch):
    """The flags are those of a full count."""
    counted, count = [], cg._distinct_values
    whole = cg.column_facts(_dataset(spark))
    monkeypatch.setattr(cg, "_distinct_values", lambda ds, cols: counted.extend(cols) or count(ds, cols))
    flags = ("column_name", "is_unique", "is_primary_key", "is_mandatory", "sensitive", "encrypted", "currency", "measurement", "is_default")
    assert [[r[f] for f in flags] for r in cg.column_facts(_dataset(spark), cg.CATALOG_FACTS)] == [[r[f] for f in flags] for r in whole]
    assert counted == ["seq", "d", "code", "weight"]


@pytest.mark.parametrize("facts", [{"types"}, cg.ALL_FACTS])
def test_facts_sort_no_cells(spark, facts):
    """Sorting cells takes memory that grows with the rows a task reads."""
    plans = []
    ds, collect = _dataset(spark), type(spark.range(1)).collect

    def collecting(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return collect(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(ds.df), "collect", collecting)
        cg.column_facts(ds, facts)
    assert plans and not any("SortAggregate" in p or "ObjectHashAggregate" in p for p in plans)


def test_tasks_that_count_values_grow_in_number_with_the_cells(spark, monkeypatch):
    seen, values = [], cg._distinct_values

    def counting(ds, cols):
        seen.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return values(ds, cols)

    monkeypatch.setattr(cg, "_distinct_values", counting)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for cells in (cg.CELLS_PER_TASK, 2):
        monkeypatch.setattr(cg, "CELLS_PER_TASK", cells)
        assert cg.column_facts(_dataset(spark), {"distinct"})[0]["distinct_values"] == 4
    assert seen == [int(before), 18] and spark.conf.get("spark.sql.shuffle.partitions") == before


def test_date_format_is_that_of_the_first_stored_row(spark):
    rows = [("b.parquet", 0, "13-01-2024", "x"), ("a.parquet", 1, "02-01-2024", "x"), ("a.parquet", 0, "01-02-2024", "2024-01-01")]
    for late, found in (("01-13-2024", "date"), ("13-01-2024", "string")):
        df = spark.createDataFrame([(*rows[0][:2], late, "x"), *rows[1:]], f"{ORDER_FILE} string, {ORDER_ROW} long, d string, e string")
        assert [r["data_type"] for r in cg.column_facts(Dataset("t", df.repartition(3)), {"types"})] == [found, "string"]


def test_lookups_keep_columns_apart_in_wide_tables(spark):
    wide = spark.range(3).selectExpr(*[f"id + {10 * i} AS c{i}" for i in range(130)])
    key = spark.range(1).selectExpr("id + 1291 AS k", "id + 631 AS l")
    found = cg.lookup_columns([Dataset("wide", wide), Dataset("key", key)], {"key": ["k", "l"]})
    assert {(r.column_name, r.lookup_column) for r in found.where("lookup_column IS NOT NULL").collect()} == {("c129", "k"), ("c63", "l")}
    assert "ObjectHashAggregate" not in cg._holders(cg.comparable_values(Dataset("key", key), {"k": 0, "l": 64}), 65)._jdf.queryExecution().executedPlan().toString()


def test_foreign_key_overlaps_compare_numbers_by_value(spark):
    df = spark.createDataFrame([(12, 12.0, "12", "x"), (13, 1.5, "x", None)], "a long, b double, c string, d string")
    got = {r["column_name"]: r["overlaps"] for r in cg.foreign_key_overlaps(Dataset("t", df)).collect()}
    assert got == {"a": ["b"], "b": ["a"], "c": ["d"], "d": ["c"]}


def test_lookup_columns_equal_brute_force(spark):
    rng = random.Random(4)
    tables = {name: [(rng.randrange(12), rng.choice(["a", "b", "c", "N/A", "7", None]), float(rng.randrange(5)) / 2, rng.choice(["x" * 50, "y" * 50]))
                     for _ in range(n)] for name, n in (("one", 9), ("two", 5), ("three", 14))}
    names = ("n", "t", "d", "long")
    sets = [Dataset(name, spark.createDataFrame(rows, "n long, t string, d double, long string")) for name, rows in tables.items()]
    keys = {"one": ["n", "t"], "two": ["d", "long"], "three": ["n"]}
    found = {(r.dataset, r.column_name): (r.lookup_dataset, r.lookup_column, r.share) for r in cg.lookup_columns(sets, keys).collect()}
    held = {(t, c): {v for v in (r[i] for r in rows) if v not in (None, "N/A")} for t, rows in tables.items() for i, c in enumerate(names)}
    for (t, c), values in held.items():
        shares = [(-len(values & held[k, x]) / len(values), k, x) for k, cols in keys.items() if k != t for x in cols if values & held[k, x]]
        assert found.pop((t, c)) == ((lambda s, k, x: (k, x, -s))(*min(shares)) if shares else (None, None, None))
    assert not found


@pytest.mark.parametrize("dealt", [1, 4])
def test_sequences_run_over_files_and_gaps(spark, dealt):
    rng = random.Random(dealt)
    rows, last = [], 0
    for file in "abc":
        for i in range(40):
            last += 1
            rows.append((f"{file}.parquet", i, float(last), None if rng.random() < .3 else last, last if last != 41 else 50, None if i % 2 else last))
    df = spark.createDataFrame(rows, f"{ORDER_FILE} string, {ORDER_ROW} long, whole double, gaps long, seam long, alone long")
    df = df.repartition(dealt) if dealt > 1 else df.coalesce(1)
    assert cg.sequence_steps(Dataset("t", df), ["whole", "gaps", "seam", "alone"]) == {"whole": True, "gaps": True, "seam": False, "alone": False}
