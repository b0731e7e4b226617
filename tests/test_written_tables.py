"""The tables that jobs write next to their results, on the small zone."""

import pytest

from dqforge import jobs
from tests import small_zone as sz


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    return sz.write(spark, tmp_path_factory.mktemp("zone"))


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    """Reads a table below the output folder of the job that has run."""
    monkeypatch.setattr(jobs, "new_output_dir", lambda spark, job: str(tmp_path / "out"))
    return lambda name: spark.read.parquet(str(tmp_path / "out" / name))


def _column(df, name):
    return sorted((r[0] for r in df.select(name).collect()), key=str)


def test_capped_values_stand_at_their_fence(spark, zone, written):
    jobs.cap_outliers(spark, zone)
    table = written("capped/stock_lines.parquet")
    assert sorted(_column(table, "quantity")) == [10, 12, 14, 16, 18, 20, 22, 22, 34]
    assert _column(table, "supplier_id") == _column(spark.read.parquet(f"{zone}/stock_lines.parquet"), "supplier_id")


def test_first_rows_of_unique_values_are_kept(spark, zone, written):
    jobs.dedup_unique_columns(spark, zone)
    assert _column(written("dedup/stock_lines.parquet"), "item_id") == [1, 3, 4, 5, 6, 7, 8, 9]


def test_outlier_rows_are_kept_apart(spark, zone, written):
    jobs.quarantine_outlier_rows(spark, zone)
    assert _column(written("quarantine"), "dispence_id") == ["D4"]
    assert _column(written("clean"), "dispence_id") == ["D1", "D2", "D2", "D5", "D6", None]


def test_rows_that_break_rules_are_kept_apart(spark, zone, written):
    jobs.quarantine_rule_violations(spark, zone)
    assert _column(written("clean/stock_lines.parquet"), "item_id") == [3, 4, 6, 7, 8, 9]
    bad = written("quarantine/stock_lines.parquet").select("item_id", "violations").collect()
    assert sorted(map(tuple, bad)) == [(1, "unique:supplier_id"), (2, "unique:supplier_id"), (5, "mandatory:product_name")]


def test_names_are_corrected_in_the_written_tables(spark, zone, written):
    jobs.harvest_and_correct_names(spark, zone)
    names = dict(written("stock_lines.parquet").select("item_id", "product_name").collect())
    assert [names[i] for i in range(1, 10)] == ["Zorxi", "Zorxi", "Malvene", "Malvene", None, "Quolla", "Zorxi", "Malvene", "Malvene"]
    assert written("dispense_events.parquet").count() == len(sz.DISPENSES)


def test_graph_tables_fit_together(spark, zone, written):
    edges = jobs.source_graph_edges(spark, zone)
    nodes = {r[0] for r in written("nodes").collect()}
    assert {x for r in edges.collect() for x in r[:2]} == nodes


def test_link_list_is_written_in_order(spark, zone, written, tmp_path):
    found = jobs.collect_drug_links(spark, zone)
    lines = [r[0] for r in spark.read.text(str(tmp_path / "out" / "link_list")).collect()]
    assert sorted(lines) == sorted(r.link for r in found.collect()) and lines[0] == f"{sz.SITE}/p0/list/1.html"
