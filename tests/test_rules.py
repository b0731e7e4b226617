"""Rule-set parsing, edits and flagged columns on small rows built here."""

from datetime import datetime

from dqforge.operators import rules as rl
from dqforge.plans.profile import flagged_lists
from dqforge.sources.tables import Dataset


def _rules(spark, rows):
    cols = ["source_id", "source_name", "file_name", "column_name", "column_sequence", *rl.FLAGS]
    schema = "source_id int, source_name string, file_name string, column_name string, column_sequence int, " + \
        ", ".join(f"{f} string" for f in rl.FLAGS)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def _row(file_name, column_name, seq, **flags):
    r = {"source_id": 1, "source_name": " Larkspur ", "file_name": file_name, "column_name": column_name,
         "column_sequence": seq}
    r.update(flags)
    return r


def test_flags_parse_yes_like_text_only(spark):
    rows = [_row("T", "a", 1, is_mandatory=v) for v in ("Yes", "Y", " TRUE", "1", "No", "0", "false", "", None)]
    got = [r["is_mandatory"] for r in rl.normalize_rule_flags(_rules(spark, rows)).collect()]
    assert sorted(got) == sorted([True] * 4 + [False] * 5)


def test_latest_edit_wins_and_ties_go_to_yes(spark):
    rules = _rules(spark, [_row(" Stock ", " product_name  ", 1, is_unique="No")])
    edits = spark.createDataFrame([
        ("Larkspur", "stock", "product_name", "is_unique", "No", datetime(2024, 1, 1)),
        ("Larkspur", "STOCK", "product_name", "is_unique", "Yes", datetime(2024, 1, 2)),
        ("Larkspur", "stock", "product_name", "is_unique", "No", datetime(2024, 1, 2)),
        ("Larkspur", "stock", "missing_col", "is_unique", "Yes", datetime(2024, 1, 3)),
        ("Larkspur", "stock", "product_name", "not_a_field", "Yes", datetime(2024, 1, 3)),
    ], "source_name string, file_name string, column_name string, field string, new_value string, edited_at timestamp")
    out = rl.apply_catalog_edits(rules, edits).collect()
    assert len(out) == 1
    assert out[0]["column_name"] == "product_name" and out[0]["file_name"] == "Stock"
    assert out[0]["is_unique"] is True
    unmatched = {(r["column_name"], r["field"]) for r in rl.unmatched_edits(rules, edits).collect()}
    assert unmatched == {("missing_col", "is_unique"), ("product_name", "not_a_field")}


def test_flagged_lists_match_flagged_columns(spark):
    rows = [_row("stock", "b", 2, is_unique="Y"), _row("stock", "a", 5, is_unique="Y"),
            _row("STOCK", "a", 1, sensitive="Yes"), _row("stock", "ghost", 3, is_unique="1"),
            _row("other", "a", 1, is_unique="Y")]
    rules = rl.apply_catalog_edits(_rules(spark, rows), spark.createDataFrame(
        [], "source_name string, file_name string, column_name string, field string, new_value string, "
            "edited_at timestamp"))
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    headers = rl.headers_df(spark, [Dataset("stock", df)])
    table = {(r["check_type"], r["column_name"]): r["ord"] for r in rl.flagged_columns(rules, headers).collect()}
    assert table == {("unique", "b"): 1, ("unique", "a"): 2, ("sensitive", "a"): 1}
    assert flagged_lists(rules, headers) == {"stock": {"unique": ["b", "a"], "sensitive": ["a"]}}
