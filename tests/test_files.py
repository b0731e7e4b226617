"""Round trips of dictionary JSON, link lists and catalog CSV through files, and folder listing."""

import os
import tempfile

from pyspark.sql import functions as F

from dqforge.operators import rules as rl
from dqforge.sources import files as fl


def test_dictionary_json_round_trip(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("Celsta", "toglyteine", None), (None, "x", "Cancer immunotherapy (anti-cancer)"), ("A & B", None, None)]
    df = spark.createDataFrame(rows, "drug_name string, generic_name string, drug_class string")
    fl.write_dictionary_json(df, f"{out}/dict")
    fl.write_dictionary_json(df.where(F.col("drug_name") == "Celsta"), f"{out}/dict")
    got = [tuple(r) for r in fl.read_dictionary_json(spark, f"{out}/dict", multi_line=False).collect()]
    assert sorted(got, key=repr) == sorted(rows + [rows[0]], key=repr)
    with open(f"{out}/array.json", "w") as fh:
        fh.write('[{"Drug Name": "Zorxi", "Generic Name": null}, {"Drug Class": "statins"}]')
    arr = [tuple(r) for r in fl.read_dictionary_json(spark, f"{out}/array.json").collect()]
    assert sorted(arr, key=repr) == sorted([("Zorxi", None, None), (None, None, "statins")], key=repr)


def test_link_list_round_trip(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    links = spark.createDataFrame([(i, f"https://site.example/p{i % 3}.html") for i in range(7)], "seq long, link string")
    fl.write_link_list(links, f"{out}/links", "seq")
    got = [r["url"] for r in fl.read_link_list(spark, f"{out}/links").collect()]
    assert sorted(got) == sorted(r["link"] for r in links.collect())


def test_catalog_csv_round_trip_parses_flags(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cat = spark.createDataFrame(
        [(2, "Larkspur", "File", "CSV Files", 1, "patients", "Price ($)", 1, True, "1; 3", "float", True, True,
          False, False, False, None, False, False, False, False, True, False)],
        ", ".join(f"{n} {'int' if n in ('source_id', 'file_id', 'column_sequence') else ('boolean' if n not in ('source_name', 'source_type', 'file_type', 'file_name', 'column_name', 'similar_columns_file_id', 'data_type', 'lookup_column') else 'string')}"
                  for n, _ in fl.CATALOG_HEADERS))
    fl.write_catalog_csv(cat, f"{out}/catalog")
    back = fl.read_catalog_csv(spark, f"{out}/catalog")
    row = back.first()
    assert row["column_name"] == "Price ($)" and row["is_mandatory"] == "Yes" and row["currency"] == "Yes"
    parsed = back.withColumnRenamed("is_default", "default_flag")
    flags = rl.normalize_rule_flags(parsed).first()
    assert flags["is_mandatory"] is True and flags["is_unique"] is False
