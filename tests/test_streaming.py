"""Streams over a folder that grows between runs: restarts neither lose nor repeat updates."""

import os
import tempfile
from datetime import datetime

from dqforge.streaming import dispense as sd

def test_harvest_stream_appends_each_fetch_once(spark):
    from dqforge.streaming import pages as sp

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    schema = "page_id long, url string, html string, fetched_at timestamp"
    page = "<h1>Zorxi</h1><div class='drug-subtitle'><b>Generic name:</b><a>zorx</a></div>"  # made-up page
    rows_a = [(1, "https://site.example/p/drug/zorxi.html", page, datetime(2024, 1, 1)),
              (2, "https://site.example/p/list/a.html", page, datetime(2024, 1, 1)),
              (3, "https://site.example/p/drug/gone.html", None, datetime(2024, 1, 1))]
    spark.createDataFrame(rows_a, schema).coalesce(1).write.parquet(os.path.join(src, "a"))
    frame_schema = spark.read.parquet(os.path.join(src, "a")).schema

    def run():
        stream = sd.read_stream(spark, os.path.join(src, "*", "*.parquet"), frame_schema)
        sd.run_available(sp.detail_records(stream).writeStream.format("parquet").option("path", out)
                         .outputMode("append"), ck)
        return sorted((r["page_id"], r["drug_name"], r["generic_name"]) for r in spark.read.parquet(out).collect())

    assert run() == [(1, "Zorxi", "zorx")]
    spark.createDataFrame([(4, rows_a[0][1], page, datetime(2024, 2, 1))], schema).coalesce(1) \
        .write.parquet(os.path.join(src, "b"))
    assert run() == [(1, "Zorxi", "zorx"), (4, "Zorxi", "zorx")]
    assert run() == [(1, "Zorxi", "zorx"), (4, "Zorxi", "zorx")]
