import zlib

from pyspark.sql import functions as F

from dqforge.llm import sharding


def test_shards_follow_their_weights_and_grow_only_into_the_new_one(spark):
    ids = spark.range(40_000).select("id", sharding.shard_of("id", [1, 2, 0, 1]).alias("old"),
                                     sharding.shard_of("id", [1, 2, 0, 1, 4]).alias("new"))
    counts = {r.old: r["count"] for r in ids.groupBy("old").count().collect()}
    assert set(counts) == {0, 1, 3}
    assert abs(counts[1] - 20_000) < 600 and abs(counts[0] - 10_000) < 600
    assert ids.where("new <> old AND new <> 4").count() == 0
    assert abs(ids.where("new = 4").count() - 20_000) < 600


def test_all_documents_get_a_slot(spark, tmp_path):
    rows = [(i, f"é text {i}", "s") for i in range(3000)] + [(7, "again", "s"), (7, "again", "s"), (None, None, "s"), (9001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.shard_documents(spark, str(tmp_path)).collect()
    want = sorted((i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == want
    slots = {}
    for r in found:
        assert r.grown_shard in (r.shard, 8)
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long").withColumn("shard", F.lit(0))
    assert sharding.with_slots(rows, ["doc_id"]).columns == ["doc_id", "shard", "slot"]
    assert sharding.with_slots(rows, ["doc_id"]).count() == 0
