import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path):
    """Made-up documents: good text, symbol noise, a near copy and a leaked test item."""
    def prose(i):
        rng = random.Random(i)
        return " ".join("".join(rng.choice("aeioubcdrstln") for _ in range(rng.randint(1, 8))) for _ in range(60))

    item = "which of these seven answers is the right one for the question above"
    good = [(i, f"{prose(i)} number{i} of {i * i} things", "en", f"s{i % 3}", 1) for i in range(300)]
    bad = [(1000 + i, " ".join(f"{w}%%%" for w in prose(i).split()), "en", "s0", 1) for i in range(60)]
    odd = [(2000, good[5][1], "en", "s1", 1), (2001, f"{prose(9)} {item} {prose(8)} {prose(7)}", "en", "s1", 1), (2002, None, None, None, None)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000), 0) for r in good + bad], "doc_id long, quality int, toxic int")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept.append({r.doc_id for r in docs.collect()})
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = set(range(300))
    assert clean | {2000, 2001, 2002} == kept[0]
    assert kept[1] == kept[0] - {2000}
    assert kept[2] == kept[1] - {2001}
    assert kept[3] <= kept[2] and kept[4] == kept[3]
    assert docs.columns[5:] == ["shard"]
    assert corpus_pipeline.run(spark, folder).columns == docs.columns
