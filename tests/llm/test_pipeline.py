"""The whole pipeline on a small folder of made-up documents."""

import random

import corpus_pipeline


def test_good_documents_are_packed_once(spark, scratch):
    rng = random.Random(8)
    text = lambda n=80: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))
    good, passage = [text() for _ in range(6)], text(30)
    texts = {i: t for i, t in enumerate(good)}
    texts |= {10: good[0], 11: good[1].upper(), 12: passage + " " + text(60), 13: "too short", 14: None, 15: "again and " * 60}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts.items()], schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (13, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    windows = corpus_pipeline.run(spark, scratch)
    pieces = windows.selectExpr("inline(pieces)").collect()
    assert {p.doc_id for p in pieces} == set(range(6))
    sizes = {p.doc_id: p.doc_tokens for p in pieces}
    assert sum(p.length for p in pieces) == sum(sizes.values())

    # Each stage takes an empty table, and all but the last keep the columns of documents.
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, empty, scratch)
        assert kept.columns == docs.columns and kept.count() == 0
    assert corpus_pipeline.window_packing(spark, empty, scratch).count() == 0
