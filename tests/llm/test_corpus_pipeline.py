"""The corpus pipeline over a small made-up folder of tables."""

from __future__ import annotations

import corpus_pipeline

from .conftest import prose


def test_stages_keep_clean_documents(spark, tmp_path):
    item = prose(70, 40)
    rows = [(i, prose(i, 80), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(100, rows[0][1], "en", "a", 0), (101, f"{prose(5000, 50)} {item}", "en", "a", 0), (102, None, "en", "a", 0), (103, "12 !", None, None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(40))
    assert kept == [clean | {100, 101}, clean | {101}, clean]
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert {r.doc_id for r in out.collect()} <= clean
