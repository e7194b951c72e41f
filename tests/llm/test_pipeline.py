"""The stages on small made-up documents: what must go goes, clean documents stay."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose


def test_stages(spark, tmp_path):
    passage = prose(77, 20, 900)
    clean = [prose(i, 120, 4000) for i in range(60)]
    toxic = [prose(100 + i, 60, 4000) + " scum idiot" for i in range(40)]
    texts = clean + toxic + [clean[0], clean[1] + " x", prose(300, 50, 4000) + " " + passage] + odd_texts()
    base = str(tmp_path)
    documents(spark, texts).write.parquet(os.path.join(base, "documents.parquet"))
    labels = [(i, 1, int(60 <= i < 100)) for i in range(0, 100) if i % 4]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(base, "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(os.path.join(base, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, base)
        assert out.columns == docs.columns
        kept.append({r.doc_id for r in out.select("doc_id").collect()})
        docs = out
    everything = set(range(len(texts)))
    assert kept[0] == everything - set(range(60, 100))
    assert set(range(60)) <= kept[1] and 100 not in kept[1]
    assert kept[1] - kept[2] == {102}
    result = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in result.collect()} == kept[2]
    assert result.agg({"n_tokens": "sum"}).first()[0] == result.selectExpr("sum(size(token_ids))").first()[0]
