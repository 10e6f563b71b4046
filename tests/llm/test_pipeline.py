"""The stages on a small table: what each drops, changes and keeps."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        kept = docs.count()
        assert 0.5 * left < kept <= left, (name, left, kept)
        assert kept == docs.select("doc_id").distinct().count()
        left = kept
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert last.where("restored").count() == left


def test_odd_and_empty_tables(spark, odd, tmp_path):
    assert corpus_pipeline.run(spark, odd).count() > 0
    spark.read.parquet(f"{odd}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{odd}/benchmark.parquet").where("false").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
