"""The whole pipeline on the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    assert after.columns == ["doc_id", "lang", "source", "n_tokens", "ids", "text"]
    assert after.select("doc_id").distinct().count() == after.count() > 0.7 * before.count()
    assert after.join(before, "doc_id", "left_anti").count() == 0


def test_stages_take_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 150 or doc_id is null")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
