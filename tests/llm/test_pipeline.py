import os

import corpus_pipeline


def test_stages_hand_documents_on(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test")
        assert docs.columns == columns and docs.count() > 0, name
        if name != "source mix":
            assert docs.count() < before, name
            before = docs.count()
    words = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert words.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_odd_rows(spark, odd_docs, no_docs, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, folder).count() <= 3 * docs.count(), name
