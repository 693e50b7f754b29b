"""Stages of the pipeline on made-up documents."""

import corpus_pipeline


def test_documents_without_any_language_label_stay(spark):
    texts = ["plain words", "日本語", "12 34 !!", "", None]
    docs = spark.createDataFrame([(number, text, None) for number, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {0, 1}
