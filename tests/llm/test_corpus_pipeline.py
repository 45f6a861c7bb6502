"""Stages of the corpus pipeline on small tables. All texts are made up for these tests."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("label", [None, "en"])
def test_texts_with_letters_stay_with_and_without_labels(spark, scratch, label):
    texts = ["plain words", None, "", "12 !", "中文"]
    docs = spark.createDataFrame([(n, t, label) for n, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 4]
