"""Corpus operators on tables without rows and on columns named like the operators' own."""

from __future__ import annotations

import os
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from ordermart.llm import bpe, decontaminate, neighbours, passages, secret_scan, simhash, token_files

CLASHING = ("id", "found", "spans", "component_id", "fingerprint", "hash", "key", "start", "end", "n", "blob", "item", "words")
BENCHMARK = "item_id string, text string"


@pytest.fixture(params=["empty", "clashing"])
def docs(request, spark):
    # Made up for the tests: a missing text, an empty one, and two copies.
    texts = [None, "", "one two three four", "one two three four"] if request.param == "clashing" else []
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.withColumns({name: F.lit("x") for name in CLASHING}) if texts else df


def _ids(df, column="doc_id"):
    return sorted(r[0] for r in df.select(column).collect())


def test_operators_return_every_document(spark, scratch, docs):
    expected = _ids(docs)
    items = spark.createDataFrame([("a", "five six"), (None, None)], BENCHMARK)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    results = {
        "near duplicates": simhash.near_duplicates(docs),
        "secrets": secret_scan.find_secrets(docs, f"{scratch}/ledger-{uuid4().hex}"),
        "masked": secret_scan.mask_secrets(docs, f"{scratch}/ledger-{uuid4().hex}"),
        "benchmark": decontaminate.match_benchmark(docs, items),
        "clean": decontaminate.remove_contaminated(docs, items.limit(0)),
        "passages": passages.remove_repeated_passages(docs),
        "tokens": bpe.tokenize(docs, ranks),
    }
    assert {name: _ids(df) for name, df in results.items()} == dict.fromkeys(results, expected)
    kept = simhash.keep_first_of_group(docs)
    assert kept.columns == docs.columns and _ids(kept) == [i for i in expected if i in (0, 2)]


def test_token_files_hold_every_document(spark, scratch, docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{scratch}/tokens-{uuid4().hex}"
    token_files.write_token_files(token_files.encode_texts(docs, vocabulary, end_id=2), folder)
    assert _ids(token_files.read_token_files(spark, folder), "id") == _ids(docs)


def test_no_vectors_have_no_neighbours(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).count() == 0
