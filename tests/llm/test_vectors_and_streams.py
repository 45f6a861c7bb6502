"""Whitening, hard negatives and streaming BPE against brute force, on rows built here.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm import bpe_stream, hard_negatives, jobs, whitening

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
VECTORS = "vec_id long, embedding array<float>, label int, id string, windows int, at string"
rnd = random.Random(8)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_streamed_ids_equal_those_of_the_library(library):
    short = bpe_stream.StreamingTokenizer(VOCABULARY, feed=40)
    letters = bpe_stream.byte_letters()
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = [*json.load(file)["model"]["vocab"]]
    tokens = [bytes(letters[c] for c in t).decode(errors="ignore") for t in vocabulary]
    words = [t for t in tokens if t.isalpha()]
    signs = ["'", "''", "'s", "'re", "ll", " ", "  ", "\n", "the", "12", "!", "é", "中", "́", "😀", "<|endoftext|>", "<|endof"]
    assert sorted(letters.values()) == [*range(256)]
    for parts in (signs, words, tokens):
        for _ in range(100):
            text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 120)))
            ids = library.encode(text, add_special_tokens=False).ids
            assert short.encode(text).tolist() == ids
            assert short.decode(np.array(ids, "<u4")) == text
    for _ in range(300):  # broken characters and unknown ids
        ids = [rnd.randrange(50_300) for _ in range(20)]
        assert short.decode(np.array(ids, "<u4")) == library.decode(ids, skip_special_tokens=False)


def test_special_strings_can_be_ordinary_text():
    plain = bpe_stream.StreamingTokenizer(VOCABULARY, special=False)
    assert 50256 not in plain.encode("a<|endoftext|>") and plain.decode(plain.encode("a<|endoftext|>")) == "a<|endoftext|>"


def test_tokens_leave_before_a_text_without_spaces_ends():
    tokenizer, longest = bpe_stream.StreamingTokenizer(VOCABULARY), 0
    fed = left = 0

    def parts():
        nonlocal fed, longest
        for _ in range(200):
            longest = max(longest, fed - left)
            fed += 500
            yield "".join(rnd.choice("abcdefgh") for _ in range(500))

    for ids in tokenizer.encode_stream(parts()):
        left += len(tokenizer.decode(ids))
    assert left == fed == 100_000 and longest < tokenizer.lookahead + 500 + 64


def test_lookahead_follows_chains_of_earlier_merges():
    assert bpe_stream.sufficient_lookahead([]) == 0
    assert bpe_stream.sufficient_lookahead([("a", "b")]) == 1
    assert bpe_stream.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert bpe_stream.sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1


def test_digests_of_streamed_documents(spark, scratch, library):
    folder = f"{scratch}/{uuid4().hex}"
    texts = [None, "", "two  words's\n", "中文 é" * 900, "a<|endoftext|>b", "x" * 30_000]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r["doc_id"]: r for r in jobs.streamed_round_trip(spark, folder).collect()}
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[n]["n_tokens"] == len(ids)
        assert found[n]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[n]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def vectors(spark, points, labels):
    rows = [(n, [float(c) for c in p], int(k), "x", 1, "y") for n, (p, k) in enumerate(zip(points, labels, strict=True))]
    odd = [(5000, None, 1), (5050, [float("nan")] * 6, 1), (5100, [None, *[1.0] * 5], 2), (5150, [1.0], 3), (5200, [2.0] * 6, None), (None, [9.0] * 6, 1)]
    return spark.createDataFrame(rows + [(*r, "x", 1, "y") for r in odd], VECTORS)


def test_whitened_vectors_equal_an_eigendecomposition(spark, scratch):
    points = np.random.default_rng(4).normal(size=(400, 6)).astype(np.float32)
    points[:, 2] = points[:, 0] / 2 + points[:, 1]
    points[50:90] = points[7]  # copies count once
    points[95] = 0
    folder = f"{scratch}/{uuid4().hex}"
    rows = vectors(spark, points, np.zeros(400)).where("vec_id IS NOT NULL AND label IS NOT NULL")
    rows.write.parquet(f"{folder}/embeddings.parquet")
    whole = np.floor(256 * points.astype(float)).astype(np.int64)
    different = np.unique(whole, axis=0)
    count, sums = len(different), different.sum(0)
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    order = np.argsort(-values)[:4]
    expected = np.abs((whole - sums / count) @ axes[:, order] / np.sqrt(values[order]))
    found = jobs.whitened_vectors(spark, folder).collect()
    assert len(found) == 400 * 4
    for row in found:
        n, k = row["vec_id"], row["component"] - 1
        assert row["n"] == count and row["deviation"] == ((count * whole[n] - sums) ** 2).sum()
        assert abs(row["whitened"]) == pytest.approx(expected[n, k], abs=1e-9)
        assert row["explained"] == pytest.approx(values[order[k]] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9


@pytest.mark.parametrize(("points", "kept"), [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 1), ([[0.0, 1.0], [1.0, 0.0], [2.0, 2.0]], 2)])
def test_only_directions_that_vary_have_components(spark, points, kept):
    rows = spark.createDataFrame([(p,) for p in points], "v array<double>")
    model = whitening.fit_whitening(rows, "v")
    assert len(model.components) == kept
    assert [len(r[0]) for r in rows.select(model.whitened(F.col("v"))).collect()] == [kept] * len(points)


def expected_negatives(points, labels):
    scores, ids = points @ points.T, np.arange(len(points))
    for a in range(0, len(points), 50):
        order = np.lexsort((ids, -scores[a]))
        same = [p for p in order if p != a and labels[p] == labels[a]][:5]
        for p in same:
            fit = [n for n in order if labels[n] != labels[a] and 50 * scores[a, p] <= 100 * scores[a, n] <= 95 * scores[a, p]]
            yield from ((a, p, k + 1, n, scores[a, p], scores[a, n]) for k, n in enumerate(fit[:3]))


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(6)
    clusters = draw.normal(size=(12, 6)) * 20
    points = np.round(clusters[draw.integers(0, 12, 1500)] + draw.normal(size=(1500, 6))).astype(np.int64)
    points[300:800] = points[0]  # a third of all rows are copies
    points[850], labels = 0, draw.integers(0, 3, 1500)
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "SAMPLE_BYTES", 8 * 6 * 200)
    found = hard_negatives.mine_hard_negatives(vectors(spark, points, labels), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected_negatives(points, labels))
    assert hard_negatives.mine_hard_negatives(vectors(spark, [], []).limit(0), F.lit(True)).count() == 0


def test_cover_tree_skips_rows_outside_the_window():
    draw = np.random.default_rng(9)
    centres = np.eye(6) * 100
    points = np.repeat(centres, 200, axis=0) + draw.normal(size=(1200, 6))
    tree = hard_negatives.CoverTree(points, np.arange(1200), np.zeros(1200, int), float(np.linalg.norm(points, axis=1).max()))
    scored = []
    tree._points = type("Rows", (), {"__getitem__": lambda self, rows: scored.extend(rows.tolist()) or points[rows]})()
    (found,) = tree.search(centres[2], -1, 0, True, [(-np.inf, np.inf)], 5)
    assert [n for _, n in found] == np.argsort(-points @ centres[2], kind="stable")[:5].tolist()
    assert set(scored) <= set(range(400, 600))
