"""Corpus jobs against plain Python on small tables. All texts and secrets are made up for these tests."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations
from uuid import uuid4

import pytest
import xxhash

from ordermart.llm import jobs, secret_scan

WORDS = "the quick brown fox jumps over the lazy dog while seven wizards brew dark tea near a frozen lake".split()
ITEMS = [("b", " ".join(WORDS[3:14])), ("a", "Frozen LAKE"), ("none", None), ("blank", " - "), ("also b", " ".join(WORDS[3:14]))]
TEXTS = [
    " ".join(WORDS), " ".join(WORDS).upper() + "!", " ".join(WORDS * 40), " ".join(WORDS[:12]), "near a frozen-lake", "", None, " \t",
    "é token='abcdefghijkl' and api_key: short", "PASSWORD = secret=abcdefghijklmnop", "AKIAABCDEFGHIJKLMN0 " + "0f" * 9,
    "secret: " + "deadbeef" * 3, "secret: " + "deadbeef" * 3, "one two", "one  two", "ß frozen lake ß",
]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    folder = f"{scratch}/corpus-{uuid4().hex}"
    rows = [(i * 3, text, "also here") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, blob string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_secret_findings_and_a_second_run_that_scans_nothing(spark, corpus):
    def expected(text):
        found = []
        for rank, rule in enumerate(secret_scan.RULES):
            for m in re.finditer(rule.pattern, text or ""):
                if len(m[rule.group]) >= rule.least:
                    found.append((m.start(), rank, m.end(), rule.kind))
        places = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        return (*[sum(f[3] == r.kind for f in found) for r in secret_scan.RULES], _digest(places), places)

    right = {i * 3: expected(text) for i, text in enumerate(TEXTS)}
    assert {tuple(r)[0]: tuple(r)[1:] for r in jobs.secret_findings(spark, corpus).collect()} == right
    ledger = secret_scan.ledger_for(spark, corpus)
    scanned = secret_scan.read_ledger(spark, ledger).count()
    assert scanned == len({t or "" for t in TEXTS}) * len(secret_scan.RULES)
    assert {tuple(r)[0]: tuple(r)[1:] for r in jobs.secret_findings(spark, corpus).collect()} == right
    assert secret_scan.read_ledger(spark, ledger).count() == scanned


def test_benchmark_overlap(spark, corpus):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    right = {}
    for i, text in enumerate(TEXTS):
        doc, hit, items = words(text), set(), []
        for item, passage in ITEMS:
            of_item = words(passage)
            width = min(10, len(of_item))
            windows = {tuple(of_item[k : k + width]) for k in range(len(of_item) - width + 1)} if width else set()
            places = [k for k in range(len(doc) - width + 1) if tuple(doc[k : k + width]) in windows]
            hit |= {k + j for k in places for j in range(width)}
            items += [item] * bool(places)
        right[i * 3] = (len(doc), len(hit), len(items), _digest(",".join(sorted(items))), bool(hit))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert {r[0]: tuple(r)[1:] for r in jobs.benchmark_overlap(spark, corpus).select(columns).collect()} == right


def test_near_duplicate_groups(spark, corpus):
    def fingerprint(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i * 3: fingerprint(text) for i, text in enumerate(TEXTS)}
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    found = jobs.near_duplicate_groups(spark, corpus).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, found)) == [(doc, f"{prints[doc]:016x}", group[doc]) for doc in sorted(prints)]
