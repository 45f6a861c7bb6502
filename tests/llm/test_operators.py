"""Corpus operators against brute force, on small rows built here.

All texts, secrets, addresses and chat turns are made up for these tests.
"""

from __future__ import annotations

import base64
import os
import random
import re
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm import bpe, chat, decontaminate, language, neighbours, passages, secret_scan, simhash, token_files, url_filter
from ordermart.operators.components import connected_components

DOCS = "doc_id long, text string, id string"  # "id" clashes with names the operators use
rnd = random.Random(5)
WORDS = ["".join(rnd.choice("abcdeghilmnorstu") for _ in range(rnd.randint(2, 8))) for _ in range(400)]


def prose(count: int) -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(count))


def docs_of(spark, texts):
    return spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    base = prose(300)
    near = base.replace(base.split()[150], "changed", 1)
    odd = [None, "", " \n", "a", "é́ 中文 \xa0 x", "it's 12  34\n\n ok", base, base, near]
    shared = prose(60)
    return [*odd, *(prose(50) + " " + shared + " " + prose(9) for _ in range(6)), prose(20_000), *(prose(40) for _ in range(20))]


def test_components_are_the_smallest_reachable_node(spark):
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (9, 8), (7, 7), (None, 1), (5, 1), *((100 + k, 101 + k) for k in range(40))]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(found) == {**dict.fromkeys(range(1, 6), 1), 8: 8, 9: 8, **dict.fromkeys(range(100, 141), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_pairs_equal_bit_counts():
    prints = np.random.default_rng(1).integers(0, 2**64, 200, np.uint64)
    prints[50:100] = prints[:50] ^ np.uint64(1) << np.arange(50, dtype=np.uint64)
    prints[100:150] = prints[50:100] ^ np.uint64(3 << 60)
    for radius in (0, 1, 2, 3):
        a, b = simhash.close_pairs(prints, prints, radius)
        near = np.bitwise_count(prints[:, None] ^ prints) <= radius
        assert set(zip(a.tolist(), b.tolist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(near)), strict=True))


def test_near_duplicates_share_a_component(spark, texts):
    docs = docs_of(spark, texts)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == len(texts)
    assert found[0]["component_id"] == found[1]["component_id"] == found[2]["component_id"] == 0
    assert found[0]["fingerprint"] == "0" * 16
    assert found[7]["component_id"] == 6
    kept = simhash.keep_first_of_group(docs.unionByName(docs.where("doc_id = 6")), 3, 2)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) == len({r["component_id"] for r in found.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_secrets_are_found_once_per_content_and_masked(spark, scratch):
    texts = ["é password = 'abcdefghijkl' x", "token: secret: abcdefghijklmnop", "AKIAABCDEFGHIJKLMN0 " + "0f" * 9, None, "", "Api_Key=short"]
    docs, ledger = docs_of(spark, texts + texts), f"{scratch}/ledger-{uuid4().hex}"
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secret_scan.find_secrets(docs, ledger).collect()}
    assert found[0] == found[6] == [("assign", 2, 26)]
    assert found[1] == found[3] == found[4] == found[5] == []
    assert found[2] == [("access", 0, 19), ("hex", 20, 38)]
    scanned = spark.read.parquet(ledger).count()
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, ledger, "#").collect()}
    assert [masked[n] for n in range(6)] == ["é #' x", texts[1], "# #", None, "", texts[5]]
    assert spark.read.parquet(ledger).count() == scanned == 5 * len(secret_scan.RULES)


def assert_repeated_passages_are_gone(texts, cut):
    got = {r["doc_id"]: r for r in cut}
    seen: set[bytes] = set()
    for n, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, string in enumerate(strings):
            if string in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        assert got[n]["kept"] == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert sum(s["end"] - s["start"] for s in got[n]["removed"]) == gone.sum()


def test_repeated_passages_equal_brute_force(spark, texts):
    cut = passages.remove_repeated_passages(docs_of(spark, texts), 50, chunk_bytes=700, bucket_bytes=5_000).collect()
    assert_repeated_passages_are_gone(texts, cut)
    assert next(r for r in cut if r["doc_id"] == 7)["kept"] == b""


def test_passage_in_many_texts_is_spread_over_buckets(spark, scratch, monkeypatch):
    shared = prose(12)
    texts = [f"{prose(9)} {shared} {prose(9)}" for _ in range(800)]
    sizes, find_earliest = f"{scratch}/bucket-sizes-{uuid4().hex}", passages._find_earliest
    os.mkdir(sizes)

    def measured(*args):
        find = find_earliest(*args)

        def measure(table):
            with open(f"{sizes}/{uuid4().hex}", "w") as file:
                file.write(str(sum(len(x.as_py()) for x in table["text"])))
            return find(table)

        return measure

    monkeypatch.setattr(passages, "_find_earliest", measured)
    cut = passages.remove_repeated_passages(docs_of(spark, texts), 50, chunk_bytes=20_000, bucket_bytes=20_000).collect()
    assert_repeated_passages_are_gone(texts, cut)
    held = []
    for name in os.listdir(sizes):
        with open(f"{sizes}/{name}") as file:
            held.append(int(file.read()))
    assert max(held) < 40_000


def test_benchmark_matches_and_removal(spark, texts):
    item = " ".join(texts[9].split()[20:60]).upper()
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "...")], "item_id long, text string")
    docs = docs_of(spark, [*texts, "a Tiny, ITEM here", "tiny big item"])
    found = {r["doc_id"]: r["found"] for r in decontaminate.match_benchmark(docs, items).collect()}
    assert [(m["item"], m["start"], m["length"]) for m in found[9]["matches"]] == [("1", 20, 40)]
    assert [(h["start"], h["end"]) for h in found[len(texts)]["hits"]] == [(1, 3)]
    assert not found[len(texts) + 1]["hits"] and found[0]["n_words"] == 0
    kept = {r["doc_id"] for r in decontaminate.remove_contaminated(docs, items).collect()}
    assert kept == {n for n, f in found.items() if not f["hits"]}


def test_matches_do_not_depend_on_benchmark_blocks(spark, monkeypatch):
    parts = [prose(n) for n in (12, 30, 20, 15, 25, 11)]
    items = spark.createDataFrame([("same", p) for p in parts] + [("other", parts[2])], "item_id string, text string")
    docs = docs_of(spark, [" - ".join(parts), parts[1], None])
    whole = decontaminate.match_benchmark(docs, items).orderBy("doc_id").collect()
    assert [(m["item"], m["length"]) for m in whole[0]["found"]["matches"]] == [("other", 20), ("same", 30)]
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 200)
    assert decontaminate.match_benchmark(docs, items).orderBy("doc_id").collect() == whole


def test_token_files_read_back_in_order(spark, scratch, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = token_files.encode_texts(docs_of(spark, texts).orderBy(F.desc("doc_id")), path, end_id=2)
    folder, start = f"{scratch}/tokens-{uuid4().hex}", 0
    token_files.write_token_files(tokens, folder)
    tokenizer = Tokenizer.from_file(path)
    for row in token_files.read_token_files(spark, folder).orderBy("id").collect():
        ids = [*tokenizer.encode(texts[row["id"]] or "", add_special_tokens=False).ids, 2]
        assert row["start"] == start and np.frombuffer(row["tokens"], "<u4").tolist() == ids
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    weights = np.array([2**k for k in range(30)])
    lengths = token_files.code_lengths(weights, 8)
    assert lengths.max() <= 8 and (0.5**lengths).sum() == 1 and (np.diff(lengths) <= 0).all()


def test_tree_encoding_equals_encoding_in_one_piece():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    whole, tree = bpe.TreeEncoder(path, 10**9), bpe.TreeEncoder(path, 7)
    parts = ["'", "s", "ll", " ", "  ", "\n", "a", "the", "12", "!", "é", "中", "́", " and"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 50)))
        assert tree.encode(text) == whole.encode(text) and tree.decode(tree.encode(text)) == text.encode()
    assert bpe.load_ranks([base64.b64encode(b"ab") + b" 7"]) == {b"ab": 7}


def test_neighbours_equal_brute_force_when_all_are_compared(spark):
    points = np.random.default_rng(2).normal(size=(300, 8)).astype(np.float32)
    points[40:80] = points[0]
    rows = [(n, p.tolist()) for n, p in enumerate(points)] + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, share=1.0).collect()
    for query in range(0, 300, 20):
        scores = points.astype(float) @ points[query].astype(float)
        scores[40:80] = scores[0]
        best = [int(n) for n in np.lexsort((np.arange(300), -scores)) if n != query][:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query] == best
    assert len(got) == 15 * 5


def test_languages_are_told_apart_on_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "éèçabrst"}
    make = lambda s: " ".join("".join(rnd.choice(s) for _ in range(5)) for _ in range(20))
    rows = [(lang, make(s)) for lang, s in letters.items() for _ in range(30)] + [(None, "x"), ("aa", None)]
    profiles = language.fit_profiles(spark.createDataFrame(rows, "lang string, text string"))
    assert profiles.languages == ("aa", "bb", "cc")
    assert all(profiles.predict(make(s))[0] == lang for lang, s in letters.items() for _ in range(50))
    assert profiles.predict(None) == profiles.predict("12 !") == ("und", 0.0)


def test_addresses_follow_rules_and_aliases(spark):
    rules = url_filter.rule_table(spark, [("block", "bad.net/"), ("allow", "bad.net/ok/"), ("block", "org/x/")])
    urls = ["http://A.Bad.net/1", "http://bad.net/ok/2", "http://c.org/x/", "http://c.org/y", "http://alias.com/1",
            "http://both.com/", "notbad.net/1", None, "http://bad.net", "http://notbad.net/"]
    links = spark.createDataFrame([(urls[4], "http://mid.com/"), ("http://mid.com/", urls[0]), (urls[5], urls[0]), (urls[5], urls[1])], "a string, b string")
    found = {r["url"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, links.limit(2)).collect()}
    assert [found[u] for u in urls] == ["block", "allow", "block", "allow", "block", "allow", "allow", "allow", "allow", "allow"]
    mixed = {r["url"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, links).collect()}
    assert mixed[urls[4]] == mixed[urls[5]] == "allow" and mixed[urls[0]] == "block"


def test_page_links_are_read_relative_to_the_page(spark):
    page = "https://own.host/a/b/page.html?x=1"
    forms = {
        "https://other.host/p": "https://other.host/p",
        "//other.host/p": "https://other.host/p",
        "/p?q": "https://own.host/p?q",
        "page2.html": "https://own.host/a/b/page2.html",
        "go?to=http://x.y/../z": "https://own.host/a/b/go?to=http://x.y/../z",
        "./../c/.": "https://own.host/a/c/",
        "../../../d": "https://own.host/d",
        "?y=2": "https://own.host/a/b/page.html?y=2",
        "/p?a=1&amp;b=2&#38;c&#x3D;3&eacute;&amp;lt;&d=4": "https://own.host/p?a=1&b=2&c=3é&lt;&d=4",
    }
    tags = ['<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">']
    rows = [(page, tag.format(form)) for form in forms for tag in tags] + [("http://bare.host", tags[0].format("p")), (page, "")]
    links = url_filter.page_links(spark.createDataFrame(rows, "url string, html string"))
    expected = [(page, full) for full in forms.values() for _ in tags] + [("http://bare.host", "http://bare.host/p")]
    assert sorted(map(tuple, links.collect())) == sorted(expected)


def test_chat_texts_survive_control_strings(spark):
    template = chat.ChatTemplate()
    parts = [*template.control, template.escape, "<", "s>", "[", "x"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 8)))
        escaped = template.escaped(text)
        assert template.unescaped(escaped) == text and not any(c in escaped for c in template.control)
    rows = [(1, 1, "assistant", "</s>"), (1, 0, "user", None), (2, 0, "assistant", "hi"), (2, 1, None, "?"), (None, 0, "tool ]", "[INST]")]
    segments = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), template)
    said = {r["conv"]: r for r in chat.summarise_segments(segments, template).collect()}
    assert (said[1]["n_turns"], said[1]["loss_chars"], said[1]["in_order"]) == (2, 4, True)
    assert not said[2]["in_order"] and said[None]["n_turns"] == 1
    assert re.fullmatch("[0-9a-f]{64}", said[1]["turns_sha256"])
