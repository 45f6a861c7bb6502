"""Remark normalisation matches a brute-force Python version on the odd rows,
including made-up tricky remarks built here."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

from ordermart.plans import analytics
from ordermart.sources.tables import Sources
from tests.conftest import sf_dir

_BLANKS = re.compile(r"[\s   -     　]+")


def brute(remark):
    if remark is None or remark.strip(" ") == "":
        return None
    text = _BLANKS.sub(" ", unicodedata.normalize("NFKC", remark).lower()).strip(" ")
    if text == "":
        return None
    return text if len(text) <= analytics.REMARK_MAX_CHARS else "<long>"


def test_remark_counts_match_brute_force(spark):
    orders = Sources(spark, sf_dir("odd")).orders
    expected = defaultdict(set)
    for r in orders.distinct().collect():
        norm = brute(r.remark)
        if norm is not None:
            expected[(r.day_id, None if norm == "<long>" else norm)].add(r.order_id)
    got = {(r.day_id, r.remark): r.orders for r in analytics.remark_request_counts(orders).collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def test_case_and_blanks_never_split_a_group(spark):
    # Made-up remarks: full-width letters, tabs, padding, mixed case.
    rows = [
        (1, "  Less   SALT ", "20231001"),
        (2, "less\tsalt", "20231001"),
        (3, "ＬＥＳＳ　ｓａｌｔ", "20231001"),
        (4, "   ", "20231001"),
        (5, None, "20231001"),
        (6, "x" * 300, "20231001"),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, remark string, day_id string")
    got = {(r.day_id, r.remark): r.orders for r in analytics.remark_request_counts(df).collect()}
    assert got == {("20231001", "less salt"): 3, ("20231001", None): 1}
