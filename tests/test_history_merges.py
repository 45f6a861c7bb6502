"""Merging daily deltas one at a time, in any order and with a replayed day,
gives the same state tables as one batch build."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.jobs import history as jobs
from ordermart.plans import history
from ordermart.sources.sinks import Warehouse
from ordermart.sources.tables import Sources
from tests.conftest import sf_dir


def _days(df, n):
    days = sorted(r[0] for r in df.select("day_id").distinct().collect())
    return days[:n]


def _rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def test_order_state_merges_in_any_order(spark, scratch):
    orders = Sources(spark, sf_dir("odd")).orders
    days = _days(orders, 6)
    subset = orders.where(F.col("day_id").isin(days))
    wh = Warehouse(spark, "merge_orders", os.path.join(scratch, "merge-orders"))
    order = days[:]
    random.Random(3).shuffle(order)
    for day in order + [order[1]]:
        jobs.upsert_order_state(wh, "state", subset.where(F.col("day_id") == day))
    merged = wh.read("state", schema=schemas.ORDER_CURRENT_STATE)
    assert _rows(merged) == _rows(history.order_current_state(subset))


def test_user_profile_merges_in_any_order(spark, scratch):
    users = Sources(spark, sf_dir("odd")).users
    days = _days(users, 6)
    subset = users.where(F.col("day_id").isin(days))
    wh = Warehouse(spark, "merge_users", os.path.join(scratch, "merge-users"))
    order = days[:]
    random.Random(5).shuffle(order)
    for day in order + [order[0]]:
        jobs.upsert(wh, "profile", jobs.USER_PROFILE_TABLE, subset.where(F.col("day_id") == day),
                    "user_id", history.merge_user_profile)
    merged = wh.read("profile", schema=jobs.USER_PROFILE)
    assert _rows(merged) == _rows(history.user_latest_profile(subset))


def test_merchant_history_merges_in_any_order(spark, scratch):
    """Made-up merchants: one changes for a single day, one misses days, one lands last with NULLs."""
    shop = {1: "AABAA", 2: "A-A-B", 3: "-ABBA"}
    rows = [
        (poi, None if name == "B" and poi == 3 else name, 1, None, "road", f"2023100{day}")
        for poi, names in shop.items() for day, name in enumerate(names, 1) if name != "-"
    ]
    merchants = spark.createDataFrame(rows, schemas.SOURCES["raw_merchants"])
    wh = Warehouse(spark, "merge_merchants", os.path.join(scratch, "merge-merchants"))
    for days in (["20231005"], ["20231001", "20231002"], ["20231004"], ["20231003"], ["20231002"]):
        jobs.merge_merchant_days(wh, merchants.where(F.col("day_id").isin(days)), buckets=2)
    merged = wh.read("merchant_attribute_history", schema=jobs.MERCHANT_HISTORY)
    assert _rows(merged) == _rows(history.merchant_attribute_history(merchants))
    assert merged.where("poi_id = 1").count() == 3
