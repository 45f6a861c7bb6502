"""Streaming jobs give the batch answer whatever the batch split, arrival
order or restarts: files arrive in shuffled order, one per micro-batch, and
the query is stopped and restarted half-way."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from ordermart.sources.sinks import Warehouse
from ordermart.streaming import jobs, streaming_sql
from tests.conftest import sf_dir
from tests.oracle import assert_same

FEEDS = ["raw_orders", "raw_deliveries", "raw_platform_promotions", "raw_merchant_promotions",
         "raw_delivery_events"]
LOOKUPS = ["promotion_types"]


def _split(table, parts: int, seed: int):
    rows = list(range(table.num_rows))
    random.Random(seed).shuffle(rows)
    chunks = [sorted(rows[i::parts]) for i in range(parts)]
    return [table.take(c) for c in chunks]


@pytest.fixture()
def landing(tmp_path):
    """A landing folder fed in two waves; returns (folder, second_wave)."""
    src = sf_dir("odd")
    folder = tmp_path / "landing"
    folder.mkdir()
    later = []
    for name in FEEDS:
        pieces = _split(pq.read_table(os.path.join(src, f"{name}.parquet")), 4, seed=len(name))
        for i, piece in enumerate(pieces):
            path = folder / f"{name}-{i:03d}.parquet"
            if i < 2:
                pq.write_table(piece, path)
            else:
                later.append((piece, path))
    for name in LOOKUPS:
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), folder / f"{name}.parquet")
    return str(folder), later


def _run_twice(spark, landing, job, name):
    folder, later = landing
    wh = Warehouse(spark, f"stream_{name}", os.path.join(folder, "..", f"wh_{name}"))
    job(spark, folder, wh, max_files_per_trigger=1)
    for piece, path in later:
        pq.write_table(piece, path)
    return job(spark, folder, wh, max_files_per_trigger=1)


CASES = {
    "landing": (jobs.orders_stream_landing, streaming_sql.ORDERS_STREAM_LANDING_SQL),
    "order_state": (jobs.streaming_order_state, streaming_sql.STREAMING_ORDER_STATE_SQL),
    "merchant_day_counts": (jobs.streaming_merchant_day_counts, streaming_sql.STREAMING_MERCHANT_DAY_COUNTS_SQL),
    "city_windows": (jobs.streaming_city_hourly_windows, streaming_sql.STREAMING_CITY_HOURLY_WINDOWS_SQL),
    "first_purchases": (jobs.streaming_first_purchase_alerts, streaming_sql.STREAMING_FIRST_PURCHASE_ALERTS_SQL),
    "order_delivery": (jobs.streaming_order_delivery_join, streaming_sql.STREAMING_ORDER_DELIVERY_JOIN_SQL),
    "stuck_pickups": (jobs.streaming_stuck_pickups, streaming_sql.STREAMING_STUCK_PICKUPS_SQL),
    "subsidies": (jobs.streaming_order_subsidies, streaming_sql.STREAMING_ORDER_SUBSIDIES_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_stream_equals_batch_after_restart(spark, landing, case):
    job, sql = CASES[case]
    result = _run_twice(spark, landing, job, case)
    assert_same(result, sql, sf_dir("odd"))


def test_first_purchase_alerts_once_per_user(spark, landing):
    folder, _ = landing
    _run_twice(spark, landing, jobs.streaming_first_purchase_alerts, "alerts")
    wh = Warehouse(spark, "stream_alerts", os.path.join(folder, "..", "wh_alerts"))
    alerts = wh.read("first_purchase_alerts")
    users = alerts.select("user_id").distinct().count()
    assert alerts.count() == users
    assert users == wh.read("first_purchases_stream").count()


REPLAY_CASES = ["landing", "order_state", "merchant_day_counts", "order_delivery"]


@pytest.mark.parametrize("case", REPLAY_CASES)
def test_replayed_batch_changes_nothing(spark, landing, case):
    """A crash after a batch wrote its rows but before its commit was recorded
    makes Spark replay that batch on restart; the tables must not change."""
    from ordermart.streaming.sources import checkpoint_location

    job, sql = CASES[case]
    folder, _ = landing
    result = _run_twice(spark, landing, job, f"replay_{case}")
    before = sorted(tuple(map(str, r)) for r in result.collect())
    wh = Warehouse(spark, f"stream_replay_{case}", os.path.join(folder, "..", f"wh_replay_{case}"))
    name = {
        "landing": "orders_stream",
        "order_state": "order_state_stream",
        "merchant_day_counts": "merchant_day_counts_stream",
        "order_delivery": "order_delivery_stream",
    }[case]
    commits = os.path.join(checkpoint_location(spark, wh.database, wh.root, name).removeprefix("file:"), "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # Simulate the crash: forget that the last batch was committed (the
    # commit record and its checksum file).
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = job(spark, folder, wh, max_files_per_trigger=1)
    assert sorted(tuple(map(str, r)) for r in again.collect()) == before
    assert_same(again, sql, sf_dir("odd"))
