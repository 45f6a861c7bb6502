"""Refresh and backfill laws: day-by-day equals backfill, reruns change
nothing, other days survive, emptied days are cleared, a stopped run resumes
to the same tables, and bad inputs are rejected before any write."""

from __future__ import annotations

import os

import pytest

from ordermart import schemas
from ordermart.jobs import refresh as rf
from ordermart.plans import reports
from ordermart.sources.sinks import Warehouse
from tests.fixtures import MERCHANTS, ORDERS, TERMINAL_LINES, money, write_source

DAYS = ["20180429", "20180430", "20180501"]


@pytest.fixture(scope="module")
def golden(spark, scratch):
    return write_source(spark, os.path.join(scratch, "refresh-source"))


def _wh(spark, scratch, name):
    return Warehouse(spark, name, os.path.join(scratch, "warehouses", name))


def snapshot(wh: Warehouse) -> dict[str, list]:
    out = {}
    for table in rf.REFRESHED_TABLES:
        df = wh.read(table)
        out[table] = sorted(tuple(map(str, r)) for r in df.collect())
    return out


@pytest.fixture(scope="module")
def backfilled(spark, scratch, golden):
    wh = _wh(spark, scratch, "backfill")
    counts = rf.refresh(spark, golden, wh, DAYS[0], DAYS[-1])
    return wh, counts


def test_backfill_counts_per_table_and_day(backfilled):
    wh, counts = backfilled
    got = {(r.table_name, r.day_id): r.row_count for r in counts.collect()}
    assert got[("fact_orders", "20180429")] == 3
    assert got[("fact_orders", "20180430")] == 1
    assert got[("merchant_report", "20180501")] == 2
    assert got[("first_purchases", "20180430")] == 0
    assert {t for t, _ in got} == set(rf.REFRESHED_TABLES)


def test_day_by_day_equals_backfill(spark, scratch, golden, backfilled):
    wh = _wh(spark, scratch, "daily")
    for day in DAYS:
        rf.refresh(spark, golden, wh, day, day)
    assert snapshot(wh) == snapshot(backfilled[0])


def test_rerun_changes_nothing(spark, golden, backfilled):
    wh, _ = backfilled
    before = snapshot(wh)
    rf.refresh(spark, golden, wh, DAYS[0], DAYS[-1])
    assert snapshot(wh) == before


def test_other_days_survive_and_emptied_day_is_cleared(spark, scratch, golden):
    wh = _wh(spark, scratch, "emptied")
    rf.refresh(spark, golden, wh, DAYS[0], DAYS[-1])
    before = snapshot(wh)
    without_monday = write_source(
        spark,
        os.path.join(scratch, "refresh-source-no-monday"),
        raw_orders=[tuple(money(v) if i == 5 else v for i, v in enumerate(r)) for r in ORDERS if r[-1] != "20180430"],
    )
    counts = {(r.table_name, r.day_id): r.row_count for r in rf.refresh(spark, without_monday, wh, "20180430", "20180430").collect()}
    assert counts[("fact_orders", "20180430")] == 0
    after = snapshot(wh)
    assert [r for r in after["fact_orders"] if "20180430" in r] == []
    assert [r for r in after["fact_orders"] if "20180430" not in r] == [
        r for r in before["fact_orders"] if "20180430" not in r
    ]
    assert [r for r in after["merchant_snapshot"] if "20180429" in r] == [
        r for r in before["merchant_snapshot"] if "20180429" in r
    ]


class Stop(Exception):
    pass


def test_resume_after_stop_equals_uninterrupted(spark, scratch, golden, backfilled):
    wh = _wh(spark, scratch, "resumed")

    def stop_at(step):
        if step == "order_detail":
            raise Stop(step)

    with pytest.raises(Stop):
        rf.refresh(spark, golden, wh, DAYS[0], DAYS[-1], after_step=stop_at)
    assert rf.run_log(wh).open_run(DAYS[0], DAYS[-1]) is not None
    rf.resume_refresh(spark, golden, wh, DAYS[0], DAYS[-1])
    assert rf.run_log(wh).open_run(DAYS[0], DAYS[-1]) is None
    assert snapshot(wh) == snapshot(backfilled[0])


def test_bad_day_parameters_are_rejected(spark, golden, backfilled):
    wh, _ = backfilled
    for start, end in [("2018-04-29", None), ("20180431", None), ("20180501", "20180429")]:
        with pytest.raises(ValueError):
            rf.refresh(spark, golden, wh, start, end)


def test_repeated_lookup_keys_reject_the_refresh(spark, scratch):
    # Terminal 1 carries two different names: facts would double.
    folder = write_source(
        spark, os.path.join(scratch, "refresh-source-dup-terminal"),
        terminal_lines=TERMINAL_LINES + [("1 App 1 Other",)],
    )
    wh = _wh(spark, scratch, "rejected")
    with pytest.raises(rf.RefreshRejected):
        rf.refresh(spark, folder, wh, DAYS[0], DAYS[0])
    assert not wh.exists("fact_orders")


def test_conflicting_snapshot_rows_reject_unless_allowed(spark, scratch):
    conflicting = MERCHANTS + [(101, "Shop A", 1, "999", "Road 1", "20180429")]
    folder = write_source(spark, os.path.join(scratch, "refresh-source-conflict"), raw_merchants=conflicting)
    wh = _wh(spark, scratch, "conflict")
    with pytest.raises(rf.RefreshRejected):
        rf.refresh(spark, folder, wh, DAYS[0], DAYS[0])
    counts = rf.refresh(spark, folder, wh, DAYS[0], DAYS[0], allow_snapshot_conflicts=True)
    got = {(r.table_name, r.day_id): r.row_count for r in counts.collect()}
    # Two snapshot rows for merchant 101 on Sunday: its two orders repeat.
    assert got[("order_detail", "20180429")] == 5


def test_incremental_steps_equal_batch_tables(spark, scratch, golden):
    from ordermart.jobs import build

    wh = _wh(spark, scratch, "incremental")
    inc_first = rf.incremental_first_purchases(spark, golden, wh)
    batch_first = build.first_purchases_job(spark, golden, _wh(spark, scratch, "batch_first"))
    assert sorted(inc_first.collect()) == sorted(batch_first.collect())
    inc_report = rf.incremental_merchant_report(spark, golden, wh)
    batch_report = build.merchant_report_frame(spark, golden)

    def key(r):
        return tuple(map(str, r))

    assert sorted(inc_report.collect(), key=key) == sorted(batch_report.collect(), key=key)
    # Rerunning every step changes nothing.
    again = rf.incremental_merchant_report(spark, golden, wh)
    assert sorted(again.collect(), key=key) == sorted(batch_report.collect(), key=key)


def test_landing_counts_sum_to_feed_sizes(spark, scratch):
    from pyspark.sql import functions as F

    from ordermart.jobs import loads
    from ordermart.sources.tables import Sources
    from tests.conftest import sf_dir

    folder = sf_dir("sf0.001")
    wh = _wh(spark, scratch, "landing")
    counts = loads.land_feeds(spark, folder, wh)
    per_table = {r.table_name: r.n for r in counts.groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    src = Sources(spark, folder)
    for name in ("raw_orders", "raw_deliveries", "raw_platform_promotions", "raw_merchant_promotions",
                 "raw_merchants", "raw_users"):
        assert per_table[name] == src.table(name).count()
    assert "customer_types" not in per_table


def test_progress_is_recorded_per_table_and_day(backfilled):
    wh, _ = backfilled
    log = rf.run_log(wh).records()
    days = {(r.step, r.day_id) for r in log.collect()}
    for table in rf.REFRESHED_TABLES:
        for day in DAYS:
            assert (table, day) in days


def test_single_days_of_a_new_warehouse_equal_the_backfill(spark, scratch, golden, backfilled):
    """Days never loaded still count as history, before and between the loaded ones."""
    wh = _wh(spark, scratch, "single_days")
    expected = snapshot(backfilled[0])
    for day, loaded in ((DAYS[2], {DAYS[2]}), (DAYS[0], {DAYS[0], DAYS[2]})):
        rf.refresh(spark, golden, wh, day, day)
        for table, rows in snapshot(wh).items():
            at = wh.read(table).columns.index("day_id")
            assert rows == [r for r in expected[table] if r[at] in loaded], (table, day)


def test_a_daily_step_reads_totals_and_no_older_report_rows(spark, scratch, golden, backfilled):
    wh = _wh(spark, scratch, "totals")
    for day in DAYS[:2]:
        rf.refresh(spark, golden, wh, day, day)
    wh.overwrite_days(wh.read("merchant_report").limit(0), "merchant_report", schemas.MERCHANT_REPORT, DAYS[:2])
    rf.refresh(spark, golden, wh, DAYS[2], DAYS[2])
    last_day = [r for r in snapshot(backfilled[0])["merchant_report"] if r[-1] == DAYS[2]]
    assert last_day and snapshot(wh)["merchant_report"] == last_day
    totals = {r.poi_id: tuple(r)[1:4] for r in wh.read(rf.MERCHANT_TOTALS, [DAYS[2]]).collect()}
    assert totals == {101: (4, 2, 1), 102: (1, 1, 1)}


def test_a_late_correction_replaces_the_totals_after_it(spark, scratch, golden):
    """The second day is loaded again with one more order, then the third day anew."""
    wh = _wh(spark, scratch, "corrected")
    for day in DAYS:
        rf.refresh(spark, golden, wh, day, day)
    more = write_source(
        spark, os.path.join(scratch, "refresh-source-corrected"),
        raw_orders=[(*o[:5], money(o[5]), *o[6:]) for o in [*ORDERS, (7, *ORDERS[3][1:])]],
    )
    for day in DAYS[1:]:
        rf.refresh(spark, more, wh, day, day)
    expected = _wh(spark, scratch, "corrected_backfill")
    rf.refresh(spark, more, expected, DAYS[0], DAYS[-1])
    assert snapshot(wh) == snapshot(expected)
    totals = [sorted(w.read(rf.MERCHANT_TOTALS, [DAYS[2]]).collect()) for w in (wh, expected)]
    assert totals[0] == totals[1] != []


def test_a_rebuilt_report_clears_the_totals_of_the_earlier_one(spark, scratch, golden):
    from ordermart.jobs import build

    wh = _wh(spark, scratch, "rebuilt_report")
    report = build.merchant_report_job(spark, golden, wh)
    wh.overwrite_days(reports.merchant_totals(report, DAYS[2]), rf.MERCHANT_TOTALS, schemas.MERCHANT_TOTALS)
    assert wh.read(rf.MERCHANT_TOTALS).count() == 2
    again = build.merchant_report_job(spark, golden, wh)
    assert again.count() > 0 and wh.read(rf.MERCHANT_TOTALS).isEmpty()
