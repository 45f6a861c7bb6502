"""Refreshes that overlap, readers during a refresh, and taking a refresh back."""

from __future__ import annotations

import os

import pytest

from ordermart.jobs import refresh as rf
from ordermart.sources import folders
from ordermart.sources.sinks import Warehouse
from ordermart.sources.tables import Sources
from tests.fixtures import write_source

DAYS = ["20180429", "20180430", "20180501"]


def _rows(wh):
    return {t: sorted(tuple(map(str, r)) for r in wh.read(t).collect()) for t in rf.REFRESHED_TABLES}


def _warehouse(spark, scratch, name):
    return Warehouse(spark, name, os.path.join(scratch, "releases", name))


@pytest.fixture(scope="module")
def source(spark, scratch):
    return write_source(spark, os.path.join(scratch, "released-source"))


@pytest.fixture(scope="module")
def loaded(spark, scratch, source):
    wh = _warehouse(spark, scratch, "loaded")
    rf.refresh(spark, source, wh, DAYS[0], DAYS[-1])
    return wh, _rows(wh)


class FewerOrders(Sources):
    @property
    def orders(self):
        return self.table("raw_orders").where("order_id NOT IN (1, 6)")


def test_readers_see_all_of_a_refresh_or_nothing_and_it_can_be_undone(spark, source, loaded):
    wh, before = loaded
    seen = []

    def look(step):
        if step in ("fact_orders", "merchant_report", "release"):
            seen.append(_rows(wh.snapshot(rf.REFRESHED_TABLES)))

    rf.refresh(spark, source, wh, DAYS[0], DAYS[-1], after_step=look, feeds=FewerOrders(spark, source))
    after = _rows(wh)
    assert seen == [before, before, after] and len(after["fact_orders"]) == len(before["fact_orders"]) - 2
    counts = {(r["table_name"], r["day_id"]): (r["wrong_row_count"], r["row_count"]) for r in rf.undo_refresh(wh).collect()}
    assert counts["fact_orders", DAYS[0]] == (2, 3) and counts["fact_orders", DAYS[1]] == (1, 1)
    assert _rows(wh) == _rows(wh.snapshot(rf.REFRESHED_TABLES)) == before
    for table in rf.REFRESHED_TABLES:  # a new catalog finds the undone state as well
        spark.sql(f"DROP TABLE {wh.name(table)}")
        wh.ensure_table(table, getattr(rf.schemas, table.upper()))
    assert _rows(wh) == before


def test_undoing_the_first_refresh_empties_the_tables_and_lost_rows_prevent_it(spark, scratch, source, monkeypatch):
    wh = _warehouse(spark, scratch, "first")
    rf.refresh(spark, source, wh, DAYS[0], DAYS[0])
    rf.refresh(spark, source, wh, DAYS[0], DAYS[0])
    latest = wh.latest_release()
    monkeypatch.setattr(folders, "exists", lambda spark, path: False)
    with pytest.raises(ValueError, match="no longer kept"):
        rf.undo_refresh(wh)
    assert wh.latest_release() == latest
    monkeypatch.undo()
    rf.undo_refresh(wh)
    assert sum(map(len, _rows(wh).values())) > 0
    assert {r["row_count"] for r in rf.undo_refresh(wh).collect()} == {0}
    with pytest.raises(ValueError, match="no such release"):
        rf.undo_refresh(wh)


class WithoutFirstDay(Sources):
    def table(self, name):
        rows = super().table(name)
        return rows.where(f"day_id <> '{DAYS[0]}'") if "day_id" in rows.columns else rows


def test_a_late_day_corrects_later_days_and_leaves_equal_ones(spark, scratch, source, loaded):
    wh = _warehouse(spark, scratch, "late")
    rf.refresh(spark, source, wh, DAYS[1], DAYS[2], feeds=WithoutFirstDay(spark, source))
    before, places = _rows(wh), {t: wh.places(t) for t in rf.REFRESHED_TABLES}
    report = {(r["table_name"], r["day_id"]): tuple(r)[2:] for r in rf.repair_days(spark, source, wh, DAYS[0]).collect()}
    after = _rows(wh)
    assert after == loaded[1] and after != before
    for (table, day), (kept, removed, added) in report.items():
        at = wh.read(table).columns.index("day_id")
        old, new = ([r for r in rows[table] if r[at] == day] for rows in (before, after))
        assert (kept + removed, kept + added) == (len(old), len(new))
        assert (removed or added) or wh.places(table)[f"day_id={day}"] == places[table][f"day_id={day}"]
    assert report["fact_orders", DAYS[0]] == (0, 0, 3) and report["fact_orders", DAYS[1]] == (1, 0, 0)
    assert report["merchant_report", DAYS[1]][1:] == (1, 1)  # a lifetime count grows
    again = rf.repair_days(spark, source, wh, DAYS[0]).collect()
    assert all(r["removed_rows"] == r["added_rows"] == 0 for r in again) and _rows(wh) == after

