"""Literal expected values on the hand-built six-order source."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.jobs import build
from ordermart.plans import facts
from ordermart.sources.tables import Sources
from tests.fixtures import write_source

D = Decimal


@pytest.fixture(scope="module")
def golden(spark, scratch):
    return write_source(spark, os.path.join(scratch, "golden-source"))


def test_first_purchases_break_time_ties_and_keep_cancelled(spark, golden):
    rows = facts.first_purchases(Sources(spark, golden).orders).collect()
    assert sorted((r.user_id, r.order_id, r.day_id) for r in rows) == [
        (1, 1, "20180429"),
        (2, 3, "20180429"),
        (3, 5, "20180501"),
    ]


def test_order_detail_per_order(spark, golden):
    detail = build.order_detail_job(spark, golden)
    got = {r.order_id: r for r in detail.collect()}
    assert len(got) == 6
    expected = {
        1: (1, D("2.00"), D("5.00")),
        2: (1, D("3.00"), D("0.00")),
        3: (1, D("0.00"), D("4.00")),
        4: (0, None, None),
        5: (1, D("0.00"), D("6.00")),
        6: (0, D("0.00"), D("2.50")),
    }
    for order_id, (new_old, plat, poi) in expected.items():
        r = got[order_id]
        assert (r.new_old_id, r.plat_charge_fee, r.poi_charge_fee) == (new_old, plat, poi), order_id
    assert (got[4].platform_id, got[4].platform_name, got[4].terminal_name) == (0, "未知", "未知")
    assert got[4].terminal_id == 9999
    assert (got[5].province_name, got[5].city_name, got[5].city_id) == (None, None, 9999)
    assert (got[6].poi_name, got[6].phone, got[6].address) == (None, None, None)
    assert got[6].shipping_fee is None
    assert got[3].terminal_name == "iOS"
    assert got[1].new_old_name == "new" and got[4].new_old_name == "returning"


def test_merchant_report_across_week_and_month_edges(spark, golden):
    report = build.merchant_report_job(spark, golden)
    rows = sorted(
        (r.poi_id, r.day_id, r.order_num_d, r.order_num_w, r.order_num_m, r.order_num_all, r.user_num,
         r.poi_charge_fee, r.original_fee, r.actual_fee)
        for r in report.collect()
    )
    assert rows == [
        (101, "20180429", 2, 2, 2, 2, 1, D("5.00"), D("50.00"), D("40.00")),
        (101, "20180430", 1, 1, 3, 3, 1, None, D("40.00"), None),
        (101, "20180501", 1, 2, 1, 4, 1, D("6.00"), D("50.00"), D("39.00")),
        (102, "20180501", 1, 1, 1, 1, 1, D("2.50"), D("35.00"), None),
    ]


def test_invariants_one_row_per_order_and_running_counts_ordered(spark, golden):
    detail = build.order_detail_frame(spark, golden)
    assert detail.groupBy("order_id", "day_id").count().where(F.col("count") > 1).count() == 0
    report = build.merchant_report_frame(spark, golden)
    bad = report.where(
        (F.col("order_num_d") > F.col("order_num_w"))
        | (F.col("order_num_d") > F.col("order_num_m"))
        | (F.col("order_num_m") > F.col("order_num_all"))
        | (F.col("order_num_w") > F.col("order_num_all"))
    )
    assert bad.count() == 0


def test_missing_amounts_can_count_as_zero(spark, golden):
    from ordermart.plans import reports as rp

    detail = build.order_detail_frame(spark, golden)
    ov = {r.order_num: r for r in rp.overview(detail, missing_as_zero=True).collect()}
    # Order 4 has no promotions; order 6 has no delivery.
    assert ov[4].charge_fee == D("0.00") and ov[4].actual_fee == D("36.00")
    assert ov[6].actual_fee == D("32.50")
    report = {(r.poi_id, r.day_id): r for r in rp.merchant_report(detail, missing_as_zero=True).collect()}
    assert report[(101, "20180430")].actual_fee == D("36.00")
    assert report[(102, "20180501")].actual_fee == D("32.50")
    default = {(r.poi_id, r.day_id): r for r in rp.merchant_report(detail).collect()}
    assert default[(102, "20180501")].actual_fee is None
