"""The warehouse tables match their reference SQL on the sample and odd folders."""

from __future__ import annotations

import pytest

from ordermart.jobs import build
from ordermart.plans import reports
from ordermart.plans import warehouse_sql as sql
from ordermart.plans.facts import Lookups, build_order_detail
from ordermart.sources.tables import Sources
from tests.oracle import assert_same

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    from tests.conftest import sf_dir

    return sf_dir(request.param)


def test_order_subsidies(spark, folder):
    assert_same(build.order_subsidies_query(spark, folder), sql.ORDER_SUBSIDIES_SQL, folder)


def test_first_order_per_user_day(spark, folder):
    assert_same(build.first_order_per_user_day_query(spark, folder), sql.FIRST_ORDER_PER_USER_DAY_SQL, folder)


def test_order_detail(spark, folder):
    src = Sources(spark, folder)
    assert_same(build_order_detail(src, Lookups.from_sources(src)), sql.ORDER_DETAIL_SQL, folder)


def test_merchant_report(spark, folder):
    assert_same(build.merchant_report_frame(spark, folder), sql.MERCHANT_REPORT_SQL, folder)


def test_overview_rollup_day(spark, folder):
    rows = reports.overview_rows_for_rollup(build.order_detail_frame(spark, folder), "day")
    assert_same(reports.rollup(rows), sql.OVERVIEW_ROLLUP_SQL, folder)
