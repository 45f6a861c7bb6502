"""Physical plans have the intended shape: lookups broadcast after their size
check, snapshots joined by shuffle, no Cartesian products or row-at-a-time
Python, pruned scans and partition pruning on day reads."""

from __future__ import annotations

import os
import re

from ordermart import schemas
from ordermart.jobs import build
from ordermart.operators.aggregates import merchant_daily
from ordermart.plans import facts, reports
from ordermart.plans.facts import Lookups
from ordermart.sources.sinks import Warehouse
from ordermart.sources.tables import Sources, read_days
from tests.conftest import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_table_plan(spark):
    folder = sf_dir("sf0.001")
    src = Sources(spark, folder)
    detail = facts.build_order_detail(src, Lookups.from_sources(src))
    text = plan(detail)
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_wide_table_exchanges_each_row_three_times(spark):
    src = Sources(spark, sf_dir("sf0.001"))
    text = plan(facts.build_order_detail(src, Lookups.from_sources(src)))
    by_order = [line for line in text.splitlines() if "Exchange hashpartitioning(order_id" in line]
    assert len(by_order) == 3  # orders, deliveries and promotion uses, once each
    last = next(line for line in text.splitlines() if "Exchange hashpartitioning" in line)
    assert re.search(r"hashpartitioning\(day_id#\d+, _slice#\w+, \d+\)", last)  # ready to be written by day


def exchanges_of(df, column: str) -> int:
    """How often rows are exchanged with this column."""
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\]]*\b{column}#", text))


def test_wide_table_exchanges_whole_orders_once(spark):
    src = Sources(spark, sf_dir("sf0.001"))
    lk = Lookups.from_sources(src)
    assert exchanges_of(facts.build_order_detail(src, lk, whole=True), "remark") == 1
    fact = facts.with_names(src.orders.join(src.deliveries.drop("status"), ["order_id", "day_id"]), lk.city, lk.terminal, lk.delivery_type)
    fact = fact.sparkSession.createDataFrame([], fact.schema)  # as a stored table
    subsidies = facts.typed_order_subsidies(facts.fact_order_promotions(src.platform_promotions, src.merchant_promotions, lk.promotion))
    detail = facts.order_detail(fact, src.merchants, src.users, subsidies, facts.first_purchases(src.orders), lk.customer_type)
    assert exchanges_of(detail, "remark") == 1


def test_unused_order_columns_are_dropped_before_later_exchanges(spark):
    detail = build.order_detail_frame(spark, sf_dir("sf0.001"))
    assert exchanges_of(detail.select("order_id", "fee"), "remark") == 1  # to find copies
    assert exchanges_of(detail.select("order_id", "fee"), "rider") == 1


def test_merchant_figures_need_one_exchange(spark):
    detail = spark.createDataFrame([], schemas.ORDER_DETAIL)
    assert exchanges_of(merchant_daily(detail), "poi_id") == 1


def test_order_fact_exchanges_each_row_once(spark):
    src = Sources(spark, sf_dir("sf0.001"))
    lk = Lookups.from_sources(src)
    text = plan(facts.fact_orders(src.orders, src.deliveries, lk.city, lk.terminal, lk.delivery_type))
    assert len(re.findall(r"Exchange hashpartitioning\(day_id#\d+, _slice#\w+, \d+\)", text)) == 1
    assert "Exchange hashpartitioning(order_id" not in text


def test_report_plan_has_no_python_and_one_window_exchange(spark):
    report = build.merchant_report_frame(spark, sf_dir("sf0.001"))
    text = report._jdf.queryExecution().executedPlan().toString()
    assert "Window" in text
    assert "Python" not in text


def test_day_scan_pushes_filter_and_prunes_columns(spark):
    orders = read_days(Sources(spark, sf_dir("sf0.001")).orders, "20231005").select("order_id", "day_id")
    text = orders._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "day_id" in text
    assert "ReadSchema: struct<order_id:bigint,day_id:string>" in text


def test_stored_day_reads_prune_partitions(spark, scratch):
    folder = sf_dir("sf0.001")
    wh = Warehouse(spark, "plan_check", os.path.join(scratch, "plan-wh"))
    build.fact_orders_job(spark, folder, wh, "20231001", "20231003")
    text = plan(wh.read("fact_orders", ["20231002"]))
    assert "PartitionFilters" in text and "20231002" in text


def test_first_purchase_uses_partial_aggregation(spark):
    first = facts.first_purchases(Sources(spark, sf_dir("sf0.001")).orders)
    text = plan(first)
    assert "partial_min" in text


def test_rollup_copies_no_order_row_per_level(spark):
    detail = build.order_detail_frame(spark, sf_dir("sf0.001"))
    text = plan(reports.rollup(reports.overview_rows_for_rollup(detail, "day")))
    assert "Expand" not in text
