"""Warehouse table jobs: build each table from a source's landed feeds over
the whole input (or a day range), write it day-partitioned, return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.functions.dates import day_range
from ordermart.operators.sets import tasks_for
from ordermart.plans import export, facts, reports
from ordermart.plans.facts import Lookups
from ordermart.sources.sinks import Warehouse
from ordermart.sources.tables import Sources, read_days

COMMENTS = {
    "fact_orders": "orders with geography, channel and same-day delivery",
    "fact_order_promotions": "distinct promotion uses typed by funder",
    "merchant_snapshot": "daily merchant snapshot with province and city",
    "user_snapshot": "daily user snapshot",
    "first_purchases": "first order of every user",
    "order_detail": "wide order table",
    "analyst_orders": "wide order table without personal data",
    "merchant_report": "daily merchant figures with running order counts",
}


def _setup(spark: SparkSession, source: str, warehouse: Warehouse | None):
    src = Sources(spark, source)
    return src, (warehouse or Warehouse.for_source(spark, source))


def _days(start: str | None, end: str | None) -> list[str] | None:
    if start is None:
        return None
    return day_range(start, end or start)


def _store(
    wh: Warehouse, df: DataFrame, table: str, schema, days, whole_table: bool | None = None, by_day: bool = False
) -> DataFrame:
    """Store the given days, or else the whole table without any day that ``df`` lacks."""
    whole = days is None if whole_table is None else whole_table
    written = wh.overwrite_days(df, table, schema, days, COMMENTS.get(table), whole_table=whole, by_day=by_day)
    return wh.read(table, written, schema)


def fact_orders_job(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None,
    start: str | None = None, end: str | None = None,
) -> DataFrame:
    """Build and store the daily order fact for the whole feed or a day range."""
    src, wh = _setup(spark, source, warehouse)
    lk = Lookups.from_sources(src)
    df = facts.fact_orders(
        read_days(src.orders, start, end), read_days(src.deliveries, start, end),
        lk.city, lk.terminal, lk.delivery_type,
    )
    return _store(wh, df, "fact_orders", schemas.FACT_ORDERS, _days(start, end), by_day=True)


def fact_order_promotions_job(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None,
    start: str | None = None, end: str | None = None,
) -> DataFrame:
    """Build and store the daily promotion-use fact."""
    src, wh = _setup(spark, source, warehouse)
    lk = Lookups.from_sources(src)
    df = facts.fact_order_promotions(
        read_days(src.platform_promotions, start, end),
        read_days(src.merchant_promotions, start, end),
        lk.promotion, by_day=True,
    )
    return _store(wh, df, "fact_order_promotions", schemas.FACT_ORDER_PROMOTIONS, _days(start, end), by_day=True)


def merchant_snapshot_job(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None,
    start: str | None = None, end: str | None = None,
) -> DataFrame:
    """Build and store the daily merchant snapshot."""
    src, wh = _setup(spark, source, warehouse)
    lk = Lookups.from_sources(src)
    df = facts.merchant_snapshot(read_days(src.merchants, start, end), lk.city)
    return _store(wh, df, "merchant_snapshot", schemas.MERCHANT_SNAPSHOT, _days(start, end), by_day=True)


def user_snapshot_job(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None,
    start: str | None = None, end: str | None = None,
) -> DataFrame:
    """Build and store the daily user snapshot."""
    src, wh = _setup(spark, source, warehouse)
    df = facts.user_snapshot(read_days(src.users, start, end), by_day=True)
    return _store(wh, df, "user_snapshot", schemas.USER_SNAPSHOT, _days(start, end), by_day=True)


def first_purchases_job(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, start: str | None = None,
) -> DataFrame:
    """Build and store every user's first purchase.

    With ``start``, users already stored before ``start`` are kept as they are
    and only orders from ``start`` on are searched for new users.
    """
    src, wh = _setup(spark, source, warehouse)
    orders = src.orders
    history = None
    if start is not None:
        orders = read_days(orders, start, "99991231")
        if wh.exists("first_purchases"):
            history = wh.read("first_purchases").where(f"day_id < '{start}'")
    df = facts.first_purchases(orders, history)
    return _store(wh, df, "first_purchases", schemas.FIRST_PURCHASES, None, whole_table=start is None)


def order_subsidies_query(spark: SparkSession, source: str) -> DataFrame:
    """Platform- and merchant-funded subsidy per order and day."""
    src = Sources(spark, source)
    lk = Lookups.from_sources(src)
    feeds = src.platform_promotions, src.merchant_promotions
    uses = facts.fact_order_promotions(*feeds, lk.promotion, tasks=tasks_for(*feeds))
    return facts.typed_order_subsidies(uses)


def first_order_per_user_day_query(spark: SparkSession, source: str) -> DataFrame:
    """Each user's earliest order on each landing day."""
    return facts.first_order_per_user_day(Sources(spark, source).orders)


def order_detail_frame(spark: SparkSession, source: str, whole: bool = False) -> DataFrame:
    """The wide order table computed from the source (not stored); ``whole`` if all its columns are needed."""
    src = Sources(spark, source)
    return facts.build_order_detail(src, Lookups.from_sources(src), whole)


def order_detail_job(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store the wide order table over the whole input."""
    _, wh = _setup(spark, source, warehouse)
    df = order_detail_frame(spark, source, whole=True)
    return _store(wh, df, "order_detail", schemas.ORDER_DETAIL, None, by_day=True)


def analyst_orders_job(
    spark: SparkSession, source: str, secret: str, warehouse: Warehouse | None = None,
    start: str | None = None, end: str | None = None,
) -> DataFrame:
    """Build and store the order table for outside analysts, for all days or a range.

    ``secret`` decides the pseudonyms; without one the job fails before it reads anything.
    """
    _, wh = _setup(spark, source, warehouse)
    df = export.analyst_orders(read_days(order_detail_frame(spark, source), start, end), secret)
    return _store(wh, df, "analyst_orders", export.ANALYST_ORDERS, _days(start, end), by_day=True)


def merchant_report_frame(spark: SparkSession, source: str) -> DataFrame:
    """The merchant report computed from the source (not stored)."""
    return reports.merchant_report(order_detail_frame(spark, source))


def merchant_report_job(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store the daily merchant report over all history."""
    _, wh = _setup(spark, source, warehouse)
    df = merchant_report_frame(spark, source)
    stored = _store(wh, df, "merchant_report", schemas.MERCHANT_REPORT, None)
    if wh.exists("merchant_totals"):  # they belong to the rows just replaced; the next refresh stores new ones
        days = [name.removeprefix("day_id=") for name in wh.partition_folders("merchant_totals")]
        nothing = spark.createDataFrame([], schemas.MERCHANT_TOTALS)
        wh.overwrite_days(nothing, "merchant_totals", schemas.MERCHANT_TOTALS, days)
    return stored
