"""Each warehouse building block applied on its own to a source's feeds.

These jobs exist for inspection and regression checks of one operator at a
time: every one reads whole tables and returns the block's output, the same
code the table builders compose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ordermart import schemas
from ordermart.operators import aggregates, joins, projections, sets
from ordermart.plans import dimensions as dims
from ordermart.plans import facts
from ordermart.plans.facts import Lookups
from ordermart.sources.sinks import Warehouse
from ordermart.sources.tables import Sources, read_days



def _src(spark: SparkSession, source: str) -> tuple[Sources, Lookups]:
    src = Sources(spark, source)
    return src, Lookups.from_sources(src)


def _after(df: DataFrame, base: list[str], added: list[str]) -> DataFrame:
    """Base columns in their own order, then the columns a join added."""
    return df.select(*base, *added)


ORDER_COLUMNS = schemas.RAW_ORDERS.fieldNames()
DELIVERY_COLUMNS = schemas.RAW_DELIVERIES.fieldNames()
USE_COLUMNS = schemas.RAW_PROMOTIONS.fieldNames()


def _last_day(df: DataFrame) -> str:
    return df.agg(F.max("day_id")).first()[0]


def conform_schema(spark: SparkSession, source: str) -> DataFrame:
    """Deliveries conformed by name to the carrier-facing column order, with
    ``delivery_type_id`` renamed ``carrier_id`` and ids widened to bigint."""
    target = StructType(
        [
            StructField("day_id", StringType()),
            StructField("order_id", LongType()),
            StructField("carrier_id", LongType()),
            StructField("delivery_time", LongType()),
        ]
    )
    return projections.conform(Sources(spark, source).deliveries, target, rename={"carrier_id": "delivery_type_id"})


def history_before_day(spark: SparkSession, source: str) -> DataFrame:
    """Orders landed strictly before the feed's last day (the history of a
    run of that day)."""
    orders = Sources(spark, source).orders
    return projections.before_day(orders, _last_day(orders))


def completed_orders(spark: SparkSession, source: str) -> DataFrame:
    """Landed order rows with status 9."""
    return projections.completed(Sources(spark, source).orders)


def malformed_record_filter(spark: SparkSession, source: str) -> DataFrame:
    """Terminal lines with exactly four fields after trailing spaces go."""
    parsed = dims.parsed_terminal_lines(Sources(spark, source).terminal_lines)
    return projections.well_formed(parsed, "_fields", dims.TERMINAL_FIELDS).select("line")


def flatten_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """One row per city element of each province document."""
    return projections.flatten(Sources(spark, source).provinces, "citys")


def join_geography(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders with province and city names."""
    src, lk = _src(spark, source)
    out = joins.with_geography(src.orders.distinct(), lk.city)
    return _after(out, ORDER_COLUMNS, ["province_id", "province_name", "city_name"])


def join_delivery_type(spark: SparkSession, source: str) -> DataFrame:
    """Distinct deliveries with their carrier name."""
    src, lk = _src(spark, source)
    out = joins.with_delivery_type(src.deliveries.distinct(), lk.delivery_type)
    return _after(out, DELIVERY_COLUMNS, ["delivery_name"])


def join_order_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders with their same-day distinct deliveries."""
    src = Sources(spark, source)
    out = joins.with_delivery(sets.dedupe(src.orders), sets.dedupe(src.deliveries))
    return _after(out, ORDER_COLUMNS, ["shipping_fee", "rider", "delivery_type_id", "delivery_time"])


def join_terminal_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders with platform and terminal, unknown terminals defaulted."""
    src, lk = _src(spark, source)
    return joins.with_terminal(src.orders.distinct(), lk.terminal)


def join_promotion_type(spark: SparkSession, source: str) -> DataFrame:
    """Distinct promotion uses of both feeds with funder type and name."""
    src, lk = _src(spark, source)
    uses = sets.dedupe(sets.union_feeds(src.platform_promotions, src.merchant_promotions))
    return _after(joins.with_promotion(uses, lk.promotion), USE_COLUMNS, ["act_type_id", "act_type_name", "act_name"])


def join_daily_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders with same-day merchant and user attributes."""
    src, lk = _src(spark, source)
    out = joins.with_snapshot(src.orders.distinct(), facts.merchant_snapshot(src.merchants, lk.city),
                              "poi_id", ["poi_name", "phone", "address"])
    out = joins.with_snapshot(out, facts.user_snapshot(src.users), "user_id", ["user_name", "gender"])
    return _after(out, ORDER_COLUMNS, ["poi_name", "phone", "address", "user_name", "gender"])


def join_order_subsidies(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders with their subsidy sums (NULL without promotions)."""
    src, lk = _src(spark, source)
    uses = facts.fact_order_promotions(src.platform_promotions, src.merchant_promotions, lk.promotion)
    out = joins.with_subsidies(sets.dedupe(src.orders), facts.typed_order_subsidies(uses))
    return _after(out, ORDER_COLUMNS, ["plat_charge_fee", "poi_charge_fee"])


def new_customer_flag(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders flagged new on their user's first-purchase day."""
    src = Sources(spark, source)
    out = joins.with_new_flag(src.orders.distinct(), facts.first_purchases(src.orders))
    return _after(out, ORDER_COLUMNS, ["new_old_id"])


def customer_type_label(spark: SparkSession, source: str) -> DataFrame:
    """Flagged orders with the customer-type label (unknown if unlabelled)."""
    src, lk = _src(spark, source)
    flagged = joins.with_new_flag(src.orders.distinct(), facts.first_purchases(src.orders))
    out = joins.with_customer_type(flagged, lk.customer_type)
    return _after(out, ORDER_COLUMNS, ["new_old_id", "new_old_name"])


def join_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders with week and month keys from the generated calendar."""
    src = Sources(spark, source)
    calendar = joins.bounded_broadcast(dims.calendar_for(src.orders))
    return _after(joins.with_calendar(src.orders.distinct(), calendar), ORDER_COLUMNS, ["week_id", "month_id"])


def unseen_users_anti_join(spark: SparkSession, source: str) -> DataFrame:
    """First orders of the feed's last day whose users have no earlier order."""
    orders = Sources(spark, source).orders
    last = _last_day(orders)
    today = facts.first_order_per_user_day(read_days(orders, last))
    history = projections.before_day(orders, last).select("user_id")
    return joins.unseen_users(today, history).select("user_id", "day_id", "order_id", "poi_id", "order_time")


def merchant_daily_figures(spark: SparkSession, source: str) -> DataFrame:
    """Orders, distinct buyers, subsidy, gross and net per merchant group and
    day from completed wide-table rows."""
    from ordermart.jobs.build import order_detail_frame

    return aggregates.merchant_daily(projections.completed(order_detail_frame(spark, source)))


def union_promotions(spark: SparkSession, source: str) -> DataFrame:
    """Both promotion feeds stacked, duplicates kept."""
    src = Sources(spark, source)
    return sets.union_feeds(src.platform_promotions, src.merchant_promotions)


def dedupe_promotions(spark: SparkSession, source: str) -> DataFrame:
    """Stacked promotion uses with rows equal in every column counted once."""
    return sets.dedupe(union_promotions(spark, source))


def day_partition_scan(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Land the order feed day-partitioned, then read back the feed's whole
    span of days through partition pruning."""
    wh = warehouse or Warehouse.for_source(spark, source)
    orders = Sources(spark, source).orders
    wh.overwrite_days(orders, "landed_orders", schemas.RAW_ORDERS)
    bounds = orders.agg(F.min("day_id"), F.max("day_id")).first()
    return read_days(wh.read("landed_orders", schema=schemas.RAW_ORDERS), bounds[0], bounds[1])


def running_totals(spark: SparkSession, source: str) -> DataFrame:
    """Week-to-date, month-to-date and lifetime completed orders per merchant
    group and day (the running-count columns of the merchant report)."""
    from ordermart.jobs.build import merchant_report_frame

    return merchant_report_frame(spark, source).select(
        "poi_id", "poi_name", "phone", "address", "day_id", "order_num_d", "order_num_w", "order_num_m", "order_num_all"
    )
