"""Report and audit jobs over one source's landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.jobs.build import order_detail_frame
from ordermart.jobs.refresh import feed_day_bounds
from ordermart.operators.sets import tasks_for
from ordermart.plans import analytics, audits, behaviour, deliveries, facts, payouts, reports, rings
from ordermart.plans.facts import Lookups
from ordermart.sources.sinks import Warehouse
from ordermart.sources.tables import Sources


def _fact(spark: SparkSession, source: str) -> DataFrame:
    src = Sources(spark, source)
    lk = Lookups.from_sources(src)
    return facts.fact_orders(src.orders, src.deliveries, lk.city, lk.terminal, lk.delivery_type)


def _promotions(spark: SparkSession, source: str) -> DataFrame:
    src = Sources(spark, source)
    lk = Lookups.from_sources(src)
    feeds = src.platform_promotions, src.merchant_promotions
    return facts.fact_order_promotions(*feeds, lk.promotion, tasks=tasks_for(*feeds))


# ------------------------------------------------------------------ audits
def validate_raw_orders(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Pass valid landed orders on to the landing table and quarantine the rest.

    Both outputs come from one tagged scan; returns the quarantined rows.
    """
    wh = warehouse or Warehouse.for_source(spark, source)
    passed, rejected = audits.validate_orders(Sources(spark, source).orders)
    wh.overwrite_days(passed, "validated_orders", schemas.RAW_ORDERS)
    wh.replace(rejected, "orders_quarantine", rejected.schema)
    return wh.read("orders_quarantine")


def feed_duplicate_audit(spark: SparkSession, source: str) -> DataFrame:
    """Repeated and conflicting rows per feed and landing day."""
    return audits.feed_duplicate_audit(Sources(spark, source))


def orphan_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Feed rows whose lookup or same-day snapshot key has no match."""
    src = Sources(spark, source)
    return audits.orphan_key_audit(src, Lookups.from_sources(src))


def late_arrival_audit(spark: SparkSession, source: str) -> DataFrame:
    """Orders per landing day by days between placing and landing."""
    return audits.late_arrival_audit(Sources(spark, source).orders)


def missing_delivery_orders(spark: SparkSession, source: str) -> DataFrame:
    """Landed orders without a same-day delivery."""
    src = Sources(spark, source)
    return audits.missing_delivery_orders(src.orders, src.deliveries)


def snapshot_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Snapshot keys with disagreeing rows on one day."""
    src = Sources(spark, source)
    return audits.snapshot_key_conflicts(src.merchants, src.users)


def lookup_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Lookup keys with more than one distinct row."""
    return audits.lookup_key_check(Sources(spark, source))


def merchant_city_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose city differs from the merchant's city that day."""
    src = Sources(spark, source)
    return audits.merchant_city_mismatch(src.orders, src.merchants)


def warehouse_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Order counts and gross per day through feed, fact, wide table, report."""
    detail = order_detail_frame(spark, source)
    return analytics.warehouse_reconciliation(
        Sources(spark, source).orders, _fact(spark, source), detail, reports.merchant_report(detail)
    )


def idle_merchant_days(spark: SparkSession, source: str) -> DataFrame:
    """Snapshot merchant-days with no completed order."""
    src = Sources(spark, source)
    lk = Lookups.from_sources(src)
    return audits.idle_merchant_days(facts.merchant_snapshot(src.merchants, lk.city), _fact(spark, source))


# ----------------------------------------------------------------- reports
def daily_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Headline figures per day."""
    return analytics.daily_kpis(order_detail_frame(spark, source))


def order_status_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Order rows per day and state with labels and shares."""
    src = Sources(spark, source)
    return analytics.order_status_breakdown(src.orders, src.order_statuses)


def channel_mix_weekly(spark: SparkSession, source: str) -> DataFrame:
    """Weekly orders per platform with shares."""
    return analytics.channel_mix_weekly(_fact(spark, source))


def hourly_order_profile(spark: SparkSession, source: str) -> DataFrame:
    """Order volume and completed basket size by city and hour."""
    return analytics.hourly_order_profile(_fact(spark, source))


def promotion_usage_summary(spark: SparkSession, source: str) -> DataFrame:
    """Daily uses, orders and subsidy per promotion."""
    return analytics.promotion_usage_summary(_promotions(spark, source))


def weekly_retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Weekly first-purchase cohorts and their later completed activity."""
    src = Sources(spark, source)
    return analytics.weekly_retention_cohorts(facts.first_purchases(src.orders), _fact(spark, source))


def top_merchants_per_city_day(spark: SparkSession, source: str) -> DataFrame:
    """Top ten merchants by completed orders per city and day."""
    return analytics.top_merchants_per_city_day(_fact(spark, source))


def rider_daily_workload(spark: SparkSession, source: str) -> DataFrame:
    """Deliveries and delivery time per rider and day."""
    return analytics.rider_daily_workload(Sources(spark, source).deliveries)


def delivery_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Exact delivery-time percentiles per carrier and month."""
    return analytics.delivery_time_percentiles(Sources(spark, source).deliveries)


def user_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Lifetime ordering figures per buyer."""
    return analytics.user_order_summary(Sources(spark, source).orders)


def merchant_repeat_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Monthly repeat-buyer share per merchant."""
    return analytics.merchant_repeat_buyers(_fact(spark, source))


def dormant_users(spark: SparkSession, source: str) -> DataFrame:
    """Registered users who never ordered."""
    src = Sources(spark, source)
    return analytics.dormant_users(src.users, src.orders)


def stacked_subsidy_orders(spark: SparkSession, source: str) -> DataFrame:
    """Promoted orders per day by funder combination."""
    return analytics.stacked_subsidy_orders(facts.typed_order_subsidies(_promotions(spark, source)))


def merchant_new_customers_weekly(spark: SparkSession, source: str) -> DataFrame:
    """First purchases per merchant and week."""
    return analytics.merchant_new_customers_weekly(facts.first_purchases(Sources(spark, source).orders))


def remark_request_counts(spark: SparkSession, source: str) -> DataFrame:
    """Orders per day and normalised remark text."""
    return analytics.remark_request_counts(Sources(spark, source).orders)


def promotion_funding_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Promotion uses whose feed disagrees with the lookup's funder type."""
    src = Sources(spark, source)
    lk = Lookups.from_sources(src)
    return audits.promotion_funding_mismatch(src.platform_promotions, src.merchant_promotions, lk.promotion)


def merchant_weekly_report(spark: SparkSession, source: str) -> DataFrame:
    """Weekly merchant figures with exact weekly distinct buyers."""
    return reports.merchant_weekly_report(order_detail_frame(spark, source))


# ------------------------------------------------- deliveries and payouts
def delivery_stage_times(spark: SparkSession, source: str) -> DataFrame:
    """Time each delivery spent on the way to the shop, in the kitchen and on the way to the customer."""
    src = Sources(spark, source)
    return deliveries.delivery_stage_times(src.delivery_events, src.orders)


def delivery_sla_breaches(spark: SparkSession, source: str) -> DataFrame:
    """Merchants and days with deliveries slower than usual for their carrier type."""
    src = Sources(spark, source)
    return deliveries.delivery_sla_breaches(src.deliveries, src.orders, delivery_stage_times(spark, source))


def kitchen_backlog_peaks(spark: SparkSession, source: str) -> DataFrame:
    """Most orders waiting at each merchant at one moment, per day."""
    return deliveries.kitchen_backlog_peaks(delivery_stage_times(spark, source))


def merchant_settlement(spark: SparkSession, source: str) -> DataFrame:
    """Weekly payout statements per merchant."""
    src = Sources(spark, source)
    subsidies = facts.typed_order_subsidies(_promotions(spark, source))
    return payouts.merchant_settlement(src.orders, src.deliveries, subsidies)


def promotion_return_on_subsidy(spark: SparkSession, source: str) -> DataFrame:
    """Gross and net of completed orders per promotion and week, against its subsidy."""
    src = Sources(spark, source)
    uses = _promotions(spark, source)
    return payouts.promotion_return_on_subsidy(
        uses, src.orders, src.deliveries, facts.typed_order_subsidies(uses)
    )


def acquisition_payback(spark: SparkSession, source: str) -> DataFrame:
    """Return and later earnings of customers won per promotion and week, against the subsidy."""
    src = Sources(spark, source)
    uses = _promotions(spark, source)
    return payouts.acquisition_payback(
        facts.first_purchases(src.orders), uses, src.orders, src.deliveries,
        facts.typed_order_subsidies(uses), feed_day_bounds(spark, source)[1],
    )


# ------------------------------------------------------- riders and behaviour
def rider_trips(spark: SparkSession, source: str) -> DataFrame:
    """Trips of each rider: orders carried, the most at once, and the idle time before."""
    return deliveries.rider_trips(delivery_stage_times(spark, source), Sources(spark, source).deliveries)


def sales_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Weekly change in each city's sales by volume, channel mix and basket size."""
    return behaviour.sales_change_drivers(Sources(spark, source).orders, *feed_day_bounds(spark, source))


def order_risk_profile(spark: SparkSession, source: str) -> DataFrame:
    """How each order's customer and merchant had behaved in the four weeks before it landed."""
    return behaviour.order_risk_profile(Sources(spark, source).orders)


def collusion_rings(spark: SparkSession, source: str) -> DataFrame:
    """Customers, merchants and riders who repeatedly share subsidised orders, by ring."""
    src = Sources(spark, source)
    subsidies = facts.typed_order_subsidies(_promotions(spark, source))
    return rings.collusion_rings(src.orders, src.deliveries, subsidies)
