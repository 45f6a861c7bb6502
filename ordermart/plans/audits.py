"""Data-quality audits of the landed feeds and the warehouse tables.

All audits are grouped counts or anti-joins over the feeds: they scale with the
data, never collect rows to the driver, and return small per-day tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import is_valid_day
from ordermart.operators.projections import COMPLETED
from ordermart.operators.sets import union_feeds
from ordermart.plans import dimensions as dims
from ordermart.sources.tables import Sources

VALIDATION_RULES = ("bad_day", "missing_key", "bad_status", "bad_fee", "missing_time")


def order_rejection_reason() -> Column:
    """The first rule a landed order row breaks, or NULL when it passes all."""
    status = F.col("status")
    fee = F.col("fee")
    return (
        F.when(~F.coalesce(is_valid_day("day_id"), F.lit(False)), F.lit("bad_day"))
        .when(F.col("poi_id").isNull() | F.col("user_id").isNull(), F.lit("missing_key"))
        .when(status.isNull() | (status < 0) | (status > 9), F.lit("bad_status"))
        .when(fee.isNull() | (fee < 0), F.lit("bad_fee"))
        .when(F.col("order_time").isNull(), F.lit("missing_time"))
    )


def validate_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed orders into passing rows (unchanged) and rejected rows
    (``order_id``, ``day_id``, ``reason``). Every row lands in exactly one."""
    tagged = orders.withColumn("_reason", order_rejection_reason())
    passed = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        "order_id", "day_id", F.col("_reason").alias("reason")
    )
    return passed, rejected


FEED_KEYS = {
    "raw_orders": ["order_id"],
    "raw_deliveries": ["order_id"],
    "raw_platform_promotions": ["order_id", "act_id"],
    "raw_merchant_promotions": ["order_id", "act_id"],
    "raw_merchants": ["poi_id"],
    "raw_users": ["user_id"],
}


def feed_duplicates(name: str, feed: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeats and keys with disagreeing rows per day.

    One aggregation over the distinct rows: each distinct row carries its
    multiplicity, so rows and repeats need no second pass over the feed.
    """
    key = FEED_KEYS[name]
    distinct = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy("day_id", *key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    per_day = per_key.groupBy("day_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("_distinct") > 1, True)).cast("bigint").alias("conflicting_keys"),
    )
    return per_day.select(
        F.lit(name).alias("table_name"),
        "day_id",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "conflicting_keys",
    )


def feed_duplicate_audit(src: Sources) -> DataFrame:
    return union_feeds(*[feed_duplicates(name, src.table(name)) for name in FEED_KEYS])


def _sum_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _orphans(kind: str, rows: DataFrame, key: str, keys: DataFrame, on_day: bool = False) -> DataFrame:
    """Per day: distinct rows checked, rows whose non-null key has no match, NULL keys.

    Rows are counted per key and day before the join, so a frequent key is one row there.
    """
    counts = rows.distinct().groupBy(key, "day_id").agg(F.count(F.lit(1)).alias("n"))
    join_cols = [key, "day_id"] if on_day else [key]
    hits = keys.select(*join_cols).distinct().withColumn("_hit", F.lit(True))
    joined = counts.join(hits, join_cols, "left")
    k = F.col(key)
    return joined.groupBy("day_id").agg(
        F.sum("n").alias("checked_rows"),
        _sum_where(k.isNotNull() & F.col("_hit").isNull()).alias("unmatched_rows"),
        _sum_where(k.isNull()).alias("null_rows"),
    ).select(F.lit(kind).alias("key_kind"), "day_id", "checked_rows", "unmatched_rows", "null_rows")


def orphan_key_audit(src: Sources, lookups) -> DataFrame:
    """Feed rows whose lookup or same-day snapshot key finds no match."""
    orders = src.orders
    promos = union_feeds(src.platform_promotions, src.merchant_promotions)
    return union_feeds(
        _orphans("city", orders, "city_id", lookups.city),
        _orphans("terminal", orders, "terminal_id", lookups.terminal),
        _orphans("merchant", orders, "poi_id", src.merchants, on_day=True),
        _orphans("user", orders, "user_id", src.users, on_day=True),
        _orphans(
            "delivery_type",
            src.deliveries,
            "delivery_type_id",
            lookups.delivery_type.select(F.col("delivery_id").alias("delivery_type_id")),
        ),
        _orphans("promotion", promos, "act_id", lookups.promotion),
    )


def late_arrival_audit(orders: DataFrame) -> DataFrame:
    """Distinct order rows per landing day and lag (days from order date)."""
    lag = F.date_diff(F.to_date("day_id", "yyyyMMdd"), F.to_date("order_time"))
    return (
        orders.distinct()
        .groupBy("day_id", lag.cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def missing_delivery_orders(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Order days without a same-day delivery, and whether one exists elsewhere."""
    order_days = orders.groupBy("order_id", "day_id").agg(F.max("status").alias("status"))
    delivered = deliveries.select("order_id", "day_id").distinct()
    missing = order_days.join(delivered, ["order_id", "day_id"], "left_anti")
    per_order = delivered.groupBy("order_id").agg(F.collect_set("day_id").alias("_days"))
    out = missing.join(per_order, "order_id", "left")
    other = F.coalesce(
        F.size(F.array_remove(F.col("_days"), F.col("day_id"))) > 0, F.lit(False)
    )
    return out.select("order_id", "day_id", "status", other.alias("delivered_other_day"))


def snapshot_key_conflicts(merchants: DataFrame, users: DataFrame) -> DataFrame:
    """Snapshot keys with two or more distinct rows on one day."""

    def conflicts(name: str, df: DataFrame, key: str) -> DataFrame:
        per_key = df.distinct().groupBy(key, "day_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
        return per_key.where(F.col("distinct_rows") > 1).select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("bigint").alias("id"),
            "day_id",
            F.col("distinct_rows").cast("bigint"),
        )

    return conflicts("raw_merchants", merchants, "poi_id").unionByName(
        conflicts("raw_users", users, "user_id")
    )


def lookup_key_check(src: Sources) -> DataFrame:
    """Lookup keys carrying more than one distinct row (would multiply facts)."""

    def repeated(name: str, df: DataFrame, key: str) -> DataFrame:
        per_key = df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
        return per_key.where(F.col("distinct_rows") > 1).select(
            F.lit(name).alias("lookup_name"),
            F.col(key).cast("bigint").alias("key_value"),
            F.col("distinct_rows").cast("bigint"),
        )

    return union_feeds(
        repeated("city", dims.dim_city(src.provinces), "city_id"),
        repeated("terminal", dims.dim_terminal(src.terminal_lines), "terminal_id"),
        repeated("carrier", dims.dim_delivery_type(src.delivery_types), "delivery_id"),
        repeated("promotion", src.promotion_types, "act_id"),
        repeated("status", src.order_statuses, "status"),
        repeated("customer_type", src.customer_types, "new_old_id"),
    )


def merchant_city_mismatch(orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per day: orders compared with the same-day merchant city, mismatches,
    and orders with no merchant row that day.

    Merchants are first summarised to one row per (poi_id, day_id) holding the
    set of their non-null cities (a handful at most), and orders to one per
    merchant, day and city, so a large merchant's orders never meet in one task.
    """
    per_key = merchants.groupBy("poi_id", "day_id").agg(
        F.collect_set("city_id").alias("_cities"), F.lit(True).alias("_has_row")
    )
    counts = orders.distinct().groupBy("poi_id", "day_id", "city_id").agg(F.count(F.lit(1)).alias("n"))
    o = counts.join(per_key, ["poi_id", "day_id"], "left")
    compared = F.col("city_id").isNotNull() & (F.coalesce(F.size("_cities"), F.lit(0)) > 0)
    mismatched = compared & ~F.array_contains(F.col("_cities"), F.col("city_id"))
    return o.groupBy("day_id").agg(
        _sum_where(compared).alias("compared"),
        _sum_where(mismatched).alias("mismatched"),
        _sum_where(F.col("_has_row").isNull()).alias("no_snapshot"),
    )


def idle_merchant_days(snapshot: DataFrame, fact: DataFrame) -> DataFrame:
    """Snapshot merchant-days with no completed order."""
    busy = fact.where(F.col("status") == COMPLETED).select("poi_id", "day_id").distinct()
    return snapshot.select("poi_id", "day_id").distinct().join(busy, ["poi_id", "day_id"], "left_anti")


FEED_FUNDER = {"platform": 1, "merchant": 2}


def promotion_funding_mismatch(platform: DataFrame, merchant: DataFrame, dim_promotion: DataFrame) -> DataFrame:
    """Per day and promotion: distinct uses per source feed, and how many of
    them sit in the feed of the other funder according to the lookup.

    The warehouse types a use by the lookup, never by its feed, so a
    mislabelled campaign silently moves subsidy between platform and merchant;
    this audit surfaces it. Unknown promotions count as unmatched, not as
    mismatched.
    """
    tagged = union_feeds(
        platform.distinct().withColumn("feed", F.lit("platform")),
        merchant.distinct().withColumn("feed", F.lit("merchant")),
    )
    expected = F.when(F.col("feed") == "platform", F.lit(FEED_FUNDER["platform"])).otherwise(
        F.lit(FEED_FUNDER["merchant"])
    )
    typed = tagged.join(dim_promotion.select("act_id", "act_type_id"), "act_id", "left")
    return typed.groupBy("day_id", "feed", "act_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("uses"),
        F.count(F.when(F.col("act_type_id").isNull(), True)).cast("bigint").alias("unknown_uses"),
        F.count(F.when(F.col("act_type_id") != expected, True)).cast("bigint").alias("mismatched_uses"),
    )
