"""Approximate distinct counts, quantiles and heavy hitters.

All estimates are mergeable partial aggregates (HyperLogLog sketches,
Greenwald-Khanna summaries), so each task keeps a fixed-size sketch per group
and the shuffle moves sketches, not rows. The sets of groups returned are
exact; only the measures are estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import month_id, week_id
from ordermart.operators.aggregates import money_sum, overview_rollup
from ordermart.operators.projections import COMPLETED
from ordermart.plans.reports import ROLLUP_COLUMNS

# HyperLogLog sketch size (log2 of registers). Small groups are counted
# exactly (the sketch keeps distinct hash coupons until it fills); large ones
# have ~0.4% relative standard error at 2^16 registers, so a 5% bound is more
# than ten standard errors away. A full sketch costs 32 KB per group.
HLL_LG_K = 16
# Greenwald-Khanna accuracy: rank error at most 1/accuracy (here 0.01%).
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values (HyperLogLog sketch)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double")


def approx_merchant_daily_buyers(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct completed-order buyers per merchant and day."""
    rows = fact.where((F.col("status") == COMPLETED) & F.col("user_id").isNotNull())
    return rows.groupBy("poi_id", "day_id").agg(approx_distinct("user_id", lg_k).alias("approx_buyers"))


def approx_overview_rollup(overview_rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """The overview rollup with estimated distinct orders and buyers.

    Every grouping-set level is estimated from order rows in the same pass.
    """
    measures = [
        approx_distinct("order_num", lg_k).alias("approx_order_num"),
        F.coalesce(approx_distinct("user_num", lg_k), F.lit(0.0)).alias("approx_user_num"),
        money_sum(F.col("charge_fee")).alias("charge_fee"),
        money_sum(F.col("original_fee")).alias("original_fee"),
        money_sum(F.col("actual_fee")).alias("actual_fee"),
    ]
    out = overview_rollup(overview_rows, measures)
    return out.select(
        *ROLLUP_COLUMNS, "approx_order_num", "approx_user_num", "charge_fee", "original_fee", "actual_fee"
    )


def approx_delivery_time_quantiles(deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated p50/p90/p99 delivery time per carrier and month, n exact.

    ``percentile_approx`` returns a value of the group whose rank is within
    ``1/accuracy`` of the requested one.
    """
    rows = deliveries.distinct().where(F.col("delivery_time").isNotNull())
    q = F.percentile_approx("delivery_time", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("delivery_type_id", month_id("day_id").alias("month_id")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select(
        "delivery_type_id",
        "month_id",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


HEAVY_SHARE = 0.01


def heavy_hitter_merchants(fact: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Merchants holding at least ``share`` of a week's completed orders.

    Counts per (week, merchant) come from a hash aggregation with map-side
    partial counts: each task emits one counter per merchant it saw, so a
    merchant holding a third of all rows costs one row per task, and the
    counts are exact (an estimate with zero error). A NULL merchant is a
    merchant like any other.
    """
    rows = fact.where(F.col("status") == COMPLETED).select(week_id("day_id").alias("week_id"), "poi_id")
    counts = rows.groupBy("week_id", "poi_id").agg(F.count(F.lit(1)).alias("est_orders"))
    totals = rows.groupBy("week_id").agg(F.count(F.lit(1)).alias("week_total"))
    out = counts.join(totals, "week_id").where(F.col("est_orders") >= F.col("week_total") * F.lit(share))
    return out.select("week_id", "poi_id", "week_total", "est_orders")
