"""Business reports over the warehouse tables.

Every report is a grouped aggregation, a join of aggregates, or a window over
already-aggregated rows. Exact distinct counts and percentiles use Spark's
partial aggregation (per-task partial states merged after the shuffle), so a
merchant, city or carrier holding a large share of rows never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import day_to_date, month_id, week_id, week_start
from ordermart.functions.text import normalize_remark
from ordermart.operators.aggregates import money_sum
from ordermart.operators.joins import bounded_broadcast
from ordermart.operators.projections import CANCELLED_BY_USER, COMPLETED
from ordermart.schemas import MONEY


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _is(status: int) -> Column:
    return F.col("status") == F.lit(status)


def daily_kpis(detail: DataFrame) -> DataFrame:
    """Headline figures per day from the wide table.

    Every row is sent on twice, under its order and under its buyer; each of those then counts
    once a day.
    """
    done = _is(COMPLETED)
    fees = {"gross": "fee", "platform_subsidy": "plat_charge_fee", "merchant_subsidy": "poi_charge_fee"}
    paid = [F.when(done, F.col(c)).alias(name) for name, c in fees.items()]
    unpaid = [F.lit(None).cast(MONEY).alias(name) for name in fees]
    ids = detail.select("day_id", F.inline(F.array(
        F.struct(F.lit(True).alias("is_order"), F.col("order_id").alias("id"), done.alias("a"), _is(CANCELLED_BY_USER).alias("b"), *paid),
        F.struct(F.lit(False).alias("is_order"), F.col("user_id").alias("id"), (F.col("new_old_id") == 1).alias("a"), F.lit(False).alias("b"), *unpaid),
    ))).where("is_order OR id IS NOT NULL")
    once = ids.groupBy("day_id", "is_order", "id").agg(
        F.max("a").alias("a"), F.max("b").alias("b"), *[money_sum(F.col(name)).alias(name) for name in fees]
    )
    known, is_order = F.col("id").isNotNull(), F.col("is_order")
    return once.groupBy("day_id").agg(
        F.count_if(known & is_order).alias("orders"),
        F.count_if(known & is_order & F.col("a")).alias("completed"),
        F.count_if(known & is_order & F.col("b")).alias("cancelled"),
        F.count_if(~is_order).alias("buyers"),
        F.count_if(~is_order & F.col("a")).alias("new_buyers"),
        *[F.coalesce(money_sum(F.col(name)), _zero()).alias(name) for name in fees],
    ).withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))


def order_status_breakdown(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Distinct order rows per day and status, with label and share of the day."""
    counts = orders.distinct().groupBy("day_id", "status").agg(F.count(F.lit(1)).alias("rows"))
    labels = bounded_broadcast(statuses.groupBy("status").agg(F.min("status_name").alias("status_name")))
    day_total = Window.partitionBy("day_id")
    out = counts.join(labels, "status", "left").withColumn(
        "share", F.col("rows") / F.sum("rows").over(day_total)
    )
    return out.select("day_id", "status", "status_name", "rows", "share")


def channel_mix_weekly(fact: DataFrame) -> DataFrame:
    """Weekly orders and completions per platform with the platform's share."""
    weekly = fact.groupBy(week_id("day_id").alias("week_id"), "platform_id", "platform_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(_is(COMPLETED), True)).alias("completed"),
    )
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy("week_id"))
    return weekly.withColumn("share", share)


def hourly_order_profile(fact: DataFrame) -> DataFrame:
    """Orders, completions, completed basket size and active days by city and hour."""
    done = _is(COMPLETED)
    return (
        fact.where(F.col("order_time").isNotNull())
        .groupBy("city_id", F.hour("order_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(done, True)).alias("completed"),
            F.avg(F.when(done, F.col("fee"))).cast("double").alias("avg_fee"),
            F.count_distinct("day_id").alias("days"),
        )
    )


def promotion_usage_summary(promotions_fact: DataFrame) -> DataFrame:
    """Daily uses, orders and subsidy per promotion (unknown ones included)."""
    return promotions_fact.groupBy("day_id", "act_id", "act_type_id", "act_name").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("order_id").alias("orders"),
        money_sum(F.col("charge_fee")).alias("total_charge"),
    )


def weekly_retention_cohorts(first: DataFrame, fact: DataFrame) -> DataFrame:
    """Buyers grouped by first-purchase week, active (completed) in later weeks.

    Activity is first reduced to distinct (user, week) pairs, so the join with
    the cohort table is one row per active user-week.
    """
    cohorts = first.where(F.col("user_id").isNotNull()).select(
        "user_id",
        week_id("day_id").alias("cohort_week"),
        week_start(day_to_date("day_id")).alias("_cohort_monday"),
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        fact.where(_is(COMPLETED) & F.col("user_id").isNotNull())
        .select("user_id", week_start(day_to_date("day_id")).alias("_monday"))
        .distinct()
    )
    offset = (F.date_diff("_monday", "_cohort_monday") / 7).cast("int")
    activity = (
        cohorts.join(active, "user_id")
        .where(F.col("_monday") >= F.col("_cohort_monday"))
        .groupBy("cohort_week", offset.alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    out = activity.join(sizes, "cohort_week")
    return out.select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def top_merchants_per_city_day(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with most completed orders per city and day.

    Counting first makes the window input one row per merchant, city and day;
    the rank filter is planned as a window group limit before the sort.
    """
    counts = (
        fact.where(_is(COMPLETED) & F.col("city_id").isNotNull())
        .groupBy("day_id", "city_id", "poi_id")
        .agg(
            F.count(F.lit(1)).alias("completed_orders"),
            F.coalesce(money_sum(F.col("fee")), _zero()).alias("gross"),
        )
    )
    w = Window.partitionBy("day_id", "city_id").orderBy(
        F.col("completed_orders").desc(), F.col("poi_id").asc_nulls_first()
    )
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day_id", "city_id", "rank", "poi_id", "completed_orders", "gross")


def rider_daily_workload(deliveries: DataFrame) -> DataFrame:
    """Deliveries and delivery time per rider and day."""
    return (
        deliveries.distinct()
        .where(F.col("rider").isNotNull())
        .groupBy("rider", "day_id")
        .agg(
            F.count_distinct("order_id").alias("deliveries"),
            F.sum("delivery_time").cast("bigint").alias("total_seconds"),
            F.avg("delivery_time").alias("avg_seconds"),
            F.max("delivery_time").alias("max_seconds"),
        )
    )


QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def delivery_time_percentiles(deliveries: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of delivery time per carrier and month.

    ``percentile_disc`` keeps a value-to-count map per group and merges partial
    maps after the shuffle, so memory grows with distinct values, not rows.
    """
    rows = deliveries.distinct().where(F.col("delivery_time").isNotNull())
    pct = [
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY delivery_time)").cast("int").alias(name)
        for name, q in QUANTILES.items()
    ]
    return rows.groupBy("delivery_type_id", month_id("day_id").alias("month_id")).agg(
        F.count(F.lit(1)).alias("n"), *pct
    )


def user_order_summary(orders: DataFrame) -> DataFrame:
    """Lifetime ordering figures per buyer."""
    done = _is(COMPLETED)
    per_user = (
        orders.distinct()
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct(F.when(done, F.col("order_id"))).alias("completed_orders"),
            F.coalesce(money_sum(F.when(done, F.col("fee"))), _zero()).alias("gross"),
            F.min("day_id").alias("first_day"),
            F.max("day_id").alias("last_day"),
            F.count_distinct("day_id").alias("active_days"),
        )
    )
    span = F.date_diff(day_to_date("last_day"), day_to_date("first_day"))
    gap = F.when(F.col("active_days") > 1, span / (F.col("active_days") - 1))
    return per_user.withColumn("mean_gap_days", gap.cast("double"))


def merchant_repeat_buyers(fact: DataFrame) -> DataFrame:
    """Share of a merchant's monthly buyers with two or more completed orders."""
    per_buyer = (
        fact.where(_is(COMPLETED) & F.col("user_id").isNotNull())
        .groupBy("poi_id", month_id("day_id").alias("month_id"), "user_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    out = per_buyer.groupBy("poi_id", "month_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_orders") >= 2, True)).alias("repeat_buyers"),
    )
    return out.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def dormant_users(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Registered users with no order on any day."""
    per_user = users.groupBy("user_id").agg(
        F.date_format(F.min("regist_time"), "yyyyMMdd").alias("regist_day"),
        F.min("day_id").alias("first_seen_day"),
    )
    buyers = orders.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return per_user.join(buyers, "user_id", "left_anti")


def stacked_subsidy_orders(subsidies: DataFrame) -> DataFrame:
    """Promoted orders per day by which funders subsidised them."""
    plat = F.coalesce(F.col("plat_charge_fee") > 0, F.lit(False))
    poi = F.coalesce(F.col("poi_charge_fee") > 0, F.lit(False))
    out = subsidies.groupBy("day_id").agg(
        F.count(F.lit(1)).alias("promoted_orders"),
        F.count(F.when(plat & poi, True)).alias("both"),
        F.count(F.when(plat & ~poi, True)).alias("platform_only"),
        F.count(F.when(poi & ~plat, True)).alias("merchant_only"),
    )
    return out.withColumn("both_share", F.col("both") / F.col("promoted_orders"))


def merchant_new_customers_weekly(first: DataFrame) -> DataFrame:
    """First purchases per merchant and week (cancelled ones included)."""
    return first.groupBy("poi_id", week_id("day_id").alias("week_id")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


REMARK_MAX_CHARS = 200


def remark_request_counts(orders: DataFrame) -> DataFrame:
    """Orders per day and normalised remark; over-long remarks count under NULL.

    Blank and NULL remarks are dropped before the (Arrow-batched) Unicode
    normalisation, so only rows that carry text go through Python.
    """
    rows = orders.where(F.trim(F.col("remark")) != "")
    norm = rows.select("day_id", "order_id", normalize_remark(F.col("remark")).alias("_remark"))
    remark = F.when(F.length("_remark") <= REMARK_MAX_CHARS, F.col("_remark"))
    return (
        norm.where(F.col("_remark") != "")
        .groupBy("day_id", remark.alias("remark"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def warehouse_reconciliation(
    orders: DataFrame, fact: DataFrame, detail: DataFrame, report: DataFrame
) -> DataFrame:
    """Order counts and gross per day from landed feed to merchant report."""
    done = _is(COMPLETED)
    days = orders.distinct().groupBy("day_id").agg(F.count(F.lit(1)).alias("orders_in"))
    f = fact.groupBy("day_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    d = detail.groupBy("day_id").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.count(F.when(done, True)).alias("completed_rows"),
        money_sum(F.when(done, F.col("fee"))).alias("detail_gross"),
    )
    r = report.groupBy("day_id").agg(
        F.sum("order_num_d").alias("report_orders"), money_sum(F.col("original_fee")).alias("report_gross")
    )
    out = days.join(f, "day_id", "left").join(d, "day_id", "left").join(r, "day_id", "left")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "day_id",
        F.col("orders_in").cast("bigint"),
        F.coalesce("fact_rows", zero).cast("bigint").alias("fact_rows"),
        F.coalesce("detail_rows", zero).cast("bigint").alias("detail_rows"),
        F.coalesce("completed_rows", zero).cast("bigint").alias("completed_rows"),
        F.coalesce("report_orders", zero).cast("bigint").alias("report_orders"),
        F.coalesce("detail_gross", _zero()).alias("detail_gross"),
        F.coalesce("report_gross", _zero()).alias("report_gross"),
    )
    balanced = (
        (F.col("fact_rows") == F.col("detail_rows"))
        & (F.col("completed_rows") == F.col("report_orders"))
        & (F.col("detail_gross") == F.col("report_gross"))
    )
    return out.withColumn("balanced", balanced)
