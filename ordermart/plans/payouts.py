"""What orders earn: weekly merchant statements and the return on promotions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.dates import day_number, week_id
from ordermart.operators.aggregates import money_sum
from ordermart.operators.projections import COMPLETED
from ordermart.plans.history import latest_versions, order_current_state


def _or_zero(value: Column | str) -> Column:
    return F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0).cast(schemas.MONEY))


def _weekly_order_payouts(orders: DataFrame, deliveries: DataFrame, subsidies: DataFrame) -> DataFrame:
    """Merchant and payout of every order at the end of each week in which anything about it landed.

    ``payable`` says whether the order counts for the merchant at that time.
    """
    week = week_id("day_id").alias("week_id")
    version = F.struct("poi_id", "fee", "status").alias("version")
    nothing = {
        "version": F.lit(None).cast("struct<poi_id:bigint,fee:decimal(18,2),status:int>"),
        "shipping": F.lit(None).cast(schemas.MONEY),
        "charge": F.lit(None).cast(schemas.MONEY),
    }

    def news(rows: DataFrame, **known: Column) -> DataFrame:
        return rows.select("order_id", "week_id", *[(known.get(k, v)).alias(k) for k, v in nothing.items()])

    versions = latest_versions(orders.withColumn("week_id", week), ("order_id", "week_id"))
    shipping = deliveries.groupBy("order_id", week).agg(F.max("shipping_fee").alias("shipping"))
    charge = subsidies.groupBy("order_id", week).agg(money_sum(F.col("poi_charge_fee")).alias("charge"))
    landed = (
        news(versions, version=version)
        .union(news(shipping, shipping=F.col("shipping")))
        .union(news(charge, charge=F.col("charge")))
        .groupBy("order_id", "week_id")
        .agg(*[F.max(k).alias(k) for k in nothing])
    )
    so_far = Window.partitionBy("order_id").orderBy("week_id").rowsBetween(Window.unboundedPreceding, 0)
    known = landed.select(
        "order_id", "week_id",
        F.last("version", ignorenulls=True).over(so_far).alias("version"),
        F.max("shipping").over(so_far).alias("shipping"),
        F.sum("charge").over(so_far).alias("charge"),
    )
    return known.select(
        "order_id", "week_id", "version.poi_id",
        F.coalesce(F.col("version.status") == COMPLETED, F.lit(False)).alias("payable"),
        (_or_zero("version.fee") - _or_zero("shipping") - _or_zero("charge")).cast(schemas.MONEY).alias("payout"),
    )


def merchant_settlement(orders: DataFrame, deliveries: DataFrame, subsidies: DataFrame) -> DataFrame:
    """Weekly statements that pay each completed order once.

    What lands late (a cancellation, another merchant, fee or subsidy) is settled in
    the week in which it lands; earlier statements stay as they are.
    """
    by_week = Window.partitionBy("order_id").orderBy("week_id")
    now = F.struct("poi_id", "payable", "payout")
    steps = _weekly_order_payouts(orders, deliveries, subsidies).select(
        "week_id", now.alias("now"), F.lag(now).over(by_week).alias("before")
    )
    was, is_now = F.coalesce(F.col("before.payable"), F.lit(False)), F.col("now.payable")
    stays = was & is_now & F.col("before.poi_id").eqNullSafe(F.col("now.poi_id"))

    def entry(applies: Column, side: str, kind: str, amount: Column) -> Column:
        amount = amount.cast(schemas.MONEY).alias("amount")
        return F.when(applies, F.struct(F.col(f"{side}.poi_id").alias("poi_id"), F.lit(kind).alias("kind"), amount))

    change = F.col("now.payout") - F.col("before.payout")
    entries = F.array(
        entry(stays & (change != 0), "now", "changed", change),
        entry(was & ~stays, "before", "withdrawn", -F.col("before.payout")),
        entry(is_now & ~stays, "now", "new", F.col("now.payout")),
    )
    booked = steps.select("week_id", F.explode(entries).alias("e")).where("e IS NOT NULL").select("week_id", "e.*")
    statements = booked.groupBy("poi_id", "week_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_orders") for k in ("new", "withdrawn", "changed")],
        money_sum(F.col("amount")).alias("amount"),
    )
    balance = F.sum("amount").over(Window.partitionBy("poi_id").orderBy("week_id"))
    return statements.withColumn("balance", balance.cast(schemas.MONEY))


def promotion_return_on_subsidy(
    uses: DataFrame, orders: DataFrame, deliveries: DataFrame, subsidies: DataFrame
) -> DataFrame:
    """Gross and net of the completed orders that used a promotion, against its subsidy, per week.

    An order counts once per promotion and week, and under each promotion it used.
    """
    campaign = ["act_id", "act_type_id", "act_name", "week_id"]
    completed = latest_versions(orders).where(F.col("status") == COMPLETED).select("order_id", "fee")
    shipping = deliveries.groupBy("order_id").agg(F.max("shipping_fee").alias("shipping"))
    funded = subsidies.groupBy("order_id").agg(
        money_sum(F.col("plat_charge_fee")).alias("platform"), money_sum(F.col("poi_charge_fee")).alias("merchant")
    )
    per_order = uses.groupBy("order_id", "act_id", "act_type_id", "act_name", week_id("day_id").alias("week_id")).agg(
        money_sum(F.col("charge_fee")).alias("spent")
    )
    money = {"subsidy": "spent", "gross": "fee", "platform_subsidy": "platform", "merchant_subsidy": "merchant"}
    totals = (
        per_order.join(completed, "order_id")
        .join(shipping, "order_id", "left")
        .join(funded, "order_id", "left")
        .groupBy(*campaign)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            *[money_sum(_or_zero(c)).alias(name) for name, c in money.items()],
            money_sum(_or_zero("shipping")).alias("shipping"),
        )
    )
    net = F.col("gross") - F.col("shipping") - F.col("platform_subsidy") - F.col("merchant_subsidy")
    subsidy = F.nullif(F.col("subsidy").cast("double"), F.lit(0.0))
    return totals.withColumn("net", net.cast(schemas.MONEY)).select(
        *campaign, "orders", *money, "net",
        (F.col("gross").cast("double") / subsidy).alias("gross_return"),
        (F.col("net").cast("double") / subsidy).alias("net_return"),
    )


def acquisition_payback(
    first: DataFrame, uses: DataFrame, orders: DataFrame, deliveries: DataFrame, subsidies: DataFrame,
    last_day: str, within_days: int = 28,
) -> DataFrame:
    """Whether customers won with a promotion return within ``within_days`` and repay its subsidy.

    Customers whose time is not over by ``last_day`` are left out. Those won without any
    promotion stand under a NULL one, for comparison.
    """
    won = first.where(
        F.col("user_id").isNotNull() & (day_number("day_id") <= day_number(F.lit(last_day)) - within_days)
    ).select("user_id", "order_id", week_id("day_id").alias("week_id"), day_number("day_id").alias("won_on"))

    completed = order_current_state(orders).where((F.col("status") == COMPLETED) & F.col("user_id").isNotNull())
    shipping = deliveries.groupBy("order_id").agg(F.max("shipping_fee").alias("shipping"))
    funded = subsidies.groupBy("order_id").agg(
        money_sum(F.col("plat_charge_fee")).alias("platform"), money_sum(F.col("poi_charge_fee")).alias("merchant")
    )
    net = _or_zero("fee") - _or_zero("shipping") - _or_zero("platform") - _or_zero("merchant")
    # One row per customer and day, so that a customer with very many orders is summed up in parts.
    daily = (
        completed.join(shipping, "order_id", "left")
        .join(funded, "order_id", "left")
        .groupBy("user_id", day_number("first_day_id").alias("ordered_on"))
        .agg(money_sum(net).alias("net"))
    )
    later = (
        won.join(daily, "user_id")
        .where((F.col("ordered_on") > F.col("won_on")) & (F.col("ordered_on") <= F.col("won_on") + within_days))
        .groupBy("user_id")
        .agg(money_sum(F.col("net")).alias("later_net"))
    )
    spent = uses.groupBy("order_id", "act_id").agg(money_sum(F.col("charge_fee")).alias("subsidy"))
    subsidy = F.nullif(F.col("subsidy").cast("double"), F.lit(0.0))
    return (
        won.join(later, "user_id", "left")
        .join(spent, "order_id", "left")
        .groupBy("act_id", "week_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            money_sum(_or_zero("subsidy")).alias("subsidy"),
            F.count("later_net").alias("returned"),
            money_sum(_or_zero("later_net")).alias("later_net"),
        )
        .withColumn("payback", F.col("later_net").cast("double") / subsidy)
    )
