"""How orders behave over time: what changed a city's sales, and what was known before an order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.dates import day_number, day_to_date, week_id_of_date, week_start
from ordermart.operators.aggregates import money_sum
from ordermart.operators.projections import COMPLETED
from ordermart.plans.history import latest_versions, order_current_state

CANCELLED_BY_USER = 7


def sales_change_drivers(orders: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Split each city's change in weekly sales into order volume, channel mix and basket size.

    Only weeks that lie wholly within ``first_day``..``last_day`` are compared, each with the one
    before. ``expected`` is what a week's orders would have brought at last week's mean fee of
    their channel: up to there the mix has changed, beyond it the baskets.
    """
    monday = week_start(day_to_date("first_day_id"))
    whole = (F.col("monday") >= day_to_date(F.lit(first_day))) & (
        F.date_add("monday", 6) <= day_to_date(F.lit(last_day))
    )
    sales = (
        order_current_state(orders)
        .where((F.col("status") == COMPLETED) & F.col("fee").isNotNull())
        .groupBy("city_id", "terminal_id", monday.alias("monday"))
        .agg(F.count(F.lit(1)).alias("n"), money_sum(F.col("fee")).alias("gross"))
        .where(whole)
    )
    # Each week's figures stand beside those of the week before: once as "now", once as "before" of the next.
    role = F.explode(
        F.array(
            F.struct(F.col("monday").alias("week"), F.lit(True).alias("now")),
            F.struct(F.date_add("monday", 7).alias("week"), F.lit(False).alias("now")),
        )
    )
    now, before = F.col("r.now"), ~F.col("r.now")
    channels = (
        sales.withColumn("r", role)
        .groupBy("city_id", "terminal_id", F.col("r.week").alias("week"))
        .agg(
            F.coalesce(F.sum(F.when(now, F.col("n"))), F.lit(0)).alias("n1"),
            F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).alias("n0"),
            F.coalesce(money_sum(F.when(now, F.col("gross"))), F.lit(0).cast(schemas.MONEY)).alias("g1"),
            F.coalesce(money_sum(F.when(before, F.col("gross"))), F.lit(0).cast(schemas.MONEY)).alias("g0"),
        )
    )
    at_old_fee = F.when(F.col("n0") > 0, F.col("n1") * F.col("g0").cast("double") / F.col("n0"))
    cities = (
        channels.groupBy("city_id", "week")
        .agg(
            *[F.sum(c).alias(c) for c in ("n1", "n0", "g1", "g0")],
            F.coalesce(F.sum(at_old_fee), F.lit(0.0)).alias("old_channels"),
            F.coalesce(F.sum(F.when(F.col("n0") == 0, F.col("n1"))), F.lit(0)).alias("in_new_channels"),
        )
        .where("n1 > 0 AND n0 > 0")
        .withColumn("mean0", F.col("g0").cast("double") / F.col("n0"))
        .withColumn("expected", F.col("old_channels") + F.col("in_new_channels") * F.col("mean0"))
    )

    def effect(value: Column, name: str) -> Column:
        return F.when(F.abs(value) < 0.001, 0.0).otherwise(value).alias(name)

    return cities.select(
        "city_id",
        week_id_of_date(F.col("week")).alias("week_id"),
        (F.col("g1") - F.col("g0")).cast(schemas.MONEY).alias("gross_change"),
        effect((F.col("n1") - F.col("n0")) * F.col("mean0"), "volume_effect"),
        effect(F.col("expected") - F.col("n1") * F.col("mean0"), "mix_effect"),
        effect(F.col("g1").cast("double") - F.col("expected"), "basket_effect"),
    )


def _totals_by_day(changes: DataFrame, asked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of ``changes`` up to each day that ``asked`` holds for a key.

    Both are reduced to one row per key and day before the running sums, so a
    merchant with a large share of all orders has no more rows than there are days.
    """
    measures = [c for c in changes.columns if c in ("orders", "cancelled", "spent")]
    known = changes.select(*keys, "day", *measures).dropna(subset=list(keys))
    wanted = asked.select(*keys, "day", F.lit(True).alias("asked")).dropna(subset=list(keys))
    daily = known.unionByName(wanted, allowMissingColumns=True).groupBy(*keys, "day").agg(
        *[F.sum(m).alias(m) for m in measures], F.max("asked").alias("asked")
    )
    so_far = Window.partitionBy(*keys).orderBy("day")
    return daily.select(*keys, "day", "asked", *[F.sum(m).over(so_far).alias(m) for m in measures]).where("asked").drop("asked")


def order_risk_profile(orders: DataFrame, past_days: int = 28) -> DataFrame:
    """What was known about an order's customer and merchant on the day before it landed.

    Counts orders that first landed at most ``past_days`` earlier, each in the version known at
    the time. Rows that land later never change an earlier order's profile.

    Each version of an order adds its figures on the day after it landed, and takes them back
    when the next version replaces it or the order becomes too old.
    """
    by_day = Window.partitionBy("order_id").orderBy("landed")
    versions = (
        latest_versions(orders, ("order_id", "day_id"))
        .withColumn("landed", day_number("day_id"))
        .withColumns({"first": F.min("landed").over(by_day), "next": F.lead("landed").over(by_day)})
    )
    begins = F.col("landed") + 1
    ends = F.least(F.col("next") + 1, F.col("first") + past_days + 1)
    step = F.explode(
        F.array(F.struct(begins.alias("day"), F.lit(1).alias("sign")), F.struct(ends.alias("day"), F.lit(-1).alias("sign")))
    )
    fee = F.when(F.col("status") == COMPLETED, F.col("fee") * F.col("s.sign"))
    changes = versions.where(begins < ends).withColumn("s", step).select(
        "user_id", "poi_id", F.col("s.day").alias("day"), F.col("s.sign").alias("orders"),
        F.when(F.col("status") == CANCELLED_BY_USER, F.col("s.sign")).otherwise(0).alias("cancelled"),
        fee.alias("spent"),
    )
    profile = versions.where(F.col("landed") == F.col("first")).select(
        "order_id", F.col("day_id").alias("first_day_id"), "user_id", "poi_id", F.col("landed").alias("day")
    )
    asked = profile
    parts = {
        ("user_id",): {"orders": "user_orders", "cancelled": "user_cancelled", "spent": "user_spent"},
        ("poi_id",): {"orders": "merchant_orders", "cancelled": "merchant_cancelled"},
        ("user_id", "poi_id"): {"orders": "pair_orders"},
    }
    for keys, names in parts.items():
        totals = _totals_by_day(changes.select("user_id", "poi_id", "day", *names), asked, keys)
        profile = profile.join(totals.withColumnsRenamed(names), [*keys, "day"], "left")
    figures = [name for names in parts.values() for name in names.values()]
    kinds = {name: schemas.MONEY if name == "user_spent" else "bigint" for name in figures}
    return profile.select(
        "order_id", "first_day_id", "user_id", "poi_id",
        *[F.coalesce(F.col(n), F.lit(0)).cast(kinds[n]).alias(n) for n in figures],
    )
