"""Grouped measures: subsidy split, merchant daily figures, overview rollup."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.schemas import MONEY

PLATFORM_FUNDED = 1
MERCHANT_FUNDED = 2


def money_sum(c: Column) -> Column:
    """Decimal sum, NULL terms skipped, NULL if all are NULL, kept at (18,2)."""
    return F.sum(c).cast(MONEY)


def order_subsidies(typed_uses: DataFrame) -> DataFrame:
    """Per order and day: platform-funded and merchant-funded subsidy sums.

    A use adds its ``charge_fee`` to the sum of its funder type and 0 to the
    other; an unknown type adds 0 to both; a NULL fee is skipped.
    """
    t = F.col("act_type_id")
    fee = F.col("charge_fee")
    plat = F.when(t == PLATFORM_FUNDED, fee).otherwise(F.lit(0).cast(MONEY))
    poi = F.when(t == MERCHANT_FUNDED, fee).otherwise(F.lit(0).cast(MONEY))
    return typed_uses.groupBy("order_id", "day_id").agg(
        money_sum(plat).alias("plat_charge_fee"),
        money_sum(poi).alias("poi_charge_fee"),
    )


MERCHANT_GROUP = ["poi_id", "poi_name", "phone", "address", "day_id"]


def deduction(column: str, missing_as_zero: bool) -> Column:
    """A money column subtracted from gross; optionally a missing one counts as 0."""
    return F.coalesce(F.col(column), F.lit(0)) if missing_as_zero else F.col(column)


def merchant_daily(completed_detail: DataFrame, missing_as_zero: bool = False) -> DataFrame:
    """Daily figures per merchant attribute group from completed wide-table rows.

    ``user_num`` is an exact distinct count; Spark plans it as a two-level
    aggregation keyed first by (group, user). Both levels work on one exchange by
    merchant and day, so even a huge merchant is spread over many tasks, one day
    in each, and its buyers are never gathered. By default an order without
    a delivery or without promotions has no net and adds nothing to
    ``actual_fee``; ``missing_as_zero`` counts the missing amounts as 0.
    """
    net = F.col("fee") - deduction("shipping_fee", missing_as_zero) - deduction("poi_charge_fee", missing_as_zero)
    return completed_detail.repartition("poi_id", "day_id").groupBy(*MERCHANT_GROUP).agg(
        F.count(F.lit(1)).alias("order_num_d"),
        F.count_distinct("user_id").alias("user_num"),
        money_sum(F.col("poi_charge_fee")).alias("poi_charge_fee"),
        money_sum(F.col("fee")).alias("original_fee"),
        money_sum(net).alias("actual_fee"),
    )


GEO_LEVELS = (
    (),
    ("province_id", "province_name"),
    ("province_id", "province_name", "city_id", "city_name"),
)
CHANNEL_LEVELS = (
    (),
    ("platform_id", "platform_name"),
    ("platform_id", "platform_name", "terminal_id", "terminal_name"),
)
LEVEL_COLUMNS = [
    "province_id",
    "province_name",
    "city_id",
    "city_name",
    "platform_id",
    "platform_name",
    "terminal_id",
    "terminal_name",
]


def level_grouping_sets(period: str = "period_id") -> list[list[Column]]:
    """Every geography level crossed with every channel level, per period."""
    return [
        [F.col(period), *[F.col(c) for c in geo], *[F.col(c) for c in chan]]
        for geo, chan in product(GEO_LEVELS, CHANNEL_LEVELS)
    ]


def level_of(*columns: str) -> Column:
    """Number of the listed columns that are grouped (0 = all rolled up)."""
    return sum((1 - F.grouping(c) for c in columns), F.lit(0)).cast("int")


def overview_rollup(overview: DataFrame, measures: list[Column]) -> DataFrame:
    """Aggregate overview rows at every geography x channel level per period.

    One pass with grouping sets over order-level rows, so distinct counts are
    computed per group from rows, never added up from finer groups.
    """
    grouped = overview.groupingSets(level_grouping_sets(), "period_id", *LEVEL_COLUMNS)
    return grouped.agg(
        level_of("province_id", "city_id").alias("geo_level"),
        level_of("platform_id", "terminal_id").alias("channel_level"),
        *measures,
    )


FEES = ["charge_fee", "original_fee", "actual_fee"]


def exact_overview_rollup(overview: DataFrame) -> DataFrame:
    """Exact orders, distinct buyers and money of every geography x channel level, per period.

    Each overview row is sent on twice, once under its order and once under its buyer, never once for each
    level. An order or buyer counts in each place it occurs at. Only those that occur in several places would
    count repeatedly in the levels above, so they bring a deduction for each repetition. The levels are
    then added up from the few rows of the finest level.
    """
    kinds = dict(overview.dtypes)
    no_fees = [F.lit(None).cast(MONEY).alias(c) for c in FEES]
    ids = overview.select("period_id", F.struct(*LEVEL_COLUMNS).alias("place"), F.inline(F.array(
        F.struct(F.lit(True).alias("is_order"), F.col("order_num").alias("id"), *FEES),
        F.struct(F.lit(False).alias("is_order"), F.col("user_num").alias("id"), *no_fees),
    ))).where("is_order OR id IS NOT NULL")
    visits = ids.groupBy("period_id", "is_order", "id", "place").agg(*[money_sum(F.col(c)).alias(c) for c in FEES])
    by_id = visits.groupBy("period_id", "is_order", "id").agg(F.collect_list(F.struct("place", *FEES)).alias("visits"))

    # Plain SQL text: nested lambdas built column by column take seconds to assemble.
    def entry(place: str, geo: int, channel: int, more: str = "") -> str:
        """A place with the columns below its levels rolled up."""
        kept = {*GEO_LEVELS[geo], *CHANNEL_LEVELS[channel]}
        columns = [f"'{c}', " + (f"{place}.{c}" if c in kept else f"CAST(NULL AS {kinds[c]})") for c in LEVEL_COLUMNS]
        return f"named_struct('geo_level', {geo}, 'channel_level', {channel}, 'place', named_struct({', '.join(columns)}){more})"

    def repetition(geo: int, channel: int) -> str:
        """Minus one where an earlier visit was at the same place of this level, else NULL."""
        same = " AND ".join(f"e.place.{c} <=> v.place.{c}" for c in (*GEO_LEVELS[geo], *CHANNEL_LEVELS[channel])) or "true"
        no_fees = "".join(f", '{c}', CAST(NULL AS {MONEY.simpleString()})" for c in FEES)
        return entry("v.place", geo, channel, f", 'n', IF(exists(slice(visits, 1, i), e -> {same}), -1L, NULL){no_fees}")

    levels = list(product(range(3), range(3)))
    fees = "".join(f", '{c}', v.{c}" for c in FEES)
    finest = f"transform(visits, v -> {entry('v.place', 2, 2, ', \'n\', 1L' + fees)})"
    repeated = f"flatten(transform(visits, (v, i) -> array({', '.join(repetition(*level) for level in levels[:-1])})))"
    parts = by_id.selectExpr(
        "period_id", "is_order", "id",
        f"inline(IF(size(visits) = 1, {finest}, concat({finest}, filter({repeated}, r -> r.n IS NOT NULL))))",
    )
    keys, sums = ["period_id", "geo_level", "channel_level", "place"], ["order_num", "user_num"]
    small = parts.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_order") & F.col("id").isNotNull(), F.col("n"))).alias("order_num"),
        F.sum(F.when(~F.col("is_order"), F.col("n"))).alias("user_num"),
        *[money_sum(F.col(c)).alias(c) for c in FEES],
    )
    spread = small.selectExpr(
        "period_id", *sums, *FEES,
        f"inline(IF(geo_level = 2 AND channel_level = 2, array({', '.join(entry('place', *level) for level in levels)}), "
        "array(struct(geo_level, channel_level, place))))",
    )
    return spread.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums],
        *[money_sum(F.col(c)).alias(c) for c in FEES],
    ).select("period_id", "geo_level", "channel_level", "place.*", *sums, *FEES)
