"""Daily fact tables, snapshots, first purchases and the wide order table.

Every builder takes DataFrames and returns a DataFrame covering whatever days
its inputs hold, so one code path serves a single-day refresh and a backfill.

Shuffle plan of the wide table: only the orders' ids go to what belongs to them. The
order-keyed joins (delivery, subsidies) and the subsidy aggregation share one partitioning
on (order_id, day_id), and the user snapshot and new-customer joins share one on (user_id,
day_id). What they found meets the whole orders and the merchant snapshot, with the longest
texts, in one exchange by day, ready to be written. Lookups are broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators.aggregates import order_subsidies
from ordermart.operators.joins import (
    broadcast_within,
    day_of_known,
    day_slice,
    unseen_users,
    with_customer_type,
    with_delivery,
    with_delivery_by_day,
    with_delivery_type,
    with_geography,
    with_new_flag,
    with_promotion,
    with_snapshot,
    with_snapshot_by_day,
    with_subsidies,
    with_terminal,
)
from ordermart.operators.projections import conform
from ordermart.operators.sets import dedupe, union_feeds
from ordermart.operators.windows import first_per_key
from ordermart.plans import dimensions as dims
from ordermart.sources.tables import Sources

ORDER_KEY = ["order_id", "day_id"]
USER_KEY = ["user_id", "day_id"]
MERCHANT_ATTRIBUTES = ["poi_name", "phone", "address"]
# Rows of a day that are joined and written together.
SLICE_ROWS = 200_000
FIRST_PURCHASE_ORDER = ["day_id", "order_time", "order_id", "poi_id"]


@dataclass(frozen=True)
class Lookups:
    """The warehouse's lookups, each already size-checked for broadcast."""

    city: DataFrame
    terminal: DataFrame
    delivery_type: DataFrame
    promotion: DataFrame
    customer_type: DataFrame

    @classmethod
    def from_sources(cls, src: Sources) -> Lookups:
        """Build the lookups from their raw inputs and size-check them together."""
        checked = broadcast_within(
            {
                "city": dims.dim_city(src.provinces),
                "terminal": dims.dim_terminal(src.terminal_lines),
                "delivery_type": dims.dim_delivery_type(src.delivery_types),
                "promotion": dims.dim_promotion(src.promotion_types),
                "customer_type": dims.dim_customer_type(src.customer_types),
            },
            {
                "city": src.provinces.select(F.explode("citys")),
                "terminal": src.terminal_lines,
                "delivery_type": src.delivery_types,
                "promotion": src.promotion_types,
                "customer_type": src.customer_types,
            },
        )
        return cls(**checked)


def day_slices(rows: DataFrame) -> int:
    """Parts that the fullest day of ``rows`` is joined and written in."""
    most = rows.groupBy("day_id").count().agg(F.max("count")).first()[0] or 0
    return most // SLICE_ROWS + 1


def dedupe_by_day(feed: DataFrame, key: str, slices: int) -> DataFrame:
    """Distinct rows of a feed, lying by day and ``_slice``, so that they can be written as they lie."""
    return dedupe(feed.withColumn("_slice", day_slice(key, slices)), ["day_id", "_slice"])


def fact_orders(
    orders: DataFrame,
    deliveries: DataFrame,
    dim_city: DataFrame,
    dim_terminal: DataFrame,
    dim_delivery_type: DataFrame,
) -> DataFrame:
    """Each distinct order with geography, channel and same-day delivery.

    Repeated rows count once; an order with several distinct deliveries that
    day repeats per delivery. Deliveries of other days never match. The rows lie by day.
    """
    f = with_delivery_by_day(orders, deliveries, day_slices(orders))
    return conform(with_names(f, dim_city, dim_terminal, dim_delivery_type), schemas.FACT_ORDERS)


def with_names(
    orders: DataFrame, dim_city: DataFrame, dim_terminal: DataFrame, dim_delivery_type: DataFrame
) -> DataFrame:
    """Add what the lookups say about an order's city, channel and carrier."""
    named = with_geography(with_delivery_type(orders, dim_delivery_type), dim_city)
    return with_terminal(named, dim_terminal)


def fact_order_promotions(
    platform: DataFrame, merchant: DataFrame, dim_promotion: DataFrame, by_day: bool = False, tasks: int | None = None
) -> DataFrame:
    """Distinct promotion uses of both feeds, typed by the lookup's funder.

    Uses equal in order, promotion, amount and day collapse across feeds; an
    unknown promotion keeps its row with NULL type and name. The rows lie by order, in ``tasks``
    parts if given, or ``by_day``.
    """
    uses = union_feeds(
        platform.select("order_id", "act_id", "charge_fee", "day_id"),
        merchant.select("order_id", "act_id", "charge_fee", "day_id"),
    )
    uses = dedupe_by_day(uses, "order_id", day_slices(uses)) if by_day else dedupe(uses, ORDER_KEY, tasks)
    return conform(with_promotion(uses, dim_promotion), schemas.FACT_ORDER_PROMOTIONS)


def merchant_snapshot(merchants: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Distinct daily merchant rows with province and city names. They lie by day."""
    m = dedupe_by_day(merchants, "poi_id", day_slices(merchants))
    return conform(with_geography(m, dim_city), schemas.MERCHANT_SNAPSHOT)


def user_snapshot(users: DataFrame, by_day: bool = False) -> DataFrame:
    """Distinct daily user rows, copied unchanged. The rows lie by user and day, or ``by_day``."""
    u = dedupe_by_day(users, "user_id", day_slices(users)) if by_day else dedupe(users, USER_KEY)
    return conform(u, schemas.USER_SNAPSHOT)


def first_purchases(orders: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Each user's first order: smallest day, then time (NULL first), order, merchant.

    A NULL user id is one user of its own. With ``history`` (the stored table's
    rows before the rebuilt days), users already present are not added again.
    Repeated rows cannot change a minimum, so no de-duplication is needed.
    """
    first = first_per_key(
        orders.select("user_id", *FIRST_PURCHASE_ORDER), ["user_id"], FIRST_PURCHASE_ORDER
    )
    if history is not None:
        first = unseen_users(first, history)
    return conform(first, schemas.FIRST_PURCHASES)


def first_order_per_user_day(orders: DataFrame) -> DataFrame:
    """Each user's earliest order of each landing day (time NULL first, then id)."""
    first = first_per_key(
        orders.select("user_id", "day_id", "order_time", "order_id", "poi_id"),
        ["user_id", "day_id"],
        ["order_time", "order_id", "poi_id"],
    )
    return first.select("user_id", "day_id", "order_id", "poi_id", "order_time")


def typed_order_subsidies(promotions_fact: DataFrame) -> DataFrame:
    """Platform and merchant subsidy per order and day from typed uses."""
    return conform(order_subsidies(promotions_fact), schemas.ORDER_SUBSIDIES)


def with_order_attributes(orders: DataFrame, users: DataFrame, subsidies: DataFrame, first: DataFrame) -> DataFrame:
    """Add subsidies, same-day user attributes and the new-customer flag."""
    w = with_subsidies(orders, subsidies).withColumn("_user_day", day_of_known("user_id"))
    w = with_snapshot(w, users, "user_id", ["user_name", "gender"], day="_user_day")
    return with_new_flag(w, first, day="_user_day").drop("_user_day")


def with_attributes(
    orders: DataFrame,
    merchants: DataFrame,
    users: DataFrame,
    subsidies: DataFrame,
    first: DataFrame,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Add same-day merchant and user attributes, subsidies and the new-customer flag.

    ``orders`` is a stored table or feed, so its ids can be read alone. They fetch what belongs to the
    order (joined first, by one partitioning) and to its user. The whole rows are exchanged only once, to
    where they are written. With ``deliveries``, those are added too, and copies of an order count once.
    """
    own = dedupe(orders.select("order_id", "day_id", "user_id", "poi_id"), ORDER_KEY)
    if deliveries is not None:
        own = with_delivery(own, dedupe(deliveries, ORDER_KEY))
    own = with_order_attributes(own, users, subsidies, first)
    return with_snapshot_by_day(
        orders, merchants, "poi_id", MERCHANT_ATTRIBUTES, day_slices(orders),
        distinct=deliveries is not None, own=own,
    )


def order_detail(
    fact: DataFrame,
    merchants: DataFrame,
    users: DataFrame,
    subsidies: DataFrame,
    first: DataFrame,
    dim_customer_type: DataFrame,
) -> DataFrame:
    """The wide order table: fact plus same-day merchant and user attributes,
    subsidies and the new-customer flag and label. Its rows lie by day."""
    w = with_attributes(fact, merchants, users, subsidies, first)
    return conform(with_customer_type(w, dim_customer_type), schemas.ORDER_DETAIL)


def build_order_detail(src: Sources, lookups: Lookups, whole: bool = False) -> DataFrame:
    """The wide table built straight from the landed feeds of one source. Its rows lie by day.

    ``whole`` is for callers that need all columns: whole orders are then exchanged only once. Otherwise
    orders go from join to join, which moves less if most columns are dropped on the way.
    """
    promos = fact_order_promotions(
        src.platform_promotions, src.merchant_promotions, lookups.promotion
    )
    merchants, users = merchant_snapshot(src.merchants, lookups.city), user_snapshot(src.users)
    subsidies, first = typed_order_subsidies(promos), first_purchases(src.orders)
    if whole:
        w = with_attributes(src.orders, merchants, users, subsidies, first, src.deliveries)
    else:
        w = with_delivery(dedupe(src.orders, ORDER_KEY), dedupe(src.deliveries, ORDER_KEY))
        w = with_order_attributes(w, users, subsidies, first)
        w = with_snapshot_by_day(w, merchants, "poi_id", MERCHANT_ATTRIBUTES, day_slices(src.orders))
    named = with_names(w, lookups.city, lookups.terminal, lookups.delivery_type)
    return conform(with_customer_type(named, lookups.customer_type), schemas.ORDER_DETAIL)
