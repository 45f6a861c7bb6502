"""Rings of customers, merchants and riders who may fake orders together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.aggregates import money_sum
from ordermart.operators.components import connected_components
from ordermart.operators.projections import COMPLETED
from ordermart.plans.history import latest_versions
from ordermart.sources.scratch import stored

TRIO = ["user_id", "poi_id", "rider"]


def suspicious_trios(orders: DataFrame, deliveries: DataFrame, subsidies: DataFrame, min_orders: int) -> DataFrame:
    """Customer, merchant and rider who share at least ``min_orders`` completed orders with platform money."""
    funded = subsidies.groupBy("order_id").agg(money_sum(F.col("plat_charge_fee")).alias("platform"))
    known = (F.col("status") == COMPLETED) & F.col("user_id").isNotNull() & F.col("poi_id").isNotNull()
    riders = deliveries.where(F.col("rider").isNotNull()).select("order_id", "rider").distinct()
    return (
        latest_versions(orders).where(known).select("order_id", "user_id", "poi_id")
        .join(funded.where("platform > 0"), "order_id")
        .join(riders, "order_id")
        .groupBy(*TRIO)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum(F.col("platform")).alias("platform_subsidy"),
            F.min("order_id").alias("first_order"),
        )
        .where(F.col("orders") >= min_orders)
    )


def collusion_rings(orders: DataFrame, deliveries: DataFrame, subsidies: DataFrame, min_orders: int = 2) -> DataFrame:
    """Suspicious trios and the ring each belongs to.

    Trios that agree in two of their three members are in one ring, directly or through others. Each is
    linked only to the first trio of every pair it contains, so a pair that many trios share
    adds one link per trio.
    """
    trios = stored(suspicious_trios(orders, deliveries, subsidies, min_orders), "trios")
    node = F.struct("first_order", *TRIO)
    user, merchant = F.col("user_id").cast("string"), F.col("poi_id").cast("string")
    pairs = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), one.alias("one"), other.alias("other"))
            for kind, one, other in (
                ("merchant", user, merchant), ("rider", user, F.col("rider")), ("delivery", merchant, F.col("rider"))
            )
        ]
    )
    members = trios.select(node.alias("node"), F.inline(pairs))
    pair = ["kind", "one", "other"]
    firsts = members.groupBy(*pair).agg(F.min("node").alias("first"))
    rings = connected_components(members.join(firsts, pair).select("node", "first"))
    ring = F.coalesce(F.col("component.first_order"), F.col("first_order")).cast("bigint")
    found = rings.select("component", *[F.col(f"node.{c}").alias(c) for c in TRIO])
    return trios.join(found, TRIO, "left").select(ring.alias("ring_id"), *TRIO, "orders", "platform_subsidy")
