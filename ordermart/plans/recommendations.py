"""New merchants that customers are likely to try next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.projections import COMPLETED

BLOCK = 64  # neighbouring places of a city that are looked up together


def merchant_appeal(orders: DataFrame) -> DataFrame:
    """The model: merchants of each city, ranked by the share of its customers that they won."""
    done = orders.where((F.col("status") == COMPLETED) & F.col("city_id").isNotNull())
    customers = done.groupBy("city_id").agg(F.count_distinct("user_id").alias("customers"))
    won = done.where("poi_id IS NOT NULL").groupBy("city_id", "poi_id").agg(F.count_distinct("user_id").alias("won"))
    score = F.col("won") / F.greatest("customers", F.lit(1))
    scored = won.join(customers, "city_id").select("city_id", "poi_id", score.alias("score"))
    best_first = Window.partitionBy("city_id").orderBy(F.desc("score"), "poi_id")
    return scored.withColumn("place", F.row_number().over(best_first))


def recommend_merchants(orders: DataFrame, appeal: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best merchants of each customer's cities that the customer never ordered from.

    Of each city, a customer can only get the first ``count`` places not taken by
    merchants they know. Those places are worked out before any merchant is
    looked up, and merchants are looked up in blocks of neighbouring places.
    """
    known = orders.where("user_id IS NOT NULL")
    customers = known.where(F.col("status") == COMPLETED).select("user_id").distinct()
    visited = known.where("poi_id IS NOT NULL").select("user_id", "poi_id").distinct()
    places = appeal.select("poi_id", "city_id", "place")
    taken = visited.join(places, "poi_id").select("user_id", "city_id", "place")
    ordered_in = known.where("city_id IS NOT NULL").select("user_id", "city_id", F.lit(None).cast("int").alias("place"))
    per_city = (
        ordered_in.union(taken)
        .groupBy("user_id", "city_id")
        .agg(F.collect_set("place").alias("taken"), F.max(F.col("place").isNull()).alias("ordered_in"))
        .where("ordered_in")
        .join(customers, "user_id", "left_semi")
    )
    free = f"slice(array_except(sequence(1, size(taken) + {count}), taken), 1, {count})"
    block = f"div {BLOCK} AS INT)"
    looked_up = per_city.selectExpr("user_id", "city_id", f"{free} AS free").selectExpr(
        "user_id", "city_id", "free", f"explode(array_distinct(transform(free, p -> CAST((p - 1) {block}))) AS block"
    )
    blocks = appeal.groupBy("city_id", F.expr(f"CAST((place - 1) {block}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "poi_id", "score"))).alias("shops")
    )
    here = f"filter(free, p -> CAST((p - 1) {block} = block)"
    found = looked_up.join(blocks, ["city_id", "block"]).selectExpr(
        "user_id", f"transform({here}, p -> get(shops, (p - 1) % {BLOCK})) AS shops"
    )
    candidates = (
        found.repartition("user_id")
        .select("user_id", F.explode("shops").alias("shop"))
        .where("shop IS NOT NULL")
        .groupBy("user_id", F.col("shop.poi_id").alias("poi_id"))
        .agg(F.max("shop.score").alias("score"))
    )
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), "poi_id")
    ranked = candidates.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)
    return ranked.select("user_id", "rank", "poi_id", "score")
