"""Left outer equi-joins that enrich orders, merchants and promotion uses.

Lookups are broadcast only after their size has been checked (see
``bounded_broadcast``); daily snapshots, deliveries and subsidies grow with the
data and are always joined by shuffling on their keys, letting adaptive
execution split a skewed key (a very large merchant) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.sets import dedupe

UNKNOWN = "未知"  # label for "unknown" used by the warehouse's lookups

# A lookup above this many rows is joined by shuffle instead of broadcast.
LOOKUP_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The row count runs on the (small) lookup itself, so the decision rests on a
    measured size, not on an estimate. A larger side keeps its shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_within(
    lookups: dict[str, DataFrame], input_rows: dict[str, DataFrame], max_rows: int = LOOKUP_ROW_LIMIT
) -> dict[str, DataFrame]:
    """Hint each lookup for broadcast when its raw input proves it small.

    ``input_rows[name]`` yields one row per element the lookup can be built
    from (a lookup only filters, de-duplicates or flattens them), so its row
    count bounds the lookup's size. All inputs are counted in one small job,
    each capped at ``max_rows + 1`` rows.
    """
    names = list(lookups)
    union = None
    for n in names:
        part = input_rows[n].limit(max_rows + 1).select(F.lit(n).alias("_lookup"))
        union = part if union is None else union.unionByName(part)
    counts = {r[0]: r[1] for r in union.groupBy("_lookup").count().collect()}
    return {
        n: F.broadcast(df) if counts.get(n, 0) <= max_rows else df for n, df in lookups.items()
    }


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a join side that grows with the data: it is joined by shuffle and
    sort-merge (never broadcast on a size estimate), and adaptive execution
    may still split its skewed partitions."""
    return df.hint("merge")


def with_geography(df: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Add province id and name and city name by ``city_id``; a miss gives NULLs."""
    geo = dim_city.select("city_id", "province_id", "province_name", "city_name")
    return df.join(geo, "city_id", "left")


def with_delivery_type(deliveries: DataFrame, dim_delivery_type: DataFrame) -> DataFrame:
    """Add the carrier name; the lookup key is ``delivery_id``."""
    carrier = dim_delivery_type.select(
        F.col("delivery_id").alias("_carrier_id"), "delivery_name"
    )
    joined = deliveries.join(
        carrier, deliveries["delivery_type_id"] == carrier["_carrier_id"], "left"
    )
    return joined.drop("_carrier_id")


def with_delivery(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attach the same-day delivery; the delivery's own status is discarded."""
    d = shuffled(deliveries.drop("status"))
    return orders.join(d, ["order_id", "day_id"], "left")


def with_delivery_by_day(orders: DataFrame, deliveries: DataFrame, slices: int) -> DataFrame:
    """As ``with_delivery`` for the distinct rows of both feeds; the result lies by day.

    Each feed row is exchanged once, straight to where the order is written.
    """
    own = deliveries.withColumnRenamed("status", "_delivery_status")
    details = [c for c in own.columns if c not in ("order_id", "day_id")]
    return with_snapshot_by_day(orders, own, "order_id", details, slices, distinct=True).drop("_delivery_status")


def with_terminal(df: DataFrame, dim_terminal: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Add platform and terminal names; no match gives platform 0 and ``unknown``."""
    term = dim_terminal.select(
        "terminal_id",
        F.col("platform_id").alias("_platform_id"),
        F.col("platform_name").alias("_platform_name"),
        F.col("terminal_name").alias("_terminal_name"),
        F.lit(True).alias("_terminal_hit"),
    )
    out = df.join(term, "terminal_id", "left")
    hit = F.col("_terminal_hit").isNotNull()
    return out.select(
        *[c for c in df.columns],
        F.when(hit, F.col("_platform_id")).otherwise(F.lit(0)).alias("platform_id"),
        F.when(hit, F.col("_platform_name")).otherwise(F.lit(unknown)).alias("platform_name"),
        F.when(hit, F.col("_terminal_name")).otherwise(F.lit(unknown)).alias("terminal_name"),
    )


def with_promotion(uses: DataFrame, dim_promotion: DataFrame) -> DataFrame:
    """Add promotion name and funder type by ``act_id``; a miss gives NULLs."""
    return uses.join(dim_promotion, "act_id", "left")


def day_of_known(key: str) -> Column:
    """The day to join on together with ``key``.

    Rows without a key match nothing. Their days are made distinct, so that a join
    spreads them over all tasks instead of sending a whole day's to one.
    """
    return F.when(F.col(key).isNull(), F.concat_ws("-", "day_id", "order_id")).otherwise(F.col("day_id"))


def day_slice(key: str, slices: int, otherwise: str | None = None) -> Column:
    """Which of ``slices`` parts of its day a row belongs to; rows without ``key`` are dealt by ``otherwise``."""
    return F.pmod(F.xxhash64(F.coalesce(key, otherwise) if otherwise else F.col(key)), F.lit(slices))


def with_snapshot_by_day(
    df: DataFrame, snapshot: DataFrame, key: str, columns: list[str], slices: int, distinct: bool = False,
    own: DataFrame | None = None,
) -> DataFrame:
    """As ``with_snapshot``, for ``df`` with an ``order_id``; the result lies by day.

    Each day is in at most ``slices`` partitions, so it can be written as it lies, without
    another exchange of the widened rows. A join would spread the rows by all of its keys; here
    both sides are exchanged together and each row takes the snapshot rows of its window.

    ``own`` brings further columns for each order, customer and merchant of a day in ``df``, so that
    these can be found by exchanging a few ids and not the whole rows. With ``distinct``, copies
    within ``df`` count once, and without ``own`` those within the snapshot too.
    """
    place = day_slice(key, slices, "order_id").alias("_slice")
    rows = df.select("*", place, F.lit(True).alias("_row"))
    offers = snapshot.where(F.col(key).isNotNull()).select(
        key, "day_id", day_slice(key, slices).alias("_slice"), F.struct(*columns).alias("_offer")
    )
    both, part = rows.unionByName(offers, allowMissingColumns=True), ["day_id", "_slice"]
    if own is None:
        both = dedupe(both, part) if distinct else both.repartition(*part)
        added = []
    else:
        # All windows start with the same columns, so the rows are sorted once.
        ids = [key, "order_id", "user_id"]
        added = [c for c in own.columns if c not in (*ids, "day_id")]
        brought = own.select(*ids, "day_id", place, F.struct(*added).alias("_own"))
        both = both.unionByName(brought, allowMissingColumns=True).repartition(*part)
        if distinct:
            copies = Window.partitionBy(*part, *ids, *[c for c in both.columns if c not in (*part, *ids)]).orderBy("day_id")
            both = both.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1 OR _row IS NULL").drop("_copy")
        order = Window.partitionBy(*part, *ids)
        both = both.withColumn("_owns", F.collect_list("_own").over(order)).where("_row OR _offer IS NOT NULL")
    found = both.withColumn("_offers", F.collect_list("_offer").over(Window.partitionBy(*part, key))).where("_row")
    if added:
        found = found.withColumn("_own", F.explode_outer("_owns")).select("*", *[f"_own.{c}" for c in added])
    kept = [*df.columns, *added]
    return found.select(*kept, F.explode_outer("_offers").alias("_offer")).select(*kept, "_offer.*")


def with_snapshot(
    df: DataFrame, snapshot: DataFrame, key: str, columns: list[str], day: str = "day_id"
) -> DataFrame:
    """Add ``columns`` from the snapshot row of the same key and the same day.

    No carry-forward: a key missing from that day's snapshot gives NULLs. ``day``
    names the column of ``df`` that is compared with the snapshot's day.
    """
    s = shuffled(snapshot.select(key, F.col("day_id").alias(day), *columns))
    return df.join(s, [key, day], "left")


def with_subsidies(orders: DataFrame, subsidies: DataFrame) -> DataFrame:
    """Attach per-order subsidy sums; an order without promotions gets NULLs."""
    return orders.join(shuffled(subsidies), ["order_id", "day_id"], "left")


def with_new_flag(orders: DataFrame, first_purchases: DataFrame, day: str = "day_id") -> DataFrame:
    """``new_old_id`` 1 on every order of a user's first-purchase day, else 0."""
    marker = shuffled(first_purchases.select("user_id", F.col("day_id").alias(day), F.lit(1).alias("_first_day")))
    out = orders.join(marker, ["user_id", day], "left")
    return out.withColumn(
        "new_old_id", F.when(F.col("_first_day").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    ).drop("_first_day")


def with_customer_type(
    df: DataFrame, dim_customer_type: DataFrame, unknown: str = UNKNOWN
) -> DataFrame:
    """Label ``new_old_id``; an id without a label gives ``unknown``."""
    labels = dim_customer_type.select(
        "new_old_id", F.col("new_old_name").alias("_new_old_name")
    )
    out = df.join(labels, "new_old_id", "left")
    return out.withColumn("new_old_name", F.coalesce("_new_old_name", F.lit(unknown))).drop(
        "_new_old_name"
    )


def with_calendar(df: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Add ``week_id`` and ``month_id``; a day outside the calendar gives NULLs."""
    return df.join(dim_calendar.select("day_id", "week_id", "month_id"), "day_id", "left")


def unseen_users(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates whose user has no row in ``history``.

    A NULL user id is a user of its own here, so a NULL candidate is dropped
    when history already holds a NULL user.
    """
    seen = history.select("user_id").distinct()
    return candidates.join(seen, candidates["user_id"].eqNullSafe(seen["user_id"]), "left_anti")
