"""Structured Streaming jobs over the order and promotion feeds.

Each job reads its feed(s) as a file stream with a declared schema, processes
micro-batches with ``foreachBatch`` (idempotent steps, see ``batches``), keeps
its progress in a checkpoint under ``spark.checkpoint.dir``, and returns the
table it maintains. Run with ``trigger='available'`` the query processes what
has arrived and stops; with a processing-time trigger it keeps running. A
restart resumes from the checkpoint; a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ordermart import schemas
from ordermart.jobs.history import ORDER_STATE_TABLE, upsert, upsert_order_state
from ordermart.operators.aggregates import money_sum, order_subsidies
from ordermart.operators.joins import bounded_broadcast, with_promotion
from ordermart.operators.projections import COMPLETED, conform
from ordermart.operators.windows import first_per_key
from ordermart.plans import dimensions as dims
from ordermart.plans import history
from ordermart.plans.deliveries import AT_SHOP, HANDED_OVER, PASSED_ON, PICKED_UP, valid_events
from ordermart.plans.facts import FIRST_PURCHASE_ORDER
from ordermart.sources.sinks import Warehouse
from ordermart.sources.tables import Sources
from ordermart.streaming.batches import land_new_rows, replace_days
from ordermart.streaming.sources import checkpoint_location, feed_stream

BatchFn = Callable[[DataFrame, int], None]


def run_stream(
    spark: SparkSession,
    stream: DataFrame,
    wh: Warehouse,
    name: str,
    process: BatchFn,
    trigger: str = "available",
) -> None:
    """Run ``process`` over the stream's micro-batches with a checkpoint.

    ``trigger='available'`` processes everything that has arrived and stops;
    any other value is a processing-time interval such as ``'1 minute'`` and
    the call then returns the running query's handle via ``start`` only.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint_location(spark, wh.database, wh.root, name)
    )
    if trigger == "available":
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.trigger(processingTime=trigger).start()


def _wh(spark: SparkSession, source: str, warehouse: Warehouse | None) -> Warehouse:
    wh = warehouse or Warehouse.for_source(spark, source)
    wh.ensure_database()
    return wh


# ------------------------------------------------------------------ landing
def orders_stream_landing(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land the order stream into a day-partitioned table, each distinct row once."""
    wh = _wh(spark, source, warehouse)
    table = "orders_stream"
    stream = feed_stream(spark, source, "raw_orders", schemas.RAW_ORDERS, max_files_per_trigger)
    run_stream(spark, stream, wh, table, lambda b, _: land_new_rows(wh, table, schemas.RAW_ORDERS, b))
    wh.ensure_table(table, schemas.RAW_ORDERS)
    return wh.read(table, schema=schemas.RAW_ORDERS)


# ------------------------------------------------------------- order state
def streaming_order_state(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each order's latest version current as order rows stream in."""
    wh = _wh(spark, source, warehouse)
    table = "order_state_stream"
    stream = feed_stream(spark, source, "raw_orders", schemas.RAW_ORDERS, max_files_per_trigger)
    run_stream(
        spark, stream, wh, table,
        lambda b, _: upsert_order_state(wh, table, b),
    )
    wh.ensure_table(table, ORDER_STATE_TABLE, partition_column="first_day_id")
    return wh.read(table, schema=schemas.ORDER_CURRENT_STATE)


# ------------------------------------------------------ merchant day counts
MERCHANT_DAY_COUNTS = StructType(
    [
        StructField("poi_id", LongType(), True),
        StructField("completed_orders", LongType(), True),
        StructField("gross", schemas.MONEY, True),
        StructField("day_id", StringType(), True),
    ]
)


def merchant_day_counts(completed_rows: DataFrame) -> DataFrame:
    """Completed orders and gross per merchant and landing day."""
    return completed_rows.groupBy("poi_id", "day_id").agg(
        F.count_distinct("order_id").alias("completed_orders"),
        F.coalesce(money_sum(F.col("fee")), F.lit(0).cast(schemas.MONEY)).alias("gross"),
    )


def streaming_merchant_day_counts(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain completed-order counts and gross per merchant and day."""
    wh = _wh(spark, source, warehouse)
    rows_table, table = "completed_orders_stream", "merchant_day_counts_stream"

    def process(batch: DataFrame, _: int) -> None:
        days = land_new_rows(wh, rows_table, schemas.RAW_ORDERS, batch.where(F.col("status") == COMPLETED))
        counts = merchant_day_counts(wh.read(rows_table, days))
        replace_days(wh, table, MERCHANT_DAY_COUNTS, counts, days)

    stream = feed_stream(spark, source, "raw_orders", schemas.RAW_ORDERS, max_files_per_trigger)
    run_stream(spark, stream, wh, table, process)
    wh.ensure_table(table, MERCHANT_DAY_COUNTS)
    return wh.read(table, schema=MERCHANT_DAY_COUNTS).select("poi_id", "day_id", "completed_orders", "gross")


# ------------------------------------------------------- city hour windows
WINDOW_MEMBERS = StructType(
    [
        StructField("city_id", IntegerType(), True),
        StructField("window_start", TimestampNTZType(), True),
        StructField("window_end", TimestampNTZType(), True),
        StructField("order_id", LongType(), True),
        StructField("completed", BooleanType(), True),
        StructField("day_id", StringType(), True),
    ]
)
CITY_WINDOWS = StructType(
    [
        StructField("city_id", IntegerType(), True),
        StructField("window_start", TimestampNTZType(), True),
        StructField("window_end", TimestampNTZType(), True),
        StructField("orders", LongType(), True),
        StructField("completed", LongType(), True),
        StructField("day_id", StringType(), True),
    ]
)


def window_members(orders: DataFrame) -> DataFrame:
    """(city, hour window, order, completed?) members, keyed by the window's day."""
    w = F.window("order_time", "1 hour")
    return orders.where(F.col("order_time").isNotNull()).select(
        "city_id",
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        "order_id",
        (F.col("status") == COMPLETED).alias("completed"),
        F.date_format(w.start, "yyyyMMdd").alias("day_id"),
    )


def city_window_counts(members: DataFrame) -> DataFrame:
    return members.groupBy("city_id", "window_start", "window_end", "day_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("completed"), F.col("order_id"))).alias("completed"),
    )


def streaming_city_hourly_windows(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Orders per city in one-hour event-time windows; late rows still count.

    Windows are keyed by the day they start on; a batch recomputes only the
    window-days its rows fall in, from the stored window members, so a row
    arriving days late updates its own window without any watermark drop.
    """
    wh = _wh(spark, source, warehouse)
    members_table, table = "city_window_members_stream", "city_hourly_windows_stream"

    def process(batch: DataFrame, _: int) -> None:
        days = land_new_rows(wh, members_table, WINDOW_MEMBERS, window_members(batch))
        replace_days(wh, table, CITY_WINDOWS, city_window_counts(wh.read(members_table, days)), days)

    stream = feed_stream(spark, source, "raw_orders", schemas.RAW_ORDERS, max_files_per_trigger)
    run_stream(spark, stream, wh, table, process)
    wh.ensure_table(table, CITY_WINDOWS)
    return wh.read(table, schema=CITY_WINDOWS).drop("day_id")


# --------------------------------------------------- first purchase alerts
ALERTS = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("order_id", LongType(), True),
        StructField("poi_id", LongType(), True),
        StructField("batch_id", LongType(), True),
        StructField("day_id", StringType(), True),
    ]
)
FIRST_PURCHASE_STATE = StructType(schemas.FIRST_PURCHASES.fields + [
    StructField("order_time", TimestampNTZType(), True),
    StructField("bucket", IntegerType(), True),
])


def merge_first_purchases(stored: DataFrame, delta: DataFrame, buckets: int) -> DataFrame:
    """Earliest order per user over stored first purchases and new rows."""
    cols = ["user_id", *FIRST_PURCHASE_ORDER]
    candidates = stored.select(*cols).unionByName(delta.select(*cols))
    best = first_per_key(candidates, ["user_id"], FIRST_PURCHASE_ORDER)
    return best.withColumn("bucket", history.bucket_of("user_id", buckets))


def streaming_first_purchase_alerts(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep first purchases current as orders stream in, alerting new buyers.

    A late-arriving earlier order replaces a user's first purchase. An alert
    row is written the first time a user appears; a replayed batch finds the
    user already stored and raises no second alert.
    """
    wh = _wh(spark, source, warehouse)
    table, alerts = "first_purchases_stream", "first_purchase_alerts"

    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = first_per_key(batch.select("user_id", *FIRST_PURCHASE_ORDER), ["user_id"], FIRST_PURCHASE_ORDER)
        if wh.exists(table):
            known = wh.read(table).select("user_id")
            fresh = firsts.join(known, firsts["user_id"].eqNullSafe(known["user_id"]), "left_anti")
        else:
            fresh = firsts
        land_new_rows(
            wh, alerts, ALERTS,
            fresh.select("user_id", "order_id", "poi_id", F.lit(batch_id).cast("bigint").alias("batch_id"), "day_id"),
        )
        upsert(wh, table, FIRST_PURCHASE_STATE, firsts, "user_id", merge_first_purchases)

    stream = feed_stream(spark, source, "raw_orders", schemas.RAW_ORDERS, max_files_per_trigger)
    run_stream(spark, stream, wh, table, process)
    wh.ensure_table(table, FIRST_PURCHASE_STATE, partition_column="bucket")
    wh.ensure_table(alerts, ALERTS)
    return wh.read(table, schema=schemas.FIRST_PURCHASES)


# ---------------------------------------------------- order/delivery join
ORDER_DELIVERY = StructType(
    [
        StructField("order_id", LongType(), True),
        StructField("status", IntegerType(), True),
        StructField("fee", schemas.MONEY, True),
        StructField("shipping_fee", schemas.MONEY, True),
        StructField("rider", StringType(), True),
        StructField("delivery_time", IntegerType(), True),
        StructField("day_id", StringType(), True),
    ]
)


def order_delivery_join(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct orders left-joined with distinct same-day deliveries."""
    d = deliveries.distinct().select("order_id", "day_id", "shipping_fee", "rider", "delivery_time")
    return orders.distinct().join(d, ["order_id", "day_id"], "left").select(
        "order_id", "day_id", "status", "fee", "shipping_fee", "rider", "delivery_time"
    )


def streaming_order_delivery_join(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Join the order and delivery streams on order and landing day, keeping
    orders without a delivery.

    Both feeds flow through one query (a tagged union), so a batch lands the
    new rows of either side and recomputes the join for the days it touched;
    the result equals the batch join whatever the arrival order, and state is
    the two landed tables, partitioned by day.
    """
    wh = _wh(spark, source, warehouse)
    o_table, d_table, table = "join_orders_stream", "join_deliveries_stream", "order_delivery_stream"
    orders = feed_stream(spark, source, "raw_orders", schemas.RAW_ORDERS, max_files_per_trigger)
    deliveries = feed_stream(spark, source, "raw_deliveries", schemas.RAW_DELIVERIES, max_files_per_trigger)
    tagged = orders.withColumn("_side", F.lit("order")).unionByName(
        deliveries.withColumnRenamed("status", "delivery_status").withColumn("_side", F.lit("delivery")),
        allowMissingColumns=True,
    )

    def process(batch: DataFrame, _: int) -> None:
        o = batch.where(F.col("_side") == "order")
        d = batch.where(F.col("_side") == "delivery").drop("status").withColumnRenamed("delivery_status", "status")
        days = sorted(set(land_new_rows(wh, o_table, schemas.RAW_ORDERS, o))
                      | set(land_new_rows(wh, d_table, schemas.RAW_DELIVERIES, d)))
        if days and wh.exists(o_table):
            d_rows = wh.read(d_table, days) if wh.exists(d_table) else wh.spark.createDataFrame([], schemas.RAW_DELIVERIES)
            joined = order_delivery_join(wh.read(o_table, days), d_rows)
            replace_days(wh, table, ORDER_DELIVERY, joined, days)

    run_stream(spark, tagged, wh, table, process)
    wh.ensure_table(table, ORDER_DELIVERY)
    return wh.read(table, schema=ORDER_DELIVERY).select(
        "order_id", "day_id", "status", "fee", "shipping_fee", "rider", "delivery_time"
    )


# --------------------------------------------------------- order subsidies
PROMOTION_USES = StructType(
    [
        StructField("order_id", LongType(), True),
        StructField("act_id", IntegerType(), True),
        StructField("charge_fee", schemas.MONEY, True),
        StructField("day_id", StringType(), True),
    ]
)


def streaming_order_subsidies(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep per-order platform and merchant subsidy sums current as both
    promotion feeds stream in (the promotion lookup is static)."""
    wh = _wh(spark, source, warehouse)
    uses_table, table = "promotion_uses_stream", "order_subsidies_stream"
    lookup = bounded_broadcast(dims.dim_promotion(Sources(spark, source).promotion_types))
    stream = feed_stream(
        spark, source, "raw_platform_promotions", schemas.RAW_PROMOTIONS, max_files_per_trigger
    ).unionByName(
        feed_stream(spark, source, "raw_merchant_promotions", schemas.RAW_PROMOTIONS, max_files_per_trigger)
    )

    def process(batch: DataFrame, _: int) -> None:
        days = land_new_rows(wh, uses_table, PROMOTION_USES, batch)
        sums = conform(order_subsidies(with_promotion(wh.read(uses_table, days), lookup)), schemas.ORDER_SUBSIDIES)
        replace_days(wh, table, schemas.ORDER_SUBSIDIES, sums, days)

    run_stream(spark, stream, wh, table, process)
    wh.ensure_table(table, schemas.ORDER_SUBSIDIES)
    return wh.read(table, schema=schemas.ORDER_SUBSIDIES)


# ----------------------------------------------------------- stuck pick-ups
STAGE_EVENTS = StructType(
    [
        StructField("order_id", LongType(), True),
        StructField("status", IntegerType(), True),
        StructField("event_time", TimestampNTZType(), True),
        StructField("day_id", StringType(), True),
    ]
)
SHOP_WAITS = StructType(
    [
        StructField("order_id", LongType(), True),
        StructField("waiting_since", TimestampNTZType(), True),
        StructField("ended_at", TimestampNTZType(), True),
        StructField("day_id", StringType(), True),
    ]
)


def shop_waits(events: DataFrame) -> DataFrame:
    """Each wait of a rider at a shop and its end, NULL while it lasts, keyed by the day it began."""
    ends = F.when(F.col("status").isin(PICKED_UP, PASSED_ON, HANDED_OVER), F.col("event_time"))
    from_then = Window.partitionBy("order_id").orderBy("event_time").rangeBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        events.withColumn("ended_at", F.min(ends).over(from_then))
        .where(F.col("status") == AT_SHOP)
        .select("order_id", F.col("event_time").alias("waiting_since"), "ended_at", "day_id")
    )


def stuck_pickups_query(waits: str, events: str, minutes: int) -> str:
    """SQL of the alerts that hold now, from the stored waits and events.

    A late event can only end a wait earlier, so the earliest end found is the right one.
    """
    limit = f"INTERVAL '{int(minutes)}' MINUTE"
    return f"""
        SELECT order_id, waiting_since, waiting_since + {limit} AS alert_at, ended_at
        FROM (SELECT order_id, waiting_since, min(ended_at) AS ended_at FROM {waits} GROUP BY order_id, waiting_since)
        WHERE coalesce(ended_at, (SELECT max(event_time) FROM {events}
                                  WHERE day_id = (SELECT max(day_id) FROM {events}))) > waiting_since + {limit}"""


def streaming_stuck_pickups(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None,
    max_files_per_trigger: int | None = None, minutes: int = 15,
) -> DataFrame:
    """Alert while a rider waits at a shop for longer than ``minutes``.

    The view ``stuck_pickups`` shows the alerts after every batch: one appears once the
    log has passed the limit, and goes when a late event shows that the wait was short.
    """
    wh = _wh(spark, source, warehouse)
    log, table = "stage_events_stream", "shop_waits_stream"
    wh.ensure_table(log, STAGE_EVENTS)
    wh.ensure_table(table, SHOP_WAITS)
    wh.publish_view("stuck_pickups", stuck_pickups_query(wh.name(table), wh.name(log), minutes))

    def process(batch: DataFrame, _: int) -> None:
        events = valid_events(batch).withColumn("day_id", F.date_format("event_time", "yyyyMMdd"))
        land_new_rows(wh, log, STAGE_EVENTS, events)
        touched = events.select("order_id").distinct()
        land_new_rows(wh, table, SHOP_WAITS, shop_waits(wh.read(log).join(touched, "order_id", "left_semi")))

    stream = feed_stream(spark, source, "raw_delivery_events", schemas.RAW_DELIVERY_EVENTS, max_files_per_trigger)
    run_stream(spark, stream, wh, table, process)
    for name in (log, table):
        spark.catalog.refreshTable(wh.name(name))
    return spark.table(wh.name("stuck_pickups"))
