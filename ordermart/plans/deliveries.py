"""Where delivery time goes: stages of each delivery, slow ones, kitchen backlogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import day_number, whole_seconds
from ordermart.operators.sets import dedupe, tasks_for

AT_SHOP, PICKED_UP, PASSED_ON, HANDED_OVER = 3, 4, 6, 9


def valid_events(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct ``(order_id, status, event_time)`` of the log, without incomplete rows.

    With ``tasks``, they lie by order in so many parts.
    """
    known = events.where(F.col("status").isNotNull() & F.col("event_time").isNotNull())
    return dedupe(known.select("order_id", "status", "event_time"), ["order_id"] if tasks else (), tasks)


def _at(status: int):
    return F.when(F.col("status") == status, F.col("event_time"))


def _seconds(start: str, end: str):
    return whole_seconds(end) - whole_seconds(start)


def delivery_stage_times(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per delivery: when it was placed, reached, picked up and handed over.

    The last arrival before the pick-up counts, so a change of rider is charged to
    the ride and not to the kitchen. Landing days play no part.
    """
    picked_up = F.min(_at(PICKED_UP)).over(Window.partitionBy("order_id"))
    stages = (
        valid_events(events, tasks_for(events))
        .withColumn("picked_up_at", picked_up)
        .groupBy("order_id")
        .agg(
            F.first("picked_up_at").alias("picked_up_at"),
            F.max(F.when(F.col("event_time") <= F.col("picked_up_at"), _at(AT_SHOP))).alias("arrived_at"),
            F.min(
                F.when(
                    F.col("picked_up_at").isNull() | (F.col("event_time") >= F.col("picked_up_at")), _at(HANDED_OVER)
                )
            ).alias("handed_over_at"),
        )
    )
    placed = orders.groupBy("order_id").agg(F.min("poi_id").alias("poi_id"), F.min("order_time").alias("placed_at"))
    return stages.join(placed, "order_id", "left").select(
        "order_id", "poi_id", "placed_at", "arrived_at", "picked_up_at", "handed_over_at",
        _seconds("placed_at", "arrived_at").alias("to_shop_seconds"),
        _seconds("arrived_at", "picked_up_at").alias("kitchen_seconds"),
        _seconds("picked_up_at", "handed_over_at").alias("to_customer_seconds"),
    )


def month_to_date_limits(timed: DataFrame) -> DataFrame:
    """The 90th percentile of delivery time per carrier type, from the first of the month to each day.

    Works on counts per distinct time, so its rows grow with the range of times
    and not with the number of deliveries.
    """
    month = F.substring("day_id", 1, 6)
    counts = timed.groupBy("delivery_type_id", "day_id", "delivery_time").agg(F.count(F.lit(1)).alias("n"))
    days = timed.select("delivery_type_id", F.col("day_id").alias("until")).distinct()
    c, d = counts.withColumn("month", month).alias("c"), days.withColumn("month", F.substring("until", 1, 6)).alias("d")
    so_far = c.join(
        d,
        F.col("c.delivery_type_id").eqNullSafe(F.col("d.delivery_type_id"))
        & (F.col("c.month") == F.col("d.month"))
        & (F.col("c.day_id") <= F.col("d.until")),
    )
    times = so_far.groupBy(F.col("d.delivery_type_id").alias("delivery_type_id"), "until", "delivery_time").agg(
        F.sum("n").alias("n")
    )
    group = Window.partitionBy("delivery_type_id", "until")
    at_most = F.sum("n").over(group.orderBy("delivery_time"))
    ranked = times.select("*", at_most.alias("at_most"), F.sum("n").over(group).alias("total"))
    return (
        ranked.where(F.col("at_most") * 10 >= F.col("total") * 9)
        .groupBy("delivery_type_id", F.col("until").alias("day_id"))
        .agg(F.min("delivery_time").alias("limit_seconds"))
    )


def delivery_sla_breaches(deliveries: DataFrame, orders: DataFrame, stages: DataFrame) -> DataFrame:
    """Merchants and days with deliveries slower than the carrier type's limit, and who took the time.

    Rows are reduced to one per order before they are grouped by merchant, so a
    merchant with a large share of all orders is summed up in parts.
    """
    timed = deliveries.distinct().where(F.col("delivery_time").isNotNull())
    limits = month_to_date_limits(timed).withColumnsRenamed({"delivery_type_id": "_type", "day_id": "_day"})
    judged = timed.join(
        limits, F.col("delivery_type_id").eqNullSafe(F.col("_type")) & (F.col("day_id") == F.col("_day"))
    )
    per_order = judged.groupBy("order_id", "day_id", "delivery_type_id").agg(
        F.max("delivery_time").alias("worst"), F.max("limit_seconds").alias("limit_seconds")
    )
    merchant = orders.groupBy("order_id").agg(F.min("poi_id").alias("poi_id"))
    spent = stages.select("order_id", "kitchen_seconds", "to_customer_seconds")
    slow = F.col("worst") > F.col("limit_seconds")
    return (
        per_order.join(merchant, "order_id", "left")
        .join(spent, "order_id", "left")
        .groupBy("day_id", "poi_id", "delivery_type_id")
        .agg(
            F.max("limit_seconds").alias("limit_seconds"),
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(slow).alias("slow_deliveries"),
            F.max("worst").alias("worst_seconds"),
            F.avg(F.when(slow, F.col("kitchen_seconds"))).alias("avg_kitchen_seconds"),
            F.avg(F.when(slow, F.col("to_customer_seconds"))).alias("avg_to_customer_seconds"),
        )
        .where("slow_deliveries > 0")
    )


def kitchen_backlog_peaks(stages: DataFrame) -> DataFrame:
    """The most orders that wait at a merchant at one moment of each day, and when.

    Arrivals and pick-ups are added up minute by minute first, and the minutes of a
    day then put in order, so no task has to sort all of a large merchant's orders.
    """
    midnight = F.col("date").cast("timestamp_ntz")
    next_midnight = F.date_add("date", 1).cast("timestamp_ntz")
    last_moment = F.col("picked_up_at") - F.expr("INTERVAL '0.000001' SECOND")
    waits = (
        stages.where(F.col("poi_id").isNotNull() & (F.col("picked_up_at") > F.col("placed_at")))
        .withColumn("date", F.explode(F.sequence(F.to_date("placed_at"), F.to_date(last_moment))))
        .select(
            "poi_id", "date",
            F.greatest("placed_at", midnight).alias("begin"),
            F.when(F.col("picked_up_at") < next_midnight, F.col("picked_up_at")).alias("end"),
        )
    )
    change = F.explode(
        F.array(
            F.struct(F.col("begin").alias("at"), F.lit(1).alias("by")),
            F.struct(F.col("end").alias("at"), F.lit(-1).alias("by")),
        )
    )
    moments = (
        waits.select("poi_id", "date", change.alias("c"))
        .where("c.at IS NOT NULL")
        .groupBy("poi_id", "date", F.col("c.at").alias("at"))
        .agg(F.sum("c.by").alias("by"), F.count_if(F.col("c.by") > 0).alias("begun"))
        .withColumn("minute", F.hour("at") * 60 + F.minute("at"))
    )
    in_minute = F.sum("by").over(Window.partitionBy("poi_id", "date", "minute").orderBy("at"))
    minutes = (
        moments.withColumn("waiting", in_minute)
        .groupBy("poi_id", "date", "minute")
        .agg(
            F.sum("by").alias("by"),
            F.sum("begun").alias("begun"),
            F.min(F.struct((-F.col("waiting")).alias("fewer"), "at")).alias("top"),
        )
    )
    by_minute = Window.partitionBy("poi_id", "date").orderBy("minute")
    before = F.sum("by").over(by_minute) - F.col("by")
    peak = F.min(F.struct((F.col("top.fewer") - F.col("before")).alias("fewer"), F.col("top.at").alias("at")))
    return (
        minutes.withColumn("before", before)
        .groupBy("poi_id", "date")
        .agg(F.sum("begun").alias("orders"), peak.alias("peak"))
        .select(
            "poi_id", F.date_format("date", "yyyyMMdd").alias("day"), "orders",
            (-F.col("peak.fewer")).alias("peak_waiting"), F.col("peak.at").alias("peak_at"),
        )
    )


def rider_trips(stages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Unbroken times in which a rider carries orders, how many at once, and the idle time before.

    A rider's pickups and handovers are added up per moment first, so what one task has to
    put in order grows with the length of the span and not with a rider's orders.
    """
    known = deliveries.where(F.col("rider").isNotNull() & F.col("day_id").isNotNull())
    last_rider = F.min(F.struct((-day_number("day_id")).alias("latest"), "rider"))
    riders = known.groupBy("order_id").agg(last_rider["rider"].alias("rider"))
    carried = stages.where(F.col("handed_over_at") > F.col("picked_up_at")).join(riders, "order_id")
    change = F.explode(
        F.array(
            F.struct(F.col("picked_up_at").alias("at"), F.lit(1).alias("by")),
            F.struct(F.col("handed_over_at").alias("at"), F.lit(-1).alias("by")),
        )
    )
    moments = (
        carried.select("rider", change.alias("c"))
        .groupBy("rider", F.col("c.at").alias("at"))
        .agg(F.sum("c.by").alias("by"), F.count_if(F.col("c.by") > 0).alias("picked_up"))
    )
    so_far = Window.partitionBy("rider").orderBy("at")
    starts = F.when(F.col("carrying") == F.col("by"), F.col("picked_up") > 0).otherwise(False)
    trips = (
        moments.withColumn("carrying", F.sum("by").over(so_far))
        .withColumn("trip", F.sum(starts.cast("int")).over(so_far).cast("int"))
        .groupBy("rider", "trip")
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("ended_at"),
            F.sum("picked_up").alias("orders"),
            F.max("carrying").alias("most_carried"),
        )
    )
    previous_end = F.lag(whole_seconds("ended_at")).over(Window.partitionBy("rider").orderBy("trip"))
    return trips.withColumn("idle_seconds", whole_seconds("started_at") - previous_end)
