"""Current-state and versioned-history tables merged from daily deltas.

Each table has a batch definition (over all rows) and a merge that folds new
rows into stored state. The merges are associative and idempotent, so
merging days one at a time, in any order, or rerunning a day gives the same
table as one batch build:

* order state keeps, per order, its distinct versions (an order is re-sent
  a handful of times), so a merge recomputes from exactly the rows seen;
* the user profile keeps the best row of the latest day and the first and
  last seen days;
* merchant history keeps, per version, the days on which the merchant was seen, as runs
  of consecutive days, so a late day can split a version.

The order state is partitioned by each order's first landing day, so a daily
merge rewrites only the days its orders live on (new orders land on recent
days); the profile and history tables are partitioned by a hash bucket of the
key, and a merge rewrites only the buckets its new rows touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.dates import date_to_day, day_number
from ordermart.operators.sets import tasks_for
from ordermart.operators.windows import first_per_key_window

ORDER_COLUMNS = schemas.RAW_ORDERS.fieldNames()
# "Remaining columns as listed": the tie-break order after day and status.
ORDER_TIE_BREAK = ["city_id", "poi_id", "user_id", "terminal_id", "fee", "order_time", "remark"]
MERCHANT_ATTRIBUTES = ["poi_name", "city_id", "phone", "address"]
USER_ATTRIBUTES = ["user_name", "gender", "regist_time"]


def bucket_of(key: str, buckets: int) -> Column:
    """Stable hash bucket of a key column (NULL keys share bucket 0)."""
    return F.coalesce(F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"), F.lit(0))


def _order_ordering() -> list[Column]:
    return [
        F.col("day_id").desc(),
        F.col("status").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ORDER_TIE_BREAK],
    ]


# ------------------------------------------------------------- order state
def latest_versions(orders: DataFrame, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """The last-landed row of each key; a NULL status counts as the smallest.

    ``keys`` include ``order_id``, by which the rows then lie. The ordering names all columns, so
    copies of a row need no removal of their own.
    """
    return first_per_key_window(orders.repartition(tasks_for(orders), "order_id"), keys, _order_ordering())


def _state_from(rows: DataFrame) -> DataFrame:
    """State per order from its distinct version rows: the best version, the
    first landing day, the version count, and the versions themselves.

    All of them are windows over one exchange; an order has only a handful of versions.
    """
    order = Window.partitionBy("order_id")
    known = rows.withColumns(
        {
            "first_day_id": F.min("day_id").over(order),
            "versions": F.count(F.lit(1)).over(order),
            "versions_seen": F.collect_list(F.struct(*ORDER_COLUMNS)).over(order),
        }
    )
    return first_per_key_window(known, ["order_id"], _order_ordering())


def order_current_state(orders: DataFrame) -> DataFrame:
    """Each order's last-landed version, first landing day and version count."""
    return _state_from(orders.distinct()).select(*schemas.ORDER_CURRENT_STATE.fieldNames())


def merge_order_state(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold new order rows into the stored state rows of the same orders.

    Stored state keeps each order's distinct versions (an order is re-sent a
    handful of times), so the merge recomputes from exactly the distinct rows
    seen so far: any batch split or order, and any replay, gives the same
    state. ``stored`` may hold other orders too; they come out unchanged.
    """
    seen = stored.select(F.explode("versions_seen").alias("_v")).select("_v.*")
    rows = seen.unionByName(delta.select(*ORDER_COLUMNS)).distinct()
    return _state_from(rows)


# ------------------------------------------------------------- user profile
def _profile_from(candidates: DataFrame) -> DataFrame:
    ordering = [F.col("day_id").desc(), *[F.col(c).asc_nulls_first() for c in USER_ATTRIBUTES]]
    best = first_per_key_window(
        candidates.select("user_id", *USER_ATTRIBUTES, "day_id"), ["user_id"], ordering
    ).drop("day_id")
    seen = candidates.groupBy("user_id").agg(
        F.min("first_seen_day").alias("first_seen_day"), F.max("day_id").alias("last_seen_day")
    )
    return best.join(seen, "user_id")


def user_latest_profile(users: DataFrame) -> DataFrame:
    """Each user's attributes on its latest day, with first and last seen days."""
    rows = users.distinct().withColumn("first_seen_day", F.col("day_id"))
    return _profile_from(rows).select(
        "user_id", *USER_ATTRIBUTES, "first_seen_day", "last_seen_day"
    )


def merge_user_profile(stored: DataFrame, delta: DataFrame, buckets: int) -> DataFrame:
    """Fold new user snapshot rows into stored profiles of the same buckets."""
    old = stored.select(
        "user_id", *USER_ATTRIBUTES, F.col("last_seen_day").alias("day_id"), "first_seen_day"
    )
    new = delta.distinct().withColumn("first_seen_day", F.col("day_id"))
    merged = _profile_from(old.unionByName(new))
    return merged.select(
        "user_id", *USER_ATTRIBUTES, "first_seen_day", "last_seen_day"
    ).withColumn("bucket", bucket_of("user_id", buckets))


# --------------------------------------------------------- merchant history
def merchant_daily_state(merchants: DataFrame) -> DataFrame:
    """One attribute row per merchant and day: the first distinct row by name,
    city, phone and address (NULLs first)."""
    ordering = [F.col(c).asc_nulls_first() for c in MERCHANT_ATTRIBUTES]
    return first_per_key_window(
        merchants.select("poi_id", "day_id", *MERCHANT_ATTRIBUTES).distinct(), ["poi_id", "day_id"], ordering
    )


def _seen_runs(states: DataFrame) -> DataFrame:
    """Daily states as runs of one day each."""
    day = day_number("day_id")
    return states.select("poi_id", *MERCHANT_ATTRIBUTES, day.alias("from_day"), day.alias("to_day"))


def versions_from_runs(runs: DataFrame) -> DataFrame:
    """Versioned history from runs of days with equal attributes; runs of a merchant never overlap.

    A version starts on a merchant's first day and on each day whose
    attributes differ from its previous present day (NULL equal to NULL).
    ``seen`` holds the version's runs, joined where one follows the other.
    """
    in_order = Window.partitionBy("poi_id").orderBy("from_day")
    same = F.lag("from_day").over(in_order).isNotNull()
    for c in MERCHANT_ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    joined = same & (F.col("from_day") == F.lag("to_day").over(in_order) + 1)
    numbered = runs.withColumns({"_new": (~same).cast("int"), "_apart": (~joined).cast("int")}).withColumns(
        {"version": F.sum("_new").over(in_order).cast("int"), "_run": F.sum("_apart").over(in_order)}
    )
    attributes = [F.first(c).alias(c) for c in MERCHANT_ATTRIBUTES]
    versions = (
        numbered.groupBy("poi_id", "version", "_run")
        .agg(F.min("from_day").alias("from_day"), F.max("to_day").alias("to_day"), *attributes)
        .groupBy("poi_id", "version")
        .agg(
            F.min("from_day").alias("starts"),
            F.sort_array(F.collect_list(F.struct("from_day", "to_day"))).alias("seen"),
            *attributes,
        )
    )
    following = F.lead("starts").over(Window.partitionBy("poi_id").orderBy("version"))
    return versions.select(
        "poi_id",
        "version",
        date_to_day(F.date_from_unix_date("starts")).alias("valid_from"),
        date_to_day(F.date_from_unix_date(following - 1)).alias("valid_to"),
        following.isNull().alias("is_current"),
        *MERCHANT_ATTRIBUTES,
        "seen",
    )


def merchant_attribute_history(merchants: DataFrame) -> DataFrame:
    """Versioned merchant attributes with validity ranges."""
    return versions_from_runs(_seen_runs(merchant_daily_state(merchants))).drop("seen")


def merge_merchant_history(stored: DataFrame, new_days: DataFrame, buckets: int) -> DataFrame:
    """Fold days of merchant snapshots into stored history of the same buckets, in any order.

    A merchant's row of a new day replaces what was known of that day. The day is cut out of the
    run that holds it, and the versions are put together anew from the runs, of which
    there are about as many as versions.
    """
    new = _seen_runs(merchant_daily_state(new_days))
    replaced = new.groupBy(F.col("poi_id").alias("_poi")).agg(F.sort_array(F.collect_list("from_day")).alias("cut"))
    runs = stored.select("poi_id", *MERCHANT_ATTRIBUTES, F.inline("seen"))
    cuts = F.expr("filter(coalesce(cut, array()), d -> d BETWEEN from_day AND to_day)")
    around = F.expr("concat(array(from_day - 1), cuts, array(to_day + 1))")
    pieces = F.expr(
        "transform(sequence(1, size(around) - 1), i -> struct(around[i - 1] + 1 AS from_day, around[i] - 1 AS to_day))"
    )
    kept = (
        runs.join(replaced, F.col("poi_id").eqNullSafe(F.col("_poi")), "left")
        .withColumn("cuts", cuts)
        .withColumn("around", around)
        .select("poi_id", *MERCHANT_ATTRIBUTES, F.inline(pieces))
        .where("from_day <= to_day")
    )
    return versions_from_runs(kept.unionByName(new)).withColumn("bucket", bucket_of("poi_id", buckets))
