"""Upsert jobs: order current state, merchant attribute history, user profiles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ordermart import schemas
from ordermart.plans import history
from ordermart.sources.sinks import Warehouse
from ordermart.sources.tables import Sources

# Hash buckets of a state table. A merge rewrites only touched buckets; size it
# so one bucket is a comfortable task (a few hundred MB) at the target scale.
DEFAULT_BUCKETS = 64

BUCKET = StructField("bucket", IntegerType(), True)

ORDER_STATE_TABLE = StructType(
    schemas.ORDER_CURRENT_STATE.fields
    + [StructField("versions_seen", ArrayType(schemas.RAW_ORDERS), True)]
)
USER_PROFILE = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("user_name", StringType(), True),
        StructField("gender", StringType(), True),
        StructField("regist_time", TimestampNTZType(), True),
        StructField("first_seen_day", StringType(), True),
        StructField("last_seen_day", StringType(), True),
    ]
)
USER_PROFILE_TABLE = StructType(USER_PROFILE.fields + [BUCKET])
MERCHANT_HISTORY = StructType(
    [
        StructField("poi_id", LongType(), True),
        StructField("version", IntegerType(), True),
        StructField("valid_from", StringType(), True),
        StructField("valid_to", StringType(), True),
        StructField("is_current", BooleanType(), True),
        StructField("poi_name", StringType(), True),
        StructField("city_id", IntegerType(), True),
        StructField("phone", StringType(), True),
        StructField("address", StringType(), True),
    ]
)
DAY_RUN = StructType([StructField("from_day", IntegerType(), True), StructField("to_day", IntegerType(), True)])
MERCHANT_HISTORY_TABLE = StructType(
    MERCHANT_HISTORY.fields + [StructField("seen", ArrayType(DAY_RUN), True), BUCKET]
)


def upsert(
    wh: Warehouse,
    table: str,
    table_schema: StructType,
    delta: DataFrame,
    key: str,
    merge: Callable[[DataFrame, DataFrame, int], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge ``delta`` into a bucket-partitioned state table.

    Only the buckets holding a delta key are read and rewritten (dynamic
    partition overwrite); all other buckets stay as they are. The list of
    touched buckets is at most ``buckets`` small integers.
    """
    touched = sorted(
        r[0] for r in delta.select(history.bucket_of(key, buckets).alias("b")).distinct().collect()
    )
    if wh.exists(table):
        stored = wh.read(table).where(F.col("bucket").isin(touched))
    else:
        stored = wh.spark.createDataFrame([], table_schema)
    wh.overwrite_buckets(merge(stored, delta, buckets), table, table_schema)


def upsert_order_state(wh: Warehouse, table: str, delta: DataFrame) -> None:
    """Merge order rows into a state table partitioned by first landing day.

    The stored first days of the delta's orders are found with a semi-join on
    two columns; only those days and the delta's own days are read and
    replaced. A day an order moved away from (an earlier version arrived
    late) is rewritten without it, or cleared if nothing is left.
    """
    wh.ensure_table(table, ORDER_STATE_TABLE, partition_column="first_day_id")
    stored_all = wh.read(table)
    keys = delta.select("order_id").distinct()
    located = stored_all.select("order_id", "first_day_id").join(keys, "order_id", "left_semi")
    days = {r[0] for r in located.select("first_day_id").distinct().collect()}
    days |= {r[0] for r in delta.select("day_id").distinct().collect() if r[0] is not None}
    touched = sorted(days)
    stored = stored_all.where(F.col("first_day_id").isin(touched))
    merged = history.merge_order_state(stored, delta)
    wh.overwrite_partitions(merged, table, ORDER_STATE_TABLE, "first_day_id", touched)


def order_current_state_job(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert the landed order deltas into the order current-state table."""
    wh = warehouse or Warehouse.for_source(spark, source)
    upsert_order_state(wh, "order_current_state", Sources(spark, source).orders)
    return wh.read("order_current_state", schema=schemas.ORDER_CURRENT_STATE)


def user_latest_profile_job(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert landed user snapshots into the user profile table."""
    wh = warehouse or Warehouse.for_source(spark, source)
    upsert(wh, "user_latest_profile", USER_PROFILE_TABLE, Sources(spark, source).users,
           "user_id", history.merge_user_profile, buckets)
    return wh.read("user_latest_profile", schema=USER_PROFILE)


def merchant_attribute_history_job(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Merge all landed merchant snapshots into the attribute history.

    ``merge_merchant_days`` merges only the days given to it.
    """
    wh = warehouse or Warehouse.for_source(spark, source)
    return merge_merchant_days(wh, Sources(spark, source).merchants, buckets)


def merge_merchant_days(
    wh: Warehouse, new_days: DataFrame, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Merge days of merchant snapshots into the stored history, late and repeated ones included."""
    upsert(wh, "merchant_attribute_history", MERCHANT_HISTORY_TABLE, new_days,
           "poi_id", history.merge_merchant_history, buckets)
    return wh.read("merchant_attribute_history", schema=MERCHANT_HISTORY)
