"""Declared schemas of every input feed, lookup and warehouse table.

Readers never infer a schema: each source is read with the struct below and
each warehouse table is created from it, so a type drift in a feed fails at the
edge instead of silently changing a column downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- raw feeds
RAW_ORDERS = _struct(
    ("order_id", LongType()),
    ("city_id", IntegerType()),
    ("poi_id", LongType()),
    ("user_id", LongType()),
    ("terminal_id", IntegerType()),
    ("fee", MONEY),
    ("order_time", TimestampNTZType()),
    ("status", IntegerType()),
    ("remark", StringType()),
    ("day_id", StringType()),
)

RAW_DELIVERIES = _struct(
    ("order_id", LongType()),
    ("shipping_fee", MONEY),
    ("rider", StringType()),
    ("delivery_type_id", IntegerType()),
    ("delivery_time", IntegerType()),
    ("status", IntegerType()),
    ("day_id", StringType()),
)

RAW_DELIVERY_EVENTS = _struct(
    ("order_id", LongType()),
    ("status", IntegerType()),
    ("event_time", TimestampNTZType()),
    ("day_id", StringType()),
)

RAW_PROMOTIONS = _struct(
    ("order_id", LongType()),
    ("act_id", IntegerType()),
    ("charge_fee", MONEY),
    ("day_id", StringType()),
)

RAW_MERCHANTS = _struct(
    ("poi_id", LongType()),
    ("poi_name", StringType()),
    ("city_id", IntegerType()),
    ("phone", StringType()),
    ("address", StringType()),
    ("day_id", StringType()),
)

RAW_USERS = _struct(
    ("user_id", LongType()),
    ("user_name", StringType()),
    ("gender", StringType()),
    ("regist_time", TimestampNTZType()),
    ("day_id", StringType()),
)

# ------------------------------------------------------------ lookup inputs
RAW_PROVINCES = _struct(
    ("province_id", StringType()),
    ("province_name", StringType()),
    (
        "citys",
        ArrayType(_struct(("city_id", StringType()), ("city_name", StringType()))),
    ),
)

TERMINAL_LINES = _struct(("line", StringType()))

PROMOTION_TYPES = _struct(
    ("act_type_id", IntegerType()),
    ("act_type_name", StringType()),
    ("act_id", IntegerType()),
    ("act_name", StringType()),
)

RAW_DELIVERY_TYPES = _struct(("delivery_id", StringType()), ("delivery_name", StringType()))

ORDER_STATUSES = _struct(("status", IntegerType()), ("status_name", StringType()))

CUSTOMER_TYPES = _struct(("new_old_id", IntegerType()), ("new_old_name", StringType()))

SOURCES: dict[str, StructType] = {
    "raw_orders": RAW_ORDERS,
    "raw_deliveries": RAW_DELIVERIES,
    "raw_delivery_events": RAW_DELIVERY_EVENTS,
    "raw_platform_promotions": RAW_PROMOTIONS,
    "raw_merchant_promotions": RAW_PROMOTIONS,
    "raw_merchants": RAW_MERCHANTS,
    "raw_users": RAW_USERS,
    "raw_provinces": RAW_PROVINCES,
    "terminal_lines": TERMINAL_LINES,
    "promotion_types": PROMOTION_TYPES,
    "delivery_types": RAW_DELIVERY_TYPES,
    "order_statuses": ORDER_STATUSES,
    "customer_types": CUSTOMER_TYPES,
}

FEEDS = (
    "raw_orders",
    "raw_deliveries",
    "raw_platform_promotions",
    "raw_merchant_promotions",
    "raw_merchants",
    "raw_users",
)

# ---------------------------------------------------------------- dimensions
DIM_CITY = _struct(
    ("province_id", IntegerType()),
    ("province_name", StringType()),
    ("city_id", IntegerType()),
    ("city_name", StringType()),
)

DIM_TERMINAL = _struct(
    ("platform_id", IntegerType()),
    ("platform_name", StringType()),
    ("terminal_id", IntegerType()),
    ("terminal_name", StringType()),
)

DIM_DELIVERY_TYPE = _struct(("delivery_id", IntegerType()), ("delivery_name", StringType()))

DIM_PROMOTION = PROMOTION_TYPES
DIM_ORDER_STATUS = ORDER_STATUSES
DIM_CUSTOMER_TYPE = CUSTOMER_TYPES

DIM_CALENDAR = _struct(
    ("day_id", StringType()),
    ("week_id", StringType()),
    ("month_id", StringType()),
)

# ---------------------------------------------------------- warehouse tables
FACT_ORDERS = _struct(
    ("order_id", LongType()),
    ("province_id", IntegerType()),
    ("province_name", StringType()),
    ("city_id", IntegerType()),
    ("city_name", StringType()),
    ("poi_id", LongType()),
    ("user_id", LongType()),
    ("platform_id", IntegerType()),
    ("platform_name", StringType()),
    ("terminal_id", IntegerType()),
    ("terminal_name", StringType()),
    ("fee", MONEY),
    ("order_time", TimestampNTZType()),
    ("remark", StringType()),
    ("shipping_fee", MONEY),
    ("rider", StringType()),
    ("delivery_type_id", IntegerType()),
    ("delivery_name", StringType()),
    ("delivery_time", IntegerType()),
    ("status", IntegerType()),
    ("day_id", StringType()),
)

FACT_ORDER_PROMOTIONS = _struct(
    ("order_id", LongType()),
    ("act_type_id", IntegerType()),
    ("act_type_name", StringType()),
    ("act_id", IntegerType()),
    ("act_name", StringType()),
    ("charge_fee", MONEY),
    ("day_id", StringType()),
)

MERCHANT_SNAPSHOT = _struct(
    ("poi_id", LongType()),
    ("poi_name", StringType()),
    ("province_id", IntegerType()),
    ("province_name", StringType()),
    ("city_id", IntegerType()),
    ("city_name", StringType()),
    ("phone", StringType()),
    ("address", StringType()),
    ("day_id", StringType()),
)

USER_SNAPSHOT = _struct(
    ("user_id", LongType()),
    ("user_name", StringType()),
    ("gender", StringType()),
    ("regist_time", TimestampNTZType()),
    ("day_id", StringType()),
)

FIRST_PURCHASES = _struct(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("poi_id", LongType()),
    ("day_id", StringType()),
)

ORDER_SUBSIDIES = _struct(
    ("order_id", LongType()),
    ("day_id", StringType()),
    ("plat_charge_fee", MONEY),
    ("poi_charge_fee", MONEY),
)

ORDER_DETAIL = StructType(
    FACT_ORDERS.fields
    + _struct(
        ("poi_name", StringType()),
        ("phone", StringType()),
        ("address", StringType()),
        ("user_name", StringType()),
        ("gender", StringType()),
        ("new_old_id", IntegerType()),
        ("new_old_name", StringType()),
        ("plat_charge_fee", MONEY),
        ("poi_charge_fee", MONEY),
    ).fields
)

MERCHANT_REPORT = _struct(
    ("poi_id", LongType()),
    ("poi_name", StringType()),
    ("phone", StringType()),
    ("address", StringType()),
    ("order_num_all", LongType()),
    ("order_num_d", LongType()),
    ("order_num_w", LongType()),
    ("order_num_m", LongType()),
    ("user_num", LongType()),
    ("poi_charge_fee", MONEY),
    ("original_fee", MONEY),
    ("actual_fee", MONEY),
    ("day_id", StringType()),
)

# Completed orders of each merchant up to and including a day.
MERCHANT_TOTALS = _struct(
    ("poi_id", LongType()),
    ("order_num_all", LongType()),
    ("order_num_w", LongType()),
    ("order_num_m", LongType()),
    ("day_id", StringType()),
)

_OVERVIEW_TAIL = _struct(
    ("province_id", IntegerType()),
    ("province_name", StringType()),
    ("city_id", IntegerType()),
    ("city_name", StringType()),
    ("platform_id", IntegerType()),
    ("platform_name", StringType()),
    ("terminal_id", IntegerType()),
    ("terminal_name", StringType()),
    ("order_num", LongType()),
    ("user_num", LongType()),
    ("charge_fee", MONEY),
    ("original_fee", MONEY),
    ("actual_fee", MONEY),
)


def overview_schema(period_column: str) -> StructType:
    """Schema of an overview view whose first column is the period key."""
    return StructType([StructField(period_column, StringType(), True)] + _OVERVIEW_TAIL.fields)


REFRESH_COUNTS = _struct(
    ("table_name", StringType()),
    ("day_id", StringType()),
    ("row_count", LongType()),
)

ORDER_CURRENT_STATE = StructType(
    RAW_ORDERS.fields
    + _struct(("first_day_id", StringType()), ("versions", LongType())).fields
)

__all__ = [name for name in dir() if name.isupper()] + ["overview_schema"]
