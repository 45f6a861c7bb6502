"""Small hand-built source folders for tests.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from ordermart import schemas

T = dt.datetime


def money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


PROVINCES = [
    ("1", "Province One", [("1", "City One"), ("2", "City Two")]),
    ("2", "Province Two", []),
    ("3", "Province Three", None),
]
TERMINAL_LINES = [("1 App 1 Android",), ("1 App 2 iOS  ",), ("2 Web 3 PC extra",), ("",)]
PROMOTION_TYPES = [
    (1, "platform", 1, "new user"),
    (1, "platform", 2, "coupon"),
    (2, "merchant", 7, "shop discount"),
    (2, "merchant", 8, "dish discount"),
    (2, "merchant", 9, "gift"),
]
DELIVERY_TYPES = [(" 1", "courier"), ("2", "crowd")]
ORDER_STATUSES = [(i, f"state {i}") for i in range(10)]
CUSTOMER_TYPES = [(1, "new"), (0, "returning"), (1, "new")]

# The six-order case: Sunday 2018-04-29, Monday 04-30, Tuesday 05-01, so the
# week and the month turn on different days. City 9999, terminal 9999 and
# promotion 99 are in no lookup; merchant 102 has no snapshot on 05-01.
ORDERS = [
    (1, 1, 101, 1, 1, "30.00", T(2018, 4, 29, 10), 9, "", "20180429"),
    (2, 1, 101, 1, 1, "20.00", T(2018, 4, 29, 10), 9, None, "20180429"),
    (3, 2, 102, 2, 2, "25.00", T(2018, 4, 29, 11), 7, "less salt", "20180429"),
    (4, 1, 101, 2, 9999, "40.00", T(2018, 4, 30, 9), 9, None, "20180430"),
    (5, 9999, 101, 3, 1, "50.00", T(2018, 5, 1, 12), 9, None, "20180501"),
    (6, 2, 102, 1, 2, "35.00", T(2018, 5, 1, 13), 9, None, "20180501"),
]
DELIVERIES = [
    (1, "3.00", "r1", 1, 1200, 5, "20180429"),
    (2, "2.00", "r1", 1, 1300, 5, "20180429"),
    (3, "1.00", "r2", 2, 1400, 5, "20180429"),
    (4, "4.00", "r2", 1, 1500, 5, "20180430"),
    (5, "5.00", "r1", 2, 1600, 5, "20180501"),
]
PLATFORM = [(1, 1, "2.00", "20180429"), (1, 1, "2.00", "20180429"), (2, 2, "3.00", "20180429"),
            (5, 99, "9.00", "20180501")]
MERCHANT = [(1, 7, "5.00", "20180429"), (3, 8, "4.00", "20180429"), (5, 7, "6.00", "20180501"),
            (6, 9, "2.50", "20180501")]
MERCHANTS = [
    (101, "Shop A", 1, "100", "Road 1", "20180429"),
    (102, "Shop B", 2, "200", "Road 2", "20180429"),
    (101, "Shop A", 1, "100", "Road 1", "20180430"),
    (102, "Shop B", 2, "200", "Road 2", "20180430"),
    (101, "Shop A", 1, "100", "Road 1", "20180501"),
]
USERS = [
    (u, f"user {u}", "F", T(2018, 1, 1), d)
    for u in (1, 2, 3)
    for d in ("20180429", "20180430", "20180501")
]


def _fee_rows(rows, money_idx):
    out = []
    for r in rows:
        r = list(r)
        for i in money_idx:
            r[i] = money(r[i])
        out.append(tuple(r))
    return out


def write_source(spark: SparkSession, folder: str, **overrides) -> str:
    """Write the six-order source system as Parquet files under ``folder``."""
    tables = {
        "raw_orders": _fee_rows(ORDERS, [5]),
        "raw_deliveries": _fee_rows(DELIVERIES, [1]),
        "raw_platform_promotions": _fee_rows(PLATFORM, [2]),
        "raw_merchant_promotions": _fee_rows(MERCHANT, [2]),
        "raw_merchants": MERCHANTS,
        "raw_users": USERS,
        "raw_provinces": PROVINCES,
        "terminal_lines": TERMINAL_LINES,
        "promotion_types": PROMOTION_TYPES,
        "delivery_types": DELIVERY_TYPES,
        "order_statuses": ORDER_STATUSES,
        "customer_types": CUSTOMER_TYPES,
    }
    tables.update(overrides)
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, schemas.SOURCES[name])
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
