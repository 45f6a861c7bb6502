"""Tasks get a bounded number of rows, however well these compress."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators import sets
from ordermart.plans import facts
from ordermart.plans.deliveries import valid_events
from ordermart.plans.history import latest_versions

ORDERS, TASKS = 3000, 31


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(sets, "TASK_ROWS", 100)


def parts_used(df) -> int:
    return df.select(F.spark_partition_id().alias("part")).distinct().count()


def test_subsidies_are_spread_by_their_number(spark, small_tasks):
    uses = spark.range(ORDERS).selectExpr(
        "id AS order_id", "1 AS act_id", "CAST(1 AS DECIMAL(18,2)) AS charge_fee", "'20240101' AS day_id"
    )
    kinds = spark.createDataFrame([(1, "platform", 1, "discount")], schemas.PROMOTION_TYPES)
    tasks = sets.tasks_for(uses, uses.limit(0))
    assert tasks == TASKS
    subsidies = facts.typed_order_subsidies(
        facts.fact_order_promotions(uses, uses.limit(0), F.broadcast(kinds), tasks=tasks)
    )
    assert parts_used(subsidies) == TASKS
    assert subsidies.count() == ORDERS


def test_delivery_events_are_spread_by_their_number(spark, small_tasks):
    log = spark.range(ORDERS).selectExpr("id AS order_id", "4 AS status", "TIMESTAMP_NTZ'2024-01-01 12:00:00' AS event_time")
    events = valid_events(log, sets.tasks_for(log))
    assert parts_used(events) == TASKS
    assert events.count() == valid_events(log.union(log)).count() == ORDERS


def test_latest_versions_are_spread_and_ignore_copies(spark, small_tasks):
    at = dt.datetime(2024, 1, 1)
    row = (1, 1, 1, 1, 1, None, at, 1, None, "20240101")
    later = (*row[:-1], "20240102")
    few = spark.createDataFrame([row, row, later, later], schemas.RAW_ORDERS)
    assert [tuple(r) for r in latest_versions(few).collect()] == [later]
    many = few.limit(1).drop("order_id").crossJoin(spark.range(ORDERS).withColumnRenamed("id", "order_id"))
    assert parts_used(latest_versions(many.select(*few.columns))) == TASKS
