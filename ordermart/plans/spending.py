"""Forecast of what each customer will spend in the next two weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators.aggregates import money_sum
from ordermart.operators.projections import COMPLETED
from ordermart.plans.history import order_current_state

PERIODS = 3
MOST_ORDERS = 6  # customers with more orders in a period are alike
SHARES = [f"{percent / 100:.2f}" for percent in range(0, 151, 5)]


def spend_by_period(orders: DataFrame, period_days: int) -> DataFrame:
    """Per customer with a completed order: spend and orders in the latest periods (1 is the last one).

    A period is ``period_days`` landing days. The list of days is read by the driver; it grows with the
    calendar only.
    """
    days = sorted(r[0] for r in orders.select("day_id").distinct().collect())
    ends = days[::-1]
    period = F.lit(None).cast("int")
    for k in range(PERIODS, 0, -1):
        newest, oldest = ends[(k - 1) * period_days : k * period_days][:1], ends[: k * period_days][-1:]
        if newest:
            period = F.when(F.col("first_day_id").between(oldest[0], newest[0]), k).otherwise(period)
    completed = order_current_state(orders).where((F.col("status") == COMPLETED) & F.col("user_id").isNotNull())
    rows = completed.select("user_id", "fee", period.alias("period"))
    nothing = F.lit(0).cast(schemas.MONEY)
    columns = []
    for k in range(1, PERIODS + 1):
        within = F.col("period") == k
        columns.append(F.coalesce(money_sum(F.when(within, F.col("fee"))), nothing).alias(f"spend_{k}"))
        columns.append(F.count_if(within).alias(f"orders_{k}"))
    return rows.groupBy("user_id").agg(*columns)


def _usual(spends: DataFrame, latest: int) -> DataFrame:
    """A customer's activity in period ``latest`` and mean spend of that period and the one before."""
    mean = ((F.col(f"spend_{latest}") + F.col(f"spend_{latest + 1}")) / 2).cast(schemas.MONEY)
    return spends.withColumns(
        {"activity": F.least(F.col(f"orders_{latest}"), F.lit(MOST_ORDERS)).cast("int"), "usual": mean}
    )


def fit_spend_shares(spends: DataFrame) -> DataFrame:
    """Which share of their usual spend customers spend next, by how active they were.

    Learnt from the last period and the two before it. For each activity the share with the smallest
    absolute error is taken; all shares are tried in one pass, with exact sums. The row with a NULL
    activity is for all customers together. At most ``MOST_ORDERS`` + 2 rows.
    """
    errors = [
        F.sum(F.abs(F.col("spend_1") - F.col("usual") * F.lit(s).cast("decimal(3,2)"))).alias(f"e{i}")
        for i, s in enumerate(SHARES)
    ]
    tried = _usual(spends, 2).where("usual > 0").rollup("activity").agg(*errors)
    best = F.array_min(F.array(*[F.struct(F.col(f"e{i}").alias("error"), F.lit(float(s)).alias("share")) for i, s in enumerate(SHARES)]))
    return tried.where(F.col("e0").isNotNull()).select("activity", best["share"].alias("share"))


def forecast_spend(spends: DataFrame, shares: DataFrame) -> DataFrame:
    """Each customer's expected spend in the next period, never below 0."""
    everybody = shares.where("activity IS NULL").first()
    fallback = everybody["share"] if everybody else 1.0
    known = F.broadcast(shares.where("activity IS NOT NULL"))  # a row per activity
    expected = F.col("usual").cast("double") * F.coalesce("share", F.lit(fallback))
    return _usual(spends, 1).join(known, "activity", "left").select(
        "user_id", F.greatest(expected, F.lit(0.0)).alias("forecast_spend")
    )
