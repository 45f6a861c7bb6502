"""First row per key and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """The first row of each key group, ascending on ``order_by`` with NULLs first.

    Written as ``min(struct(order_by..., payload...))`` per key: a hash
    aggregation with a map-side partial step, so a key holding a large share
    of all rows is reduced to one candidate per map task before the shuffle.
    Struct comparison is field by field and puts NULL first, which gives
    exactly the ascending NULLS FIRST order the callers ask for. Ties on all of
    ``order_by`` are broken by the payload columns in order.
    """
    fields = list(dict.fromkeys([*order_by, *payload]))
    fields = [f for f in fields if f not in keys]
    best = F.min(F.struct(*[F.col(f) for f in fields])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{f}").alias(f) for f in fields])


def first_per_key_window(
    df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]
) -> DataFrame:
    """First row per key under an arbitrary ordering (mixed directions).

    Used where keys are fine-grained (one order's versions), so no group is
    large; Spark plans the ``rank == 1`` filter as a window group limit that
    trims each group before the sort.
    """
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def running_sum(
    value: str,
    partition_by: Sequence[str],
    order_key: str,
) -> Column:
    """Sum of ``value`` over rows of the partition whose ``order_key`` is at most
    the current row's (a RANGE frame, so same-key peers are included)."""
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(F.col(order_key))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(F.col(value)).over(w)
