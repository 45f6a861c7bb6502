"""Stacking and de-duplicating feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack feeds by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


# Rows that one task sorts or aggregates at a time.
TASK_ROWS = 1_000_000


def tasks_for(*feeds: DataFrame) -> int:
    """Tasks to exchange the rows of ``feeds`` among, so that a task's memory does not grow with the input.

    Left to itself, Spark merges partitions until there are about as many as cores. Narrow rows compress
    well, so even then a task may get many times more of them than fit in its memory.
    """
    usual = int(feeds[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, sum(feed.count() for feed in feeds) // TASK_ROWS + 1)


def dedupe(df: DataFrame, keys: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Remove rows equal in every column.

    Copies collapse in a map-side partial aggregation before the shuffle, so a
    row repeated a huge number of times costs one row per task, never a whole
    task's worth of copies on one reducer. With ``keys``, which few rows share,
    rows are exchanged and sorted by these, and copies are skipped as they stream
    by. A following join on the same keys then needs no exchange or sort of its own.
    ``tasks`` fixes among how many tasks they are exchanged.
    """
    if not keys:
        return df.distinct()
    copies = Window.partitionBy(*keys, *[c for c in df.columns if c not in keys]).orderBy(*keys)
    numbered = df.repartition(*([tasks] if tasks else []), *keys).withColumn("_copy", F.row_number().over(copies))
    return numbered.where(F.col("_copy") == 1).drop("_copy")
