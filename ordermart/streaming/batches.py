"""Building blocks for exactly-once micro-batch processing.

Micro-batches may be replayed after a failure (the batch ran, the checkpoint
did not record it). Every step here is therefore idempotent: rows are landed
only if not already stored, and derived tables are recomputed for the days a
batch touched from the stored rows, never incremented. The stored tables are
the streaming state: it lives on shared storage, partitioned by day, so a
batch reads only the days it touches and no state grows in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.projections import conform
from ordermart.sources.sinks import Warehouse


def batch_days(rows: DataFrame) -> list[str]:
    """Distinct ``day_id`` values of a micro-batch (a handful per batch)."""
    return sorted(r[0] for r in rows.select("day_id").distinct().collect() if r[0] is not None)


def land_new_rows(wh: Warehouse, table: str, schema: StructType, rows: DataFrame) -> list[str]:
    """Append the batch's distinct rows that the day-partitioned table lacks.

    Rows equal in every column (NULLs equal) count once, within the batch and
    across batches, so a replayed batch adds nothing. Returns the touched days.
    """
    batch = conform(rows, schema).distinct()
    days = batch_days(batch)
    if not days:
        return days
    wh.ensure_table(table, schema)
    stored = wh.read(table, days, schema)
    new = batch.subtract(stored)
    new = new.select(*[c for c in new.columns if c != "day_id"], "day_id")
    new.write.insertInto(wh.name(table), overwrite=False)
    return days


def replace_days(wh: Warehouse, table: str, schema: StructType, rows: DataFrame, days: list[str]) -> None:
    """Replace the touched days of a derived table with recomputed rows."""
    if days:
        wh.overwrite_days(rows.where(F.col("day_id").isin(days)), table, schema, days)
