"""Projections and row filters shared by the warehouse builders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMPLETED = 9
CANCELLED_BY_USER = 7


def conform(df: DataFrame, schema: StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Select, rename, order and cast columns to ``schema``, matching by name.

    ``rename`` maps target column to source column where they differ. A column
    missing from ``df`` is an error, never a silent NULL.
    """
    rename = rename or {}
    cols = []
    for field in schema.fields:
        source = rename.get(field.name, field.name)
        if source not in df.columns:
            raise ValueError(f"column {source!r} missing; have {df.columns}")
        c = F.col(source)
        if df.schema[source].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def before_day(df: DataFrame, day: str) -> DataFrame:
    """Rows strictly before ``day``."""
    return df.where(F.col("day_id") < F.lit(day))


def completed(orders: DataFrame, status: int = COMPLETED) -> DataFrame:
    """Completed orders only."""
    return orders.where(F.col("status") == F.lit(status))


def well_formed(df: DataFrame, fields: str, n: int) -> DataFrame:
    """Rows whose ``fields`` array has exactly ``n`` elements."""
    return df.where(F.size(F.col(fields)) == F.lit(n))


def flatten(df: DataFrame, array_col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per array element (a struct's fields become columns).

    A parent whose array is empty or NULL yields no row, as ``inline`` does.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != array_col]
    return df.select(*keep, F.inline(F.col(array_col)))

