"""Read the landed feeds and lookup inputs of one source system.

A source system is a folder holding one Parquet dataset per table (the landing
zone the ordering database is copied into). Every table is read with its
declared schema, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.dates import validate_day


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table of ``folder`` with its declared schema."""
    schema = schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_days(df: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows of a day-keyed table whose ``day_id`` lies in ``[start, end]``.

    ``end`` defaults to ``start``; with neither, the table is returned whole.
    On a day-partitioned table this prunes partitions; on a plain file it is a
    pushed-down filter on ``day_id``.
    """
    if start is None and end is None:
        return df
    start = validate_day(start) if start is not None else None
    end = validate_day(end) if end is not None else start
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col("day_id") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("day_id") <= F.lit(end))
    return df.where(cond)


@dataclass(frozen=True)
class Sources:
    """Lazy handles on the tables of one source system."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    @property
    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    @property
    def deliveries(self) -> DataFrame:
        return self.table("raw_deliveries")

    @property
    def delivery_events(self) -> DataFrame:
        return self.table("raw_delivery_events")

    @property
    def platform_promotions(self) -> DataFrame:
        return self.table("raw_platform_promotions")

    @property
    def merchant_promotions(self) -> DataFrame:
        return self.table("raw_merchant_promotions")

    @property
    def merchants(self) -> DataFrame:
        return self.table("raw_merchants")

    @property
    def users(self) -> DataFrame:
        return self.table("raw_users")

    @property
    def provinces(self) -> DataFrame:
        return self.table("raw_provinces")

    @property
    def terminal_lines(self) -> DataFrame:
        return self.table("terminal_lines")

    @property
    def promotion_types(self) -> DataFrame:
        return self.table("promotion_types")

    @property
    def delivery_types(self) -> DataFrame:
        return self.table("delivery_types")

    @property
    def order_statuses(self) -> DataFrame:
        return self.table("order_statuses")

    @property
    def customer_types(self) -> DataFrame:
        return self.table("customer_types")
