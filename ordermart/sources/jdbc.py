"""Reading tables from the ordering database over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller. Large tables are read in parallel ranges of a numeric column, one
connection per range, so a copy of a big feed is spread over the cluster
instead of running through a single mapper.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.projections import conform
from ordermart.sources.sinks import Warehouse


@dataclass(frozen=True)
class RangeSplit:
    """Parallel read of ``column`` between ``lower`` and ``upper`` in
    ``partitions`` stripes (rows outside the bounds still land in the edge
    stripes)."""

    column: str
    lower: int
    upper: int
    partitions: int


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    split: RangeSplit | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """One database table, optionally read in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in properties.items():
        reader = reader.option(key, value)
    if split is not None:
        reader = (
            reader.option("partitionColumn", split.column)
            .option("lowerBound", str(split.lower))
            .option("upperBound", str(split.upper))
            .option("numPartitions", str(split.partitions))
        )
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest value of a numeric key, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = read_jdbc(spark, url, query, properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def list_tables(spark: SparkSession, url: str, properties: dict[str, str], schema_name: str | None = None) -> list[str]:
    """Base tables of the source database, from its information schema."""
    where = "table_type = 'BASE TABLE'"
    if schema_name:
        where += f" AND table_schema = '{schema_name}'"
    query = f"(SELECT table_name FROM information_schema.tables WHERE {where}) t"
    return sorted(r[0] for r in read_jdbc(spark, url, query, properties).collect())


def import_database(
    spark: SparkSession,
    url: str,
    warehouse: Warehouse,
    properties: dict[str, str],
    schemas: dict[str, StructType],
    exclude: Iterable[str] = (),
    split_columns: Iterable[str] = ("order_id", "poi_id", "user_id"),
    partitions: int = 64,
    schema_name: str | None = None,
) -> DataFrame:
    """Copy every listed source table except ``exclude`` into day-partitioned
    landing tables with declared schemas; returns rows per table and day.

    Zero or unreadable timestamps land as NULL: declared timestamp columns are
    converted with ``try_cast``. A table is read in ``partitions`` parallel ranges
    of the first of ``split_columns`` that it has, between the database-computed
    bounds. ``schema_name`` limits the import to one database of the server. Raises
    ``ValueError`` before it copies anything if a table has no declared schema.
    """
    skip = set(exclude)
    counts = []
    tables = [t for t in list_tables(spark, url, properties, schema_name) if t not in skip]
    if undeclared := [t for t in tables if t not in schemas]:
        raise ValueError(f"tables without a declared schema: {', '.join(undeclared)}")
    for table in tables:
        schema = schemas[table]
        split = None
        split_column = next((c for c in split_columns if c in schema.fieldNames()), None)
        if split_column:
            lo, hi = key_bounds(spark, url, table, split_column, properties)
            split = RangeSplit(split_column, lo, hi + 1, partitions)
        raw = read_jdbc(spark, url, table, properties, split)
        typed = raw.select(
            *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
        )
        landed = f"landed_{table}"
        warehouse.overwrite_days(conform(typed, schema), landed, schema)
        counts.append(
            warehouse.read(landed).groupBy("day_id").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "day_id", "row_count")
        )
    if not counts:
        return spark.createDataFrame([], "table_name string, day_id string, row_count bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
