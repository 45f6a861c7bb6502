"""Lookup loads and feed landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.plans import dimensions as dims
from ordermart.sources.sinks import Warehouse
from ordermart.sources.tables import Sources


def _wh(spark: SparkSession, source: str, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.for_source(spark, source)


def load_dim_city(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Flatten province documents into the city lookup and overwrite it."""
    wh = _wh(spark, source, warehouse)
    wh.replace(dims.dim_city(Sources(spark, source).provinces), "dim_city", schemas.DIM_CITY)
    return wh.read("dim_city")


def load_dim_terminal(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Parse terminal lines (dropping malformed ones) into the terminal lookup."""
    wh = _wh(spark, source, warehouse)
    wh.replace(dims.dim_terminal(Sources(spark, source).terminal_lines), "dim_terminal", schemas.DIM_TERMINAL)
    return wh.read("dim_terminal")


def quarantine_terminal_lines(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the terminal lines the lookup load drops, with the reason."""
    wh = _wh(spark, source, warehouse)
    rejects = dims.terminal_line_rejects(Sources(spark, source).terminal_lines)
    schema = rejects.schema
    wh.replace(rejects, "terminal_line_rejects", schema)
    return wh.read("terminal_line_rejects")


def load_dim_delivery_type(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Carrier lookup with integer ids; a rerun replaces the table."""
    wh = _wh(spark, source, warehouse)
    wh.replace(
        dims.dim_delivery_type(Sources(spark, source).delivery_types),
        "dim_delivery_type",
        schemas.DIM_DELIVERY_TYPE,
    )
    return wh.read("dim_delivery_type")


def load_dim_promotion(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Promotion lookup, replaced from the input on each run."""
    wh = _wh(spark, source, warehouse)
    wh.replace(dims.dim_promotion(Sources(spark, source).promotion_types), "dim_promotion", schemas.DIM_PROMOTION)
    return wh.read("dim_promotion")


def load_dim_order_status(spark: SparkSession, source: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Order states and labels, replaced on each run."""
    wh = _wh(spark, source, warehouse)
    wh.replace(
        dims.dim_order_status(Sources(spark, source).order_statuses),
        "dim_order_status",
        schemas.DIM_ORDER_STATUS,
    )
    return wh.read("dim_order_status")


def load_dim_customer_type(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    raw: DataFrame | None = None,
) -> DataFrame:
    """New/returning labels as a clean lookup; conflicting labels fail the job.

    ``raw`` is the label table as read from the ordering database (see
    ``ordermart.sources.jdbc.read_jdbc``); by default it is the landed copy.
    """
    wh = _wh(spark, source, warehouse)
    raw = raw if raw is not None else Sources(spark, source).customer_types
    dim = dims.dim_customer_type(raw)
    conflicts = dims.conflicting_labels(dim, "new_old_id").limit(20).collect()
    if conflicts:
        ids = sorted(str(r["new_old_id"]) for r in conflicts)
        raise ValueError(f"customer type ids with conflicting labels: {', '.join(ids)}")
    wh.replace(dim, "dim_customer_type", schemas.DIM_CUSTOMER_TYPE)
    return wh.read("dim_customer_type")


def build_dim_calendar(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Calendar for every day the order feed covers (or ``start``..``end``)."""
    wh = _wh(spark, source, warehouse)
    if start is not None and end is not None:
        cal = dims.dim_calendar(spark, start, end)
    else:
        cal = dims.calendar_for(Sources(spark, source).orders)
    wh.replace(cal, "dim_calendar", schemas.DIM_CALENDAR)
    return wh.read("dim_calendar")


def land_feeds(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    exclude: tuple[str, ...] = ("customer_types",),
) -> DataFrame:
    """Copy every feed of the source into a day-partitioned landing table.

    Each feed lands whole, repeats included, with its declared types; rerunning
    replaces the landed days. Returns rows per landed table and day.
    """
    wh = _wh(spark, source, warehouse)
    src = Sources(spark, source)
    counts = []
    for name in schemas.FEEDS:
        if name in exclude:
            continue
        landed = f"landed_{name.removeprefix('raw_')}"
        wh.overwrite_days(src.table(name), landed, schemas.SOURCES[name])
        counts.append(
            wh.read(landed)
            .groupBy("day_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "day_id", "row_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
