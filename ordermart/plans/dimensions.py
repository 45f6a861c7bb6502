"""Lookup tables (dimensions) built from their raw inputs.

Each builder is a pure DataFrame function. Lookups are small and fixed in size;
they are the only inputs the warehouse ever broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.dates import day_to_date, month_id, validate_day, week_id_of_date
from ordermart.functions.text import split_fields, strict_cast, strip_trailing_spaces, trimmed_int
from ordermart.operators.projections import conform, flatten

TERMINAL_FIELDS = 4


def dim_city(provinces: DataFrame) -> DataFrame:
    """One typed row per (province, city element); empty or NULL lists give none.

    Quoted ids become integers (blanks ignored, non-integers NULL); names are
    copied unchanged; rows identical in every column count once.
    """
    cities = flatten(provinces, "citys", keep=["province_id", "province_name"])
    typed = cities.select(
        trimmed_int(F.col("province_id")).alias("province_id"),
        "province_name",
        trimmed_int(F.col("city_id")).alias("city_id"),
        "city_name",
    )
    return conform(typed, schemas.DIM_CITY).distinct()


def parsed_terminal_lines(lines: DataFrame) -> DataFrame:
    """Each input line with its fields after stripping trailing spaces."""
    stripped = strip_trailing_spaces(F.col("line"))
    return lines.select(
        "line",
        stripped.alias("_stripped"),
        split_fields(stripped).alias("_fields"),
    )


def dim_terminal(lines: DataFrame) -> DataFrame:
    """Platform and terminal hierarchy from space-separated lines.

    Lines with other than four fields (empty ones included) are dropped. A
    well-formed line with a non-integer id fails the job (a strict cast that
    does not depend on the session's ANSI setting).
    Lines that become identical after trimming count once.
    """
    parsed = parsed_terminal_lines(lines)
    good = parsed.where(F.size("_fields") == TERMINAL_FIELDS)
    f = F.col("_fields")
    typed = good.select(
        strict_cast(f.getItem(0), "int", "platform id").alias("platform_id"),
        f.getItem(1).alias("platform_name"),
        strict_cast(f.getItem(2), "int", "terminal id").alias("terminal_id"),
        f.getItem(3).alias("terminal_name"),
    )
    return typed.distinct()


def terminal_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines the terminal load drops, with field count and reason."""
    parsed = parsed_terminal_lines(lines)
    n = F.size("_fields")
    f = F.col("_fields")
    bad_id = ~(f.getItem(0).rlike(r"^[+-]?[0-9]+$") & f.getItem(2).rlike(r"^[+-]?[0-9]+$"))
    bad_id = bad_id | f.getItem(0).try_cast("int").isNull() | f.getItem(2).try_cast("int").isNull()
    reason = (
        F.when(F.col("_stripped") == "", F.lit("empty"))
        .when(n != TERMINAL_FIELDS, F.lit("field_count"))
        .when(bad_id, F.lit("bad_id"))
    )
    out = parsed.select("line", n.cast("int").alias("field_count"), reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def dim_delivery_type(raw: DataFrame) -> DataFrame:
    """Carrier lookup with quoted ids turned into integers."""
    typed = raw.select(
        trimmed_int(F.col("delivery_id")).alias("delivery_id"), "delivery_name"
    )
    return typed.distinct()


def dim_promotion(raw: DataFrame) -> DataFrame:
    """Promotion lookup: type 1 is platform-funded, type 2 merchant-funded."""
    return conform(raw, schemas.DIM_PROMOTION).distinct()


def dim_order_status(raw: DataFrame) -> DataFrame:
    """The ten order states and their labels."""
    return conform(raw, schemas.DIM_ORDER_STATUS).distinct()


def dim_customer_type(raw: DataFrame) -> DataFrame:
    """New (1) and returning (0) customer labels, one row per distinct row."""
    return conform(raw, schemas.DIM_CUSTOMER_TYPE).distinct()


def conflicting_labels(dim: DataFrame, key: str) -> DataFrame:
    """Keys of a de-duplicated lookup that carry more than one row."""
    return dim.groupBy(key).count().where(F.col("count") > 1)


def dim_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` with its week and month keys.

    Generated with ``sequence``/``explode`` on the executors, so any range works
    and no header row can leak in as data.
    """
    a, b = validate_day(start), validate_day(end)
    days = spark.range(1).select(
        F.explode(F.sequence(day_to_date(F.lit(a)), day_to_date(F.lit(b)))).alias("d")
    )
    return days.select(
        F.date_format("d", "yyyyMMdd").alias("day_id"),
        week_id_of_date(F.col("d")).alias("week_id"),
        month_id(F.date_format("d", "yyyyMMdd")).alias("month_id"),
    )


def calendar_for(orders: DataFrame) -> DataFrame:
    """Calendar covering every day from the feed's first to its last ``day_id``.

    The bounds come from a global min/max aggregate (partial per task), then the
    days are generated on the executors; nothing is collected to the driver.
    """
    bounds = orders.agg(
        day_to_date(F.min("day_id")).alias("a"), day_to_date(F.max("day_id")).alias("b")
    )
    days = bounds.where(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b")).alias("d")
    )
    day = F.date_format("d", "yyyyMMdd")
    return days.select(
        day.alias("day_id"),
        week_id_of_date(F.col("d")).alias("week_id"),
        month_id(day).alias("month_id"),
    )
