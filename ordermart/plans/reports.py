"""Merchant report, per-order overviews and the overview rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.dates import day_number, month_id, week_id, week_id_text
from ordermart.operators.aggregates import exact_overview_rollup, merchant_daily, money_sum
from ordermart.operators.joins import with_calendar
from ordermart.operators.projections import completed, conform
from ordermart.operators.windows import running_sum


RUNNING_COUNTS = ("order_num_all", "order_num_w", "order_num_m")


def _with_opening(report_rows: DataFrame, opening: DataFrame | None) -> DataFrame:
    """Report rows with their orders as a share of each running count, plus the opening totals."""
    rows = report_rows.withColumns({f"_{name}": F.col("order_num_d") for name in RUNNING_COUNTS})
    if opening is None:
        return rows
    totals = opening.select("poi_id", "day_id", *[F.col(name).alias(f"_{name}") for name in RUNNING_COUNTS])
    return rows.unionByName(totals, allowMissingColumns=True)


def merchant_report(
    detail: DataFrame,
    history: DataFrame | None = None,
    start: str | None = None,
    missing_as_zero: bool = False,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Daily figures of completed orders per merchant attribute group, with
    week-to-date, month-to-date and lifetime order counts per merchant.

    The running counts are windows over the daily aggregate (one row per group
    and day), never over orders, so even the largest merchant contributes only
    a few rows per day to its window partition. The three windows share one
    exchange on ``poi_id``.

    With ``start`` only days from then on are computed from ``detail``. What came before
    feeds the running counts: ``opening``, the ``merchant_totals`` of one earlier day, and
    ``history``, the stored report rows after that day (all of them without ``opening``).
    ``missing_as_zero`` counts a missing shipping fee or subsidy as 0 in ``actual_fee``.
    """
    daily = merchant_daily(completed(detail), missing_as_zero)
    if start is None and (history is not None or opening is not None):
        raise ValueError("start is required with earlier days")
    if start is not None:
        daily = daily.where(F.col("day_id") >= F.lit(start))
    if history is not None:
        past = history.where(F.col("day_id") < F.lit(start)).select(*daily.columns)
        daily = daily.unionByName(past)
    counted = _with_opening(daily, opening).withColumns(
        {"_day": day_number("day_id"), "_week": week_id("day_id"), "_month": month_id("day_id")}
    )
    out = counted.withColumns(
        {
            "order_num_all": running_sum("_order_num_all", ["poi_id"], "_day"),
            "order_num_w": running_sum("_order_num_w", ["poi_id", "_week"], "_day"),
            "order_num_m": running_sum("_order_num_m", ["poi_id", "_month"], "_day"),
        }
    )
    if start is not None:
        out = out.where(F.col("day_id") >= F.lit(start))
    return conform(out, schemas.MERCHANT_REPORT)


def merchant_totals(report_rows: DataFrame, day: str, opening: DataFrame | None = None) -> DataFrame:
    """Completed orders of every merchant up to ``day``: of all time, of its week and of its month.

    ``report_rows`` holds the report's days after those of ``opening``, the totals of an earlier
    day, so the next step never reads the report's older rows again.
    """
    rows = _with_opening(report_rows, opening).where(F.col("day_id") <= F.lit(day))

    def total(name: str, counts: Column) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col(f"_{name}"))), F.lit(0)).alias(name)

    totals = rows.groupBy("poi_id").agg(
        total("order_num_all", F.lit(True)),
        total("order_num_w", week_id("day_id") == week_id_text(day)),
        total("order_num_m", month_id("day_id") == day[:6]),
    )
    return conform(totals.withColumn("day_id", F.lit(day)), schemas.MERCHANT_TOTALS)


# The overview measures as SQL text: the same strings build the DataFrame and
# the published views, so both always agree.
OVERVIEW_MEASURES = {
    "order_num": "CAST(order_id AS BIGINT)",
    "user_num": "CAST(user_id AS BIGINT)",
    "charge_fee": "CAST(plat_charge_fee + poi_charge_fee AS DECIMAL(18,2))",
    "original_fee": "CAST(fee AS DECIMAL(18,2))",
    "actual_fee": "CAST(fee - shipping_fee - plat_charge_fee - poi_charge_fee AS DECIMAL(18,2))",
}
OVERVIEW_ATTRIBUTES = [
    "province_id",
    "province_name",
    "city_id",
    "city_name",
    "platform_id",
    "platform_name",
    "terminal_id",
    "terminal_name",
]
PERIOD_COLUMN = {"day": "day_id", "week": "week_id", "month": "month_id"}


# The same measures with a missing shipping fee or subsidy counted as 0.
OVERVIEW_MEASURES_MISSING_AS_ZERO = {
    "order_num": "CAST(order_id AS BIGINT)",
    "user_num": "CAST(user_id AS BIGINT)",
    "charge_fee": "CAST(COALESCE(plat_charge_fee, 0) + COALESCE(poi_charge_fee, 0) AS DECIMAL(18,2))",
    "original_fee": "CAST(fee AS DECIMAL(18,2))",
    "actual_fee": "CAST(fee - COALESCE(shipping_fee, 0) - COALESCE(plat_charge_fee, 0)"
    " - COALESCE(poi_charge_fee, 0) AS DECIMAL(18,2))",
}


def overview_select_list(
    period: str, period_source: str | None = None, missing_as_zero: bool = False
) -> list[str]:
    """SELECT expressions of an overview, period column first."""
    column = PERIOD_COLUMN[period]
    source = period_source or column
    head = [f"{source} AS {column}"]
    measures = OVERVIEW_MEASURES_MISSING_AS_ZERO if missing_as_zero else OVERVIEW_MEASURES
    return head + OVERVIEW_ATTRIBUTES + [f"{expr} AS {name}" for name, expr in measures.items()]


def overview(
    detail: DataFrame,
    period: str = "day",
    calendar: DataFrame | None = None,
    missing_as_zero: bool = False,
) -> DataFrame:
    """One row per wide-table row, any status, with its period key, geography,
    channel, total subsidy, gross and net (net also removes platform subsidy).

    Week and month keys come from the calendar; a day outside it gives NULL.
    By default any missing amount makes subsidy and net NULL;
    ``missing_as_zero`` counts a missing shipping fee or subsidy as 0.
    """
    if period not in PERIOD_COLUMN:
        raise ValueError(f"period must be one of {sorted(PERIOD_COLUMN)}")
    rows = detail
    if period != "day":
        if calendar is None:
            raise ValueError("week and month overviews need the calendar")
        rows = with_calendar(detail, calendar)
    out = rows.selectExpr(*overview_select_list(period, missing_as_zero=missing_as_zero))
    return conform(out, schemas.overview_schema(PERIOD_COLUMN[period]))


def overview_view_sql(period: str, detail_table: str, calendar_table: str) -> str:
    """SQL of the persistent overview view over the stored wide table."""
    column = PERIOD_COLUMN[period]
    select = ",\n  ".join(
        overview_select_list(period, f"c.{column}" if period != "day" else "d.day_id")
    )
    body = f"SELECT\n  {select}\nFROM {detail_table} d"
    if period != "day":
        body += f"\nLEFT JOIN {calendar_table} c ON d.day_id = c.day_id"
    return body


ROLLUP_COLUMNS = [
    "period_id",
    "geo_level",
    "channel_level",
    *OVERVIEW_ATTRIBUTES,
]


def overview_rows_for_rollup(
    detail: DataFrame, period: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Overview rows with the chosen period renamed to ``period_id``."""
    ov = overview(detail, period, calendar)
    return ov.withColumnRenamed(PERIOD_COLUMN[period], "period_id")


def rollup(overview_rows: DataFrame) -> DataFrame:
    """Exact orders, distinct buyers and money at every level, per period."""
    return exact_overview_rollup(overview_rows).select(
        *ROLLUP_COLUMNS, "order_num", "user_num", "charge_fee", "original_fee", "actual_fee"
    )


def merchant_weekly_report(detail: DataFrame) -> DataFrame:
    """Completed orders per merchant and Monday-to-Sunday week: orders, exact
    distinct buyers (counted from orders, never summed from days), merchant
    subsidy, gross and net."""
    done = completed(detail).withColumn("week_id", week_id("day_id"))
    net = F.col("fee") - F.col("shipping_fee") - F.col("poi_charge_fee")
    return done.groupBy("poi_id", "week_id").agg(
        F.count(F.lit(1)).alias("order_num"),
        F.count_distinct("user_id").alias("user_num"),
        money_sum(F.col("poi_charge_fee")).alias("poi_charge_fee"),
        money_sum(F.col("fee")).alias("original_fee"),
        money_sum(net).alias("actual_fee"),
    )
