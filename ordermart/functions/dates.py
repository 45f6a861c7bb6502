"""Day, week and month keys.

Days are ``yyyyMMdd`` strings, months ``yyyyMM`` and weeks
``yyyyMMdd-yyyyMMdd`` from Monday to Sunday. All conversions are built-in
column expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyyMMdd"
_DAY_RE = re.compile(r"^\d{8}$")


def validate_day(day: str) -> str:
    """Return ``day`` if it is a real calendar date written ``yyyyMMdd``."""
    if not isinstance(day, str) or not _DAY_RE.match(day):
        raise ValueError(f"day must be yyyyMMdd, got {day!r}")
    try:
        dt.datetime.strptime(day, "%Y%m%d")
    except ValueError as exc:
        raise ValueError(f"day is not a calendar date: {day!r}") from exc
    return day


def yesterday(today: dt.date | None = None) -> str:
    """The day before ``today`` (default: the current date) as ``yyyyMMdd``."""
    today = today or dt.date.today()
    return (today - dt.timedelta(days=1)).strftime("%Y%m%d")


def day_range(start: str, end: str) -> list[str]:
    """Every day from ``start`` to ``end`` inclusive (a bounded calendar list)."""
    a = dt.datetime.strptime(validate_day(start), "%Y%m%d").date()
    b = dt.datetime.strptime(validate_day(end), "%Y%m%d").date()
    if b < a:
        raise ValueError(f"end day {end} is before start day {start}")
    return [(a + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]


def day_to_date(day: Column | str) -> Column:
    """``yyyyMMdd`` string to a date; NULL when it is not a real date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.try_to_date(c, DAY_FORMAT)


def is_valid_day(day: Column | str) -> Column:
    """True when the value is eight digits that form a real calendar date."""
    c = F.col(day) if isinstance(day, str) else day
    return c.rlike(r"^[0-9]{8}$") & F.date_format(day_to_date(c), DAY_FORMAT).eqNullSafe(c)


def date_to_day(d: Column) -> Column:
    return F.date_format(d, DAY_FORMAT)


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", d).cast("date")


def week_id_of_date(d: Column) -> Column:
    monday = week_start(d)
    return F.concat(date_to_day(monday), F.lit("-"), date_to_day(F.date_add(monday, 6)))


def week_id(day: Column | str) -> Column:
    """``yyyyMMdd-yyyyMMdd``: the Monday and Sunday of the day's week."""
    return week_id_of_date(day_to_date(day))


def month_id(day: Column | str) -> Column:
    """``yyyyMM`` of a ``yyyyMMdd`` day."""
    c = F.col(day) if isinstance(day, str) else day
    return F.when(day_to_date(c).isNotNull(), F.substring(c, 1, 6))


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01, an integer key for range frames over days."""
    return F.unix_date(day_to_date(day))


def week_id_text(day: str) -> str:
    """``week_id`` of one ``yyyyMMdd`` day, computed on the driver for a parameter."""
    d = dt.datetime.strptime(validate_day(day), "%Y%m%d").date()
    monday = d - dt.timedelta(days=d.weekday())
    sunday = monday + dt.timedelta(days=6)
    return f"{monday:%Y%m%d}-{sunday:%Y%m%d}"


def whole_seconds(time: Column | str) -> Column:
    """Seconds of a time without zone since the year 1, cut to whole seconds.

    Differences of two such values never depend on the session's time zone.
    """
    c = F.col(time) if isinstance(time, str) else time
    since = c - F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")
    return since.cast("interval second").cast("bigint")
