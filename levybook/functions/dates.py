"""Business date helpers and local timestamp arithmetic independent of the session time zone."""

from collections.abc import Iterable
from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    trunc,
    when,
)

# Accepted business date formats: 2023-11-19, 19-NOV-2023 and 19nov2023.
RUN_DATE_FORMATS = ("%Y-%m-%d", "%d-%b-%Y", "%d%b%Y")

ONE_DAY = timedelta(days=1)


def parse_run_date(value: date | str | None = None) -> date:
    """Parse a run's business date, defaulting to yesterday."""
    if value is None:
        return date.today() - ONE_DAY
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    for date_format in RUN_DATE_FORMATS:
        with suppress(ValueError):
            return datetime.strptime(value, date_format).date()
    raise ValueError(f"{value!r} is not a date such as 2023-11-19 or 19-NOV-2023")


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def is_date_in(date_col: str, dates: Iterable[date]) -> Column:
    """Check whether a date column matches any of the given dates."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return expr(f"{date_col} IN ({literals})" if literals else "false")


def is_timestamp_on_dates(timestamp_col: str, dates: Iterable[date]) -> Column:
    """Check whether a local timestamp falls on any of the given dates.

    The additional range filter allows predicate pushdown to the source.
    """
    if not (dates := sorted(dates)):
        return lit(False)
    bounds = (
        f"TIMESTAMP_NTZ '{dates[0]}' AND TIMESTAMP_NTZ '{dates[-1]} 23:59:59.999999'"
    )
    return expr(f"{timestamp_col} BETWEEN {bounds}") & is_date_in(
        f"CAST({timestamp_col} AS DATE)", dates
    )


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date of a local timestamp."""
    return col(timestamp_col).cast("date")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a local timestamp to the hour."""
    return day_of(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two local timestamps, rounded down."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date from three digit strings; null if invalid or before year 1."""
    text = concat_ws("-", year, month, day)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
    )
