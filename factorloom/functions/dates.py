"""Date expressions whose results do not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a year-month string, such as ``2024-03``."""
    return date_format(date_col, "yyyy-MM")


def date_literal(day: date | None) -> Column:
    """Build a date literal. ``F.lit`` fails on early years, such as the placeholder 0001-01-01."""
    return lit(None if day is None else day.isoformat()).cast("date")


def within_days(
    timestamp_col: str, start: date | None, end: date | None = None
) -> Column:
    """Check if a timestamp's ``utc_date`` is in a range. Supports Parquet predicate pushdown."""

    def to_utc_midnight(day: date, offset_days: int = 0) -> Column:
        epoch_days = unix_date(date_literal(day)).cast("long") + offset_days
        return timestamp_seconds(epoch_days * _SECONDS_PER_DAY)

    condition = col(timestamp_col).isNotNull()
    if start is not None:
        condition &= col(timestamp_col) >= to_utc_midnight(start)
    if end is not None:
        condition &= col(timestamp_col) < to_utc_midnight(end, offset_days=1)
    return condition


def within(date_col: str, start: date | None, end: date | None = None) -> Column:
    """Check if a date column is in an inclusive range. ``None`` means unbounded on that side."""
    condition = lit(True)
    if start is not None:
        condition &= col(date_col) >= date_literal(start)
    if end is not None:
        condition &= col(date_col) <= date_literal(end)
    return condition
