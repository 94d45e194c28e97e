"""Reporting periods and ``timestamp_ntz`` helpers, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each stored period label to its lookback in days from the report date.
PERIOD_DAYS = {"1day": 1, "7day": 7, "30day": 30}
PERIODS = list(PERIOD_DAYS)
MAX_PERIOD_DAYS = max(PERIOD_DAYS.values())


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a datetime, or a date at midnight, to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_within_lookback(timestamp_column: str, as_of: date, days: int) -> Column:
    """Return whether the timestamp is at or after midnight ``days`` days before ``as_of``, with no upper bound."""
    return F.col(timestamp_column) >= timestamp_ntz_literal(as_of - timedelta(days))


def epoch_seconds(timestamp_column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to exact decimal seconds since the Unix epoch."""
    return (F.col(timestamp_column) - timestamp_ntz_literal(date(1970, 1, 1))).cast(
        "decimal(18, 6)"
    )


def week_start(timestamp_column: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(F.to_date(timestamp_column), "week")


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
