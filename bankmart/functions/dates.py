"""Date and timestamp expressions. Date ranges include both endpoints."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    sequence,
    timestamp_seconds,
    trunc,
    unix_micros,
)


def coalesce_end_date(end_date: str) -> str:
    """Return SQL that replaces a null (open-ended) end date with the maximum date."""
    return f"coalesce({end_date}, DATE '{date.max}')"


def build_date_filter(column: str, days: Iterable[date]) -> Column:
    """Build a predicate on a list of dates that Spark can push down to the scan."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"{column} IN ({date_literals})" if date_literals else "false")


def day_count(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return datediff(end_date, start_date) + 1


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Explode a date range into one row per day. ``end_date`` must not precede ``start_date``."""
    return explode(sequence(start_date, end_date))


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two TIMESTAMP_NTZ values, regardless of the session time zone."""
    return (end - start).cast("decimal(18,6)")


def ntz_to_timestamp(ntz_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column, interpreted as UTC, to the TIMESTAMP that time windows require."""
    return timestamp_seconds(seconds_between(_epoch(), col(ntz_col)))


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP to TIMESTAMP_NTZ in UTC; the inverse of ``ntz_to_timestamp``."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)
