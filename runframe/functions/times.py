"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional seconds elapsed between two timestamp columns."""
    return expr(f"cast(cast({end} - {start} as decimal(18, 6)) as double)")


def is_late_arrival() -> Column:
    """Flag uploads received over an hour after being logged; false if either timestamp is null."""
    return expr("coalesce(received_at > logged_at + interval 1 hour, false)")
