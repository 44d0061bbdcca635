"""Date and time expressions in plant local time, independent of the session time zone and daylight saving."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp_ntz literal in plant local time. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def cast_to_date(column_name: str) -> Column:
    return F.col(column_name).cast("date")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 in plant local time."""
    return F.call_function(
        "div",
        timestamp - timestamp_literal(EPOCH),
        F.expr("interval '0.000001' second"),
    )


def seconds_between(start_column: str, end_column: str) -> Column:
    """Return the elapsed time between two timestamp columns, truncated to whole seconds."""
    return (F.col(end_column) - F.col(start_column)).cast("long")


def _period_contains(start: Column, end: Column, as_of: Column) -> Column:
    return start.isNotNull() & (start <= as_of) & (end.isNull() | (end >= as_of))


def is_effective_on(as_of_date: Column) -> Column:
    """Check whether the ownership period covers a date, including all of close_date. Used by the on-demand report."""
    return _period_contains(F.col("start_date"), F.col("close_date"), as_of_date)


def is_effective_at(as_of: datetime) -> Column:
    """Check whether the ownership period covers a timestamp. The period ends at 00:00 on close_date, inclusive.

    Used by the daily report.
    """
    start, end = (
        F.col(name).cast("timestamp_ntz") for name in ("start_date", "close_date")
    )
    return _period_contains(start, end, timestamp_literal(as_of))
