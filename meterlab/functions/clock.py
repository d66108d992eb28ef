"""Arithmetic on timezone-naive timestamps.

All timestamps in the library are ``timestamp_ntz``. Spark's ``date_trunc``, ``timestampdiff`` and
``timestamp_millis`` convert through the session time zone, which shifts wall-clock values around
daylight saving transitions. These expressions are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlab.domain import Period

EPOCH = datetime(1970, 1, 1)
SATURDAY = 5

# Date and time part extractors by feature name. Weeks start on Monday (day 0).
TIME_PARTS = {
    "dayofyear": lambda ts: F.dayofyear(day_of(ts)),
    "month": lambda ts: F.month(day_of(ts)),
    "day": lambda ts: F.dayofmonth(day_of(ts)),
    "dayofweek": lambda ts: F.weekday(day_of(ts)),
    "hour": F.hour,
    "is_weekend": lambda ts: (F.weekday(day_of(ts)) >= SATURDAY).cast("int"),
}


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(ts: Column) -> Column:
    """Return the date of a timestamp."""
    return ts.cast("date")


def time_parts(ts: Column, *names: str) -> dict[str, Column]:
    """Extract the named ``TIME_PARTS`` from a timestamp, for use with ``withColumns``."""
    return {name: TIME_PARTS[name](ts) for name in names}


def add_hours(ts: Column, hours: Column) -> Column:
    """Add hours to a timestamp, ignoring daylight saving."""
    return ts + F.expr("INTERVAL 1 HOUR") * hours


def epoch_seconds(ts: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return hours_since(EPOCH, ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def hours_since(origin: datetime, ts: Column) -> Column:
    """Return the number of hours from ``origin`` to ``ts``, with both truncated to the hour."""
    days = F.datediff(day_of(ts), day_of(timestamp_literal(origin)))
    return days.cast("long") * 24 + F.hour(ts) - origin.hour


def hours_after(origin: datetime, hours: Column) -> Column:
    """Convert an hour offset from ``origin`` to a timestamp; the inverse of ``hours_since``."""
    return add_hours(timestamp_literal(origin), hours)


def is_whole_hour(ts: Column) -> Column:
    """Check whether a timestamp is exactly on the hour, with microsecond precision."""
    return (F.minute(ts) == 0) & (F.date_part(F.lit("second"), ts) == 0)


def is_hour_in_period(period: Period, ts: Column) -> Column:
    """Check whether a timestamp is on the hour and within ``period``."""
    return ts.between(
        timestamp_literal(period.start), timestamp_literal(period.end)
    ) & is_whole_hour(ts)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    min_millis, max_millis = (
        (t - EPOCH) // timedelta(milliseconds=1) for t in (datetime.min, datetime.max)
    )
    elapsed = F.expr("INTERVAL 0.001 SECOND") * F.when(
        millis.between(min_millis, max_millis), millis
    )
    return timestamp_literal(EPOCH) + elapsed
