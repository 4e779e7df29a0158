"""Epoch-millisecond arithmetic that does not depend on the session's time zone."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# 9999-01-01T00:00:00Z. Timestamps sent in microseconds or nanoseconds far exceed this limit.
MAX_TIMESTAMP_MS = 253_370_764_800_000


def is_valid_timestamp(millis: Column) -> Column:
    """Check that a timestamp is non-null and within UTC years 1970 to 9998. Never returns null."""
    return millis.isNotNull() & (millis >= 0) & (millis < MAX_TIMESTAMP_MS)


def floor_to(value: Column, step: int | Column) -> Column:
    """Round an integer toward negative infinity to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def format_duration(millis: int) -> str:
    """Format a duration as an interval string for watermarks and windows."""
    return f"{millis} milliseconds"


def event_time(millis: Column) -> Column:
    """Return the event timestamp used for watermarking, offset by one microsecond.

    Spark drops rows at or before the watermark, which starts at the epoch. The extra microsecond
    retains events that are late by exactly the grace period, as well as events at time zero.
    """
    return F.timestamp_micros(millis * 1000 + 1)


def local_millis(millis: Column, tz: str) -> Column:
    """Return the wall-clock time in `tz` as milliseconds since 1970-01-01 00:00 local time."""
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(millis), tz))


def local_date(millis: Column, tz: str) -> Column:
    """Return the calendar date in `tz`."""
    return F.date_from_unix_date(F.floor(local_millis(millis, tz) / DAY_MS).cast("int"))


def local_time_of_day(millis: Column, tz: str) -> Column:
    """Return the milliseconds since midnight in `tz`."""
    return F.pmod(local_millis(millis, tz), F.lit(DAY_MS))


def format_local_time(millis: Column, tz: str) -> Column:
    """Format the local time in `tz` as `yyyy-MM-dd HH:mm:ss`, truncating milliseconds.

    Avoids `date_format`, which converts via the session time zone and mishandles its DST gaps.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    local_ts = F.timestamp_add("MILLISECOND", local_millis(millis, tz), epoch)
    return F.substring(local_ts.cast("string"), 1, 19)


def epoch_millis(moment: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return round(moment.timestamp() * SECOND_MS)


def day_bounds(day: date, tz: str) -> tuple[int, int]:
    """Return the start (inclusive) and end (exclusive) of a day in `tz`, as epoch milliseconds."""
    start = datetime.combine(day, time(), ZoneInfo(tz))
    return epoch_millis(start), epoch_millis(start + timedelta(days=1))
