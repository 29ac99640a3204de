"""Date and timestamp arithmetic in UTC."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return duration_micros(
        (timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)) - EPOCH
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(epoch_micros(timestamp)))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + duration_micros(duration))


def time_bucket_start(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Floor a timestamp to the start of its time bucket. Buckets are aligned to the Unix epoch (midnight UTC)."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(duration_micros(bucket_size))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def days_before(timestamp: Column | str, end_date: date) -> Column:
    """Count UTC calendar days from `timestamp` to `end_date`. From 23:59 to the next 00:01 counts as one day."""
    return datediff(lit(end_date.isoformat()).cast("date"), utc_date(timestamp))
