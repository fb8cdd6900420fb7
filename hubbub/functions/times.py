"""Event-time helpers, including UTC day and hour truncation that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    substr,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from hubbub.schemas import UNKNOWN

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_POST_TIME_PATTERN = (
    r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    r" \d\d? \d\d:\d\d:\d\d [+-]\d{4} (?!0000)\d{4}\z"
)


def parse_post_time(text: Column) -> Column:
    """The instant written like ``Wed Mar 10 12:00:00 +0100 2021``, or null for anything else."""
    without_weekday = substr(text, lit(len("Wed ") + 1))
    parsed = try_to_timestamp(without_weekday, lit("MMM d HH:mm:ss Z yyyy"))
    return when(text.rlike(_POST_TIME_PATTERN), parsed)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the bucket index of `timestamp`, using buckets of `bucket_seconds` counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def day_label(timestamp: Column | str) -> Column:
    """Return the UTC date as yyyy-MM-dd, or ``unknown`` for a null timestamp."""
    return coalesce(utc_day(timestamp).cast("string"), lit(UNKNOWN))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds` to `timestamp`. Avoids interval arithmetic, which adds whole days in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000
