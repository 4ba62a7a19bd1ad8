"""Helpers for Unix epochs, calendar dates and GTFS schedule times."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    datediff,
    floor,
    from_utc_timestamp,
    lit,
    sequence,
    timestamp_seconds,
    to_utc_timestamp,
    translate,
    try_reflect,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Fallback time zone for agencies without one, and the offset added to a timestamp to derive its service date.
DEFAULT_TIMEZONE = "America/New_York"
SERVICE_DAY_SHIFT_HOURS = 4

# IANA zones that Spark accepts although Java doesn't list them.
_FIXED_OFFSET_TIMEZONES = ("EST", "MST", "HST")

# Spark stores timestamps as 64-bit microseconds, so this many seconds either side of 1970 fit without overflow.
MAX_EPOCH_SECONDS = 9_000_000_000_000


def midnight_epoch(day: dt.date) -> int:
    """Return midnight UTC on the given date as epoch seconds."""
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def epoch_to_timestamp(epoch: Column | str) -> Column:
    """Convert epoch seconds to a timestamp. Out-of-range values return null instead of raising."""
    epoch = col(epoch) if isinstance(epoch, str) else epoch
    return when(
        epoch.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), timestamp_seconds(epoch)
    )


def epochs_to_timestamps(*col_names: str) -> list[Column]:
    """Convert epoch columns to timestamps, preserving their names."""
    return [epoch_to_timestamp(name).alias(name) for name in col_names]


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def service_date(
    timestamp: Column,
    timezone: Column | str = DEFAULT_TIMEZONE,
    shift_hours: int = SERVICE_DAY_SHIFT_HOURS,
) -> Column:
    """Return the local date in `timezone` after adding `shift_hours` to a timestamp.

    The published models shift forwards, so their date rolls over at 20:00. With a shift of -4 it rolls over at 04:00.
    """
    shifted = timestamp_seconds(
        unix_seconds(timestamp) + shift_hours * SECONDS_PER_HOUR
    )
    return to_utc_date(from_utc_timestamp(shifted, timezone))


def valid_timezone_or_null(timezone: Column) -> Column:
    """Return `timezone` if it is an IANA zone supported by the JVM, else null. Spark raises on unknown zones."""
    resolved = try_reflect(lit("java.time.ZoneId"), lit("of"), timezone)
    is_offset = (timezone == "Z") | timezone.contains(":")
    return when(
        ((resolved == timezone) & ~is_offset) | timezone.isin(*_FIXED_OFFSET_TIMEZONES),
        timezone,
    )


def count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from `start` to `end` inclusive. The count is zero or negative if the range is reversed."""
    return (datediff(end, start) + 1).cast("bigint")


def date_range(start_col: str, end_col: str) -> Column:
    """Return an array of the dates in an inclusive range, or null if the range is reversed."""
    return when(col(start_col) <= col(end_col), sequence(start_col, end_col))


def parse_compact_date(date_str: Column | str) -> Column:
    """Parse a YYYYMMDD string. Returns null unless it is exactly eight digits forming a valid date."""
    date_str = col(date_str) if isinstance(date_str, str) else date_str
    iso_date = concat_ws(
        "-", date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )
    return when(date_str.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def parse_gtfs_time(col_name: str) -> Column:
    """Parse an H:MM:SS or HH:MM:SS column into seconds. Hours may exceed 23; other formats return null."""
    time_str = col(col_name)
    digits = translate(time_str, ":", "").try_cast("bigint")
    seconds = (
        floor(digits / 10000) * SECONDS_PER_HOUR
        + floor(digits / 100) % 100 * 60
        + digits % 100
    )
    return when(time_str.rlike(r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"), seconds)


def service_day_start_epoch(day: Column | str, timezone: Column) -> Column:
    """Return the epoch that a service day's schedule times are measured from: local noon minus 12 hours.

    This is local midnight except on daylight saving time transition days.
    """
    noon = timestamp_seconds(
        unix_date(day).cast("bigint") * SECONDS_PER_DAY + 12 * SECONDS_PER_HOUR
    )
    return unix_seconds(to_utc_timestamp(noon, timezone)) - 12 * SECONDS_PER_HOUR
