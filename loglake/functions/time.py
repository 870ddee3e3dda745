"""Event time, date and time slot helpers, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    current_timezone,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    length,
    lit,
    make_dt_interval,
    octet_length,
    substring,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

# Durations, in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS = 1_000_000

# Metric window duration, and the watermark delay allowed for late data.
WINDOW = 10 * MINUTE
LATENESS = 10 * MINUTE

# Timestamp format used by producers: UTC, with second precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

ASCII_SPACE = " \t\n\v\f\r"
_ISO_TIME = r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d\d:\d\d)\z"
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def event_time(text: Column) -> Column:
    """Parse an ISO date or date-time string into a timestamp. Return null for any other input.

    Surrounding whitespace is ignored, a bare date means midnight, and a time without an offset is
    UTC. The standard format is detected by length and takes a fast path that skips the regexes.
    """
    fast_path = when(
        octet_length(text) == len(TIMESTAMP_FORMAT), _parse_naive_as_utc(text)
    )
    trimmed = btrim(text, lit(ASCII_SPACE))
    default_suffix = (
        when(length(trimmed) == len("yyyy-MM-dd"), "T00:00:00Z")
        .when(trimmed.rlike(_ZONE_SUFFIX), "")
        .otherwise("Z")
    )
    fallback = when(
        trimmed.rlike(_ISO_TIME), concat(trimmed, default_suffix).try_cast("timestamp")
    )
    return coalesce(fast_path, fallback)


def normalize_timestamp(text: Column) -> Column:
    """Normalize a timestamp string to the standard UTC format, leaving unparseable input as is."""
    # Strings that look like the standard format pass through unchanged, valid or not.
    is_standard_format = (
        (octet_length(text) == len(TIMESTAMP_FORMAT))
        & (substring(text, 11, 1) == " ")
        & (substring(text, 17, 1) == ":")
    )
    return when(is_standard_format, text).otherwise(
        coalesce(format_utc(event_time(text)), text)
    )


def slot_index(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index of the epoch-aligned time slot that contains ``timestamp``."""
    return floor(unix_seconds(timestamp) / slot_seconds)


def slot_start(slot: Column, slot_seconds: int) -> Column:
    """Return the start timestamp of a time slot."""
    return timestamp_seconds(slot * slot_seconds)


def slot_end_micros(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the exclusive end of the slot that contains ``timestamp``, in epoch microseconds."""
    return (slot_index(timestamp, slot_seconds) + 1) * (slot_seconds * MICROS)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot_index(timestamp, DAY).cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp as a ``yyyy-MM-dd`` string."""
    return utc_date(timestamp).cast("string")


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the local date of a timestamp in ``time_zone``."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    since_epoch = make_dt_interval(secs=unix_seconds(timestamp))
    return (expr(_NTZ_EPOCH) + since_epoch).cast("string")


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be UTC, as in the logs."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_duration(seconds: int) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{seconds} seconds"


def _parse_naive_as_utc(text: Column) -> Column:
    """Parse a timestamp string without an offset as UTC.

    A direct cast is fastest but uses the session time zone. The optimizer keeps only one branch.
    """
    since_epoch = text.try_cast("timestamp_ntz") - expr(_NTZ_EPOCH)
    utc_session_cast = when(
        current_timezone().isin("UTC", "Etc/UTC"), text.try_cast("timestamp")
    )
    return utc_session_cast.otherwise(timestamp_seconds(since_epoch.cast("bigint")))
