"""Parse and format timestamps represented as epoch microseconds, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# A full date and time in the years 1970 to 2200. Group 1 is the local time, truncated to microseconds.
RFC3339_REGEX = (
    r"^((?:19[7-9]\d|2[01]\d\d|2200)-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}+|(?!\d)))\d*"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def parse_micros(text: Column) -> Column:
    """Parse an RFC 3339 timestamp to epoch microseconds, or null if invalid. A missing offset means UTC.

    A plain cast would also accept a bare year, or a time of day with today's date implied.
    """
    local_ts = F.concat(F.regexp_extract(text, RFC3339_REGEX, 1), F.lit("Z")).try_cast(
        "timestamp"
    )
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(
        text, -2, 2
    ).try_cast("long")
    offset = (
        F.when(text.endswith("Z"), 0)
        .when(sign == "+", minutes)
        .when(sign == "-", -minutes)
        .otherwise(0)
    )
    return F.unix_micros(local_ts) - offset * (60 * MICROS_PER_SECOND)


def to_nanos(micros: Column | str) -> Column:
    """Convert epoch microseconds to nanoseconds, returning null on 64-bit overflow."""
    return F.try_multiply(micros, F.lit(1000))


def now_nanos() -> Column:
    """Return the current time in epoch nanoseconds. All rows in a write get the same value."""
    return to_nanos(F.unix_micros(F.current_timestamp()))


def elapsed_seconds(start_micros: Column, end_micros: Column) -> Column:
    """Return the seconds from start to end, clamped to a minimum of 0, or null if either input is null."""
    elapsed = end_micros - start_micros
    return F.when(elapsed < 0, 0).otherwise(elapsed) / MICROS_PER_SECOND


def _format_utc(micros: Column, fraction_digits: int, zone_suffix: str) -> Column:
    # `date_format` would convert through the session time zone and skip its daylight saving gaps.
    timestamp = F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")
    date_time = F.overlay(F.substring(timestamp, 1, 19), F.lit("T"), 11)
    fraction = F.lpad(F.pmod(micros, MICROS_PER_SECOND).cast("string"), 6, "0")
    return F.concat(
        date_time,
        F.lit("."),
        F.substring(fraction, 1, fraction_digits),
        F.lit(zone_suffix),
    )


def format_iso_micros(micros: Column) -> Column:
    """Format as ISO 8601 with microseconds and a +00:00 offset, omitting the fraction when it is zero."""
    return F.replace(_format_utc(micros, 6, "+00:00"), F.lit(".000000"))


def format_iso_millis(micros: Column) -> Column:
    """Format as ISO 8601 with milliseconds and a Z suffix."""
    return _format_utc(micros, 3, "Z")
