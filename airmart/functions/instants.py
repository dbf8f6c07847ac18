"""Timestamp parsing, formatting and UTC arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_COMMON_ISO_LENGTHS = (
    len("2000-01-01T00:00:00+00:00"),
    len("2000-01-01T00:00:00.000000+00:00"),
)


def try_instant(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset. Return null for invalid input.

    A plain cast would accept "2026" or "10:30" and assume the session time zone. It also spends most of its time
    resolving the offset, so UTC sessions use a fast path that skips this for the common format.
    """
    is_common_format = (
        text.endswith("+00:00")
        & F.octet_length(text).isin(*_COMMON_ISO_LENGTHS)
        & (F.instr(text, "T") == 11)
    )
    with_seconds = F.regexp_replace(text, r"([T ]\d\d:\d\d)(?=[Z+-])", "$1:00")
    with_offset = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return (
        F.when(
            F.current_timezone().isin("UTC", "Etc/UTC") & is_common_format,
            F.substring_index(text, "+", 1),
        )
        .when(
            text.rlike(rf"^\s*{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\s*$"),
            with_seconds,
        )
        .when(text.rlike(rf"^\s*{_DATE_PATTERN}({_TIME_PATTERN})?\s*$"), with_offset)
        .try_cast("timestamp_ltz")
    )


def instant(text: Column) -> Column:
    """Like `try_instant`, but fail the job on invalid input. Nulls are preserved."""
    parse_error = F.raise_error(F.concat(F.lit("Not an ISO-8601 instant: "), text))
    return F.coalesce(try_instant(text), F.when(text.isNotNull(), parse_error))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with an offset and microsecond precision."""
    return F.date_format(timestamp, ISO_FORMAT)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch; negative before 1970."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the given period."""
    return F.timestamp_seconds(period_index * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY_S).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds as an integer, so that sums are exact."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
