"""Parsers for source date and time formats, and UTC date arithmetic. Invalid input returns null."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.instants import DAY, EPOCH, MICROSECOND, Instant, to_micros, to_utc

_TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = rf"^\d{{4}}-\d\d-\d\dT{_TIME_OF_DAY_PATTERN}(?:\.\d++)?"
_ODATA_DATE_PATTERN = r"^/Date\((-?\d{1,18})(?:[+-]\d{4})?\)/\z"
_HL7_TIMESTAMP_PATTERN = r"^\s*\(*(\d{4}(?:\d\d){0,5})(?:\.\d+)?([+-]\d{4})?\)*\s*\z"

# Epoch milliseconds at the start of year 1 and the end of year 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def instant(value: Instant) -> Column:
    """Create a timestamp literal."""
    return F.lit(to_utc(value))


def iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction][Z|(+|-)hh:mm]`` as a timestamp.

    Fractional seconds are truncated to microseconds, and the time zone defaults to UTC.
    """
    zoned = F.when(
        text.rlike(rf"{_ISO_TIMESTAMP_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"), text
    ).when(text.rlike(rf"{_ISO_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def parse_space_separated_timestamp(text: Column, date_separators: str = "-") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, allowing any one of ``date_separators`` in the date."""
    pattern = rf"^\d{{4}}([{date_separators}])\d\d\1\d\d {_TIME_OF_DAY_PATTERN}\z"
    zoned = F.concat(F.replace(text, F.substring(text, 5, 1), F.lit("-")), F.lit("Z"))
    return F.when(text.rlike(pattern), zoned).try_cast("timestamp")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``."""
    return F.coalesce(iso_timestamp(text), parse_space_separated_timestamp(text, "-/"))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text).try_cast("date")


def any_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy/MM/dd``, ``MM/dd/yyyy`` or ``dd-MM-yyyy`` as a date.

    For an ISO timestamp, return its date part without time zone conversion.
    """
    month_first = r"^(\d\d)/(\d\d)/(\d{4})\z"
    day_first = r"^(\d\d)-(\d\d)-(\d{4})\z"
    return (
        F.when(text.rlike(r"^\d{4}([-/])\d\d\1\d\d\z"), F.translate(text, "/", "-"))
        .when(text.rlike(month_first), F.regexp_replace(text, month_first, "$3-$1-$2"))
        .when(text.rlike(day_first), F.regexp_replace(text, day_first, "$3-$2-$1"))
        .when(iso_timestamp(text).isNotNull(), F.substring(text, 1, 10))
        .try_cast("date")
    )


def dashed_date(text: Column) -> Column:
    """Format eight digits as ``yyyy-MM-dd`` without validation. Other strings are unchanged."""
    return F.regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")


def epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds, including 0, to a timestamp; null outside years 1 to 9999."""
    return F.timestamp_millis(
        F.when(millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside years 1 to 9999."""
    in_range = seconds.between(_MIN_EPOCH_MILLIS // 1000, _MAX_EPOCH_MILLIS // 1000)
    return F.timestamp_seconds(F.when(in_range, seconds))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss`` in UTC. ``date_format`` would use the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    formatted = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
    return F.translate(F.substring_index(formatted, ".", 1), " ", "T")


def canonical_time(text: Column) -> Column:
    """Normalize ISO strings to UTC with six fractional digits, so they sort chronologically."""
    timestamp = iso_timestamp(text)
    fraction = F.format_string(
        ".%06dZ", F.pmod(F.unix_micros(timestamp), F.lit(1_000_000))
    )
    return F.concat(format_utc_timestamp(timestamp), fraction)


def slash_date(text: Column) -> Column:
    """Convert OData ``/Date(ms[(+|-)hhmm])/`` to a UTC ISO string with second precision.

    Other strings are unchanged. The offset is ignored because the milliseconds are already
    relative to the Unix epoch.
    """
    millis = F.nullif(F.regexp_extract(text, _ODATA_DATE_PATTERN, 1), F.lit("")).cast(
        "bigint"
    )
    return F.coalesce(
        F.concat(format_utc_timestamp(epoch_millis(millis)), F.lit("Z")), text
    )


def hl7_timestamp(text: Column) -> Column:
    """Parse ``YYYY[MM[DD[HH[MM[SS]]]]][.fraction][(+|-)hhmm]``, optionally in parentheses.

    Missing components default to their minimum and the offset to UTC. The fraction is dropped.
    """
    digits = F.overlay(
        F.lit("00000101000000"), F.regexp_extract(text, _HL7_TIMESTAMP_PATTERN, 1), 1
    )
    local_time = F.regexp_replace(
        digits, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    offset = F.overlay(
        F.lit("+0000"), F.regexp_extract(text, _HL7_TIMESTAMP_PATTERN, 2), 1
    )
    return F.when(
        text.rlike(_HL7_TIMESTAMP_PATTERN), F.concat(local_time, offset)
    ).try_cast("timestamp")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(
    timestamp: Column, width: timedelta, origin: Instant = EPOCH
) -> Column:
    """Return the index of the period ``[start, start + width)`` that contains a timestamp."""
    return floor_div(F.unix_micros(timestamp) - to_micros(origin), width // MICROSECOND)


def ceil_period_index(
    timestamp: Column, width: timedelta, origin: Instant = EPOCH
) -> Column:
    """Return the index of the first period that starts at or after a timestamp."""
    return period_index(timestamp, width, to_utc(origin) + MICROSECOND) + 1


def period_start(index: Column, width: timedelta, origin: Instant = EPOCH) -> Column:
    """Return the start timestamp of a period, given its :func:`period_index`."""
    return F.timestamp_micros(
        index.cast("bigint") * (width // MICROSECOND) + to_micros(origin)
    )


def floor_timestamp(timestamp: Column, width: timedelta) -> Column:
    """Round a timestamp down to the start of its UTC minute, hour or other fixed-width period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width // MICROSECOND)))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / 1e6


def subtract_duration(timestamp: Column, duration: timedelta) -> Column:
    """Subtract a fixed duration, unaffected by DST transitions in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) - duration // MICROSECOND)
