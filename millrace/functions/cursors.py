"""Compare string cursors by value rather than lexicographically.

``2025-03-01T06:00:00+05:30`` is earlier than ``2025-03-01T01:00:00Z`` and ``999`` is less than
``1000``, although the strings sort the other way. A lexicographic watermark would skip rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.scalars import PLAIN_NUMBER_PATTERN
from millrace.functions.times import iso_timestamp
from millrace.functions.values import struct_of


def cursor_sort_key(cursor: Column) -> Column:
    """Build a ``(family, major, minor)`` struct that orders cursors by value within a family.

    The family is ``time``, ``number`` or ``text``. Full precision is preserved, even beyond
    microseconds or 38 digits, and equivalent representations of a value get the same key.
    """
    timestamp = iso_timestamp(cursor)
    sub_micro_digits = F.rtrim(F.regexp_extract(cursor, r"\.\d{6}(\d+)", 1), F.lit("0"))
    return (
        F.when(
            timestamp.isNotNull(),
            _key("time", F.unix_micros(timestamp), sub_micro_digits),
        )
        .when(cursor.rlike(rf"^{PLAIN_NUMBER_PATTERN}\z"), _numeric_sort_key(cursor))
        .when(cursor.isNotNull(), _key("text", F.lit(0), cursor))
    )


def is_newer(cursor: Column, watermark: Column) -> Column:
    """Check if a cursor is past the watermark. Incomparable ones count as newer and are re-read."""
    return ~is_at_or_before(cursor, watermark)


def is_at_or_before(cursor: Column, watermark: Column) -> Column:
    """Check if a cursor is at or before the watermark; false for nulls or different families."""
    key = cursor_sort_key(cursor)
    watermark_key = cursor_sort_key(watermark)
    return F.coalesce(
        (key["family"] == watermark_key["family"]) & (key <= watermark_key),
        F.lit(False),
    )


def is_same_cursor(cursor: Column, other: Column) -> Column:
    """Check if two cursors represent the same value, using null-safe equality."""
    return cursor_sort_key(cursor).eqNullSafe(cursor_sort_key(other))


def _key(family: str, major: Column, minor: Column) -> Column:
    return struct_of(family=F.lit(family), major=major.cast("bigint"), minor=minor)


def _numeric_sort_key(cursor: Column) -> Column:
    """Build a key that sorts by integer digit count, then by digits; reversed for negatives."""
    integer_part = F.regexp_extract(cursor, r"^[+-]?0*(\d*)", 1)
    digits = F.concat(
        integer_part, F.rtrim(F.regexp_extract(cursor, r"\.(\d*)", 1), F.lit("0"))
    )
    magnitude = F.length(integer_part) + 1
    # The trailing '~' sorts after every digit, so that -1.5 is greater than -1.55.
    complement = F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))
    return F.when(
        cursor.startswith("-") & (digits != ""), _key("number", -magnitude, complement)
    ).otherwise(_key("number", magnitude, digits))
