"""Parse numbers, booleans and bytes from strings. Invalid input returns null instead of raising.

Exponents longer than four digits are invalid. For decimals, so are exponents that imply more than
38 integer digits. Both limits apply even when the value would be zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with an optional sign and decimal point.
PLAIN_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"

# Spark's casts also accept 'NaN', '1d' and hexadecimal floats, which no source intends as numbers.
_NUMBER_PATTERN = rf"^\s*{PLAIN_NUMBER_PATTERN}(?:[eE][+-]?\d{{1,4}})?\s*\z"
_NUMBER_PARTS_PATTERN = r"^\s*([+-]?)(\d*)\.?(\d*)[eE]?([+-]?\d*)"
_INTEGER_PATTERN = r"^\s*[+-]?\d++\s*\z"

# Accepted boolean strings, matched against lowercased input.
TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")


def to_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse decimal or scientific notation as a decimal, rounding half up."""
    return F.when(text.rlike(_NUMBER_PATTERN), text).try_cast(
        f"decimal({precision},{scale})"
    )


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def to_long(text: Column) -> Column:
    """Parse a number as a long, truncating towards zero. Exact over the full range of a long.

    Truncation is done on the string because casting to a decimal would round the value first.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, n) for n in range(1, 5)
    )
    integer_length = F.length(integer_part) + F.coalesce(
        exponent.try_cast("int"), F.lit(0)
    )
    truncated = F.concat(
        sign, F.lit("0"), F.rpad(F.concat(integer_part, fraction), integer_length, "0")
    )
    return F.coalesce(
        whole_number(text),
        F.when(text.rlike(_NUMBER_PATTERN), truncated).try_cast("bigint"),
    )


def whole_number(text: Column) -> Column:
    """Parse an integer string as a long; null if it has a decimal point or exponent."""
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def plain_number(text: Column) -> Column:
    """Parse a double, accepting only digits with an optional sign and decimal point."""
    return F.when(text.rlike(rf"^{PLAIN_NUMBER_PATTERN}\z"), text).try_cast("double")


def to_boolean(text: Column, default: bool | None = None) -> Column:
    """Parse a boolean, ignoring case and surrounding spaces; return ``default`` if unrecognized."""
    normalized = F.lower(F.trim(text))
    return (
        F.when(normalized.isin(*TRUE_STRINGS), True)
        .when(normalized.isin(*FALSE_STRINGS), False)
        .otherwise(default)
    )


def truthy(text: Column) -> Column:
    """Return false for empty strings and ``FALSE_STRINGS`` (ignoring case), true for the rest."""
    return ~F.lower(text).isin("", *FALSE_STRINGS)


def to_bytes(text: Column) -> Column:
    """Decode a string as Base64, falling back to hexadecimal and then to its UTF-8 bytes."""
    return F.coalesce(
        F.try_to_binary(text, F.lit("base64")),
        F.try_to_binary(text, F.lit("hex")),
        text.cast("binary"),
    )
