"""String helpers for normalizing names, keys and identifiers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches before a capital that follows a lowercase letter or digit, or starts a capitalized word.
_WORD_BOUNDARY_PATTERN = r"(?s)(?<=[a-z0-9])(?=[A-Z])|(?<=.)(?=[A-Z][a-z])"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty_string(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def snake_case(text: Column) -> Column:
    """Convert a string column to snake case.

    ``likelyToReturn`` becomes ``likely_to_return`` and ``NPSScore`` becomes ``nps_score``.
    """
    return F.lower(F.regexp_replace(text, _WORD_BOUNDARY_PATTERN, "_"))


def snake_case_name(name: str) -> str:
    """Convert a column or field name using the same rules as :func:`snake_case`."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", name).lower()


def safe_name(header: Column, position: Column) -> Column:
    """Sanitize a header to ASCII alphanumerics and single underscores; ``_col<position>`` if empty."""
    sanitized = F.btrim(F.regexp_replace(header, "[^A-Za-z0-9]+", "_"), F.lit("_"))
    return F.coalesce(
        non_empty(sanitized), F.concat(F.lit("_col"), position.cast("string"))
    )


def zero_pad(key: Column, width: int) -> Column:
    """Left-pad all-digit keys with zeros, never truncating. Other keys are unchanged."""
    should_pad = key.rlike(rf"^\d{{1,{width}}}\z")
    return F.when(should_pad, F.lpad(key, width, "0")).otherwise(key)


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Split on the first separator. The second part is null if the separator is not found."""
    parts = F.split(text, re.escape(separator), 2)
    return F.get(parts, 0), F.get(parts, 1)
