"""Parse fields, repetitions and components from HL7 v2 segments.

Each message declares its own separators, so these expressions read them from the ``separators``
and ``patterns`` columns (see :func:`millrace.operators.hl7.split_messages`). Positions are
1-based, and missing or empty values are null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import non_empty, strip
from millrace.functions.values import non_empty_list, struct_of

# Escape letter for each separator, in MSH declaration order.
_ESCAPE_LETTERS = {
    "field": "F",
    "component": "S",
    "repetition": "R",
    "escape": "E",
    "subcomponent": "T",
}
_DEFAULT_ENCODING_CHARS = "^~\\&"
_SENTINEL = "\ufdd0"


def parse_separators(header: Column) -> Column:
    """Parse the five separators from an MSH segment, defaulting the last four if it is too short."""
    separators = F.when(F.length(header) >= 8, F.substring(header, 4, 5)).otherwise(
        F.concat(F.substring(header, 4, 1), F.lit(_DEFAULT_ENCODING_CHARS))
    )
    return struct_of(
        **{
            name: F.substring(separators, pos, 1)
            for pos, name in enumerate(_ESCAPE_LETTERS, 1)
        }
    )


def separator_patterns() -> Column:
    """Return the row's separators as escaped regex patterns.

    A single letter or escaped symbol uses Java's split fast path, avoiding per-row compilation.
    """
    patterns = {
        level: F.regexp_replace(separator(level), "[^0-9A-Za-z]", r"\\$0")
        for level in _ESCAPE_LETTERS
    }
    return struct_of(**patterns)


def separator(level: str) -> Column:
    """Return the row's separator character for ``level``.

    Valid levels are ``field``, ``component``, ``repetition``, ``escape`` and ``subcomponent``.
    """
    return F.col(f"separators.{level}")


def split_at(text: Column, level: str) -> Column:
    """Split on the row's ``field``, ``repetition``, ``component`` or ``subcomponent`` separator."""
    return F.split(text, F.col(f"patterns.{level}"))


def piece(text: Column, level: str, position: int = 1) -> Column:
    """Return the raw repetition, component or subcomponent of ``text`` at ``position``."""
    if position == 1:
        return non_empty(_before(text, level))
    return non_empty(F.get(split_at(text, level), position - 1))


def segment_name(line: Column) -> Column:
    """Return the text before the first field separator, trimmed and uppercased."""
    return F.upper(strip(_before(line, "field")))


def segment_fields(line: Column) -> Column:
    """Split a segment into its name followed by its fields, so that index ``n`` is field ``n``."""
    return split_at(line, "field")


def header_fields(line: Column) -> Column:
    """Like :func:`segment_fields`, but for MSH, whose first field is the field separator itself."""
    return F.array_insert(segment_fields(line), 2, separator("field"))


def field(position: int, fields: Column | str = "fields") -> Column:
    """Return a raw field, including its separators and escape sequences."""
    return non_empty(F.get(fields, position))


def component(value: Column, position: int = 1) -> Column:
    """Return a raw component from a field's first repetition."""
    return piece(_before(value, "repetition"), "component", position)


def parse_repetitions(
    value: Column, parse: Callable[[Column], Column] | None = None
) -> Column:
    """Return a field's non-empty repetitions, mapped with ``parse`` if given; null if none."""
    repetitions = non_empty_list(F.array_remove(split_at(value, "repetition"), ""))
    return (
        F.transform(repetitions, lambda repetition: parse(repetition))
        if parse
        else repetitions
    )


def unescape(text: Column) -> Column:
    r"""Decode ``\F\ \S\ \R\ \E\ \T\`` and remove the highlight markers ``\H\ \N\``.

    Other escape sequences are left unchanged. All escapes are matched in a single pass before
    decoding, so that a decoded escape character cannot start another escape sequence.
    """
    pattern = F.concat("patterns.escape", F.lit("([FSRETHN])"), "patterns.escape")
    decoded = F.regexp_replace(
        F.regexp_replace(text, pattern, f"{_SENTINEL}$1"), f"{_SENTINEL}[HN]", ""
    )
    for level, letter in _ESCAPE_LETTERS.items():
        decoded = F.replace(decoded, F.lit(_SENTINEL + letter), separator(level))
    return F.when(text.contains(separator("escape")), non_empty(decoded)).otherwise(
        text
    )


def _before(text: Column, level: str) -> Column:
    return F.call_function("substring_index", text, separator(level), F.lit(1))
