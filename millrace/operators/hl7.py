"""Split HL7 v2 files into messages and segments.

Messages and segments are numbered by array position, so no shuffle is needed: each file is parsed
by the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import hl7
from millrace.functions.text import WHITESPACE, strip
from millrace.functions.values import compute_once, struct_of
from millrace.operators.screening import reject_where

_BLANK = rf"[{WHITESPACE}&&[^\r\n]]*+"
_ENVELOPE = r"(?i:FHS|BHS|BTS|FTS)[^\r\n]*+"
# Matches a line break and any blank or batch envelope lines that follow it.
_LINE_BREAK = rf"[\r\n](?:(?:{_ENVELOPE}|{_BLANK})(?:[\r\n]|\z))*+"
_HAS_MESSAGE = rf"(?:\A{_BLANK}|[\r\n])(?i:MSH)[^\r\n]"

# MSH header fields that are propagated to every segment of a message.
_HEADER_FIELDS = {
    "message_timestamp": 7,
    "message_type": 9,
    "message_id": 10,
    "hl7_version": 12,
}


def validate_files(files: DataFrame) -> DataFrame:
    """Set a reject reason on files whose ``text`` is null or contains no HL7 message."""
    checked_df = reject_where(files, F.isnull("text"), "no readable text")
    return reject_where(checked_df, ~F.col("text").rlike(_HAS_MESSAGE), "no message")


def split_messages(files: DataFrame) -> DataFrame:
    """Split each file's ``text`` into one row per message, regardless of line ending style.

    Blank lines, batch envelopes and lines before the first MSH are dropped. Adds ``message_no``
    (position in the file), ``lines``, ``separators`` and their ``patterns``, and the header fields
    ``message_timestamp``, ``message_type``, ``message_id`` and ``hl7_version``.
    """
    normalized_text = F.regexp_replace(strip(F.col("text")), _LINE_BREAK, "\r")
    candidates = F.transform(F.split(normalized_text, "\r(?=(?i)MSH)"), strip)
    messages = F.filter(candidates, lambda candidate: candidate.rlike("(?i)^MSH[^\r]"))
    header = F.substring_index("message", "\r", 1)
    header_exprs = {
        name: hl7.field(field_no, "_header")
        for name, field_no in _HEADER_FIELDS.items()
    }
    return (
        files.select("*", F.posexplode(messages).alias("message_no", "message"))
        .withColumn("separators", hl7.parse_separators(header))
        .withColumn("patterns", hl7.separator_patterns())
        .select(
            "*",
            compute_once(
                _header=hl7.header_fields(header), lines=F.split("message", "\r")
            ),
        )
        .withColumns({"message_no": F.col("message_no") + 1, **header_exprs})
        .drop("text", "message", "_header")
    )


def explode_segments(messages: DataFrame) -> DataFrame:
    """Explode each message into rows of ``segment_no``, ``segment_type`` and ``raw_segment``."""
    segments = _explode_with_position(
        messages, F.col("lines"), "segment_no", "raw_segment"
    )
    return segments.withColumn("segment_type", hl7.segment_name(F.col("raw_segment")))


def extract_segments(messages: DataFrame, segment_type: str) -> DataFrame:
    """Extract segments of one type, with their ``occurrence`` in the message and ``fields``."""
    matching_lines = _filter_by_segment_type(F.col("lines"), segment_type)
    return with_fields(
        _explode_with_position(messages, matching_lines, "occurrence", "raw_segment"),
        segment_type,
    )


def with_fields(segments: DataFrame, segment_type: str) -> DataFrame:
    """Split ``raw_segment`` into ``fields`` for segments of a single type."""
    split_fields = hl7.header_fields if segment_type == "MSH" else hl7.segment_fields
    return segments.withColumn("fields", split_fields(F.col("raw_segment")))


def first_segment(segment_type: str) -> Column:
    """Return the fields of a message's first segment of the given type."""
    return hl7.segment_fields(
        F.get(_filter_by_segment_type(F.col("lines"), segment_type), 0)
    )


def extract_segments_with_parent(
    messages: DataFrame, segment_type: str, parent_type: str
) -> DataFrame:
    """Extract segments like :func:`extract_segments`, adding their ``parent_fields``.

    A segment's parent is the nearest preceding segment of type ``parent_type``.
    """

    def prepend_delimiter(line: Column) -> Column:
        return F.concat(
            F.when(hl7.segment_name(line) == parent_type, "\n").otherwise("\r"), line
        )

    def pair_with_parent(group: Column) -> Column:
        parent = F.substring_index(group, "\r", 1)
        child_lines = _filter_by_segment_type(F.split(group, "\r"), segment_type)
        return F.transform(
            child_lines, lambda line: struct_of(parent=parent, line=line)
        )

    # Each group starts with its parent segment, or an empty line if it precedes the first parent.
    groups = F.split(F.array_join(F.transform("lines", prepend_delimiter), ""), "\n")
    pairs = _explode_with_position(
        messages,
        F.flatten(F.transform(groups, pair_with_parent)),
        "occurrence",
        "_pair",
    )
    field_exprs = {
        "fields": hl7.segment_fields(F.col("_pair.line")),
        "parent_fields": hl7.segment_fields(F.col("_pair.parent")),
    }
    return pairs.withColumns(field_exprs).drop("_pair")


def _filter_by_segment_type(lines: Column, segment_type: str) -> Column:
    return F.filter(lines, lambda line: hl7.segment_name(line) == segment_type)


def _explode_with_position(
    messages: DataFrame, elements: Column, position_col: str, value_col: str
) -> DataFrame:
    exploded_df = messages.select(
        "*", F.posexplode(elements).alias(position_col, value_col)
    )
    return exploded_df.withColumn(position_col, F.col(position_col) + 1).drop("lines")
