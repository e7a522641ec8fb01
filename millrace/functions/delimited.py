"""Parse CSV stored in a column, such as the body of a downloaded report.

Spark's CSV reader assumes one header for all input. Here each body has its own header, and quoted
fields may contain commas, line breaks and doubled quotes. Backslashes are treated literally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import non_empty

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def csv_records(body: Column) -> Column:
    """Split CSV text into non-empty records, header first, stripping any leading BOM."""
    return F.regexp_extract_all(
        F.ltrim(body, F.lit("\ufeff")), F.lit(_RECORD_PATTERN), 0
    )


def csv_cells(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Empty fields become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.transform(raw_fields, lambda field: non_empty(_unquote_field(field)))


def csv_header(record: Column) -> Column:
    """Parse a header record into lowercase column names, replacing spaces with ``_``."""
    return csv_cells(F.translate(F.lower(record), " ", "_"))


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(field, f"^{_QUOTED_FIELD_PATTERN}", 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, f"^{_QUOTED_FIELD_PATTERN}", "")
    return F.when(field.startswith('"'), F.concat(unquoted, suffix)).otherwise(field)
