"""Extract records from paginated JSON API responses.

Between :func:`unwrap_records` and the store, a row holds the page's columns, its ``position``, the
parsed ``record`` and a reject reason. An unreadable page is propagated as one rejected row, so that
each body is parsed only once and nothing is dropped silently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.documents import Json, parse_document, read_document
from millrace.functions.values import alias_columns
from millrace.operators.changes import latest_per_key
from millrace.operators.screening import RAW_TEXT, REJECT_REASON, reject_nulls
from millrace.sources.tables import read_table

PAGE_ARRIVAL_COLUMNS = ("fetched_at", "page_id")
RECORD_ARRIVAL_COLUMNS = (*PAGE_ARRIVAL_COLUMNS, "position")
UNREADABLE_REASON = "unreadable page"


def read_feed(spark: SparkSession, source_dir: str, *feeds: str) -> DataFrame:
    """Read the landed pages of one or more feeds."""
    return read_table(spark, source_dir, "api_pages").filter(F.col("feed").isin(*feeds))


def unwrap_records(pages_df: DataFrame, *path: str) -> DataFrame:
    """Explode the array at ``path`` in each ``body`` into one row per element.

    A page is unreadable if its body is null, contains malformed JSON or has no array at ``path``.
    """
    records = read_document(
        F.col("body"), lambda document: document.at(*path).elements()
    )
    return explode_records(pages_df, records)


def explode_records(
    pages_df: DataFrame, records: Column, reject_reason: str = UNREADABLE_REASON
) -> DataFrame:
    """Explode ``records`` into rows, emitting one rejected row for each page where it is null."""
    is_unreadable = F.isnull("_records")
    flagged_df = pages_df.withColumn("_records", records).withColumns(
        {
            REJECT_REASON: F.when(is_unreadable, reject_reason),
            RAW_TEXT: F.when(is_unreadable, F.col("body")),
        }
    )
    return explode_nested(flagged_df.drop("body"), F.col("_records"), "position").drop(
        "_records"
    )


def explode_nested(
    records_df: DataFrame,
    children: Column,
    position_column: str,
    child_column: str = "record",
) -> DataFrame:
    """Explode ``children`` with zero-based positions. Rejected rows are kept with a null child."""
    elements = F.when(F.isnull(REJECT_REASON), children).otherwise(F.array(F.lit(None)))
    parent_columns = [column for column in records_df.columns if column != child_column]
    return records_df.select(
        *parent_columns, F.posexplode(elements).alias(position_column, child_column)
    )


def project_records(
    records_df: DataFrame,
    columns: Mapping[str, Column],
    required: Sequence[str] = (),
    keep: Sequence[str] = RECORD_ARRIVAL_COLUMNS,
    raw: Column | None = None,
) -> DataFrame:
    """Project records onto typed ``columns`` and reject those with a null ``required`` column.

    Rejected records retain their raw text: ``raw`` if provided, otherwise the JSON of ``record``.
    """
    if raw is None:
        raw = Json("record").json() if required else F.col(RAW_TEXT)
    typed_df = records_df.select(
        "*", *alias_columns({f"_typed_{name}": expr for name, expr in columns.items()})
    )
    renamed_df = typed_df.drop(*columns).withColumnsRenamed(
        {f"_typed_{name}": name for name in columns}
    )
    rejected_text = F.when(F.isnotnull(REJECT_REASON), F.coalesce(RAW_TEXT, raw))
    return reject_nulls(renamed_df, required).select(
        *keep, *columns, REJECT_REASON, rejected_text.alias(RAW_TEXT)
    )


def parse_readable_pages(pages_df: DataFrame, *path: str) -> DataFrame:
    """Return pages with an array at ``path``, replacing ``body`` with the parsed ``document``."""
    documents = F.array(parse_document(F.col("body")))
    readable_documents = F.filter(
        documents, lambda document: Json(document).at(*path).elements().isNotNull()
    )
    return pages_df.withColumn("document", F.explode(readable_documents)).drop("body")


def latest_readable_pages(pages_df: DataFrame, *path: str) -> DataFrame:
    """Return the latest readable page per resource, for feeds whose pages are full snapshots."""
    return latest_per_key(
        parse_readable_pages(pages_df, *path), ["resource"], PAGE_ARRIVAL_COLUMNS
    )
