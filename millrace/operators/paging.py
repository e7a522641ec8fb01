"""Declarative filters and stable pagination."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from millrace.functions.times import parse_timestamp
from millrace.operators.ordered import OrderedRows, top_n_per_key
from millrace.operators.screening import fail_where, require_columns

# (column, operator, operand). The operand is a string, or a list of strings for ``in``.
Filter = tuple[str, str, str | Sequence[str]]

_COMPARISONS = {
    "eq": operator.eq,
    "ne": lambda value, literal: literal.isNotNull() & ~value.eqNullSafe(literal),
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}


def apply_filters(df: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    """Return rows matching all filters: ``eq``, ``ne``, ``gt``, ``gte``, ``lt``, ``lte``, ``in``.

    Each literal is cast to its column's type and matches nothing if the cast fails. Null values
    match only ``ne``. Literals are constant-folded, so the filters are pushed down to the scan.
    """
    require_columns(df.columns, [name for name, _, _ in filters], "the filtered table")
    schema = df.schema
    for name, op, operand in filters:
        data_type = schema[name].dataType
        if op == "in":
            values = operand.split(",") if isinstance(operand, str) else operand
            df = df.filter(
                F.col(name).isin([_typed_literal(value, data_type) for value in values])
            )
        elif op in _COMPARISONS:
            df = df.filter(
                _COMPARISONS[op](F.col(name), _typed_literal(operand, data_type))
            )
        else:
            raise ValueError(f"unknown filter operator {op!r}")
    return df


def parse_sort_order(names: Sequence[str]) -> list[Column]:
    """Parse ``name`` as ascending with nulls last and ``-name`` as descending with nulls first."""
    return [
        F.desc_nulls_first(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in names
    ]


def offset_page(
    df: DataFrame, order_by: Sequence[str], page: int, page_size: int
) -> DataFrame:
    """Return the given 1-based page, with each row's ``position`` in the overall sort order.

    Keeps only the first ``page`` pages to avoid a full sort. For deep pagination of a large table,
    see :func:`with_page_numbers`.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size count from 1")
    top_n_df = top_n_per_key(
        df, [], parse_sort_order(order_by), page * page_size, "position"
    )
    return top_n_df.filter(F.col("position") > (page - 1) * page_size)


def keyset_page(
    df: DataFrame,
    cursor: str,
    tiebreaker: str,
    page_size: int,
    after: tuple | None = None,
) -> DataFrame:
    """Return the page strictly after the previous page's last ``(cursor, tiebreaker)`` pair."""
    df = _validate_page_keys(df, cursor, tiebreaker)
    if after is not None:
        last_cursor, last_tiebreaker = map(F.lit, after)
        df = df.filter(F.col(cursor) >= last_cursor).filter(
            (F.col(cursor) > last_cursor) | (F.col(tiebreaker) > last_tiebreaker)
        )
    return df.orderBy(cursor, tiebreaker).limit(page_size)


def with_page_numbers(
    df: DataFrame, cursor: str, tiebreaker: str, page_size: int
) -> DataFrame:
    """Add a 1-based ``page_no`` matching the pages that :func:`keyset_page` would return."""
    ordered = OrderedRows.of(
        _validate_page_keys(df, cursor, tiebreaker), [], [cursor, tiebreaker]
    )
    page_no = F.call_function("div", F.col("page_no") - 1, F.lit(page_size)) + 1
    return ordered.with_row_number("page_no").rows.withColumn("page_no", page_no)


def page_bounds(
    df: DataFrame, cursor: str, tiebreaker: str, page_size: int
) -> DataFrame:
    """Return each page's size and ``first`` and ``last`` keys. ``drained`` marks a partial page."""
    page_key = F.struct(cursor, tiebreaker)
    return (
        with_page_numbers(df.select(cursor, tiebreaker), cursor, tiebreaker, page_size)
        .groupBy("page_no")
        .agg(
            F.count("*").alias("row_count"),
            F.min(page_key).alias("first"),
            F.max(page_key).alias("last"),
        )
        .withColumn("drained", F.col("row_count") < page_size)
    )


def _validate_page_keys(df: DataFrame, cursor: str, tiebreaker: str) -> DataFrame:
    non_null_df = df.filter(F.isnotnull(cursor))
    missing_tiebreaker = F.isnotnull(cursor) & F.isnull(tiebreaker)
    return fail_where(
        non_null_df,
        missing_tiebreaker,
        f"a page cannot resume from a null {tiebreaker}",
    )


def _typed_literal(value: str, data_type: DataType) -> Column:
    literal = F.lit(str(value))
    if isinstance(data_type, TimestampType):
        return parse_timestamp(literal)
    return literal.try_cast(data_type)
