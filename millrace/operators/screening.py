"""Validation helpers that reject invalid rows or fail the run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_REASON = "reject_reason"
# The text that a rejected row was parsed from; null on accepted rows.
RAW_TEXT = "raw_text"


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the reject reason on rows matching ``condition``, preserving any existing reason."""
    return _with_reject_reasons(df, [F.when(condition, reason)])


def reject_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set the reject reason on rows with a null in any of ``columns``."""
    return _with_reject_reasons(
        df, [F.when(F.isnull(name), f"no valid {name}") for name in columns]
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows without a reject reason, dropping the validation columns."""
    return df.filter(F.isnull(REJECT_REASON)).drop(REJECT_REASON, RAW_TEXT)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a reject reason."""
    return df.filter(F.isnotnull(REJECT_REASON))


def fail_where(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Fail any job that evaluates a matching row. Uses a filter so the check is never pruned."""
    return df.filter(
        F.when(condition, F.raise_error(message).cast("boolean")).otherwise(True)
    )


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_label: str
) -> None:
    """Fail fast with ``ValueError`` if any required columns are missing."""
    if missing := sorted(set(required) - set(columns)):
        raise ValueError(f"{table_label} has no column {', '.join(missing)}")


def _with_reject_reasons(df: DataFrame, reasons: list[Column]) -> DataFrame:
    prior_reason = (
        F.col(REJECT_REASON)
        if REJECT_REASON in df.columns
        else F.lit(None).cast("string")
    )
    return df.withColumn(REJECT_REASON, F.coalesce(prior_reason, *reasons))
