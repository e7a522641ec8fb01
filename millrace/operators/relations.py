"""Ingestion joins for parent-child hierarchies, watchlists and relationships.

None of these joins force a broadcast. Spark broadcasts a side that it measures to be small, and
otherwise splits skewed partitions adaptively.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import non_empty, strip, zero_pad
from millrace.functions.times import instant
from millrace.functions.values import null_to_empty_array
from millrace.instants import Instant
from millrace.workspace import materialize


class EmptyWatchlistError(ValueError):
    """Raised for an empty watchlist, which would otherwise wipe a snapshot table."""


@dataclass(frozen=True)
class PathLevel:
    """One level of a hierarchy, with its own ``keys`` and ``parent_keys`` referencing its parent."""

    name: str
    rows: DataFrame
    keys: Sequence[str] = ()
    parent_keys: Sequence[str] = ()


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate with one row per key, handling key skew.

    Spark cannot split a skewed partition if the other side comes directly from an aggregation on
    the same keys. Once materialized, the summary is broadcast if small and skew-joined otherwise.
    """
    return df.join(materialize(summary_df), list(keys), how)


def join_children(
    parents_df: DataFrame, children_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the children of the given parents, with the parent's columns added."""
    return children_df.join(parents_df, list(keys))


def fetch_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi-join on all columns of ``ids_df``. Duplicate IDs do not produce duplicate rows."""
    return join_summary(df, ids_df.distinct(), ids_df.columns, "left_semi")


def join_ancestors(
    levels: Sequence[PathLevel], exclude: Collection[str] = ()
) -> DataFrame:
    """Return the leaf rows that have a complete ancestor chain, with all ancestor keys added.

    Each key is added as ``<level>_<key>``, prefixed with underscores as needed to avoid name
    collisions. ``exclude`` lists added columns to omit; ``"*"`` omits all of them.
    """
    *ancestors, leaf = levels
    exclude = {exclude} if isinstance(exclude, str) else set(exclude)
    ancestor_cols: list[str] = []
    joined_df = levels[0].rows
    for parent, child in zip(ancestors, levels[1:]):
        inherited_cols = list(ancestor_cols)
        for key in parent.keys:
            ancestor_cols.append(
                _unique_name(
                    f"{parent.name}_{key}", {*leaf.rows.columns, *ancestor_cols}
                )
            )
        alias_to_key = dict(zip(ancestor_cols[len(inherited_cols) :], parent.keys))
        keys_df = joined_df.select(
            *(f"`_key.{name}`" for name in inherited_cols),
            *(F.col(key).alias(f"_key.{name}") for name, key in alias_to_key.items()),
        )
        join_keys = zip(alias_to_key, child.parent_keys, strict=True)
        joined_df = keys_df.join(
            child.rows, [F.col(f"`_key.{pk}`") == F.col(fk) for pk, fk in join_keys]
        )
    included_cols = [name for name in ancestor_cols if not {name, "*"} & exclude]
    return joined_df.select(
        *(F.col(f"`_key.{n}`").alias(n) for n in included_cols), *leaf.rows.columns
    )


def normalize_watchlist_key(raw_key: Column, width: int) -> Column:
    """Trim a manually entered key, converting blanks to null and zero-padding numeric keys."""
    return zero_pad(non_empty(strip(raw_key)), width)


def watchlist(entries_df: DataFrame, key: str, width: int) -> DataFrame:
    """Normalize manually entered keys with :func:`normalize_watchlist_key` and deduplicate them."""
    normalized_key = normalize_watchlist_key(F.col(key), width)
    keys_df = materialize(
        entries_df.select(normalized_key.alias(key)).dropna().distinct()
    )
    if keys_df.isEmpty():
        raise EmptyWatchlistError(f"the watchlist names no {key}")
    return keys_df


def filter_overlapping(
    intervals_df: DataFrame,
    start_col: str,
    end_col: str,
    range_start: Instant,
    range_end: Instant,
) -> DataFrame:
    """Return intervals that overlap the range, bounds excluded. A null end means open-ended."""
    ends_after_start = F.isnull(end_col) | (F.col(end_col) > instant(range_start))
    return intervals_df.filter(
        (F.col(start_col) < instant(range_end)) & ends_after_start
    )


def explode_relationships(
    df: DataFrame, primary_col: str, referenced_col: str, target_col: str
) -> DataFrame:
    """Explode each row's distinct, non-empty links into ``target_col`` and ``relationship_type``."""
    targets = F.array_union(
        F.array(primary_col), null_to_empty_array(F.col(referenced_col))
    )
    relationship = F.when(F.col(target_col) == F.col(primary_col), "primary").otherwise(
        "referenced"
    )
    return (
        df.withColumn(target_col, F.explode(targets))
        .filter(F.col(target_col) != "")
        .withColumn("relationship_type", relationship)
        .drop(primary_col, referenced_col)
    )


def build_junction_table(
    df: DataFrame, parent_col: str, related_ids: Column
) -> DataFrame:
    """Explode to one row per distinct ``related_id``, with ``junction_id`` = ``<parent>_<id>``."""
    exploded_df = df.withColumn("related_id", F.explode(F.array_distinct(related_ids)))
    return exploded_df.withColumn(
        "junction_id", F.concat_ws("_", parent_col, "related_id")
    )


def _unique_name(name: str, existing_names: Collection[str]) -> str:
    return _unique_name(f"_{name}", existing_names) if name in existing_names else name
