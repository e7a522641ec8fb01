"""Pre- and post-load data quality checks: key violations, empty columns and JSON schema drift."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from millrace.functions.documents import JSON_STRING_PATTERN, Json, read_document
from millrace.functions.values import (
    bind,
    column,
    to_comparable,
    compute_once,
    null_to_empty_array,
    struct_of,
)
from millrace.operators.screening import fail_where, require_columns

# Skips ahead to the next key or brace in compact JSON and captures it.
_NEXT_KEY_OR_BRACE = (
    rf'\G(?:[^"{{}}]++|{JSON_STRING_PATTERN}(?!:))*+({JSON_STRING_PATTERN}|[{{}}])'
)


def count_key_violations(df: DataFrame, keys: Sequence[str], cursor: str) -> DataFrame:
    """Return one row of counts showing whether the keys and cursor are suitable for a merge.

    ``repeated_keys`` counts keys with multiple rows. ``tied_keys`` counts keys with multiple rows
    at the same cursor value, which the cursor alone cannot order.
    """
    require_columns(df.columns, [*keys, cursor], "the checked table")
    row_count = F.col("_rows")
    per_cursor_df = df.groupBy(*dict.fromkeys([*keys, cursor])).agg(
        F.count("*").alias("_rows")
    )
    per_key_df = per_cursor_df.groupBy(*keys).agg(
        F.sum(row_count).alias("_rows"),
        F.sum(F.when(F.isnull(cursor), row_count)).alias("_null_cursors"),
        F.bool_or(F.isnotnull(cursor) & (row_count > 1)).alias("_is_tied"),
    )
    is_key_complete = ~F.array_contains(F.array(*map(F.isnull, keys)), True)
    return per_key_df.agg(
        F.zeroifnull(F.sum(row_count)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(~is_key_complete, row_count))).alias("null_key_rows"),
        F.zeroifnull(F.sum("_null_cursors")).alias("null_cursor_rows"),
        F.count_if(is_key_complete).alias("distinct_keys"),
        F.count_if(is_key_complete & (row_count > 1)).alias("repeated_keys"),
        F.count_if(is_key_complete & F.col("_is_tied")).alias("tied_keys"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column with its counts and ``never_populated`` and ``is_varying`` flags.

    A column varies if its minimum and maximum differ, so this needs one pass and no distinct count.
    """
    profiles = []
    for field in df.schema:
        value = to_comparable(column(field.name), field.dataType)
        profiles.append(
            struct_of(
                column_name=F.lit(field.name),
                row_count=F.count("*"),
                filled_count=F.count(value),
                never_populated=F.count(value) == 0,
                is_varying=~F.min(value).eqNullSafe(F.max(value)),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def flag_ignored_filter(
    responses_df: DataFrame, cursors: Column, since_col: str, strict: bool = False
) -> DataFrame:
    """Flag responses that contain timestamped records, but none newer than ``since_col``.

    This indicates that the server ignores the incremental filter, so a sync would re-read the same
    data indefinitely. ``cursors`` is the array of record timestamps in a response.
    """
    timestamps = F.col("_dated")
    newer_count = F.size(F.filter(timestamps, lambda cursor: cursor > F.col(since_col)))
    timestamps_df = responses_df.select(
        "*", compute_once(_dated=null_to_empty_array(F.array_compact(cursors)))
    )
    counts_df = timestamps_df.withColumns(
        {
            "dated_count": F.size(timestamps).cast("bigint"),
            "newer_count": newer_count.cast("bigint"),
        }
    )
    is_ignored = (F.col("dated_count") > 0) & (F.col("newer_count") == 0)
    flagged_df = counts_df.drop("_dated").withColumn("filter_ignored", is_ignored)
    if strict:
        return fail_where(
            flagged_df, is_ignored, f"the server ignored the {since_col} filter"
        )
    return flagged_df


def detect_schema_drift(
    df: DataFrame, json_col: str, schema: StructType, seen_at_col: str
) -> DataFrame:
    """Find key paths in the JSON objects of ``json_col`` that are not declared in ``schema``.

    Arrays do not add a path segment, and a declared map accepts any key directly under it. Only the
    paths are shuffled, after partial aggregation in each task.
    """

    def to_compact_json(document: Json) -> Column:
        return F.when(document.is_object(), document.cast("string"))

    tokens = F.regexp_extract_all(
        read_document(F.col(json_col), to_compact_json), F.lit(_NEXT_KEY_OR_BRACE)
    )
    return (
        df.select(
            seen_at_col, F.explode(_find_undeclared_paths(tokens, schema)).alias("path")
        )
        .groupBy("path")
        .agg(
            F.count("*").alias("row_count"),
            F.min(seen_at_col).alias("first_seen"),
            F.max(seen_at_col).alias("last_seen"),
        )
    )


def diff_json_schemas(
    df: DataFrame, keys: Sequence[str], json_col: str, is_new: Column
) -> DataFrame:
    """Find top-level JSON fields whose types differ between the old and new rows of each group.

    ``change`` is ``added``, ``removed`` or ``retyped``. Null values have no type.
    """

    def collect_types(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("_kind"))))

    members = F.explode(read_document(F.col(json_col), Json.members)).alias(
        "field", "_value"
    )
    old_types = F.col("old_types")
    new_types = F.col("new_types")
    change = (
        F.when(F.size(old_types) == 0, "added")
        .when(F.size(new_types) == 0, "removed")
        .otherwise("retyped")
    )
    return (
        df.select(*keys, is_new.alias("_is_new"), members)
        .withColumn("_kind", Json("_value").kind())
        .groupBy(*keys, "field")
        .agg(
            collect_types(~F.col("_is_new")).alias("old_types"),
            collect_types(F.col("_is_new")).alias("new_types"),
        )
        .filter(old_types != new_types)
        .select(*keys, "field", change.alias("change"), old_types, new_types)
    )


def _find_undeclared_paths(tokens: Column, schema: StructType) -> Column:
    """Find undeclared paths from key and brace tokens, using a stack to handle any nesting depth.

    Each stack frame holds a key's path and the ID of its declared type, or null if undeclared.
    """
    type_ids: dict[DataType, int] = {schema: 0}
    transitions = [
        (
            type_ids.setdefault(parent_type, len(type_ids)),
            name,
            type_ids.setdefault(child_type, len(type_ids)),
        )
        for parent_type, name, child_type in _iter_declared_fields(schema)
    ]

    def process_key(state: Column, key: Column) -> Column:
        parent = state["open"][0]
        type_id = F.lit(None).cast("int")
        for parent_id, name, child_id in transitions:
            key_matches = F.lit(True) if name is None else key == name
            type_id = F.when(
                (parent["declared"] == parent_id) & key_matches, child_id
            ).otherwise(type_id)
        path = F.concat_ws(".", parent["path"], key)
        undeclared = F.when(
            type_id.isNull(), F.array_union(state["found"], F.array(path))
        )
        frame = struct_of(path=path, declared=type_id)
        return struct_of(
            open=state["open"], last=frame, found=undeclared.otherwise(state["found"])
        )

    def process_token(state: Column, token: Column) -> Column:
        stack = state["open"]
        frame = state["last"]
        undeclared = state["found"]
        push_state = struct_of(
            open=F.array_prepend(stack, frame), last=frame, found=undeclared
        )
        pop_state = struct_of(
            open=F.slice(stack, 2, F.size(stack)), last=stack[0], found=undeclared
        )
        key = F.when(token.contains("\\"), F.try_parse_json(token).cast("string"))
        key_state = bind(
            key.otherwise(F.btrim(token, F.lit('"'))),
            lambda name: process_key(state, name),
        )
        return (
            F.when(token == "{", push_state)
            .when(token == "}", pop_state)
            .otherwise(key_state)
        )

    root = struct_of(path=F.lit(None).cast("string"), declared=F.lit(0))
    initial_state = struct_of(
        open=F.array(root), last=root, found=F.array().cast("array<string>")
    )
    return F.aggregate(tokens, initial_state, process_token)["found"]


def _iter_declared_fields(
    parent_type: DataType,
) -> Iterator[tuple[DataType, str | None, DataType]]:
    """Recursively yield ``(parent_type, name, child_type)``. ``name`` is ``None`` for map keys."""
    members = []
    if isinstance(parent_type, StructType):
        members = [(field.name, field.dataType) for field in parent_type]
    elif isinstance(parent_type, MapType):
        members = [(None, parent_type.valueType)]
    for name, child_type in members:
        while isinstance(child_type, ArrayType):
            child_type = child_type.elementType
        yield parent_type, name, child_type
        yield from _iter_declared_fields(child_type)
