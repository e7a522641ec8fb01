"""Reshape DataFrames: explode collections, flatten structs, and normalize names and nulls."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from millrace.functions.text import non_empty, snake_case_name
from millrace.functions.values import column, struct_of
from millrace.operators.screening import require_columns


def explode_children(
    df: DataFrame,
    array_col: str,
    parent_cols: Sequence[Column | str],
    element_col: str = "child",
) -> DataFrame:
    """Return one row per non-null array element, with its ``position`` and ``parent_cols``."""
    elements = F.posexplode(array_col).alias("position", element_col)
    return df.select(*parent_cols, elements).filter(F.isnotnull(element_col))


def map_to_rows(df: DataFrame, map_col: str, key_col: str, value_col: str) -> DataFrame:
    """Explode a map into one row per entry, dropping entries with null values."""
    exploded_df = df.select("*", F.explode(map_col).alias(key_col, value_col))
    return exploded_df.drop(map_col).filter(F.isnotnull(value_col))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns named ``<struct>_<field>``."""

    def flatten_column(
        value: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten_column(
                    value[field.name], f"{name}_{field.name}", field.dataType
                )
        else:
            yield value.alias(name)

    leaf_groups = (
        flatten_column(column(field.name), field.name, field.dataType)
        for field in df.schema
    )
    return df.select(*(leaf for group in leaf_groups for leaf in group))


def nested_to_json(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Serialize the given nested columns (all by default) to JSON. Scalars are left unchanged."""
    nested_types = (StructType, ArrayType, MapType, VariantType)
    return df.withColumns(
        {
            field.name: F.to_json(column(field.name), {"ignoreNullFields": "false"})
            for field in df.schema
            if isinstance(field.dataType, nested_types)
            and (columns is None or field.name in columns)
        }
    )


def empty_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Recursively replace empty strings, empty maps and all-null structs with null."""
    schema = df.schema
    return df.withColumns(
        {c: _nullify_empty_values(column(c), schema[c].dataType) for c in columns}
    )


def rename_to_snake_case(df: DataFrame) -> DataFrame:
    """Rename all columns and nested fields to snake case."""
    pairs = zip(df.columns, _to_snake_case_schema(df.schema))
    return df.select(
        *(column(old).cast(new.dataType).alias(new.name) for old, new in pairs)
    )


def align_to_schema(
    df: DataFrame, schema: StructType, never_pad: Sequence[str] = ()
) -> DataFrame:
    """Select the schema's columns, adding missing ones as null. ``never_pad`` columns must exist."""
    require_columns(df.columns, never_pad, "the source")
    missing_fields = [field for field in schema if field.name not in df.columns]
    padded_df = df.withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
    )
    return padded_df.select(*map(column, schema.names))


def add_ingestion_metadata(df: DataFrame, job: str, **constants: object) -> DataFrame:
    """Add audit columns for the ingestion time and job name, plus any extra constant columns."""
    audit_cols = {"_ingested_at": F.current_timestamp(), "_ingested_by": F.lit(job)}
    return df.withColumns(
        {**audit_cols, **{name: F.lit(value) for name, value in constants.items()}}
    )


def _nullify_empty_values(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return non_empty(value)
        case ArrayType(elementType=element_type):
            return F.transform(
                value, lambda element: _nullify_empty_values(element, element_type)
            )
        case MapType(valueType=value_type):
            cleaned = F.transform_values(
                value, lambda _, v: _nullify_empty_values(v, value_type)
            )
            return F.when(F.size(value) > 0, cleaned)
        case StructType():
            fields = {
                f.name: _nullify_empty_values(value[f.name], f.dataType)
                for f in data_type
            }
            has_non_null_field = F.array_contains(
                F.array(*map(F.isnotnull, fields.values())), True
            )
            return F.when(has_non_null_field, struct_of(**fields))
    return value


def _to_snake_case_schema(data_type: DataType) -> DataType:
    match data_type:
        case ArrayType():
            return ArrayType(_to_snake_case_schema(data_type.elementType))
        case MapType():
            return MapType(
                data_type.keyType, _to_snake_case_schema(data_type.valueType)
            )
        case StructType():
            fields = (
                (snake_case_name(f.name), _to_snake_case_schema(f.dataType))
                for f in data_type
            )
            return StructType([StructField(*field) for field in fields])
    return data_type
