"""Coerce text and JSON to a declared schema using only column expressions.

A missing or null value becomes null without an error, unless its field is non-nullable. An invalid
value sets its top-level column to null and adds the column name to ``errors``, or fails the job in
strict mode.

=========  ======================================================================================
integer    integer text is parsed exactly; fractions are truncated towards zero; overflow is invalid
decimal    decimal or exponent notation, rounded half up; likewise float and double
boolean    false for ``false``, ``f``, ``no``, ``n``, ``0`` and empty text; true for other text
date       ``yyyy-MM-dd``, ``MM/dd/yyyy``, ``dd-MM-yyyy``, ``yyyy/MM/dd`` or an ISO timestamp's date
timestamp  ISO format or ``yyyy-MM-dd HH:mm:ss`` (also with ``/``); a JSON number is epoch seconds
binary     base64, falling back to hexadecimal, then raw bytes; or a JSON array of byte values
struct     a JSON object, with undeclared keys dropped; an empty object becomes null
array      a JSON array; a scalar becomes a single-element array
map        a JSON object whose keys and values are all valid
=========  ======================================================================================
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from millrace.functions import scalars, times
from millrace.functions.documents import Json, parse_document
from millrace.functions.values import bind, column, compute_once, struct_of
from millrace.operators.screening import fail_where

ERRORS = "errors"
_TYPED = "_typed"


def coerce_text(
    df: DataFrame,
    schema: StructType,
    source_map: Column | None = None,
    passthrough_cols: Sequence[Column | str] = (),
    strict: bool = False,
) -> DataFrame:
    """Cast the strings in ``source_map``, or the row's own columns if omitted, to ``schema``."""
    raw_values = {
        name: column(name) if source_map is None else source_map[name]
        for name in schema.names
    }
    values = struct_of(
        **{f.name: try_cast_text(raw_values[f.name], f.dataType) for f in schema}
    )
    is_present = {name: text.isNotNull() for name, text in raw_values.items()}
    errors = _invalid_field_names(_field_errors(schema, F.col(_TYPED), is_present))
    return _select_typed(df, values, errors, passthrough_cols, strict)


def coerce_json(
    df: DataFrame,
    schema: StructType,
    source_col: str,
    passthrough_cols: Sequence[Column | str] = (),
    strict: bool = False,
) -> DataFrame:
    """Cast the JSON objects in ``source_col`` to ``schema``.

    The column may contain JSON strings or parsed variants. If a non-null value is not a JSON
    object, ``source_col`` itself is reported as the error.
    """
    is_parsed = isinstance(df.schema[source_col].dataType, VariantType)
    variant = F.col(source_col) if is_parsed else parse_document(F.col(source_col))
    document = Json("_document")
    errors = F.when(
        F.isnotnull(source_col) & ~document.is_object(), F.lit([source_col])
    ).otherwise(
        _invalid_field_names(_json_field_errors(document, schema, F.col(_TYPED)))
    )
    parsed_df = df.withColumn("_document", variant)
    return _select_typed(
        parsed_df, _cast_fields(document, schema), errors, passthrough_cols, strict
    )


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast text to a scalar type, returning null if the value is invalid."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            truncated = F.when(text.contains("."), scalars.to_long(text))
            return truncated.otherwise(scalars.whole_number(text)).try_cast(data_type)
        case DecimalType():
            return scalars.to_decimal(text, data_type.precision, data_type.scale)
        case FloatType() | DoubleType():
            return scalars.to_double(text).cast(data_type)
        case BooleanType():
            return scalars.truthy(text)
        case DateType():
            return times.any_date(text)
        case TimestampType():
            return times.parse_timestamp(text)
        case BinaryType():
            return scalars.to_bytes(text)
        case VariantType():
            return F.try_parse_json(text)
    raise TypeError(f"text cannot be coerced to {data_type.simpleString()}")


def _try_cast_json(node: Json, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``, returning null if any part of it is invalid."""
    match data_type:
        case StructType():
            return _try_cast_struct(node, data_type)
        case ArrayType():
            wrapped_scalar = F.when(
                ~node.is_null() & ~node.is_container(), F.array(node.variant())
            )
            return _try_cast_array(
                F.coalesce(node.elements(), wrapped_scalar), data_type.elementType
            )
        case MapType():
            return bind(
                node.members(), lambda members: _try_cast_map(members, data_type)
            )
        case BinaryType():
            array_bytes = bind(
                _try_cast_array(node.elements(), IntegerType()), _try_cast_binary
            )
            return F.coalesce(try_cast_text(node.text(), data_type), array_bytes)
        case IntegralType():
            return node.long().try_cast(data_type)
        case TimestampType():
            seconds = F.when(node.kind() == "number", node.decimal(18, 6))
            return F.coalesce(
                try_cast_text(node.text(), data_type), times.from_epoch_seconds(seconds)
            )
        case VariantType():
            return F.try_parse_json(node.json())
    return try_cast_text(node.text(), data_type)


def _cast_fields(node: Json, schema: StructType) -> Column:
    return struct_of(
        **{
            field.name: _try_cast_json(node[field.name], field.dataType)
            for field in schema
        }
    )


def _try_cast_struct(node: Json, schema: StructType) -> Column:
    def null_if_invalid(values: Column) -> Column:
        return F.when(
            ~reduce(or_, _json_field_errors(node, schema, values).values()), values
        )

    return F.when(
        F.size(node.members()) > 0, bind(_cast_fields(node, schema), null_if_invalid)
    )


def _try_cast_map(members: Column, data_type: MapType) -> Column:
    keys = F.transform(
        F.map_keys(members), lambda key: try_cast_text(key, data_type.keyType)
    )
    has_valid_keys = F.size(F.array_distinct(F.array_compact(keys))) == F.size(members)
    values = _try_cast_array(F.map_values(members), data_type.valueType)
    return F.map_from_arrays(F.when(has_valid_keys, keys), values)


def _try_cast_binary(numbers: Column) -> Column:
    in_byte_range = F.forall(numbers, lambda number: number.between(0, 255))
    hex_digits = F.transform(numbers, lambda number: F.format_string("%02x", number))
    return F.when(in_byte_range, F.unhex(F.array_join(hex_digits, "")))


def _try_cast_array(elements: Column, element_type: DataType) -> Column:
    """Cast JSON array elements, returning null if any element that is present fails to cast."""
    present_count = F.size(
        F.filter(elements, lambda element: _is_present(Json(element), element_type))
    )
    return bind(
        F.transform(
            elements, lambda element: _try_cast_json(Json(element), element_type)
        ),
        lambda values: F.when(F.size(F.array_compact(values)) == present_count, values),
    )


def _is_present(node: Json, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return ~node.is_null() & ~F.size(node.members()).eqNullSafe(0)
    return ~node.is_null()


def _json_field_errors(
    node: Json, schema: StructType, values: Column
) -> dict[str, Column]:
    return _field_errors(
        schema, values, {f.name: _is_present(node[f.name], f.dataType) for f in schema}
    )


def _field_errors(
    schema: StructType, values: Column, is_present: Mapping[str, Column]
) -> dict[str, Column]:
    """Flag fields that are null after casting but were present in the input or are non-nullable."""
    return {
        field.name: values[field.name].isNull()
        & (is_present[field.name] if field.nullable else True)
        for field in schema
    }


def _invalid_field_names(error_flags: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(error_flags[name], name) for name in sorted(error_flags)))
    )


def _select_typed(
    df: DataFrame,
    values: Column,
    errors: Column,
    passthrough_cols: Sequence[Column | str],
    strict: bool,
) -> DataFrame:
    values_df = df.select("*", compute_once(**{_TYPED: values}))
    typed_df = values_df.select(*passthrough_cols, f"{_TYPED}.*", errors.alias(ERRORS))
    if not strict:
        return typed_df
    message = F.concat(
        F.lit("values do not fit their type: "), F.array_join(ERRORS, ", ")
    )
    return fail_where(typed_df, F.size(ERRORS) > 0, message)
