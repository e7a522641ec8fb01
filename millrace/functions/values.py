"""Column helpers for nested types, row comparison and row hashing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it so dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def struct_of(**fields: Column) -> Column:
    return F.struct(*alias_columns(fields))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once even if referenced repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def compute_once(**columns: Column) -> Column:
    """Wrap columns in a generator so that a ``select`` evaluates them once per row.

    Spark inlines a regular column's expression into every downstream filter that references it
    and evaluates each copy. The optimizer does not inline through a generator.
    """
    return F.inline(F.array(struct_of(**columns)))


def non_empty_list(values: Column) -> Column:
    """Replace an empty array with null."""
    return F.when(F.size(values) > 0, values)


def null_to_empty_array(values: Column) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(values, F.array())


def to_string_map(map_col: Column) -> Column:
    """Cast map values to strings. Null values become empty strings; a null map becomes empty."""
    string_map = F.transform_values(
        map_col, lambda _, v: F.coalesce(v.cast("string"), F.lit(""))
    )
    return F.coalesce(string_map, F.create_map())


def columns_by_kind(
    kind: Column, by_kind: Mapping[str, Mapping[str, Column]]
) -> dict[str, Column]:
    """Merge per-kind column definitions. A column is null for record kinds that do not define it."""
    cases: dict[str, list[Column]] = {}
    for kind_name, columns in by_kind.items():
        for name, value in columns.items():
            cases.setdefault(name, []).append(F.when(kind == kind_name, value))
    return {name: F.coalesce(*values) for name, values in cases.items()}


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Make ``value`` comparable by converting maps to sorted entries and variants to JSON."""
    type_string = data_type.simpleString()
    if "map<" not in type_string and "variant" not in type_string:
        return value
    if isinstance(data_type, MapType):
        values = F.transform_values(
            value, lambda _, v: to_comparable(v, data_type.valueType)
        )
        return F.sort_array(F.map_entries(values))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = {
            field.name: to_comparable(value[field.name], field.dataType)
            for field in data_type
        }
        return F.when(value.isNotNull(), struct_of(**fields))
    return F.to_json(value)


def comparable_row(df: DataFrame, names: Sequence[str]) -> Column:
    """Build a struct of the named columns for null-safe row equality checks."""
    schema = df.schema
    return struct_of(
        **{name: to_comparable(column(name), schema[name].dataType) for name in names}
    )


def row_hash(df: DataFrame, names: Sequence[str] | None = None) -> Column:
    """Compute a SHA-256 hash of each row, independent of column order and map key order."""
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.sha2(
        F.to_json(comparable_row(df, sorted(names or df.columns)), json_options), 256
    )
