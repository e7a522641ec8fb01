"""Build Spark schemas from the field types declared in source metadata."""

from __future__ import annotations

from collections.abc import Mapping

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
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# A type name, or a mapping with the name under "type" plus its facets: "precision" and "scale",
# "items" for an array, "fields" for a struct, and "required".
TypeDeclaration = str | Mapping

_MAX_PRECISION = 38
_DEFAULT_SCALE = 18

_LOOKUP_TYPE = (
    StructType().add("id", "string").add("name", "string").add("email", "string")
)
_GEO_POINT_TYPE = StructType().add("latitude", "double").add("longitude", "double")

# Lowercase type names from OData, CRM and analytics APIs, without "Edm." or "TYPE_" prefixes.
_NAMES_BY_TYPE = (
    (BooleanType(), ("bool", "boolean")),
    (IntegerType(), ("byte", "sbyte", "int16", "int32")),
    (LongType(), ("int", "integer", "int64", "long", "bigint", "number")),
    (FloatType(), ("single",)),
    (DoubleType(), ("float", "double", "currency", "percent", "seconds")),
    (DateType(), ("date",)),
    (TimestampType(), ("datetime", "date-time", "datetimeoffset", "timestamp")),
    (BinaryType(), ("binary",)),
    (ArrayType(StringType()), ("multiselectpicklist",)),
    (_LOOKUP_TYPE, ("lookup", "ownerlookup")),
    (ArrayType(_LOOKUP_TYPE), ("multiselectlookup",)),
    (_GEO_POINT_TYPE, ("geopoint",)),
)
_TYPES = {name: data_type for data_type, names in _NAMES_BY_TYPE for name in names}


def build_declared_schema(fields: Mapping[str, TypeDeclaration]) -> StructType:
    """Build a schema from field declarations. Unknown types fall back to string."""
    schema = StructType()
    for name, declaration in fields.items():
        required = isinstance(declaration, Mapping) and declaration.get(
            "required", False
        )
        schema.add(name, _resolve_data_type(declaration), nullable=not required)
    return schema


def _resolve_data_type(declaration: TypeDeclaration) -> DataType:
    facets = {"type": declaration} if isinstance(declaration, str) else declaration
    type_name = facets["type"].lower().removeprefix("edm.").removeprefix("type_")
    if type_name == "array":
        return ArrayType(_resolve_data_type(facets.get("items", "string")))
    if type_name == "struct":
        return build_declared_schema(facets["fields"])
    if type_name == "decimal":
        return _decimal_type(facets.get("precision"), facets.get("scale"))
    return _TYPES.get(type_name, StringType())


def _decimal_type(precision: int | str | None, scale: int | str | None) -> DecimalType:
    """Build a decimal type, using scale 0 if only precision is given.

    If both are missing or the scale is variable, use the maximum precision and default scale.
    """
    if scale is None:
        scale = _DEFAULT_SCALE if precision is None else 0
    if not str(scale).isdigit():
        return DecimalType(_MAX_PRECISION, _DEFAULT_SCALE)
    capped_precision = min(int(precision or _MAX_PRECISION), _MAX_PRECISION)
    return DecimalType(capped_precision, min(int(scale), capped_precision))
