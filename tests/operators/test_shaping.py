import pytest
from pyspark.sql.types import StructType

from millrace.operators import shaping
from tests.helpers import create_df, records, collect_tuples


def test_explode_children_skips_nulls_and_preserves_positions():
    parents = create_df(
        "id int, items array<string>", [(1, [None, "b"]), (2, []), (3, None)]
    )
    assert collect_tuples(shaping.explode_children(parents, "items", ["id"])) == [
        (1, 1, "b")
    ]


def test_structs_are_flattened_at_any_depth():
    df = create_df(
        "`a.b` struct<c: struct<d: int>, e: array<int>>", [({"c": None, "e": [1]},)]
    )
    assert records(shaping.flatten_structs(df)) == [{"a.b_c_d": None, "a.b_e": [1]}]


def test_nested_to_json_serializes_only_nested_columns():
    df = create_df(
        "a string, b struct<x: int>, c map<string, int>", [("{", {"x": None}, {"k": 1})]
    )
    assert collect_tuples(shaping.nested_to_json(df)) == [
        ("{", '{"x":null}', '{"k":1}')
    ]
    assert collect_tuples(shaping.nested_to_json(df, ["a", "c"])) == [
        ("{", {"x": None}, '{"k":1}')
    ]


def test_empty_to_null_applies_recursively():
    schema = "a struct<b: struct<c: string>>, m map<string, string>, l array<string>, kept string"
    df = create_df(
        schema, [({"b": {"c": ""}}, {}, ["", " "], ""), (None, {"k": ""}, None, "")]
    )
    assert records(shaping.empty_to_null(df, ["a", "m", "l"])) == [
        {"a": None, "m": None, "l": [None, " "], "kept": ""},
        {"a": None, "m": {"k": None}, "l": None, "kept": ""},
    ]


def test_snake_case_renames_nested_fields_but_not_map_keys():
    schema = "lineItems array<struct<unitPrice: int>>, byID map<string, int>"
    renamed_df = shaping.rename_to_snake_case(
        create_df(schema, [([{"unitPrice": 1}], {"someKey": 2})])
    )
    assert records(renamed_df) == [
        {"line_items": [{"unit_price": 1}], "by_id": {"someKey": 2}}
    ]


def test_align_to_schema_fills_missing_columns_but_requires_keys():
    schema = StructType.fromDDL("id int, note string")
    df = create_df("extra int, id int", [(0, 1)])
    assert records(shaping.align_to_schema(df, schema, ["id"])) == [
        {"id": 1, "note": None}
    ]
    with pytest.raises(ValueError, match="no column id"):
        shaping.align_to_schema(df.drop("id"), schema, never_pad=["id"])


def test_ingestion_metadata_records_lineage():
    (row,) = records(
        shaping.add_ingestion_metadata(
            create_df("id int", [(1,)]), "nightly", shop="north"
        )
    )
    assert (row["_ingested_by"], row["shop"]) == ("nightly", "north")
    assert row["_ingested_at"] is not None
