import pytest

from millrace.plans.spec import PipelineSpec, ScdType, SpecError, TableSpec


def make_spec(*tables):
    return {
        "connection_name": "landing",
        "objects": [{"table": table} for table in tables],
    }


def test_only_source_table_is_required():
    assert PipelineSpec.from_dict(make_spec({"source_table": "orders"})).tables == [
        TableSpec("orders", "orders", ScdType.SCD_TYPE_1, [], None, [], {})
    ]


def test_pipeline_settings_are_excluded_from_source_options():
    configuration = {
        "scd_type": "scd_type_2",
        "primary_keys": ["shop", "id"],
        "sequence_by": "version",
        "cluster_by": "shop",
        "page_size": 50,
        "filter": {"open": True},
    }
    table = {"source_table": "orders", "table_configuration": configuration}
    options = {"page_size": "50", "filter": '{"open": true}'}
    assert PipelineSpec.from_dict(make_spec(table)).tables == [
        TableSpec(
            "orders",
            "orders",
            ScdType.SCD_TYPE_2,
            ["shop", "id"],
            "version",
            ["shop"],
            options,
        )
    ]


@pytest.mark.parametrize(
    ("names", "destination"),
    [
        ({"destination_table": "sold"}, "sold"),
        ({"destination_catalog": "main"}, "orders"),
        (
            {"destination_catalog": "main", "destination_schema": "sales"},
            "main.sales.orders",
        ),
    ],
)
def test_resolves_destination_name(names, destination):
    (table,) = PipelineSpec.from_dict(
        make_spec({"source_table": "orders", **names})
    ).tables
    assert table.destination == destination


@pytest.mark.parametrize(
    ("spec", "problem"),
    [
        ([], "must be a mapping"),
        ({"objects": []}, "lacks connection_name"),
        (make_spec(), "non-empty list"),
        (make_spec({"source_table": "a"}) | {"connection_name": " "}, "non-empty text"),
        (make_spec({"source_table": 7}), "non-empty text"),
        (
            make_spec({"source_table": "a", "destination": "b"}),
            "unknown keys: destination",
        ),
        (
            make_spec({"source_table": "a", "destination_table": "../b"}),
            "cannot name a folder",
        ),
        (make_spec({"source_table": "a"}, {"source_table": "a"}), "more than once"),
        (
            make_spec({"source_table": "a", "table_configuration": "x"}),
            "must be a mapping",
        ),
        (
            make_spec({"source_table": "a", "table_configuration": {"scd_type": "3"}}),
            "ScdType",
        ),
        (
            make_spec(
                {"source_table": "a", "table_configuration": {"cluster_by": "[x"}}
            ),
            "invalid",
        ),
    ],
)
def test_invalid_spec_raises(spec, problem):
    with pytest.raises(SpecError, match=problem):
        PipelineSpec.from_dict(spec)
