"""Tests for JSON document parsing. The malformed documents in this module are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from millrace.functions import dicom, odata
from millrace.functions.documents import MAX_TEXT_CHARS, Json, parse_document
from tests.helpers import assert_maps, evaluate


def make_json_reader(extract):
    return lambda text: extract(Json(parse_document(text)))


@pytest.mark.parametrize("rest", ["x", "{}", ",1", "]", "],[1", ',"'])
def test_document_with_trailing_content_is_invalid(rest):
    assert evaluate(make_json_reader(Json.exists), ['{"a":1} ', '{"a":1}' + rest]) == [
        True,
        False,
    ]


def test_text_preserves_scalar_formatting():
    cases = {
        "1.50": "1.50",
        "1E2": "1E2",
        "-0.0": "-0.0",
        "true": "true",
        '"1.50]"': "1.50]",
    }
    assert_maps(
        make_json_reader(Json.text),
        cases | dict.fromkeys(["null", "[1]", "{}", "", None]),
    )


def test_path_lookup_returns_null_on_structure_mismatch():
    mismatched = [
        '{"a":null}',
        '{"a":"x"}',
        '{"a":[]}',
        '{"A":[{"b.c":1}]}',
        '{"a":[{"b":{"c":1}}]}',
    ]
    cases = {'{"a":[{"b.c":"7.9"}]}': 7} | dict.fromkeys(mismatched)
    assert_maps(
        make_json_reader(lambda document: document["a"][0]["b.c"].long()), cases
    )


def test_any_json_value_renders_as_string():
    cases = {
        '""': "",
        '{"z": [1.50, null], "a": "\\u00e9"}': '{"a":"é","z":[1.50,null]}',
    }
    assert_maps(make_json_reader(Json.rendered), cases | {"null": None})


def test_kind_returns_json_type():
    cases = {
        "1.50": "number",
        '"1.50"': "string",
        "[]": "array",
        "{}": "object",
        "null": None,
    }
    assert_maps(make_json_reader(Json.kind), cases | {"false": "boolean"})


def test_explicit_null_overrides_but_or_else_falls_back():
    documents = [
        '{"own":null,"inherited":1}',
        '{"inherited":1}',
        '{"own":2,"inherited":1}',
    ]
    read_with_override = make_json_reader(
        lambda d: d["own"].overriding(d["inherited"]).long()
    )
    read_with_fallback = make_json_reader(
        lambda d: d["own"].or_else(d["inherited"]).long()
    )
    assert evaluate(read_with_override, documents) == [None, 1, 2]
    assert evaluate(read_with_fallback, documents) == [1, 1, 2]


def test_large_document_is_not_truncated():
    document = (
        json.dumps({"filler": ['a "quote" \\', 7] * 100_000})[:-1] + ',"last":2.50}'
    )
    assert evaluate(make_json_reader(lambda d: d["last"].text()), [document]) == [
        "2.50"
    ]


def test_odata_key_extraction_ignores_matches_inside_quotes():
    cases = {
        "https://erp.example/Stock(Plant='A',ItemNo=7)": "7",
        "Stock(ItemNo=8,Plant='x'',ItemNo=1)')": "8",
        "Stock(Plant='(ItemNo=1)')": None,
        None: None,
    }
    assert_maps(lambda url: odata.extract_key_from_url(url, "ItemNo"), cases)


def test_control_fields_and_annotations_are_dropped_inside_expanded_entities():
    entity = '{"__metadata":{},"a@b":1,"boss":{"__deferred":{}},"unit":{"__metadata":{},"@x":2}}'
    read_v2 = make_json_reader(
        lambda document: odata.entity_json(document, odata.CONTROL_FIELD_PREFIX)
    )
    read_v4 = make_json_reader(
        lambda document: odata.entity_json(document, odata.ANNOTATION_PATTERN)
    )
    assert evaluate(read_v2, [entity]) == ['{"a@b":1,"unit":{"@x":2}}']
    assert evaluate(read_v4, [entity]) == ['{"__metadata":{},"unit":{"__metadata":{}}}']


def test_dicom_tag_lookup_prefers_uppercase():
    cases = {
        '{"0020000d":{"Value":["lower"]},"0020000D":{"Value":["upper","more"]}}': "upper",
        '{"0020000d":{"Value":["lower"]}}': "lower",
        '{"0020000D":{"vr":"UI"}}': None,
    }
    assert_maps(
        make_json_reader(lambda dataset: dicom.first_value(dataset, "0020000D").text()),
        cases,
    )


def test_storage_path_is_null_for_unsafe_uids():
    unsafe_cases = dict.fromkeys(["..", "1..2", "1/2", "1\n", "١", "", None])
    assert_maps(
        lambda uid: dicom.storage_path(F.lit("1"), uid),
        {"2.3": "1/2.3.dcm"} | unsafe_cases,
    )


def test_control_fields_are_dropped_at_any_depth_and_inside_arrays():
    metadata = '"__metadata":{"uri":"}]\\"","properties":{"a":[{}]}}'
    link = '"boss":{"__deferred":{"uri":"u"}}'
    cases = {
        f'{{"to":{{"__count":"2","results":[{{{metadata},{link},"n":1.50}},[{{{link}}}]]}}}}': (
            '{"to":{"results":[{"n":1.50},[{}]]}}'
        ),
        f'{{{metadata},"A":0,"a":' * 40
        + "null"
        + "}" * 40: '{"A":0,"a":' * 40
        + "null"
        + "}" * 40,
        '{"a":{"b":"\\"__x\\":{,","c":["__d"]}}': '{"a":{"b":"\\"__x\\":{,","c":["__d"]}}',
        "{}": "{}",
        "7": None,
    }
    assert_maps(
        make_json_reader(
            lambda document: odata.entity_json(document, odata.CONTROL_FIELD_PREFIX)
        ),
        cases,
    )


def test_edge_case_numbers_and_strings_round_trip():
    numbers = ["-0", "-0.0", "1" * 43, "0." + "123" * 15, "9" * 1200, "0.0000001"]
    texts = ["\ufdd0", "\ufdd0x", "\ufdd012", "\ufdd0\ufdd0", 'a"\ufdd01']
    cases = {number: number for number in numbers}
    for ensure_ascii in (True, False):
        cases |= {json.dumps(text, ensure_ascii=ensure_ascii): text for text in texts}
    members = {text: [text, 1] for text in sorted(texts)}
    nested_json = json.dumps(members, ensure_ascii=False, separators=",:").replace(
        "1]", "-0]"
    )
    assert_maps(make_json_reader(Json.rendered), cases | {nested_json: nested_json})
    assert_maps(make_json_reader(Json.kind), {'"\ufdd012"': "string", "-0": "number"})


def test_only_standard_literals_parse_as_booleans():
    cases = {
        "true": True,
        '"false"': False,
        **dict.fromkeys(['"yes"', '"n"', "2", "[true]"]),
    }
    assert_maps(make_json_reader(Json.boolean), cases | {"1": None})
    assert_maps(make_json_reader(Json.flag), cases | {"1": True, '"0"': False})


def test_long_truncates_fractions_toward_zero():
    nines = "9" * 30
    cases = {
        f"0.{nines}": 0,
        f"-7.{nines}": -7,
        f"9.{nines}e1": 99,
        "12e-5": 0,
        "1e19": None,
    }
    assert_maps(make_json_reader(Json.long), cases)


def test_valid_document_over_parser_size_limit_raises(spark):
    def get_parsed_length(num_chars, suffix):
        text = F.concat(
            F.lit('["'), F.repeat(F.lit("x"), F.col("id").cast("int")), F.lit(suffix)
        )
        parsed_length = F.length(Json(parse_document(text))[0].cast("string"))
        return (
            spark.range(num_chars, num_chars + 1, 1, 1).select(parsed_length).first()[0]
        )

    assert get_parsed_length(MAX_TEXT_CHARS, '"]') == MAX_TEXT_CHARS
    assert get_parsed_length(MAX_TEXT_CHARS + 100_000, "") is None
    with pytest.raises(Exception, match="cannot parse a JSON document of over"):
        get_parsed_length(MAX_TEXT_CHARS + 100_000, '"]')
