from pyspark.sql import functions as F

from millrace.functions import text
from millrace.functions.delimited import csv_cells, csv_header, csv_records
from tests.helpers import assert_maps


def test_snake_case_is_consistent_for_values_and_names():
    cases = {
        "likelyToReturn": "likely_to_return",
        "NPSScore": "nps_score",
        "QID2A": "qid2_a",
    }
    assert_maps(text.snake_case, cases)
    assert {name: text.snake_case_name(name) for name in cases} == cases


def test_zero_pad_does_not_truncate_keys():
    cases = {
        "42": "00000042",
        "123456789": "123456789",
        "SC42": "SC42",
        "": "",
        None: None,
    }
    assert_maps(lambda key: text.zero_pad(key, 8), cases)


def test_safe_name_falls_back_to_column_position():
    cases = {" Net (€) / kg ": "Net_kg", "a__b": "a_b", "日付": "_col3", None: "_col3"}
    assert_maps(lambda header: text.safe_name(header, F.lit(3)), cases)


def test_strip_trims_unicode_whitespace():
    assert_maps(text.strip, {"\u3000\t a b\u00a0\n": "a b"})


def test_csv_records_preserve_quoted_line_breaks():
    cases = {
        '\ufeffa,b\r\n\r\n"x\r\ny",2\n3,': ["a,b", '"x\r\ny",2', "3,"],
        "": [],
        None: None,
    }
    assert_maps(csv_records, cases)


def test_csv_cells_are_unquoted_but_not_trimmed():
    assert_maps(
        csv_cells, {'"a,""b""", NA ,,c\\,""': ['a,"b"', " NA ", None, "c\\", None]}
    )
    assert_maps(csv_header, {'Install ID,"EVENT TIME"': ["install_id", "event_time"]})


def test_large_csv_cell_is_not_truncated():
    cell = 'say "so",\n' * 100_000
    record = '"' + cell.replace('"', '""') + '",end'
    assert_maps(lambda body: csv_cells(csv_records(body)[0]), {record: [cell, "end"]})
