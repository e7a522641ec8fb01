from decimal import Decimal

from millrace.functions import scalars
from tests.helpers import assert_maps

INVALID_NUMBER_CASES = dict.fromkeys(
    [None, "", "NaN", "Infinity", "1d", "0x1F", "1,5", "1e"]
)


def test_to_long_truncates_and_is_exact_beyond_double_precision():
    cases = {
        "-3.99": -3,
        " 12 ": 12,
        "1e3": 1000,
        "9007199254740993.5": 9_007_199_254_740_993,
        "9223372036854775808": None,
    }
    assert_maps(scalars.to_long, cases | INVALID_NUMBER_CASES)


def test_whole_number_rejects_non_integer_literals():
    assert_maps(
        scalars.whole_number,
        {"+007": 7, "7.0": None, "1e3": None} | INVALID_NUMBER_CASES,
    )


def test_to_decimal_rounds_half_up_and_returns_null_on_overflow():
    cases = {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "1e16": None}
    assert_maps(scalars.to_decimal, cases | INVALID_NUMBER_CASES)


def test_to_double_rejects_non_finite_values():
    assert_maps(
        scalars.to_double,
        {".5": 0.5, "-2E-1": -0.2, "1e999": None} | INVALID_NUMBER_CASES,
    )


def test_to_boolean_uses_default_for_unrecognized_values():
    cases = {" YES ": True, "0": False, "maybe": True, None: True}
    assert_maps(lambda text: scalars.to_boolean(text, default=True), cases)
    assert_maps(scalars.to_boolean, {"maybe": None})


def test_strings_other_than_false_literals_are_truthy():
    assert_maps(scalars.truthy, {"maybe": True, "No": False, "": False, None: None})


def test_to_bytes_decodes_base64_with_utf8_fallback():
    assert_maps(
        scalars.to_bytes, {"AAH/": b"\x00\x01\xff", "né!": "né!".encode(), None: None}
    )
