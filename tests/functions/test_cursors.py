from itertools import product

from pyspark.sql import functions as F

from millrace.functions.cursors import is_at_or_before, is_newer, is_same_cursor
from tests.helpers import create_df, records
from tests.models.tables import parse_cursor

CURSORS = [
    *(
        "-1000",
        "-999.5",
        "-1.55",
        "-1.5",
        "-0.05",
        "-0",
        "0.0",
        ".05",
        "0.5",
        "007",
        "7.00",
        "999",
    ),
    *("1000", "1" + "0" * 45, "1" + "0" * 44 + "1"),
    "2025-03-01T06:00:00+05:30",
    "2025-03-01T00:30:00.000Z",
    "2025-03-01T00:30:00.0000001",
    "2025-03-01T00:30:00.00000009Z",
    "2025-03-01T01:00:00Z",
    *("", "1e3", "2025-02-30T00:00:00Z", "Z", "a"),
]


def compare_cursor_pairs(pairs):
    first, second = F.col("first"), F.col("second")
    comparisons = {
        "at_or_before": is_at_or_before(first, second),
        "newer": is_newer(first, second),
        "same": is_same_cursor(first, second),
    }
    return records(
        create_df("first string, second string", pairs).withColumns(comparisons)
    )


def test_cursors_compare_by_value_only_within_same_type():
    for pair in compare_cursor_pairs(product(CURSORS, repeat=2)):
        first = parse_cursor(pair["first"])
        second = parse_cursor(pair["second"])
        assert pair["same"] == (first == second), pair
        assert pair["at_or_before"] == (first[0] == second[0] and first <= second), pair
        assert pair["newer"] != pair["at_or_before"], pair


def test_is_newer_is_true_when_either_cursor_is_null():
    assert all(
        pair["newer"]
        for pair in compare_cursor_pairs([(None, "1"), ("1", None), (None, None)])
    )
