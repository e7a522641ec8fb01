import pytest
from pyspark.errors import SparkRuntimeException

from millrace.operators import paging
from tests.helpers import at, create_df, records, collect_tuples, values


@pytest.fixture(scope="module")
def rows():
    data = [(1, 9, "a", at(0)), (2, 10, "B", at(60)), (3, None, None, None)]
    return create_df("id int, size int, label string, seen timestamp", data)


@pytest.mark.parametrize(
    ("condition", "ids"),
    [
        (("size", "gt", "9"), [2]),
        (("size", "lte", "10"), [1, 2]),
        (("size", "ne", "9"), [2, 3]),
        (("size", "in", "10,many"), [2]),
        (("size", "eq", "many"), []),
        (("size", "ne", "many"), []),
        (("label", "eq", "b"), []),
        (("seen", "gte", "2025-03-01T00:01:00"), [2]),
        (("seen", "lt", "2025-03-01T01:01:00+01:00"), [1]),
    ],
)
def test_filter_literals_are_cast_to_column_type(rows, condition, ids):
    assert values(paging.apply_filters(rows, [condition]), "id") == ids


@pytest.mark.parametrize("condition", [("size", "like", "9"), ("colour", "eq", "red")])
def test_rejects_unknown_operators_and_columns(rows, condition):
    with pytest.raises(ValueError):
        paging.apply_filters(rows, [condition])


def test_offset_page_sorts_nulls_as_largest_and_allows_empty_pages(rows):
    def get_page(sort, page_no):
        return collect_tuples(
            paging.offset_page(rows, [sort], page_no, page_size=2), "position", "id"
        )

    assert get_page("-size", 1) == [(1, 3), (2, 2)]
    assert get_page("size", 2) == [(3, 3)]
    assert get_page("size", 3) == []


def test_keyset_pagination_matches_page_numbers(chunking):
    df = create_df("cursor int, id int", [(n % 4 or None, n) for n in range(60)])
    numbered = collect_tuples(paging.with_page_numbers(df, "cursor", "id", 20))
    fetched, last_key = [], None
    for page_no in range(1, 5):
        for row in records(paging.keyset_page(df, "cursor", "id", 20, after=last_key)):
            last_key = (row["cursor"], row["id"])
            fetched.append((*last_key, page_no))
    assert fetched == numbered
    assert len(fetched) == 45


def test_keyset_page_raises_on_null_tiebreaker():
    with pytest.raises(SparkRuntimeException, match="null id"):
        paging.keyset_page(
            create_df("cursor int, id int", [(1, None)]), "cursor", "id", 5
        ).collect()
