import zlib
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.helpers import create_df, records, collect_tuples, values
from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, with_conflicting_columns


def assert_balanced_contiguous_shards(rows, num_shards):
    slots_by_shard = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    for row in sorted_rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(sorted_rows))


@pytest.mark.parametrize(
    "axes, bits", [("x", 3), ("xy", 1), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = list(product(range(2**bits), repeat=len(axes)))
    grid_df = create_df(", ".join(f"{axis} int" for axis in axes), cells)
    path = collect_tuples(
        grid_df.select(hilbert_index([F.col(axis) for axis in axes], bits), *axes)
    )
    assert [step[0] for step in path] == list(range(len(cells)))
    assert all(
        sum(abs(p - q) for p, q in zip(a[1:], b[1:])) == 1 for a, b in pairwise(path)
    )


def test_written_shards_can_be_pruned_by_either_dimension(spark, tmp_path):
    cells = [(1.5**x, f"h{y:02}") for x, y in product(range(32), repeat=2)]
    grid_df = create_df("size double, host string", cells)
    write_shards(assign_shards(grid_df, ["size", "host"], 16), str(tmp_path / "shards"))
    bounds_df = compute_shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["size", "host"]
    )
    assert values(bounds_df, "n_rows") == [64] * 16
    assert bounds_df.filter("2.25 BETWEEN size.min AND size.max").count() == 4
    assert bounds_df.filter("'h20' BETWEEN host.min AND host.max").count() == 4


def test_identical_rows_span_shards():
    corpus_df = create_corpus_df(
        [(1, "same")] * 301 + [(doc_id, "x" * doc_id) for doc_id in range(2, 40)]
    )
    assert_balanced_contiguous_shards(
        records(assign_shards(corpus_df, ["source", "n_chars"], 8, ["doc_id"])), 8
    )


def test_balances_total_weight_across_shards():
    sizes_df = create_df("size long", [(size,) for size in [*range(300), None]])
    totals_df = (
        assign_shards(sizes_df, ["size"], 5, weight="size").groupBy("shard").sum("size")
    )
    assert all(abs(total - 8970) < 300 for total in values(totals_df, "sum(size)"))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=["odd", "one", "none"]
)
def test_handles_edge_case_rows_and_fewer_rows_than_shards(rows):
    sharded_rows = records(
        assign_shards(
            with_conflicting_columns(create_corpus_df(rows)), ["source", "n_chars"], 8
        )
    )
    assert [(row["_index"], row["_part"]) for row in sharded_rows] == [
        ("_index", "_part")
    ] * len(rows)
    assert_balanced_contiguous_shards(sharded_rows, 8)


def test_query_returns_shard_size_and_checksum_for_every_document(spark, sample_dir):
    sharded_rows = records(queries.hilbert_shards(spark, str(sample_dir)))
    assert_balanced_contiguous_shards(sharded_rows, 8)
    documents = pq.read_table(sample_dir / "documents.parquet").to_pylist()
    bytes_by_doc = {row["doc_id"]: row["text"].encode() for row in documents}
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in sharded_rows
    ) == sorted(
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in bytes_by_doc.items()
    )
