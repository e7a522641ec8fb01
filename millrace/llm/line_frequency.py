"""Remove boilerplate lines repeated across a host's documents, such as menus and signatures.

Lines are counted by hash. The text itself is shuffled at most once, and only if the caller selects
the cleaned text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.batches import apply_to_texts
from millrace.llm.frames import (
    GROUP_SIZE_COLUMN,
    group_size_agg,
    salted_join,
    unique_column_name,
)
from millrace.llm.words import Words
from millrace.workspace import materialize

_PAGE_KEYS = ["host", "text_hash"]
_LINES_SCHEMA = (
    "n_terms long, lines array<struct<number:int,line:long,line_terms:long>>"
)


def remove_frequent_lines(
    documents: DataFrame,
    host: Column | str = "source",
    max_documents: int = 5,
    max_share: float = 0.005,
    min_kept_share: float = 0.3,
    threshold_cap: int = 100,
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines``, ``kept_share`` and ``depleted`` columns.

    Lines are compared by their terms (lowercased alphanumeric runs), with all numbers normalised
    to the same value. Within a ``host``, every occurrence of a line is removed if its document
    frequency exceeds both ``max_documents`` and ``max_share`` of the host's documents. The
    share-based threshold is capped at ``threshold_cap`` documents regardless of host size. Exact
    duplicates count as one document and are left for deduplication. ``kept_share`` is the fraction
    of terms retained, and documents below ``min_kept_share`` are flagged as ``depleted``.

    Null hosts form their own group. Lines without terms are kept. Null text stays null and is not
    flagged. Texts are never truncated, and duplicate input rows produce duplicate output rows.
    Existing columns with the output names are overwritten; other columns are preserved. Empty
    input returns no rows.
    """
    page_key = F.struct(
        F.xxhash64(host).alias("host"), F.xxhash64("text").alias("text_hash")
    )
    hashed = documents.select(
        page_key, apply_to_texts(_hash_lines, _LINES_SCHEMA, "text")
    ).toDF("page", "text")
    pages = hashed.groupBy("page").agg(F.first("text").alias("text"), group_size_agg())
    pages = materialize(
        pages.select("page.*", "text.*", F.col(GROUP_SIZE_COLUMN).alias("copies"))
    )

    frequent_lines = materialize(
        _find_frequent_lines(pages, max_documents, max_share, threshold_cap)
    )
    lines = pages.select(*_PAGE_KEYS, "n_terms", "copies", F.inline("lines"))
    removed_lines = salted_join(lines, frequent_lines, ["host", "line"], ["text_hash"])

    key_col = unique_column_name(documents, "_page")
    removal_col = unique_column_name(documents, "_loss")
    kept_share_agg = (F.col("n_terms") - F.sum("line_terms")) / F.col("n_terms")
    removals = removed_lines.groupBy(*_PAGE_KEYS, "n_terms", "copies").agg(
        F.struct(
            F.collect_list("number").alias("lines"), kept_share_agg.alias("kept_share")
        ).alias(removal_col)
    )
    removals = removals.select(
        F.struct(*_PAGE_KEYS).alias(key_col),
        removal_col,
        F.col("copies").alias(GROUP_SIZE_COLUMN),
    )
    keyed_documents = documents.withColumn(key_col, page_key)
    joined = salted_join(
        keyed_documents, materialize(removals), [key_col], ["doc_id"], "left"
    )

    line_numbers = F.col(removal_col)["lines"]
    kept_share = F.coalesce(F.col(removal_col)["kept_share"], F.lit(1.0))
    output_columns = {
        "clean_text": F.when(line_numbers.isNull(), F.col("text")).otherwise(
            _remove_lines(line_numbers)
        ),
        "n_removed_lines": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
            "long"
        ),
        "kept_share": kept_share,
        "depleted": kept_share < min_kept_share,
    }
    return joined.withColumns(output_columns).drop(key_col, removal_col)


def _hash_lines(texts: pa.Array) -> pa.Array:
    """Return each text's term count, plus the index, hash and term count of each line with terms."""
    lines = pc.split_pattern(pc.replace_substring_regex(texts, "[0-9]+", "0"), "\n")
    line_offsets = arrays.counts_to_offsets(lines.value_lengths().to_numpy())
    words = Words.terms(lines.flatten())
    positions = arrays.concat_ranges(np.zeros_like(words.counts), words.counts).view(
        np.uint64
    )
    hashes = arrays.row_sums(arrays.mix64(words.hashes() + positions), words.bounds)
    nonempty_indices = np.flatnonzero(words.counts)
    offsets = np.searchsorted(nonempty_indices, line_offsets)
    line_structs = arrays.struct_array(
        number=nonempty_indices - line_offsets[arrays.offsets_to_row_indices(offsets)],
        line=hashes[nonempty_indices],
        line_terms=words.counts[nonempty_indices],
    )
    n_terms = np.diff(words.bounds[line_offsets])
    return arrays.struct_array(
        n_terms=n_terms, lines=arrays.list_array(offsets, line_structs)
    )


def _find_frequent_lines(
    pages: DataFrame, max_documents: int, max_share: float, threshold_cap: int
) -> DataFrame:
    """Return lines above both thresholds. Deduplicating lines per page avoids a distinct count."""
    page_lines = pages.select(
        "host", F.explode(F.array_distinct("lines.line")).alias("line")
    )
    document_frequencies = page_lines.groupBy("host", "line").agg(
        F.count("*").alias("holders")
    )
    host_counts = pages.groupBy("host").agg(
        F.count("*").alias("host_documents"), group_size_agg()
    )
    candidates = document_frequencies.filter(F.col("holders") > max_documents)
    threshold = F.least(max_share * F.col("host_documents"), F.lit(threshold_cap))
    return (
        salted_join(candidates, materialize(host_counts), ["host"], ["line"])
        .filter(F.col("holders") > threshold)
        .select("host", "line", F.col("holders").alias(GROUP_SIZE_COLUMN))
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap the split in a single-element array so it is evaluated once instead of once per line.
    return F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
