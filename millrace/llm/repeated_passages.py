"""Deduplicate passages across documents with sharded Aho-Corasick automata.

Scanning the corpus with every shard would cost O(corpus size * shards), so text is routed to shards
instead. A window's *anchor* (its minimizer) is the minimum hash of its shorter n-grams, so equal
windows have equal anchors. Consecutive windows with the same anchor form a *segment*.

1. Split all documents into segments. A segment whose anchor occurs in no other document contains no
   duplicate window, so only its anchor is shuffled.
2. Route the remaining segments to shards by anchor. Each shard confirms its repeated passages,
   compiles them into an automaton, and scans its segments to locate every occurrence.
3. Salt frequent anchors across multiple shards, which exchange window hashes to find the earliest
   document containing each window. This keeps every shard small regardless of skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.batches import apply_to_texts
from millrace.llm.frames import GROUP_SIZE_COLUMN, group_size_agg, salted_join
from millrace.llm.words import Words
from millrace.workspace import materialize

_ROW_KEYS = ["doc_id", "text_hash"]
_SEGMENTS_SCHEMA = "array<struct<anchor:long,start:int,n_words:int>>"
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"
_SLICES_PER_SHARD = 4
# A shard must have far fewer distinct words than there are Unicode code points.
_MAX_SHARD_WORDS = 2**17


@dataclass(frozen=True)
class _WindowSplitter:
    """Splits batches of texts into sliding windows of ``width`` words, grouped into segments."""

    width: int

    def anchors(self, texts: pa.Array) -> pa.Array:
        """Return each text's segments as structs of anchor, start word index and word count."""
        words = Words.split(texts)
        ngram_size = math.ceil(self.width * 0.4)
        ngram_hashes = arrays.rolling_hashes(words.hashes(), ngram_size)
        starts, bounds = words.windows(self.width)
        anchors = arrays.rolling_min(ngram_hashes, self.width - ngram_size + 1)[starts]
        # The anchor never changes in periodic text, so split long runs into multiple segments.
        run_starts = np.flatnonzero(arrays.run_start_mask(anchors, bounds))
        index_in_run = arrays.concat_ranges(
            np.zeros_like(run_starts), np.diff(run_starts, append=len(anchors))
        )
        segment_starts = np.flatnonzero(index_in_run % self.width == 0)
        segment_bounds = np.searchsorted(segment_starts, bounds)
        segments = arrays.struct_array(
            anchor=anchors[segment_starts],
            start=starts[segment_starts]
            - words.bounds[arrays.offsets_to_row_indices(segment_bounds)],
            n_words=np.diff(segment_starts, append=len(anchors)) + self.width - 1,
        )
        return arrays.list_array(segment_bounds, segments)

    def hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash and start word index of every window, and the bounds of each text."""
        starts, bounds = words.windows(self.width)
        hashes = arrays.rolling_hashes(words.hashes(), self.width)[starts]
        return hashes.view(np.int64), starts, bounds

    def hash_lists(self, texts: pa.Array) -> pa.Array:
        """Return the list of window hashes for each text."""
        hashes, _, bounds = self.hashes(Words.split(texts))
        return arrays.list_array(bounds, hashes)


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 50, shard_stretches: int = 512
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns ``doc_id``, the cleaned ``text``, ``n_words``, ``n_removed`` and ``removed`` per row.

    A word is removed if it is part of a window of ``window_words`` words that also occurs in a
    document with a smaller ``doc_id``. Words are split on ASCII whitespace and compared verbatim,
    on the original input. ``removed`` lists the spans as zero-based, end-exclusive word indices.
    ``shard_stretches`` is the target number of segments per automaton and does not affect results.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with the same
    id are not deduplicated against each other, and duplicate rows produce duplicate results. Rows
    with a null id are excluded from matching. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    if window_words < 1 or not 1 <= shard_stretches <= _MAX_SHARD_WORDS // window_words:
        raise ValueError(
            f"window_words times shard_stretches must be 1 to {_MAX_SHARD_WORDS}"
        )
    splitter = _WindowSplitter(window_words)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())

    segments = materialize(
        _extract_segment_texts(
            texts_with_id, _route_segments(texts_with_id, splitter, shard_stretches)
        )
    )
    cross_shard_duplicates = _find_cross_shard_duplicates(
        segments.filter("is_spread"), splitter
    )
    occurrences = (
        segments.groupBy("shard")
        .cogroup(cross_shard_duplicates.groupBy("shard"))
        .applyInArrow(
            lambda shard_segments, duplicates: _find_duplicate_spans(
                shard_segments, duplicates, splitter
            ),
            "doc_id long, text_hash long, start long, end long",
        )
    )
    spans = occurrences.groupBy(_ROW_KEYS).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    cleaned = apply_to_texts(
        _remove_spans, _CLEANED_SCHEMA, "text", F.col("spans.start"), F.col("spans.end")
    )
    joined = texts.join(materialize(spans), _ROW_KEYS, "left")
    return joined.select("doc_id", cleaned.alias("cleaned")).select(
        "doc_id", "cleaned.*"
    )


def _route_segments(
    texts: DataFrame, splitter: _WindowSplitter, segments_per_shard: int
) -> DataFrame:
    """Assign shards to segments whose anchor occurs in multiple documents, grouped by document."""
    segments = apply_to_texts(splitter.anchors, _SEGMENTS_SCHEMA, "text").alias("found")
    anchors = materialize(
        texts.select(*_ROW_KEYS, segments).select(*_ROW_KEYS, F.inline("found"))
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("recurs"), group_size_agg()
    )
    n_slices = F.ceil(
        F.col(GROUP_SIZE_COLUMN) * _SLICES_PER_SHARD / segments_per_shard
    ).alias("slices")
    shared_anchors = materialize(
        anchor_stats.filter("recurs").select("anchor", n_slices, GROUP_SIZE_COLUMN)
    )
    n_shards = (
        shared_anchors.agg(F.sum(GROUP_SIZE_COLUMN)).first()[0] or 0
    ) // segments_per_shard + 1

    salt = F.pmod(F.xxhash64(*_ROW_KEYS, "start"), F.col("slices"))
    shard = F.pmod(F.xxhash64("anchor", salt), F.lit(n_shards)).alias("shard")
    route = F.struct(
        "start", "n_words", shard, (F.col("slices") > 1).alias("is_spread")
    )
    routed = salted_join(anchors, shared_anchors, ["anchor"], [*_ROW_KEYS, "start"])
    return materialize(
        routed.groupBy(_ROW_KEYS).agg(F.array_sort(F.collect_set(route)).alias("route"))
    )


def _extract_segment_texts(texts: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per routed segment, with its text."""

    def slice_segments(
        batch: pa.Array, starts: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        words = Words.split(batch)
        first_word, bounds = arrays.flatten(starts)
        first_word = first_word + words.bounds[arrays.offsets_to_row_indices(bounds)]
        last_word = first_word + arrays.flatten(lengths)[0] - 1
        byte_spans = zip(
            words.starts[first_word].tolist(), words.ends[last_word].tolist()
        )
        segment_bytes = pa.array(
            [words.data[start:end] for start, end in byte_spans], pa.binary()
        )
        return arrays.list_array(bounds, segment_bytes.view(pa.string()))

    span_columns = F.col("route.start"), F.col("route.n_words")
    segment_texts = apply_to_texts(
        slice_segments, "array<string>", "text", *span_columns
    ).alias("text")
    routed = (
        texts.dropDuplicates(_ROW_KEYS)
        .join(routes, _ROW_KEYS)
        .select(*_ROW_KEYS, "route", segment_texts)
    )
    segments = routed.select(*_ROW_KEYS, F.inline(F.arrays_zip("route", "text")))
    return segments.select(
        *_ROW_KEYS, "route.start", "route.shard", "route.is_spread", "text"
    )


def _find_cross_shard_duplicates(
    salted_segments: DataFrame, splitter: _WindowSplitter
) -> DataFrame:
    """Find windows that also occur in an earlier document in another shard.

    Returns ``(shard, window, holder)``, where ``holder`` is the window's smallest ``doc_id``.
    """
    hashes = apply_to_texts(splitter.hash_lists, "array<long>", "text")
    windows = salted_segments.select("shard", "doc_id", hashes.alias("hashes"))
    windows = windows.select("shard", "doc_id", F.explode("hashes").alias("window"))
    shard_min_ids = materialize(
        windows.groupBy("window", "shard").agg(F.min("doc_id").alias("doc_id"))
    )
    global_min_ids = shard_min_ids.groupBy("window").agg(
        F.min("doc_id").alias("holder"), group_size_agg()
    )
    global_min_ids = materialize(global_min_ids.filter(F.col(GROUP_SIZE_COLUMN) > 1))
    duplicates = salted_join(
        shard_min_ids, global_min_ids, ["window"], ["shard"]
    ).filter("holder < doc_id")
    return materialize(duplicates.select("shard", "window", "holder"))


def _find_duplicate_spans(
    segments: pa.Table, cross_shard_duplicates: pa.Table, splitter: _WindowSplitter
) -> pa.Table:
    """Return the spans in one shard's segments that repeat a passage from an earlier document."""
    texts = segments["text"].combine_chunks()
    words = Words.split(texts)
    doc_ids = segments["doc_id"].to_numpy().astype(np.int64)
    # Encode each distinct word as one character to keep the automaton small and its matches exact.
    codes = pc.dictionary_encode(
        pc.ascii_split_whitespace(texts).flatten()
    ).indices.to_numpy()
    symbols = (codes + 1).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")

    automaton = ahocorasick.Automaton()
    for start, end, min_doc_id in _find_repeated_passages(
        words, doc_ids, cross_shard_duplicates, splitter
    ).tolist():
        automaton.add_word(symbols[start:end], (end - start, min_doc_id))
    automaton.make_automaton()

    matches = []
    if len(automaton):
        for row, (doc_id, (start, end)) in enumerate(
            zip(doc_ids.tolist(), pairwise(words.bounds))
        ):
            for last_word, (length, min_doc_id) in automaton.iter(symbols[start:end]):
                if min_doc_id < doc_id:
                    matches.append((row, last_word + 1 - length, last_word + 1))
    rows, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    offsets = segments["start"].to_numpy()[rows]
    columns = [
        doc_ids[rows],
        segments["text_hash"].take(rows),
        offsets + starts,
        offsets + ends,
    ]
    return pa.table(columns, [*_ROW_KEYS, "start", "end"])


def _find_repeated_passages(
    words: Words,
    doc_ids: np.ndarray,
    cross_shard_duplicates: pa.Table,
    splitter: _WindowSplitter,
) -> np.ndarray:
    """Return (start word, end word, smallest doc id) for each passage found in multiple documents.

    A passage is a maximal run of windows that share the same earliest document and always occur
    together in this shard, so an occurrence of any window is an occurrence of its whole passage.
    """
    hashes, starts, bounds = splitter.hashes(words)
    unique_hashes, first_seen, hash_ids, counts = np.unique(hashes, True, True, True)
    window_doc_ids = np.repeat(doc_ids, np.diff(bounds))
    min_doc_ids = window_doc_ids[first_seen]
    max_doc_ids = window_doc_ids[first_seen]
    np.minimum.at(min_doc_ids, hash_ids, window_doc_ids)
    np.maximum.at(max_doc_ids, hash_ids, window_doc_ids)
    cross_shard_hash_ids = np.searchsorted(
        unique_hashes, cross_shard_duplicates["window"].to_numpy()
    )
    min_doc_ids[cross_shard_hash_ids] = cross_shard_duplicates["holder"].to_numpy()

    next_hash_ids = np.roll(hash_ids, -1)
    next_hash_ids[bounds[1:] - 1] = -1
    successor = next_hash_ids[first_seen]
    has_unique_successor = (
        np.bincount(
            hash_ids[next_hash_ids == successor[hash_ids]], minlength=len(counts)
        )
        == counts
    )
    can_extend = has_unique_successor & (successor >= 0) & (counts[successor] == counts)
    can_extend &= min_doc_ids[successor] == min_doc_ids
    last_windows = np.flatnonzero(~can_extend[hash_ids])
    first_windows = np.concatenate([[0], last_windows[:-1] + 1])
    keep_mask = (first_seen[hash_ids[first_windows]] == first_windows) & (
        min_doc_ids < max_doc_ids
    )[hash_ids[first_windows]]
    passages = [
        starts[first_windows],
        starts[last_windows] + splitter.width,
        min_doc_ids[hash_ids[first_windows]],
    ]
    return np.column_stack(passages)[keep_mask]


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove word spans, which may overlap, and their trailing whitespace from each text."""
    words = Words.split(texts)
    span_starts, bounds = arrays.flatten(starts)
    # Leave one unused index between texts so that their spans do not merge.
    base_offsets = words.bounds + np.arange(len(words.bounds))
    shift = base_offsets[arrays.offsets_to_row_indices(bounds)]
    size = base_offsets[-1]
    coverage_deltas = np.bincount(span_starts + shift, minlength=size)
    coverage_deltas -= np.bincount(arrays.flatten(ends)[0] + shift, minlength=size)
    span_starts, span_ends = (
        np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    bounds = np.searchsorted(span_starts, base_offsets)
    rows = arrays.offsets_to_row_indices(bounds)

    next_word_starts = np.append(words.starts, len(words.data))[span_ends - rows]
    byte_spans = np.column_stack(
        [
            words.starts[span_starts - rows],
            np.minimum(next_word_starts, words.text_offsets[rows + 1]),
        ]
    )
    cleaned_texts = []
    for (text_start, text_end), (low, high) in zip(
        pairwise(words.text_offsets), pairwise(bounds)
    ):
        offsets = [text_start, *byte_spans[low:high].ravel(), text_end]
        cleaned_texts.append(
            b"".join(words.data[a:b] for a, b in zip(offsets[::2], offsets[1::2]))
        )
    removed = arrays.struct_array(
        start=span_starts - base_offsets[rows], end=span_ends - base_offsets[rows]
    )
    return arrays.struct_array(
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=arrays.row_sums(span_ends - span_starts, bounds),
        removed=arrays.list_array(bounds, removed),
    )
