"""Detect test items in a training corpus using BM25 retrieval and n-gram overlap verification.

An item's two sides, its question and its answer, are separate entries in an index of the n-grams
used for verification. Each whole document is a query. An entry's threshold is a lower bound on the
score of any document with enough overlap, so retrieval misses nothing that verification accepts.
Workers load the index from shared storage, and the search never shuffles the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.filesystem import FileSystem
from millrace.llm import arrays
from millrace.llm.batches import apply_to_texts, cache_per_worker
from millrace.llm.frames import sift, unique_column_name
from millrace.llm.wand import SCORE_SCALE, BlockMaxIndex, bm25_impacts
from millrace.llm.words import Words
from millrace.workspace import materialize, make_temp_path

_LEAK_SCHEMA = (
    "item_id long, score double, question_overlap double, answer_overlap double, "
    "start long, end long"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a test item.

    An item's term overlaps if it is part of a sequence of ``ngram`` terms that also occurs in the
    document. A leak requires at least ``min_terms`` overlapping terms and an overlap ratio of at
    least ``min_overlap`` for either the question or the answer.
    """

    min_overlap: float = 0.6
    min_terms: int = 8
    ngram: int = 4

    def __post_init__(self) -> None:
        if min(self.min_terms, self.ngram) <= 0:
            raise ValueError("the numbers of terms must be positive")


def split_answers(items: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``(item_id, question, answer)``.

    The last sentence is the answer. A single-sentence item becomes a question with a null answer.
    """
    text = F.regexp_replace("text", r"\s+$", "")
    prefix = F.regexp_extract(text, r"(?s)^.*(?:[.?!:]\s|\n)", 0)
    return items.select(
        "item_id",
        F.when(prefix == "", text).otherwise(prefix).alias("question"),
        F.when(prefix != "", F.substr(text, F.length(prefix) + 1)).alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_terms: int = 1_000_000,
) -> DataFrame:
    """Return one row per match between a document and ``items (item_id, question, answer)``.

    The columns are ``doc_id``, ``text_hash`` (the ``xxhash64`` of the text), ``item_id``, ``score``
    (the higher of the question and answer BM25 scores, each normalised by its self-match score),
    ``question_overlap``, ``answer_overlap`` (null for a side without terms), and the ``start`` and
    ``end`` of the overlap in code points. Matching ignores case and punctuation. Items are indexed
    in shards of about ``index_terms`` n-grams to bound worker memory. Each shard requires one scan
    of the corpus, and all shards use the same global n-gram statistics.

    Null and empty texts never match, nor do items too short for the rule. Texts are never
    truncated. Items are deduplicated, duplicate documents are each reported, and null IDs are
    preserved. Other columns are ignored, and an empty input returns no rows.
    """
    spark = documents.sparkSession
    indexed = materialize(_with_ngram_hashes(items, rule))
    sides = indexed.select("serial", F.inline("sides"))
    n_sides, n_ngrams = sides.agg(F.count("*"), F.sum(F.size("phrases"))).first()
    if not n_sides:
        return spark.createDataFrame([], f"doc_id long, text_hash long, {_LEAK_SCHEMA}")
    postings = sides.select(
        "serial", F.explode(F.array_distinct("phrases")).alias("phrase")
    )
    n_shards = math.ceil(n_ngrams / index_terms)
    shard = F.pmod(F.xxhash64("serial"), F.lit(n_shards))
    statistics = [F.count("*").alias("holders"), F.collect_set(shard).alias("shards")]
    vocab = materialize(postings.groupBy("phrase").agg(*statistics))

    def search_shard(shard_id: int) -> DataFrame:
        return_type = f"array<struct<{_LEAK_SCHEMA}>>"
        shard_vocab = vocab.where(F.array_contains("shards", shard_id)).select(
            "phrase", "holders"
        )
        tables = _stage_for_workers(
            indexed.where(shard == shard_id)
        ), _stage_for_workers(shard_vocab)
        get_searcher = cache_per_worker(
            spark,
            tables,
            lambda staged: _ShardSearcher(
                *map(_load_staged_table, staged), n_sides, n_ngrams, rule
            ),
        )
        leaks = apply_to_texts(
            lambda texts: get_searcher().leaks(texts), return_type, "text"
        )
        text_hash = F.xxhash64("text").alias("text_hash")
        results = documents.select("doc_id", text_hash, leaks.alias("found"))
        return results.select("doc_id", "text_hash", F.inline("found"))

    shard_ids = sorted(indexed.agg(F.collect_set(shard)).first()[0])
    # Materialise each scan before starting the next, so workers hold only one shard at a time.
    return reduce(
        DataFrame.union, (materialize(search_shard(shard_id)) for shard_id in shard_ids)
    )


def drop_leaks(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    join_key = unique_column_name(documents, "_row")
    leaks = find_leaks(documents, items, rule)
    leak_keys = materialize(
        leaks.select(F.struct("doc_id", "text_hash").alias(join_key)).distinct()
    )
    candidates, unmatched = sift(
        documents, leak_keys.select(f"{join_key}.doc_id"), ["doc_id"]
    )
    keyed = candidates.withColumn(
        join_key, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    return unmatched.unionByName(
        keyed.join(leak_keys, join_key, "left_anti").drop(join_key)
    )


def _stage_for_workers(df: DataFrame) -> str | pa.Table:
    """Write ``df`` to shared storage and return the URI for workers to load.

    Falls back to collecting ``df`` as an Arrow table if PyArrow cannot open the file system.
    """
    path = make_temp_path(df.sparkSession, "index")
    df.write.parquet(path)
    uri = FileSystem(df.sparkSession, path).uri(path)
    try:
        ds.dataset(uri)
    except (OSError, pa.ArrowException):
        return df.toArrow()
    return uri


def _load_staged_table(stored: str | pa.Table) -> pa.Table:
    return (
        ds.dataset(stored).to_table(use_threads=False)
        if isinstance(stored, str)
        else stored
    )


def _with_ngram_hashes(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Deduplicate items and compute n-gram hashes for each item and for each of its sides.

    An n-gram that spans the question and the answer belongs to both.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_ngrams(Words.terms(texts), rule.ngram)
        return arrays.list_array(offsets, hashes)

    def count_terms(texts: pa.Array) -> pa.Array:
        return pa.array(Words.terms(texts).counts)

    def build_side(count_col: str, start: Column, length: Column) -> Column:
        ngrams = F.slice("phrases", start + 1, length)
        return F.struct(F.col(count_col).alias("n_terms"), ngrams.alias("phrases"))

    full_text = F.concat_ws(" ", "question", "answer")
    answer_start = F.greatest(F.col("question_terms") - rule.ngram + 1, F.lit(0))
    sides = F.array(
        build_side("question_terms", F.lit(0), F.col("question_terms")),
        build_side("answer_terms", answer_start, F.size("phrases")),
    )
    return (
        items.select("item_id", "question", "answer")
        .distinct()
        .select(
            F.col("item_id").cast("long").alias("item_id"),
            apply_to_texts(count_terms, "long", "question").alias("question_terms"),
            apply_to_texts(count_terms, "long", "answer").alias("answer_terms"),
            apply_to_texts(hash_texts, "array<long>", full_text).alias("phrases"),
        )
        .where(F.size("phrases") > 0)
        .select(
            F.monotonically_increasing_id().alias("serial"),
            "item_id",
            "question_terms",
            "phrases",
            F.filter(sides, lambda side: side.n_terms > 0).alias("sides"),
        )
    )


def _hash_ngrams(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams within each text, and the per-text offsets."""
    starts, offsets = words.windows(ngram_size)
    return (
        arrays.rolling_hashes(words.hashes(), ngram_size)[starts].view(np.int64),
        offsets,
    )


def _score_lower_bounds(
    impacts: np.ndarray,
    counts: np.ndarray,
    sides: np.ndarray,
    n_terms: np.ndarray,
    rule: LeakRule,
) -> np.ndarray:
    """Compute a per-side lower bound on the score of any document that meets ``min_overlap``.

    Each of an n-gram's ``counts`` occurrences in a side covers at most ``ngram`` terms. The overlap
    therefore needs at least k occurrences, and scores at least the sum of the k lowest weights.
    """
    terms_needed = np.maximum(np.floor(rule.min_overlap * n_terms), 1)
    ngrams_needed = np.ceil(terms_needed / rule.ngram)
    weights = np.repeat(impacts // counts, counts)
    side_ids = np.repeat(sides, counts)
    weights = weights[np.lexsort((weights, side_ids))]
    offsets = arrays.counts_to_offsets(np.bincount(side_ids))
    is_needed = np.arange(len(side_ids)) - offsets[side_ids] < ngrams_needed[side_ids]
    return np.maximum(arrays.row_sums(weights * is_needed, offsets), 1)


class _ShardSearcher:
    """Searches one shard of the items on a worker. N-grams are identified by vocabulary index."""

    def __init__(
        self,
        items: pa.Table,
        vocab: pa.Table,
        n_sides: int,
        n_ngrams: int,
        rule: LeakRule,
    ) -> None:
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._question_terms = items["question_terms"].to_pylist()
        self._vocabulary = pd.Index(vocab["phrase"].to_numpy())
        hashes, self._item_bounds = arrays.flatten(items["phrases"])
        self._item_phrases = self._vocabulary.get_indexer(hashes)

        sides = items["sides"].combine_chunks()
        self._sides_of_items = arrays.counts_to_offsets(
            sides.value_lengths().to_numpy()
        )
        self._item_of_side = arrays.offsets_to_row_indices(self._sides_of_items)
        n_terms, side_ngrams = sides.flatten().flatten()
        hashes, offsets = arrays.flatten(side_ngrams)
        ngram_ids = self._vocabulary.get_indexer(hashes)
        self._side_phrases, self._side_bounds, counts = arrays.row_distinct(
            ngram_ids, offsets
        )
        side_ids = arrays.offsets_to_row_indices(self._side_bounds)
        doc_freqs = vocab["holders"].to_numpy()[self._side_phrases]
        self._impacts = bm25_impacts(
            side_ids, counts, doc_freqs, n_sides, n_ngrams / n_sides
        )

        # Normalise impacts by each side's score lower bound, so one threshold applies to all sides.
        min_scores = _score_lower_bounds(
            self._impacts, counts, side_ids, n_terms.to_numpy(), rule
        )
        scaled = np.minimum(
            -(-self._impacts * SCORE_SCALE // min_scores[side_ids]), SCORE_SCALE
        )
        self._index = BlockMaxIndex(self._side_phrases, side_ids, scaled)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the verified leaks for each text."""
        words = Words.terms(texts)
        hashes, offsets = _hash_ngrams(words, self._rule.ngram)
        ngram_ids = self._vocabulary.get_indexer(hashes)
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for doc, items in self._retrieve(ngram_ids, offsets).items():
            doc_ngrams = ngram_ids[offsets[doc] : offsets[doc + 1]]
            positions = np.flatnonzero(doc_ngrams >= 0)
            matches = (
                self._verify(item, doc_ngrams[positions], positions)
                for item in sorted(items)
            )
            if leaks := list(filter(None, matches)):
                starts, ends = words.code_points(doc)
                results[doc] = [
                    (*leak, starts[first], ends[last]) for *leak, first, last in leaks
                ]
        return results

    def _retrieve(
        self, ngram_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[int, set[int]]:
        """Map each document to the items for which it meets either side's score threshold."""
        known_positions = np.flatnonzero(ngram_ids >= 0)
        docs = arrays.offsets_to_row_indices(np.searchsorted(known_positions, offsets))
        docs, side_ids, _ = self._index.above(
            docs, ngram_ids[known_positions], SCORE_SCALE
        ).T
        candidates = defaultdict(set)
        for doc, item in zip(docs.tolist(), self._item_of_side[side_ids].tolist()):
            candidates[doc].add(item)
        return candidates

    def _verify(
        self, item: int, doc_ngrams: np.ndarray, positions: np.ndarray
    ) -> tuple | None:
        """Return a leak's item ID, score, overlaps and first and last term positions, or None."""
        rule = self._rule
        item_ngrams = self._item_phrases[
            self._item_bounds[item] : self._item_bounds[item + 1]
        ]
        covered = np.convolve(np.isin(item_ngrams, doc_ngrams), np.ones(rule.ngram)) > 0
        if covered.sum() < rule.min_terms:
            return None
        sides = np.split(covered, [self._question_terms[item]])
        overlaps = [side.mean() if len(side) else None for side in sides]
        if max(filter(None, overlaps)) < rule.min_overlap:
            return None
        positions = positions[np.isin(doc_ngrams, item_ngrams)]
        score = self._score(item, doc_ngrams)
        return (
            self._item_ids[item],
            score,
            *overlaps,
            positions[0],
            positions[-1] + rule.ngram - 1,
        )

    def _score(self, item: int, doc_ngrams: np.ndarray) -> float:
        """Return the best per-side BM25 score, normalised by that side's self-match score."""
        offsets = self._side_bounds[
            self._sides_of_items[item] : self._sides_of_items[item + 1] + 1
        ]
        item_slice = slice(offsets[0], offsets[-1])
        impacts = self._impacts[item_slice] * np.isin(
            self._side_phrases[item_slice], doc_ngrams
        )
        return min(
            arrays.row_sums(impacts, offsets - offsets[0]).max() / SCORE_SCALE, 1.0
        )
