"""Detect licence texts and notices, including reworded, rewrapped or truncated ones.

Templates are fingerprinted by winnowing (Schleimer et al., 2003), which selects the minimum n-gram
hash in each sliding window. Every n-gram of a document is looked up in an inverted index of these
fingerprints, so templates shorter than a winnowing window are also found. A template becomes a
candidate when enough hits agree on its start offset, and each candidate is verified with a banded
local alignment.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from millrace.llm import arrays
from millrace.llm.batches import apply_to_texts, cache_per_worker
from millrace.llm.license_templates import TEMPLATES, Template
from millrace.llm.words import Words

# Caps the size of the broadcast templates. The full SPDX list is about a third of this limit.
MAX_TEMPLATE_CHARS = 2**24

_MATCH, _MISMATCH, _GAP = 2, 1, 1


@dataclass(frozen=True)
class MatchingConfig:
    """Licence matching parameters. Texts are compared term by term, ignoring punctuation.

    A match requires either ``min_terms`` aligned terms, or the template's key phrases and
    ``min_coverage`` of its terms. Any ``phrase + window - 1`` consecutive template terms contain a
    fingerprint. A candidate must hit a ``min_fingerprints`` fraction of the template's
    fingerprints, or as many as ``min_terms`` consecutive terms are guaranteed to contain.
    Insertions and deletions may shift the alignment by up to ``band`` terms, capped at a quarter
    of the template length.
    """

    phrase: int = 3
    window: int = 3
    min_fingerprints: float = 0.15
    min_coverage: float = 0.4
    band: int = 48
    min_terms: int = 30


class Alignment(NamedTuple):
    """A local alignment: score, matched term count, and first and last term index in the text."""

    score: int
    matched: int
    first: int
    last: int


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Add a ``licenses`` array with ``license``, ``coverage``, ``start`` and ``end`` per match.

    ``coverage`` is the fraction of template terms found in order in the text. Spans are zero-based,
    end-exclusive code point offsets, sorted by start. Overlaps are resolved by alignment score,
    then coverage, then template order. Before that, a match missing its key phrases is dropped if
    it overlaps a match from the same family whose key phrases are present.

    Null or empty text has no matches. Each text is scanned in full and independently, without a
    shuffle. An existing ``licenses`` column is overwritten; other columns are preserved.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    if (
        min(map(len, _term_hashes([template.text for template in templates])))
        < config.phrase
    ):
        raise ValueError(f"every template needs {config.phrase} terms")
    template_rows = [tuple(template) for template in templates]
    get_scanner = cache_per_worker(
        documents.sparkSession,
        template_rows,
        lambda rows: _LicenseScanner(rows, config),
    )
    return_type = "array<struct<license:string,coverage:double,start:long,end:long>>"
    matches = apply_to_texts(
        lambda texts: get_scanner().scan(texts), return_type, "text"
    )
    return documents.withColumn("licenses", matches)


def winnow(ngram_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each window, rightmost on ties."""
    windows = sliding_window_view(ngram_hashes, min(window_size, len(ngram_hashes)))
    window_ends = np.arange(len(windows)) + windows.shape[1] - 1
    return np.unique(window_ends - windows[:, ::-1].argmin(axis=1))


def align_in_band(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> Alignment:
    """Run banded Smith-Waterman: template term ``i`` may align at ``i + low`` to ``i + high``."""
    positions = np.arange(len(template))[:, None] + np.arange(low, high + 1)
    in_bounds = (positions >= 0) & (positions < len(text))
    is_match = in_bounds & (text.take(positions, mode="clip") == template[:, None])
    match_scores = np.where(is_match, _MATCH, -_MISMATCH)
    scores = np.zeros((len(template) + 1, high - low + 2), np.int64)
    gap_penalties = _GAP * np.arange(high - low + 1)
    for row, prev_scores in enumerate(scores[:-1]):
        row_scores = np.maximum(
            np.maximum(prev_scores[:-1] + match_scores[row], prev_scores[1:] - _GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(row_scores + gap_penalties) - gap_penalties
        )

    row, column = np.unravel_index(scores.argmax(), scores.shape)
    matched = []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            matched += [positions[row, column]] * int(is_match[row, column])
        elif score == scores[row - 1, column + 1] - _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(
        scores.max(), len(matched), min(matched, default=0), max(matched, default=-1)
    )


class _LicenseScanner:
    """Per-worker scanner backed by an inverted index of template fingerprints."""

    def __init__(self, templates: Sequence[tuple], config: MatchingConfig) -> None:
        self._matching = config
        self._licenses, texts, keys, self._families = zip(*templates)
        self._terms = _term_hashes(texts)
        self._keys = [
            _term_hashes([key] if isinstance(key, str) else key) for key in keys
        ]
        self._fingerprint_counts = []
        postings = defaultdict(list)
        for template_id, terms in enumerate(self._terms):
            ngram_hashes = arrays.rolling_hashes(terms, config.phrase)
            positions = winnow(ngram_hashes, config.window).tolist()
            self._fingerprint_counts.append(len(positions))
            for position in positions:
                postings[ngram_hashes[position]].append((template_id, position))
        self._fingerprints = pd.Index(np.array(list(postings), np.uint64))
        self._postings = list(postings.values())

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the licence matches for each text."""
        words = Words.terms(texts)
        hashes = words.hashes()
        window_starts, offsets = words.windows(self._matching.phrase)
        ngram_hashes = arrays.rolling_hashes(hashes, self._matching.phrase)[
            window_starts
        ]
        fingerprint_ids = self._fingerprints.get_indexer(ngram_hashes)
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.unique(
            np.searchsorted(offsets, np.flatnonzero(fingerprint_ids >= 0), "right") - 1
        ):
            terms = hashes[words.bounds[row] : words.bounds[row + 1]]
            if matches := self._best_matches(
                terms, fingerprint_ids[offsets[row] : offsets[row + 1]]
            ):
                starts, ends = words.code_points(row)
                results[row] = [
                    (*rest, starts[first], ends[last]) for first, last, *rest in matches
                ]
        return results

    def _best_matches(
        self, terms: np.ndarray, fingerprint_ids: np.ndarray
    ) -> list[tuple]:
        """Return the best non-overlapping matches as (first term, last term, licence, coverage)."""
        ranked_matches = sorted(self._matches(terms, fingerprint_ids))
        key_match_masks = defaultdict(lambda: np.zeros(len(terms), bool))
        for *_, template_id, first, last, has_key in ranked_matches:
            if has_key and (family := self._families[template_id]):
                key_match_masks[family][first : last + 1] = True
        is_covered = np.zeros(len(terms), bool)
        best_matches = []
        for _, neg_coverage, template_id, first, last, has_key in ranked_matches:
            span = slice(first, last + 1)
            family = "" if has_key else self._families[template_id]
            if not is_covered[span].any() and not (
                family and key_match_masks[family][span].any()
            ):
                is_covered[span] = True
                best_matches.append(
                    (first, last, family or self._licenses[template_id], -neg_coverage)
                )
        return sorted(best_matches)

    def _matches(
        self, terms: np.ndarray, fingerprint_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(-score, -coverage, template_id, first, last, has_key)`` per verified candidate."""
        config = self._matching
        for template_id, low, high in self._candidates(fingerprint_ids):
            template_terms = self._terms[template_id]
            candidate_terms = terms[max(low, 0) : high + len(template_terms)]
            # A template shorter than ``min_terms`` cannot match without its key phrases.
            if len(template_terms) >= config.min_terms or self._has_key(
                template_id, candidate_terms
            ):
                score, n_matched, first, last = align_in_band(
                    template_terms, terms, low, high
                )
                coverage = n_matched / len(template_terms)
                has_key = self._has_key(template_id, terms[first : last + 1])
                if n_matched >= config.min_terms or (
                    has_key and coverage >= config.min_coverage
                ):
                    yield -score, -coverage, template_id, first, last, has_key

    def _has_key(self, template_id: int, terms: np.ndarray) -> bool:
        return all(
            phrase.tobytes() in terms.tobytes() for phrase in self._keys[template_id]
        )

    def _candidates(
        self, fingerprint_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the ID and band limits of each template with enough hits on nearby diagonals."""
        diagonals = defaultdict(list)
        for text_position in np.flatnonzero(fingerprint_ids >= 0).tolist():
            for template_id, template_position in self._postings[
                fingerprint_ids[text_position]
            ]:
                diagonals[template_id].append(text_position - template_position)
        config = self._matching
        guaranteed_hits = (config.min_terms - config.phrase + 1) // config.window
        for template_id, hits in diagonals.items():
            band = min(config.band, len(self._terms[template_id]) // 4)
            min_hits = min(
                config.min_fingerprints * self._fingerprint_counts[template_id],
                guaranteed_hits,
            )
            hits.sort()
            start = 0
            while start < len(hits):
                end = bisect_right(hits, hits[start] + band)
                has_enough_hits = end - start >= min_hits
                if has_enough_hits:
                    yield template_id, hits[start] - band, hits[end - 1] + band
                start = end if has_enough_hits else start + 1


def _term_hashes(texts: Sequence[str]) -> list[np.ndarray]:
    words = Words.terms(pa.array(texts, pa.string()))
    hashes = words.hashes()
    return [hashes[start:end] for start, end in pairwise(words.bounds)]
