"""Batched BM25 threshold retrieval using block-max WAND (Ding and Suel, 2011).

Each query has one cursor per term into that term's posting list. Instead of looping over queries,
each step advances all of them with vectorized array operations, until all cursors are exhausted.
"""

from __future__ import annotations

import numpy as np

from millrace.llm import arrays

# Fixed-point value of a score of 1. Impacts are integers so that bounds and scores sum exactly.
SCORE_SCALE = 2**24


def bm25_impacts(
    doc_ids: np.ndarray,
    term_freqs: np.ndarray,
    doc_freqs: np.ndarray,
    num_docs: int,
    avg_doc_length: float,
    k1: float = 1.2,
    b: float = 0.75,
) -> np.ndarray:
    """Compute each posting's BM25 weight, normalized by its document's score against itself.

    A posting's term occurs ``term_freqs`` times in its document, and appears in ``doc_freqs`` of
    the ``num_docs`` documents.
    """
    doc_lengths = np.bincount(doc_ids, term_freqs)[doc_ids]
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf
        * term_freqs
        * (k1 + 1)
        / (term_freqs + k1 * (1 - b + b * doc_lengths / avg_doc_length))
    )
    return np.ceil(
        SCORE_SCALE * weights / np.bincount(doc_ids, weights)[doc_ids]
    ).astype(np.int64)


class BlockMaxIndex:
    """Inverted index that stores the maximum impact of each posting list and each of its blocks.

    Term and document (entry) IDs are zero-based. Every posting list ends with a sentinel posting
    past the last document ID.
    """

    def __init__(
        self,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ) -> None:
        self._end = int(doc_ids.max()) + 1
        all_term_ids = np.arange(term_ids.max() + 1)
        keys = np.concatenate(
            [self._key(term_ids, doc_ids), self._key(all_term_ids, self._end)]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._terms, self._entries = np.divmod(self._keys, self._end + 1)
        self._impacts = np.concatenate([impacts, np.zeros_like(all_term_ids)])[order]

        self._list_starts = np.searchsorted(self._terms, all_term_ids)
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)[
            self._terms
        ]
        positions = np.arange(len(keys)) - self._list_starts[self._terms]
        block_starts = np.flatnonzero(positions % block_size == 0)
        block_ends = np.append(block_starts[1:], len(keys))
        block_ids = arrays.offsets_to_row_indices(np.append(block_starts, len(keys)))
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)[block_ids]
        self._block_last = self._entries[block_ends - 1][block_ids]

        # A cursor packs the query ID into the high 32 bits and the posting's rank in document order
        # into the low 32 bits, so a single sort orders the cursors of every query.
        self._by_entry = np.argsort(self._entries, kind="stable")
        self._ranks = np.argsort(self._by_entry)
        self._first_ranks = np.searchsorted(
            self._entries[self._by_entry], np.arange(self._end + 2)
        )

    def above(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a (query ID, document ID, score) row for each pair scoring at least ``threshold``.

        Query ``query_ids[i]`` contains term ``term_ids[i]``. Duplicate terms in a query count once.
        """
        cursors = np.sort(query_ids << 32 | self._ranks[self._list_starts[term_ids]])
        cursors = cursors[arrays.run_start_mask(cursors)]
        results = [np.empty((0, 3), np.int64)]
        while len(cursors):
            hits, cursors = self._step(cursors, threshold)
            results.append(hits)
        return np.concatenate(results)

    def _step(
        self, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = self._by_entry[cursors & 0xFFFFFFFF]
        starts = np.flatnonzero(arrays.run_start_mask(cursors >> 32))
        ends = np.append(starts[1:], len(cursors))

        # The pivot is the first document at which the cumulative list maxima reach the threshold.
        cumulative_bounds = arrays.counts_to_offsets(self._list_max[postings])
        cutoffs = np.searchsorted(
            cumulative_bounds, cumulative_bounds[starts] + threshold
        )
        has_pivot = cutoffs <= ends
        is_active = np.repeat(has_pivot, ends - starts)
        starts, ends = starts[has_pivot], ends[has_pivot]
        pivots = self._entries[postings[cutoffs[has_pivot] - 1]]
        query_ids = cursors[starts] >> 32

        # Only cursors at or before the pivot can match it. The maxima of the blocks covering the
        # pivot give an upper bound on its score.
        prefix_ends = np.searchsorted(
            cursors, query_ids << 32 | self._first_ranks[pivots + 1]
        )
        prefix_idx = arrays.concat_ranges(starts, prefix_ends - starts)
        offsets = arrays.counts_to_offsets(prefix_ends - starts)
        query_idx = arrays.offsets_to_row_indices(offsets)
        term_ids = self._terms[postings[prefix_idx]]
        next_postings = np.searchsorted(
            self._keys, self._key(term_ids, pivots[query_idx])
        )
        is_candidate = (
            np.add.reduceat(self._block_max[next_postings], offsets[:-1]) >= threshold
        )

        on_pivot = is_candidate[query_idx] & (
            self._entries[next_postings] == pivots[query_idx]
        )
        scores = np.bincount(
            query_idx[on_pivot], self._impacts[next_postings[on_pivot]], len(pivots)
        )
        hits = np.column_stack([query_ids, pivots, scores.astype(np.int64)])[
            scores >= threshold
        ]

        # If the block bound is below the threshold, no document can qualify until one of the blocks
        # ends or another posting list contributes, so skip ahead to that point.
        next_list_docs = np.where(
            prefix_ends < ends,
            self._entries[postings[prefix_ends % len(cursors)]],
            self._end,
        )
        target_docs = np.minimum(
            np.minimum.reduceat(self._block_last[next_postings], offsets[:-1]) + 1,
            next_list_docs,
        )
        skip_mask = ~is_candidate[query_idx]
        next_postings[skip_mask] = np.searchsorted(
            self._keys,
            self._key(term_ids[skip_mask], target_docs[query_idx[skip_mask]]),
        )
        next_postings += on_pivot

        cursors[prefix_idx] = query_ids[query_idx] << 32 | self._ranks[next_postings]
        is_active[prefix_idx] = self._entries[next_postings] < self._end
        return hits, np.sort(cursors[is_active])

    def _key(self, term_ids: np.ndarray, doc_ids: np.ndarray | int) -> np.ndarray:
        return term_ids * (self._end + 1) + doc_ids
