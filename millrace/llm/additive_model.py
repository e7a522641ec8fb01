"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log odds are a sum of lookup tables, one per feature and one per selected feature pair. The
tables are trained by cyclic gradient boosting: each round adds one shallow tree to each table,
fitted to a gradient histogram. Every table can be plotted and interpreted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

_VALIDATION_FOLD = 6


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. A phase stops after ``patience`` rounds of no validation gain."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    leaves: int = 3
    min_leaf_rows: int = 4
    leaf_penalty: float = 2.0
    learning_rate: float = 0.05
    max_rounds: int = 200
    patience: int = 10


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: Sequence[int], edges: Sequence[np.ndarray]) -> Term:
        """Create a zero-initialised term, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            tuple(features),
            term_edges,
            np.zeros([len(axis) + 1 for axis in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of ``values``."""
        axes = zip(self.edges, self.features)
        bins = [np.searchsorted(edges, values[:, feature]) for edges, feature in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are ``intercept`` plus one table entry per term."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit to a matrix of finite values and 0/1 labels. With no rows, the model predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(intercept, ())
        booster = _Booster(values, labels, intercept, config)
        features = range(values.shape[1])
        main_edges = [_compute_bin_edges(column, config.bins) for column in values.T]
        main_effects = [Term.blank([feature], main_edges) for feature in features]
        booster.boost(main_effects)

        pair_edges = [
            _compute_bin_edges(column, config.pair_bins) for column in values.T
        ]
        candidates = [
            Term.blank(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(candidates, key=booster.promise, reverse=True)[
            : config.pairs
        ]
        booster.boost(interactions)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


class _Booster:
    """Tracks the current log odds of the training rows and fits trees to improve them.

    A histogram stacks gradient sums, Hessian sums and row counts along its first axis.
    """

    def __init__(
        self,
        values: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        config: BoostingConfig,
    ) -> None:
        self._values = values
        self._labels = labels
        self._settings = config
        self._log_odds = np.full(len(labels), intercept)
        # Hold out every sixth row of each class for validation, unless either class is too small.
        self._is_fitted = np.ones(len(labels), bool)
        by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        if min(map(len, by_label)) >= 10 * _VALIDATION_FOLD:
            self._is_fitted[
                np.concatenate([rows[::_VALIDATION_FOLD] for rows in by_label])
            ] = False
        self._is_watched = (
            self._is_fitted if self._is_fitted.all() else ~self._is_fitted
        )

    def boost(self, terms: Sequence[Term]) -> None:
        """Train the tables of ``terms`` in place, keeping the values from the best round."""
        cells = [term.cells(self._values) for term in terms]
        best_round = 0
        best_loss = self._loss()
        best_log_odds = self._log_odds.copy()
        pending_updates = [np.zeros_like(term.table) for term in terms]
        for round_number in range(1, self._settings.max_rounds + 1):
            for term, term_cells, update in zip(terms, cells, pending_updates):
                step = self._settings.learning_rate * self._tree(term, term_cells)[1]
                update += step
                self._log_odds += step.take(term_cells)
            if (loss := self._loss()) < best_loss:
                best_round = round_number
                best_loss = loss
                best_log_odds = self._log_odds.copy()
                for term, update in zip(terms, pending_updates):
                    term.table[...] += update
                    update[...] = 0
            if round_number - best_round >= self._settings.patience:
                break
        self._log_odds = best_log_odds

    def promise(self, pair: Term) -> float:
        """Return the gain of one tree on a feature pair, given the current predictions."""
        return self._tree(pair, pair.cells(self._values))[0]

    def _loss(self) -> float:
        return np.logaddexp(
            0, (self._log_odds * (1 - 2 * self._labels))[self._is_watched]
        ).mean()

    def _tree(self, term: Term, cells: np.ndarray) -> tuple[float, np.ndarray]:
        """Fit the best shallow tree on a term's bins and return its gain and lookup table."""
        probabilities = _sigmoid(self._log_odds)
        weights = (
            self._labels - probabilities,
            probabilities * (1 - probabilities),
            1.0,
        )
        sums = [
            np.bincount(cells, weight * self._is_fitted, term.table.size)
            for weight in weights
        ]
        histogram = np.reshape(sums, (3, *term.table.shape))
        if term.table.ndim == 1:
            return self._intervals(histogram, self._settings.leaves)
        gain, table = self._quadrants(histogram.swapaxes(1, 2))
        return max(
            self._quadrants(histogram), (gain, table.T), key=lambda tree: tree[0]
        )

    def _intervals(
        self, histogram: np.ndarray, max_leaves: int
    ) -> tuple[float, np.ndarray]:
        """Greedily split one axis into at most ``max_leaves`` intervals."""
        splits = [0, histogram.shape[1]]
        for _ in range(max_leaves - 1):
            gains = [
                self._cut_gains(histogram[:, start:end])
                for start, end in pairwise(splits)
            ]
            if (gains := np.concatenate(gains)).max() > 0:
                splits = sorted([*splits, gains.argmax() + 1])
        sums = np.add.reduceat(histogram, splits[:-1], axis=1)
        leaf_values = sums[0] / (sums[1] + self._settings.leaf_penalty)
        return self._gain(sums).sum(), np.repeat(leaf_values, np.diff(splits))

    def _quadrants(self, histogram: np.ndarray) -> tuple[float, np.ndarray]:
        """Split once on the first axis, then split each half once on the second."""
        left = histogram.cumsum(axis=1)
        gains = sum(
            self._gain(half.sum(axis=-1)) + self._cut_gains(half).max(axis=-1)
            for half in (left, left[:, -1:] - left)
        )
        halves = np.split(histogram, [gains.argmax() + 1], axis=1)
        rows = [self._intervals(half.sum(axis=1), 2)[1] for half in halves]
        return gains.max(), np.repeat(rows, [half.shape[1] for half in halves], axis=0)

    def _cut_gains(self, histogram: np.ndarray) -> np.ndarray:
        """Return the split gain after each bin of the last axis; 0 if a leaf has too few rows."""
        left = histogram.cumsum(axis=-1)
        total = left[..., -1:]
        gains = self._gain(left) + self._gain(total - left) - self._gain(total)
        return gains * (
            np.minimum(left[2], total[2] - left[2]) >= self._settings.min_leaf_rows
        )

    def _gain(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self._settings.leaf_penalty)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent values, at quantiles and in the widest gaps.

    The gap edges keep a cluster of outliers from sharing a bin with the nearest inliers.
    """
    ordered = np.sort(column)
    distinct = np.unique(ordered)
    at_quantiles = np.searchsorted(
        distinct, ordered[np.arange(1, n_bins) * len(ordered) // n_bins]
    )
    at_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 8]
    lower_indices = np.union1d(at_quantiles[at_quantiles < len(distinct) - 1], at_gaps)
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
