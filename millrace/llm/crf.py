"""A linear-chain conditional random field over named binary features (Lafferty et al., 2001).

Each timestep is vectorised with NumPy across all sequences in a batch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with emission and transition weights.

    ``weights[f, s]`` scores feature ``f`` in state ``s``, and ``transitions[r, s]`` scores the
    transition from ``r`` to ``s``. Input is one Arrow list of feature names per position, plus the
    sequence offsets.
    """

    features: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_lists: pa.Array,
        offsets: np.ndarray,
        labels: np.ndarray,
        n_states: int,
        l2_penalty: float = 1.0,
        max_iter: int = 120,
    ) -> ChainCrf:
        """Maximise the L2-regularised conditional log-likelihood of ``labels`` using L-BFGS."""
        features = pc.unique(feature_lists.flatten()).sort()
        positions, feature_ids = _active_features(feature_lists, features)
        steps = _positions_by_timestep(offsets)
        one_hot = np.eye(n_states)[labels]
        observed_counts = sum(
            (one_hot[step - 1].T @ one_hot[step] for step in steps[1:]), start=0
        )

        def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:-n_states]
            transitions = params[-n_states:]
            scores = _scatter_add(weights, feature_ids, positions, len(labels))
            log_partition, marginals, expected_counts = _forward_backward(
                scores, transitions, steps
            )
            loss = (
                log_partition
                - (scores * one_hot).sum()
                - (transitions * observed_counts).sum()
            )
            weight_grad = _scatter_add(
                marginals - one_hot, positions, feature_ids, len(features)
            )
            grad = np.vstack([weight_grad, expected_counts - observed_counts])
            return loss + l2_penalty / 2 * (params**2).sum(), grad + l2_penalty * params

        solution = _minimise_lbfgs(
            compute_loss_and_grad,
            np.zeros((len(features) + n_states, n_states)),
            max_iter,
        )
        return cls(features, solution[:-n_states], solution[-n_states:])

    def decode(self, feature_lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely states using Viterbi. Unknown features are ignored."""
        positions, feature_ids = _active_features(feature_lists, self.features)
        scores = _scatter_add(self.weights, feature_ids, positions, len(feature_lists))
        backpointers = np.zeros(scores.shape, np.int64)
        steps = _positions_by_timestep(offsets)[1:]
        for step in steps:
            path_scores = scores[step - 1, :, None] + self.transitions
            backpointers[step] = path_scores.argmax(axis=1)
            scores[step] += path_scores.max(axis=1)
        states = scores.argmax(axis=1)
        for step in reversed(steps):
            states[step - 1] = backpointers[step, states[step]]
        return states


def _active_features(
    feature_lists: pa.Array, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and feature ID of each occurrence of a known feature."""
    ids = (
        pc.index_in(feature_lists.flatten(), features)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    is_known = ids >= 0
    return pc.list_parent_indices(feature_lists).to_numpy()[is_known], ids[is_known]


def _scatter_add(
    rows: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Sum each ``rows[source]`` into its target row in a new matrix of ``size`` rows."""
    sums = [np.bincount(targets, column[sources], size) for column in rows.T]
    return np.column_stack(sums).astype(float)


def _positions_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group flat positions by timestep, omitting sequences that have already ended."""
    steps = []
    positions = offsets[:-1]
    ends = offsets[1:]
    while (is_active := positions < ends).any():
        steps.append(positions[is_active])
        positions = positions[is_active] + 1
        ends = ends[is_active]
    return steps


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, state marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scales = np.ones_like(max_scores)
    for t, step in enumerate(steps):
        unscaled = emissions[step] * (forward[step - 1] @ exp_transitions if t else 1)
        scales[step] = unscaled.sum(axis=1, keepdims=True)
        forward[step] = unscaled / scales[step]
    pair_sums = np.zeros_like(exp_transitions)
    for step in reversed(steps[1:]):
        message = emissions[step] * backward[step] / scales[step]
        backward[step - 1] = message @ exp_transitions.T
        pair_sums += forward[step - 1].T @ message
    return (
        (np.log(scales) + max_scores).sum(),
        forward * backward,
        pair_sums * exp_transitions,
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search.

    ``objective`` returns the loss and its gradient.
    """
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        if np.abs(grad).max() < _TOLERANCE:
            break
        step = -_newton_step(grad, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * np.vdot(
            step, grad
        ):
            step /= 2
        history.append((step, trial[1] - grad))
        params, improvement, (loss, grad) = params + step, loss - trial[0], trial
        if improvement < _TOLERANCE * loss:
            break
    return params


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return grad / np.linalg.norm(grad)
    step, alphas = grad.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(np.vdot(param_delta, step) / np.vdot(param_delta, grad_delta))
        step -= alphas[-1] * grad_delta
    step *= np.vdot(*history[-1]) / np.vdot(history[-1][1], history[-1][1])
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += (
            alpha - np.vdot(grad_delta, step) / np.vdot(param_delta, grad_delta)
        ) * param_delta
    return step
