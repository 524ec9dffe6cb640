"""A linear-chain conditional random field with labels bad (0) and good (1), vectorized over a batch of chains.

See Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001. The model is trained on partially labeled
chains by maximizing the marginal likelihood of all labelings consistent with the known labels (Tsuboi et al., 2008).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

UNKNOWN_LABEL = -1

# Log score for a label that contradicts a known label. It must be finite so that it can be subtracted later.
_MASKED_LOG_SCORE = -1e4
# L2 penalty multiplier for neighbor weights and transitions, so the model prefers an item's own features.
_CONTEXT_PENALTY = 20.0
_MAX_STEPS = 80
_REMEMBERED_STEPS = 12
_TOLERANCE = 1e-5

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Posterior(NamedTuple):
    """Per-item marginal probabilities of each label and of each (previous label, current label) pair.

    ``log_total`` holds each chain's log partition function at its last item, and 0 elsewhere.
    """

    labels: np.ndarray
    pairs: np.ndarray
    log_total: np.ndarray


class Chains:
    """A flat sequence of items grouped into chains by ``chain_ids``, which must be sorted in ascending order."""

    def __init__(self, chain_ids: np.ndarray):
        positions = np.arange(len(chain_ids))
        self.n_before = positions - np.searchsorted(chain_ids, chain_ids)
        self.n_after = np.searchsorted(chain_ids, chain_ids, "right") - 1 - positions

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous item's value (lag), or 0 at the start of a chain."""
        return np.roll(values, 1) * (self.n_before > 0)

    def following(self, values: np.ndarray) -> np.ndarray:
        """Return the next item's value (lead), or 0 at the end of a chain."""
        return np.roll(values, -1) * (self.n_after > 0)

    def forward_backward(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> Posterior:
        """Compute the exact posterior from per-item emission scores and label transition scores."""
        forward = _compute_forward_messages(scores, transitions, self.n_before)
        backward = _compute_forward_messages(
            scores[::-1], transitions.T, self.n_after[::-1]
        )[::-1]
        pair_scores = (
            np.roll(forward, 1, axis=0)[:, :, None] + transitions + backward[:, None, :]
        )
        return Posterior(
            _softmax(forward + backward - scores),
            _softmax(pair_scores.reshape(-1, 4)) * (self.n_before > 0)[:, None],
            np.logaddexp(*forward.T) * (self.n_after == 0),
        )


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. The rows of ``weights`` score the good label from the previous, current and next item's features."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(cls, params: np.ndarray) -> ChainModel:
        """Build a model from a flat vector of row-major weights followed by the four transition scores."""
        return cls(params[:-4].reshape(3, -1), params[-4:].reshape(2, 2))

    def scores(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """Return each item's emission scores for the bad label (always 0) and the good label."""
        prev_scores, current_scores, next_scores = self.weights @ features.T
        return np.column_stack(
            (
                np.zeros_like(current_scores),
                chains.previous(prev_scores)
                + current_scores
                + chains.following(next_scores),
            )
        )

    def marginals(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """Return each item's marginal probability of the good label, given its whole chain."""
        return chains.forward_backward(
            self.scores(features, chains), self.transitions
        ).labels[:, 1]


def fit(
    features: np.ndarray,
    chains: Chains,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> ChainModel:
    """Fit a model by minimizing the loss from ``make_objective``. With no items, both labels stay equally likely."""
    n_features = features.shape[1]
    penalties = np.full(3 * n_features + 4, _CONTEXT_PENALTY * penalty)
    penalties[n_features : 2 * n_features] = penalty
    return ChainModel.of(
        _minimize_lbfgs(
            make_objective(features, chains, labels, sample_weights, penalties),
            np.zeros_like(penalties),
        )
    )


def make_objective(
    features: np.ndarray,
    chains: Chains,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: np.ndarray | float,
) -> Objective:
    """Build a function that returns the L2-regularized negative log-likelihood of the known labels and its gradient.

    ``labels`` holds each item's label or ``UNKNOWN_LABEL``. ``sample_weights`` holds the weight of each item's chain.
    """
    constraints = _MASKED_LOG_SCORE * np.column_stack((labels == 1, labels == 0))

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = ChainModel.of(params)
        scores = model.scores(features, chains)
        unconstrained, constrained = (
            chains.forward_backward(emissions, model.transitions)
            for emissions in (scores, scores + constraints)
        )
        residuals = sample_weights * (unconstrained.labels - constrained.labels)[:, 1]
        weight_gradient = (
            np.stack(
                (chains.following(residuals), residuals, chains.previous(residuals))
            )
            @ features
        )
        gradient = np.append(
            weight_gradient, sample_weights @ (unconstrained.pairs - constrained.pairs)
        )
        loss = sample_weights @ (unconstrained.log_total - constrained.log_total)
        return loss + (penalty * params) @ params / 2, gradient + penalty * params

    return compute_loss_and_gradient


def _compute_forward_messages(
    scores: np.ndarray, transitions: np.ndarray, n_before: np.ndarray
) -> np.ndarray:
    """Compute forward messages: for each item and label, the log-sum-exp over labelings of the chain up to that item.

    These are prefix products of 2 x 2 matrices. A prefix scan with a doubling stride takes log n steps for n items.
    """
    products = scores[:, None, :] + transitions * (n_before > 0)[:, None, None]
    active_idx, stride = np.flatnonzero(n_before), 1
    while len(active_idx):
        left = products[active_idx - stride]
        right = products[active_idx]
        products[active_idx] = np.logaddexp(
            left[:, :, :1] + right[:, :1], left[:, :, 1:] + right[:, 1:]
        )
        stride *= 2
        active_idx = active_idx[n_before[active_idx] >= stride]
    return products[:, 0]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _minimize_lbfgs(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_STEPS):
        step = -_compute_lbfgs_direction(gradient, history[-_REMEMBERED_STEPS:])
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and step @ step > 1e-20:
            step = step / 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * max(loss, 1):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient, []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
        )
    return direction
