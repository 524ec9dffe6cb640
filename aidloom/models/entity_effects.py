"""Executor-side estimation of per-entity random effects for multilevel models.

Each batch has one row per entity, with its outcomes in ``y`` and its flattened design matrix in ``x``.
The leading columns of the design matrix are the terms with random effects.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAX_STEPS = 50


class Parameters(NamedTuple):
    """Population-level parameters. ``noise`` is the residual variance, or None for a binary outcome."""

    effects: np.ndarray
    variances: np.ndarray
    noise: float | None


class EntityPosteriors:
    """Posterior mode and covariance of each entity's random effects."""

    def __init__(self, batch: pa.RecordBatch, params: Parameters):
        self._given = params
        self._sizes = batch["y"].value_lengths().to_numpy()
        self._y = batch["y"].flatten().to_numpy()
        self._x = batch["x"].flatten().to_numpy().reshape(len(self._y), -1)
        self._z = self._x[:, : len(params.variances)]
        self.modes = np.zeros((batch.num_rows, len(params.variances)))
        for _ in range(_MAX_STEPS):
            self._error, self._weight = self._errors_and_weights()
            precision = self._per_entity(self._z, self._z) + np.diag(
                1 / params.variances
            )
            self.covariances = np.linalg.inv(precision)
            gradient = (
                self._add_up(self._z * self._error[:, None])
                - self.modes / params.variances
            )
            step = np.einsum("gij,gj->gi", self.covariances, gradient)
            step_norm = np.abs(step).max(axis=1, keepdims=True)
            if step_norm.max() < 1e-8:
                break
            # Large Newton steps can overshoot on the log-odds scale, so cap them at 1 for binary outcomes.
            self.modes = self.modes + (
                step if params.noise else step / np.maximum(step_norm, 1)
            )

    def sums(self) -> np.ndarray:
        """Return this batch's partial sums of the information matrix, gradient, variance statistics and squared errors."""
        cross_information = self._per_entity(self._x, self._z)
        schur_correction = np.einsum(
            "gik,gjk->ij", cross_information @ self.covariances, cross_information
        )
        information = (self._x * self._weight[:, None]).T @ self._x - schur_correction
        effective_dof = (
            1 - np.einsum("gii->gi", self.covariances) / self._given.variances
        )
        squared_error = np.sum((self._error * (self._given.noise or 1.0)) ** 2)
        stats = [
            information,
            self._x.T @ self._error,
            (self.modes**2).sum(0),
            effective_dof.sum(0),
            squared_error,
        ]
        return np.concatenate([np.ravel(stat) for stat in stats])

    def _errors_and_weights(self) -> tuple[np.ndarray, np.ndarray]:
        random_effects = np.repeat(self.modes, self._sizes, axis=0)
        predictor = self._x @ self._given.effects + (self._z * random_effects).sum(
            axis=1
        )
        if self._given.noise:
            return (self._y - predictor) / self._given.noise, np.full(
                len(predictor), 1 / self._given.noise
            )
        probability = (1 + np.tanh(predictor / 2)) / 2
        return self._y - probability, probability * (1 - probability)

    def _per_entity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._add_up(np.einsum("ni,n,nj->nij", left, self._weight, right))

    def _add_up(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self._sizes) - self._sizes)
