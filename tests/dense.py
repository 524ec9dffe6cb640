"""Dense-matrix reference implementations for validating the distributed model fits."""

from __future__ import annotations

import numpy as np
import pandas as pd


def one_hot_encode(labels) -> np.ndarray:
    """Return one indicator column per distinct label."""
    return pd.get_dummies(labels).to_numpy(float)


def least_squares_with_dummies(
    x: np.ndarray, y: np.ndarray, groups
) -> tuple[np.ndarray, np.ndarray]:
    """Fit OLS with one dummy per group and return the slopes and their standard errors, clustered by group."""
    design = np.hstack([x, one_hot_encode(groups)])
    pseudoinverse = np.linalg.pinv(design)
    coefficients = pseudoinverse @ y
    influence = (pseudoinverse * (y - design @ coefficients)) @ one_hot_encode(groups)
    return coefficients[: x.shape[1]], np.sqrt((influence**2).sum(axis=1))[: x.shape[1]]


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-log_odds))


def logit_gradient(
    x: np.ndarray, y: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the mean gradient of the logistic log-likelihood, intercept first. It is zero only at the maximum."""
    design = np.c_[np.ones(len(x)), x]
    return design.T @ (y - logistic(design @ coefficients)) / len(x)
