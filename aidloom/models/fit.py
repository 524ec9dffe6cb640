"""Regression results and linear algebra helpers shared by the regression models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.operators.moments import compute_cross_products, linear_combination
from aidloom.sources.tables import inline_table

INTERCEPT = "intercept"
CONVERGED = "converged"
NOT_UNIQUE = "not unique"
NO_FINITE_MAXIMUM = "no finite maximum"
NORMAL_95 = 1.959963984540054

_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Fit:
    """The result of a regression. ``estimates`` is None unless ``status`` is ``CONVERGED``."""

    terms: tuple[str, ...]
    n_obs: int
    status: str
    estimates: np.ndarray | None = None
    covariance: np.ndarray | None = None
    n_groups: int | None = None
    iterations: int = 0

    def linear_predictor(self) -> Column:
        """Return the linear predictor as a column expression, or null if there are no estimates."""
        if self.estimates is None:
            return F.lit(None).cast("double")
        weights = dict(zip(self.terms, self.estimates.tolist()))
        intercept = weights.pop(INTERCEPT, 0.0)
        return linear_combination(list(weights), list(weights.values())) + intercept

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, with ``estimate``, ``std_error`` and ``n_obs``."""
        nulls = [None] * len(self.terms)
        estimates = nulls if self.estimates is None else self.estimates.tolist()
        std_errors = (
            nulls
            if self.covariance is None
            else np.sqrt(np.diag(self.covariance).clip(0)).tolist()
        )
        rows = [
            (*values, self.n_obs) for values in zip(self.terms, estimates, std_errors)
        ]
        return inline_table(
            spark, rows, "term string, estimate double, std_error double, n_obs bigint"
        )

    def convergence(self, spark: SparkSession) -> DataFrame:
        """Return a single-row convergence summary, including the reason for any failure."""
        row = (self.status == CONVERGED, self.status, self.iterations, self.n_obs)
        return inline_table(
            spark,
            [row],
            "converged boolean, status string, iterations int, n_obs bigint",
        )


def has_full_rank(gram: np.ndarray) -> bool:
    """Return whether the terms are linearly independent, using a scale-invariant check on their Gram matrix."""
    norms = np.sqrt(np.diag(gram))
    if not (np.isfinite(gram).all() and (norms > 0).all()):
        return False
    return bool(np.linalg.eigvalsh(gram / np.outer(norms, norms))[0] > _RANK_TOLERANCE)


def compute_clustered_covariance(
    df: DataFrame,
    terms: Sequence[str],
    residual: Column,
    cluster_cols: Sequence[str],
    information: np.ndarray,
) -> np.ndarray:
    """Compute the cluster-robust (sandwich) covariance, which allows arbitrary error correlation within clusters."""
    df = df.withColumn("_residual", residual)
    scores = df.groupBy(*cluster_cols).agg(
        *(F.sum(F.col(term) * F.col("_residual")).alias(term) for term in terms)
    )
    inverse_information = np.linalg.inv(information)
    return (
        inverse_information
        @ compute_cross_products(scores, terms)
        @ inverse_information
    )
