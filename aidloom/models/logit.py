"""Unpenalised logistic regression for binary outcomes and for shares between 0 and 1.

MLlib returns arbitrary coefficients under collinearity or perfect separation. Inference requires
detecting both, so this module implements Newton's method directly, with one Spark pass per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.errors import ConvergenceError
from aidloom.functions.numeric import logistic
from aidloom.models.fit import (
    CONVERGED,
    INTERCEPT,
    NO_FINITE_MAXIMUM,
    NOT_UNIQUE,
    Fit,
    compute_clustered_covariance,
    has_full_rank,
)
from aidloom.operators.moments import compute_cross_products, linear_combination

MAX_ITERATIONS = 100
# The fit has converged once a step's sum of squared changes in log-odds is below this threshold.
_STEP_TOLERANCE = 1e-8
# Under separation the estimates diverge, and the Fisher information in that direction approaches zero.
_INFORMATION_TOLERANCE = 1e-10


def fit_logit(
    df: DataFrame, outcome: str, terms: Sequence[str], cluster_cols: Sequence[str] = ()
) -> Fit:
    """Fit a logistic regression with an intercept. With ``cluster_cols``, also estimate the clustered covariance.

    The terms must be finite. Scans ``df`` once per iteration, so materialize it first.
    """
    names = (INTERCEPT, *terms)
    design = df.select(
        *cluster_cols,
        F.lit(1.0).alias(INTERCEPT),
        *terms,
        F.col(outcome).cast("double").alias("_y"),
    )
    n_obs, mean = design.agg(F.count("*"), F.avg("_y")).first()
    if not n_obs or not 0 < mean < 1:
        return Fit(names, n_obs, NO_FINITE_MAXIMUM if n_obs else NOT_UNIQUE)

    estimates = np.array([math.log(mean / (1 - mean)), *np.zeros(len(terms))])
    information, gradient, log_likelihood = _compute_derivatives(
        design, names, estimates
    )
    # All rows start with the same weight, so dividing by it gives the unweighted Gram matrix.
    gram = information / (mean * (1 - mean))
    if not has_full_rank(gram):
        return Fit(names, n_obs, NOT_UNIQUE)
    whitening = np.linalg.inv(np.linalg.cholesky(gram))

    step = np.linalg.solve(information, gradient)
    for iteration in range(1, MAX_ITERATIONS + 1):
        if step @ gram @ step < _STEP_TOLERANCE:
            estimates, covariance = estimates + step, None
            if cluster_cols:
                scored_df = _add_likelihood_terms(design, names, estimates)
                covariance = compute_clustered_covariance(
                    scored_df, names, F.col("_error"), cluster_cols, information
                )
            return Fit(
                names, n_obs, CONVERGED, estimates, covariance, iterations=iteration
            )
        trial = _compute_derivatives(design, names, estimates + step)
        if trial[2] < log_likelihood - 1e-10 * abs(log_likelihood):
            step = step / 2
            continue
        estimates, (information, gradient, log_likelihood) = estimates + step, trial
        if (
            np.linalg.eigvalsh(whitening @ information @ whitening.T)[0]
            < _INFORMATION_TOLERANCE
        ):
            return Fit(names, n_obs, NO_FINITE_MAXIMUM, iterations=iteration)
        step = np.linalg.solve(information, gradient)
    raise ConvergenceError(
        f"the logistic fit did not settle in {MAX_ITERATIONS} iterations"
    )


def _add_likelihood_terms(
    design: DataFrame, names: Sequence[str], estimates: np.ndarray
) -> DataFrame:
    """Add each row's weight, residual and log-likelihood, using forms that are numerically stable near 0 and 1."""
    y, log_odds, p_pos, p_neg = map(F.col, ("_y", "_log_odds", "_yes", "_no"))
    normaliser = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    return (
        design.withColumn("_log_odds", linear_combination(names, estimates))
        .withColumns({"_yes": logistic(log_odds), "_no": logistic(-log_odds)})
        .withColumns(
            {
                "_weight": p_pos * p_neg,
                "_error": y * p_neg - (1 - y) * p_pos,
                "_likelihood": y * log_odds - normaliser,
            }
        )
    )


def _compute_derivatives(
    design: DataFrame, names: Sequence[str], estimates: np.ndarray
):
    """Compute the information matrix, gradient and log-likelihood in one pass."""
    weighted = [F.expr(f"_weight * `{name}`") for name in names]
    sums = compute_cross_products(
        _add_likelihood_terms(design, names, estimates),
        names,
        [*weighted, "_error", "_likelihood"],
    )
    return sums[:, :-2], sums[:, -2], sums[0, -1]
