"""Regression for a share that is often exactly 0 or exactly 1."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.numeric import logistic
from aidloom.models.fit import CONVERGED, Fit
from aidloom.models.logit import fit_logit
from aidloom.session import run_concurrently


def fit_inflated_share(
    df: DataFrame, share: str, terms: Sequence[str], cluster_cols: Sequence[str]
) -> dict[str, Fit]:
    """Fit a zero-one-inflated model as three logistic regressions, and combine them.

    ``all_or_nothing`` models the probability that the share is 0 or 1, and ``all_given_extreme`` the probability
    that such a share is 1. ``mixed_share`` models the mean of the remaining shares by quasi-likelihood, which
    assumes no particular distribution. ``average_effect`` is each term's average marginal effect on the
    expected share. Scans ``df`` several times, so materialize it first.
    """
    is_extreme = F.col(share).isin(0.0, 1.0)
    inputs = {
        "all_or_nothing": df.withColumn(share, is_extreme),
        "all_given_extreme": df.filter(is_extreme),
        "mixed_share": df.filter(~is_extreme),
    }
    results = run_concurrently(
        df.sparkSession,
        lambda data: fit_logit(data, share, terms, cluster_cols),
        inputs.values(),
    )
    fits = dict(zip(inputs, results))
    return fits | {"average_effect": _compute_average_marginal_effects(df, terms, fits)}


def _compute_average_marginal_effects(
    df: DataFrame, terms: Sequence[str], fits: Mapping[str, Fit]
) -> Fit:
    """Sum the component slopes, weighted by the expected share's mean derivative with respect to each log-odds.

    The covariance treats those weights as fixed and the three components as independent.
    """
    n_obs = fits["all_or_nothing"].n_obs
    for fit in fits.values():
        if fit.status != CONVERGED:
            return Fit(tuple(terms), n_obs, fit.status)
    p_extreme, p_one, mixed_mean = (
        logistic(fit.linear_predictor()) for fit in fits.values()
    )
    derivatives = [
        p_extreme * (1 - p_extreme) * (p_one - mixed_mean),
        p_extreme * p_one * (1 - p_one),
        (1 - p_extreme) * mixed_mean * (1 - mixed_mean),
    ]
    weighted_fits = list(zip(df.agg(*map(F.avg, derivatives)).first(), fits.values()))
    estimates = sum(weight * fit.estimates[1:] for weight, fit in weighted_fits)
    covariance = sum(
        weight**2 * fit.covariance[1:, 1:] for weight, fit in weighted_fits
    )
    return Fit(tuple(terms), n_obs, CONVERGED, estimates, covariance)
