"""Bayesian multilevel regression whose intercept and selected slopes vary by entity.

With standardised terms (and outcome, if it is continuous), the model is:

    outcome     ~ Normal(predictor, noise)  or  Bernoulli(logistic(predictor))
    predictor   = sum of (population effect + the entity's deviation) * term
    deviation_k ~ Normal(0, variance_k), independently for each varying term
    effects     ~ Normal(0, 2.5^2), the intercept Normal(0, 10^2)
    variances   ~ scaled inverse chi-squared, with one degree of freedom and scale 0.25^2

Sampling would need thousands of passes over the data. This module instead uses a Laplace approximation
around the posterior mode, with the variances set by MacKay's evidence updates, which takes about a dozen passes
and no shuffle of the rows. Intervals are conditional on those variances, and for binary outcomes with few
rows per entity the approximation shrinks effects somewhat toward zero.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.errors import ConvergenceError
from aidloom.models import entity_effects
from aidloom.models.entity_effects import EntityPosteriors, Parameters
from aidloom.models.fit import INTERCEPT, NORMAL_95
from aidloom.operators.columns import stack
from aidloom.operators.moments import compute_column_moments
from aidloom.sources.tables import inline_table
from aidloom.storage.scratch import materialize

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(entity_effects)

MAX_ITERATIONS = 200

_EFFECT_PRIOR_SD, _INTERCEPT_PRIOR_SD = 2.5, 10.0
_VARIANCE_PRIOR = 0.25**2
# The fit has converged once every update is below this fraction of its posterior standard deviation.
_TOLERANCE = 0.02
_SUMMARY_SCHEMA = "level string, term string, estimate double, posterior_sd double, ci_low double, ci_high double"


def fit_multilevel(
    df: DataFrame,
    outcome: str,
    entity: str,
    varying: Sequence[str],
    fixed: Sequence[str],
    binary: bool,
) -> DataFrame:
    """Fit the model and return ``estimate``, ``posterior_sd`` and a 95% credible interval in the original units.

    ``level`` is ``population`` for the shared effects, ``spread`` for the standard deviations of the
    entity deviations and of the residual, and ``entity`` for each entity's deviations. All values must
    be finite, and each entity must have few rows, such as one per year. Scans ``df`` twice.
    """
    terms = [*varying, *fixed]
    columns = [*terms, outcome]
    df = df.select(entity, *(F.col(name).cast("double") for name in columns))
    n_obs, means, scales = compute_column_moments(df, columns)
    if not n_obs:
        return stack(
            inline_table(df.sparkSession, [], _SUMMARY_SCHEMA), df.select(entity)
        )
    scales[scales == 0] = 1.0
    if binary:
        means[-1], scales[-1] = 0.0, 1.0

    *design, response = (
        (F.col(c) - mean) / scale for c, mean, scale in zip(columns, means, scales)
    )
    entity_df = df.groupBy(entity).agg(
        F.collect_list(
            F.struct(response.alias("y"), F.array(F.lit(1.0), *design).alias("x"))
        ).alias("rows")
    )
    entity_df = materialize(
        entity_df.select(
            entity, F.col("rows.y").alias("y"), F.flatten("rows.x").alias("x")
        )
    )
    params, covariance, effective_dof = _find_posterior_mode(
        entity_df, len(terms), len(varying), n_obs, binary
    )

    # Convert back to the original units. The intercept remains the prediction at the term means.
    unit_scales = scales[-1] / np.r_[1.0, scales[:-1]]
    effects = params.effects * unit_scales + np.r_[means[-1], np.zeros(len(terms))]
    summary = [
        ("population", term, mean, sd, mean - NORMAL_95 * sd, mean + NORMAL_95 * sd)
        for term, mean, sd in zip(
            [INTERCEPT, *terms], effects, np.sqrt(np.diag(covariance)) * unit_scales
        )
    ]
    stddevs = dict(
        zip(
            [INTERCEPT, *varying],
            np.sqrt(params.variances) * unit_scales[: len(varying) + 1],
        )
    )
    if not binary:
        stddevs["residual"] = np.sqrt(params.noise) * scales[-1]
    for (term, stddev), relative_error in zip(
        stddevs.items(), 1 / np.sqrt(2 * effective_dof)
    ):
        factor = np.exp(NORMAL_95 * relative_error)
        summary.append(
            (
                "spread",
                term,
                stddev,
                stddev * relative_error,
                stddev / factor,
                stddev * factor,
            )
        )
    deviations = _compute_entity_deviations(
        entity_df, entity, params, dict(zip([INTERCEPT, *varying], unit_scales))
    )
    return stack(inline_table(df.sparkSession, summary, _SUMMARY_SCHEMA), deviations)


def _find_posterior_mode(
    entity_df: DataFrame, n_terms: int, n_varying: int, n_obs: int, binary: bool
):
    """Return the fitted parameters, the effects' covariance and the effective degrees of freedom per variance."""
    n_effects, n_random = n_terms + 1, n_varying + 1
    prior_precision = (
        np.r_[_INTERCEPT_PRIOR_SD, np.full(n_terms, _EFFECT_PRIOR_SD)] ** -2.0
    )
    # The last variance is the residual variance, which is unused for binary outcomes.
    effects = np.zeros(n_effects)
    variances = np.full(n_random + 1, 0.5)
    prev_log_step = prev_update = np.zeros(n_random + 1)
    for _ in range(MAX_ITERATIONS):
        params = Parameters(effects, variances[:-1], None if binary else variances[-1])
        sums = np.split(
            _sum_over_entities(entity_df, params),
            np.cumsum([n_effects * n_effects, n_effects, n_random, n_random]),
        )
        information, gradient, squared_modes, effective_params, (squared_error,) = sums
        precision = information.reshape(n_effects, n_effects) + np.diag(prior_precision)
        step = np.linalg.solve(precision, gradient - prior_precision * effects)
        effective_dof = (
            1
            + np.r_[
                effective_params, max(n_obs - effective_params.sum() - n_effects, 0)
            ]
        )
        update = np.log(
            (np.r_[squared_modes, squared_error] + _VARIANCE_PRIOR)
            / effective_dof
            / variances
        )
        log_step = _compute_secant_step(update, prev_update, prev_log_step)
        if (
            max(
                np.sqrt(step @ precision @ step),
                *np.abs(log_step) * np.sqrt(effective_dof / 2),
            )
            < _TOLERANCE
        ):
            return params, np.linalg.inv(precision), effective_dof
        effects = effects + step / max(np.abs(step).max(), 1)
        variances = variances * np.exp(log_step)
        prev_log_step, prev_update = log_step, update
    raise ConvergenceError(
        f"the multilevel fit did not settle in {MAX_ITERATIONS} iterations"
    )


def _compute_secant_step(
    update: np.ndarray, prev_update: np.ndarray, prev_log_step: np.ndarray
) -> np.ndarray:
    """Return a clipped secant step for the log variances, since plain fixed-point updates converge slowly."""
    decrease = prev_update - update
    acceleration = np.divide(
        prev_log_step, decrease, out=np.ones_like(update), where=decrease != 0
    ).clip(1, 30)
    return update + (update * (acceleration - 1)).clip(-1, 1)


def _sum_over_entities(entity_df: DataFrame, params: Parameters) -> np.ndarray:
    def sum_partition(batches):
        total = sum(
            EntityPosteriors(batch, params).sums()
            for batch in batches
            if batch.num_rows
        )
        if np.ndim(total):
            yield pa.record_batch({"slot": np.arange(len(total)), "value": total})

    partial_sums = entity_df.select("y", "x").mapInArrow(
        sum_partition, "slot bigint, value double"
    )
    return np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("slot").sum("value").collect())
        ]
    )


def _compute_entity_deviations(
    entity_df: DataFrame, entity: str, params: Parameters, unit_scales: dict
) -> DataFrame:
    def summarise_posteriors(batches):
        for batch in filter(len, batches):
            posteriors = EntityPosteriors(batch, params)
            for index, (term, scale) in enumerate(unit_scales.items()):
                yield pa.record_batch(
                    {
                        entity: batch[entity],
                        "term": [term] * len(batch),
                        "estimate": posteriors.modes[:, index] * scale,
                        "posterior_sd": np.sqrt(posteriors.covariances[:, index, index])
                        * scale,
                    }
                )

    key_type = entity_df.schema[entity].dataType.simpleString()
    df = entity_df.mapInArrow(
        summarise_posteriors,
        f"`{entity}` {key_type}, term string, estimate double, posterior_sd double",
    )
    estimate = F.col("estimate")
    margin = NORMAL_95 * F.col("posterior_sd")
    return df.withColumns(
        {
            "level": F.lit("entity"),
            "ci_low": estimate - margin,
            "ci_high": estimate + margin,
        }
    )
