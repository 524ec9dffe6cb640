"""Gravity model: Poisson regression of flows with origin-destination pair and origin-period fixed effects.

Pair effects are profiled out exactly, leaving a multinomial model of each pair's total across its periods.
Newton's method then jointly estimates the coefficients and origin-period effects, with one Spark pass per
step. Effects do not interact across origins, so each pass collects one small square matrix per origin, of
dimension ``n_periods + n_terms``, regardless of the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidloom.models.fit import CONVERGED, NO_FINITE_MAXIMUM, NOT_UNIQUE, Fit
from aidloom.operators.joins import join_lookup
from aidloom.sources.tables import inline_table
from aidloom.storage.scratch import materialize, materialize_and_measure

MAX_ITERATIONS = 80
_STEP_TOLERANCE, _GAIN_TOLERANCE = 1e-7, 1e-10
# A term is treated as collinear if the fixed effects leave less than this fraction of its within-pair variation.
_INFORMATION_TOLERANCE = 1e-9
_RIDGE, _MAX_EFFECT_STEP = 1e-13, 3.0


def fit_gravity(
    df: DataFrame,
    outcome: str,
    terms: Sequence[str],
    origin: str,
    destination: str,
    period: str,
) -> Fit:
    """Fit a gravity model. Requires a finite, non-negative outcome and one row per pair and period.

    Pairs and origin-periods with all-zero outcomes are uninformative and are dropped; ``n_groups`` counts the
    remaining pairs. Fixed effects may diverge as long as the coefficients converge.
    """
    pairs, shape = _group_by_pair(
        materialize(df), outcome, terms, origin, destination, period
    )
    count_exprs = {
        "n_obs": F.coalesce(F.sum(F.size("cells")), F.lit(0)),
        "n_groups": F.count("*"),
    }
    pairs, counts = materialize_and_measure(pairs, **count_exprs)
    status, estimates, iterations = (
        _maximise_likelihood(pairs, *shape, len(terms))
        if counts["n_obs"]
        else (NOT_UNIQUE, None, 0)
    )
    return Fit(
        tuple(terms),
        status=status,
        estimates=estimates,
        iterations=iterations,
        **counts,
    )


def _group_by_pair(
    df: DataFrame,
    outcome: str,
    terms: Sequence[str],
    origin: str,
    destination: str,
    period: str,
):
    """Return one row per pair with its observations in ``cells``, along with the origin and period counts."""
    active_keys = (
        df.filter(F.col(outcome) > 0).select(origin, period).distinct().collect()
    )
    origin_index = {
        value: index
        for index, value in enumerate(sorted({row[origin] for row in active_keys}))
    }
    period_index = {
        value: index
        for index, value in enumerate(sorted({row[period] for row in active_keys}))
    }
    dtypes = dict(df.dtypes)
    schema = f"{origin} {dtypes[origin]}, {period} {dtypes[period]}, origin_no int, period_no int"
    lookup = inline_table(
        df.sparkSession,
        [(*row, origin_index[row[0]], period_index[row[1]]) for row in active_keys],
        schema,
    )

    # Subtract each term's minimum within the pair so that constant terms become exactly 0.
    pair_window = Window.partitionBy("origin_no", destination)
    shifted_terms = F.array(
        *(F.col(term) - F.min(term).over(pair_window) for term in terms)
    )
    outcome_value = F.col(outcome).cast("double").alias("outcome")
    cell = F.struct(
        "period_no", outcome_value, shifted_terms.cast("array<double>").alias("terms")
    )
    cells = join_lookup(df, lookup, [origin, period], "inner").withColumn("cell", cell)
    by_pair = cells.groupBy("origin_no", destination)
    pairs = by_pair.agg(
        F.collect_list("cell").alias("cells"), F.max(outcome).alias("most")
    )
    return pairs.filter("most > 0").select("origin_no", "cells"), (
        len(origin_index),
        len(period_index),
    )


def _maximise_likelihood(
    pairs: DataFrame, n_origins: int, n_periods: int, n_terms: int
) -> tuple[str, np.ndarray | None, int]:
    effects = np.zeros((n_origins, n_periods))
    estimates = np.zeros(n_terms)
    log_likelihood, gradient, information = _compute_derivatives(
        pairs, effects, estimates
    )
    term_scales = np.sqrt(information.sum(axis=0).diagonal()[n_periods:].clip(0))
    if not (term_scales > 0).all():
        return NOT_UNIQUE, None, 0
    weights = information[:, :n_periods, :n_periods].trace(axis1=1, axis2=2)
    # An origin's effects are identified only up to a constant; a small ridge term makes the solution unique.
    ridge = (_RIDGE * weights + (weights <= 0))[:, None, None] * np.eye(n_periods)

    for iteration in range(1, MAX_ITERATIONS + 1):
        effect_block = information[:, :n_periods, :n_periods] + ridge
        cross_block = information[:, :n_periods, n_periods:]
        solution = np.linalg.solve(
            effect_block,
            np.concatenate([cross_block, gradient[:, :n_periods, None]], axis=2),
        )
        schur_correction = np.einsum("opi,opj->ij", cross_block, solution)
        schur_complement = (
            information[:, n_periods:, n_periods:].sum(axis=0)
            - schur_correction[:, :-1]
        )
        if (
            not np.linalg.eigvalsh(
                schur_complement / np.outer(term_scales, term_scales)
            )[0]
            > _INFORMATION_TOLERANCE
        ):
            return NOT_UNIQUE if iteration == 1 else NO_FINITE_MAXIMUM, None, iteration
        step = np.linalg.solve(
            schur_complement,
            gradient[:, n_periods:].sum(axis=0) - schur_correction[:, -1],
        )
        raw_effect_step = solution[:, :, -1]
        gain = (raw_effect_step * gradient[:, :n_periods]).sum() / max(
            weights.sum(), 1e-300
        )
        if np.abs(step).max() < _STEP_TOLERANCE and gain < _GAIN_TOLERANCE:
            return CONVERGED, estimates + step, iteration

        effect_step = raw_effect_step / np.maximum(
            np.abs(raw_effect_step).max(axis=1, keepdims=True) / _MAX_EFFECT_STEP, 1
        )
        effect_step -= solution[:, :, :-1] @ step
        for step_size in 0.5 ** np.arange(20):
            trial = _compute_derivatives(
                pairs, effects + step_size * effect_step, estimates + step_size * step
            )
            if trial[0] >= log_likelihood - 1e-12 * abs(log_likelihood):
                break
        effects = effects + step_size * effect_step
        estimates = estimates + step_size * step
        log_likelihood, gradient, information = trial
    return NO_FINITE_MAXIMUM, None, MAX_ITERATIONS


def _compute_derivatives(
    pairs: DataFrame, effects: np.ndarray, estimates: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log-likelihood and each origin's gradient and information matrix (effects first, then terms)."""
    n_periods = effects.shape[1]
    n_params = effects.shape[1] + len(estimates)

    def compute_origin_sums(origin: int, cells: pa.ListArray) -> np.ndarray:
        starts = cells.offsets.to_numpy()[:-1]
        pair_index = cells.value_parent_indices().to_numpy()
        period, outcome, terms = cells.flatten().flatten()
        outcome = outcome.to_numpy()
        design = np.hstack(
            [
                np.eye(n_periods)[period.to_numpy()],
                terms.flatten().to_numpy().reshape(len(pair_index), -1),
            ]
        )
        logits = design @ np.append(effects[origin], estimates)
        log_shares = logits - np.logaddexp.reduceat(logits, starts)[pair_index]
        shares = np.exp(log_shares)
        design -= np.add.reduceat(design * shares[:, None], starts)[pair_index]
        fitted = shares * np.add.reduceat(outcome, starts)[pair_index]
        information = design.T * fitted @ design
        return np.concatenate(
            [[outcome @ log_shares], (outcome - fitted) @ design, information.ravel()]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(effects), 1 + n_params + n_params**2))
        for batch in batches:
            origins = batch["origin_no"].to_numpy()
            for origin in np.unique(origins):
                sums[origin] += compute_origin_sums(
                    origin, batch["cells"].filter(origins == origin)
                )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    sparse_sums = (
        pairs.mapInArrow(aggregate_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros((len(effects), 1 + n_params + n_params**2))
    sums.ravel()[sparse_sums[0].to_numpy()] = sparse_sums[1].to_numpy()
    return (
        sums[:, 0].sum(),
        sums[:, 1 : 1 + n_params],
        sums[:, 1 + n_params :].reshape(-1, n_params, n_params),
    )
