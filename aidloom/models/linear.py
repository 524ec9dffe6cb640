"""Least squares with entity or two-way (entity and period) fixed effects, without dummy columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.errors import ConvergenceError
from aidloom.models.fit import (
    CONVERGED,
    NOT_UNIQUE,
    Fit,
    compute_clustered_covariance,
    has_full_rank,
)
from aidloom.operators.columns import map_columns
from aidloom.operators.moments import (
    compute_cross_products,
    linear_combination,
    vector_literal,
)
from aidloom.operators.series import Series
from aidloom.storage.scratch import materialize, materialize_and_measure


def fit_with_entity_effects(
    df: DataFrame, outcome: str, terms: Sequence[str], series: Series
) -> Fit:
    """Fit an entity fixed-effects regression with standard errors clustered by entity. All values must be finite."""
    is_first_row = F.col(series.period) == series.overall(F.min(series.period))
    demeaned = map_columns(
        df, [*terms, outcome], lambda value: deviation_from_mean(value, series)
    )
    demeaned, counts = materialize_and_measure(
        demeaned.select(*series.entity, *terms, outcome, is_first_row.alias("_first")),
        n_obs=F.count("*"),
        n_groups=F.count_if("_first"),
    )
    cross_products = compute_cross_products(demeaned, terms, [*terms, outcome])
    gram = cross_products[:, :-1]
    moments = cross_products[:, -1]
    if not has_full_rank(gram):
        return Fit(tuple(terms), status=NOT_UNIQUE, **counts)
    estimates = np.linalg.solve(gram, moments)
    residual = F.col(outcome) - linear_combination(terms, estimates)
    covariance = compute_clustered_covariance(
        demeaned, terms, residual, series.entity, gram
    )
    return Fit(
        tuple(terms),
        status=CONVERGED,
        estimates=estimates,
        covariance=covariance,
        **counts,
    )


def deviation_from_mean(value: Column, series: Series) -> Column:
    """Subtract the entity mean. A value that is constant within its entity gives exactly 0, with no rounding error."""
    is_constant = series.overall(F.min(value)) == series.overall(F.max(value))
    return value - F.when(is_constant, value).otherwise(series.overall(F.avg(value)))


def remove_two_way_effects(
    df: DataFrame,
    value_col: str,
    series: Series,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
) -> DataFrame:
    """Add ``fitted`` and ``residual`` from a least-squares fit of entity and period fixed effects.

    Entity effects are eliminated exactly, leaving one unknown per period. These are solved by conjugate
    gradients over the distinct sets of periods in which entities are observed, a table far smaller than the
    input. Raises ``ConvergenceError`` unless every period's mean residual is within ``tolerance`` of 0.
    """
    period = series.period
    df = materialize(
        df.withColumn("_within", deviation_from_mean(F.col(value_col), series))
    )
    totals = df.groupBy(period).agg(F.count("*"), F.sum("_within")).collect()
    periods, counts, rhs = (
        np.array([row[index] for row in totals]) for index in range(3)
    )
    period_index = (
        F.array_position(
            F.lit(periods.astype("int64")), F.col(period).cast("bigint")
        ).cast("int")
        - 1
    )
    patterns = df.groupBy(*series.entity).agg(
        F.sort_array(F.collect_list(period_index)).alias("slots")
    )
    patterns = materialize(patterns.groupBy("slots").count())

    def sum_demeaned_effects(effects: np.ndarray) -> np.ndarray:
        """Demean the period effects within each entity, then sum them by period."""
        effects_array = vector_literal(effects)
        total = F.aggregate(
            "slots", F.lit(0.0), lambda acc, index: acc + F.get(effects_array, index)
        )
        means = patterns.select(
            "slots", (F.col("count") * total / F.size("slots")).alias("mean")
        )
        absorbed = dict(
            means.select(F.explode("slots"), "mean")
            .groupBy("col")
            .sum("mean")
            .collect()
        )
        return counts * effects - np.array(
            [absorbed[index] for index in range(len(effects))]
        )

    effects = _solve_conjugate_gradient(
        sum_demeaned_effects, rhs, counts, tolerance * 1e-4, max_iterations
    )
    effect = F.get(vector_literal(effects), period_index)
    residual = F.col("_within") - deviation_from_mean(F.col("_effect"), series)
    fitted = (
        df.withColumn("_effect", effect)
        .withColumn("residual", residual)
        .drop("_within", "_effect")
    )
    fitted = materialize(
        fitted.withColumn("fitted", F.col(value_col) - F.col("residual"))
    )
    max_error = (
        fitted.groupBy(period)
        .agg(F.abs(F.avg("residual")).alias("off"))
        .agg(F.max("off"))
        .first()[0]
    )
    if max_error is not None and not max_error <= tolerance:
        raise ConvergenceError(
            f"a period's mean residual is {max_error:.3g}, above {tolerance:.3g}"
        )
    return fitted


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    scale: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive semidefinite operator, with diagonal preconditioner ``scale``."""
    solution = np.zeros(len(rhs))
    residual = rhs.astype(float)
    direction = residual / scale
    for _ in range(max_iterations):
        if np.abs(residual / scale).max(initial=0.0) <= tolerance:
            break
        product = matvec(direction)
        squared_norm = residual @ (residual / scale)
        curvature = direction @ product
        if curvature <= 0:
            break
        solution = solution + squared_norm / curvature * direction
        residual = residual - squared_norm / curvature * product
        direction = (
            residual / scale
            + (residual @ (residual / scale)) / squared_norm * direction
        )
    return solution
