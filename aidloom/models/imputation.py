"""Multiple imputation for panel data, with estimates pooled by Rubin's rules.

Deviations from entity means are assumed to be multivariate normal. A single pass sums their cross products
per missingness pattern, and the EM algorithm runs on these sufficient statistics. Each imputation first
randomly reweights groups of entities (a Bayesian bootstrap), so the imputations also reflect uncertainty in
the model parameters. Imputed values are not clamped to a variable's range, since that would bias estimates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.errors import ConvergenceError
from aidloom.functions.draws import standard_normal
from aidloom.models.fit import NORMAL_95, Fit
from aidloom.models.linear import deviation_from_mean
from aidloom.operators.joins import join_lookup
from aidloom.operators.series import Series
from aidloom.sources.tables import inline_table
from aidloom.storage.scratch import materialize_and_measure

# n columns give 2**n possible missingness patterns, each with a small matrix per entity group.
MAX_INCOMPLETE_COLUMNS = 10
ENTITY_GROUPS = 40

_MAX_EM_STEPS = 10_000


def generate_imputations(
    df: DataFrame,
    incomplete_cols: Sequence[str],
    complete_cols: Sequence[str],
    series: Series,
    copies: int,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per ``imputation``, with nulls in ``incomplete_cols`` replaced by new random draws.

    ``complete_cols`` lists additional, fully observed predictors and should include the downstream model's outcome.
    """
    if len(incomplete_cols) > MAX_INCOMPLETE_COLUMNS:
        raise ValueError(
            f"at most {MAX_INCOMPLETE_COLUMNS} columns can be imputed together"
        )
    deviations = (
        F.coalesce(deviation_from_mean(F.col(name), series), F.lit(0.0))
        for name in (*incomplete_cols, *complete_cols)
    )
    prepared = df.withColumns(
        {
            "_pattern": sum(
                F.col(name).isNull().cast("int") * 2**bit
                for bit, name in enumerate(incomplete_cols)
            ),
            "_means": F.array(
                *(series.overall(F.avg(name)) for name in incomplete_cols)
            ),
            "_known": F.array(*deviations, F.lit(1.0)),
        }
    )
    prepared, metrics = materialize_and_measure(
        prepared, means=F.array(*map(F.avg, incomplete_cols))
    )
    n_vars = len(incomplete_cols) + len(complete_cols) + 1
    sums = _sum_by_missing_pattern(prepared, series, n_vars)

    rng = np.random.default_rng(seed)
    coefficients = []
    for imputation in range(1, copies + 1):
        weights = rng.exponential(size=ENTITY_GROUPS)
        moments = _estimate_moments(
            {
                mask: np.tensordot(weights, group_sums, 1)
                for mask, group_sums in sums.items()
            },
            n_vars,
        )
        for pattern in sums:
            projection, residual_cov = _compute_conditional_distribution(
                moments, pattern
            )
            eigenvalues, eigenvectors = np.linalg.eigh(
                residual_cov[: len(incomplete_cols), : len(incomplete_cols)]
            )
            cov_sqrt = eigenvectors * np.sqrt(eigenvalues.clip(0)) @ eigenvectors.T
            coefficients.append(
                (
                    imputation,
                    pattern,
                    np.hstack([projection[: len(incomplete_cols)], cov_sqrt]).tolist(),
                )
            )
    coefficients = inline_table(
        df.sparkSession,
        coefficients,
        "imputation int, _pattern int, _recipe array<array<double>>",
    )

    key_cols = [*series.entity, series.period, "imputation"]
    noise = F.array(
        *(standard_normal(f"{seed}/{name}", *key_cols) for name in incomplete_cols)
    )
    replicated = join_lookup(prepared, coefficients, ["_pattern"], "inner").withColumn(
        "_inputs", F.concat("_known", noise)
    )
    imputed_cols = {}
    for index, (name, grand_mean) in enumerate(zip(incomplete_cols, metrics["means"])):
        deviation = F.expr(
            " + ".join(
                f"_recipe[{index}][{j}] * _inputs[{j}]"
                for j in range(n_vars + len(incomplete_cols))
            )
        )
        imputed_cols[name] = F.coalesce(
            name,
            F.coalesce(F.col("_means")[index], F.lit(grand_mean or 0.0)) + deviation,
        )
    return replicated.withColumns(imputed_cols).select("imputation", *df.columns)


def pool_fits(spark: SparkSession, fits: Sequence[Fit]) -> DataFrame:
    """Pool fits using Rubin's rules. ``missing_information`` is the fraction of variance due to missing data."""
    stats = [[None] * 5] * len(fits[0].terms)
    if all(fit.estimates is not None for fit in fits):
        estimates = np.array([fit.estimates for fit in fits])
        between_var = (1 + 1 / len(fits)) * estimates.var(axis=0, ddof=1)
        total_var = (
            np.mean([np.diag(fit.covariance) for fit in fits], axis=0) + between_var
        )
        missing_info = np.divide(
            between_var, total_var, out=np.zeros_like(total_var), where=total_var > 0
        )
        mean = estimates.mean(axis=0)
        margin = _t_critical_value_95(missing_info**2 / (len(fits) - 1)) * np.sqrt(
            total_var
        )
        stats = np.c_[
            mean, np.sqrt(total_var), mean - margin, mean + margin, missing_info
        ].tolist()
    rows = [
        (term, *values, fits[0].n_obs, len(fits))
        for term, values in zip(fits[0].terms, stats)
    ]
    schema = (
        "term string, estimate double, std_error double, ci_low double, ci_high double, "
        "missing_information double, n_obs bigint, n_imputations int"
    )
    return inline_table(spark, rows, schema)


def _sum_by_missing_pattern(
    prepared: DataFrame, series: Series, n_vars: int
) -> dict[int, np.ndarray]:
    """Compute one cross-product matrix per missingness pattern and entity group."""
    group = F.pmod(F.xxhash64(*series.entity), F.lit(ENTITY_GROUPS)).alias("group")
    exploded = prepared.select(
        "_pattern", group, "_known", F.posexplode("_known").alias("row", "value")
    )
    products = (
        F.sum(F.col("value") * F.col("_known")[index]) for index in range(n_vars)
    )
    sums = defaultdict(lambda: np.zeros((ENTITY_GROUPS, n_vars, n_vars)))
    for pattern, group_id, row, *values in (
        exploded.groupBy("_pattern", "group", "row").agg(*products).collect()
    ):
        sums[pattern][group_id, row] = values
    return dict(sorted(sums.items()))


def _estimate_moments(sums: Mapping[int, np.ndarray], n_vars: int) -> np.ndarray:
    """Estimate the complete-data second moments with EM. The last variable is the constant 1."""
    if not sums:
        return np.zeros((n_vars, n_vars))
    total = sum(sums.values())
    moments = np.diag(np.diag(total)) / total[-1, -1]
    scale = np.sqrt(np.outer(np.diag(moments), np.diag(moments)))
    for _ in range(_MAX_EM_STEPS):
        expected = np.zeros_like(moments)
        for pattern, products in sums.items():
            projection, residual_cov = _compute_conditional_distribution(
                moments, pattern
            )
            expected += (
                projection @ products @ projection.T + products[-1, -1] * residual_cov
            ) / total[-1, -1]
        if (np.abs(expected - moments) <= 1e-6 * scale).all():
            return expected
        moments = expected
    raise ConvergenceError(
        f"the imputation model did not settle in {_MAX_EM_STEPS} steps"
    )


def _compute_conditional_distribution(
    moments: np.ndarray, pattern: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix that predicts a full row from its observed values, and the residual covariance."""
    observed = np.array([not pattern >> bit & 1 for bit in range(len(moments))])
    scales = np.sqrt(np.diag(moments)[observed])
    inverse_scales = np.divide(1, scales, out=np.zeros_like(scales), where=scales > 0)
    scaling = np.outer(inverse_scales, inverse_scales)
    inverse = (
        np.linalg.pinv(
            moments[np.ix_(observed, observed)] * scaling, rcond=1e-10, hermitian=True
        )
        * scaling
    )
    projection = np.diag(observed.astype(float))
    projection[np.ix_(~observed, observed)] = (
        moments[np.ix_(~observed, observed)] @ inverse
    )
    residual_projection = np.eye(len(moments)) - projection
    return projection, residual_projection @ moments @ residual_projection.T


def _t_critical_value_95(inverse_dof: np.ndarray) -> np.ndarray:
    """Approximate the 97.5th percentile of Student's t with a Cornish-Fisher expansion in 1 / degrees of freedom."""
    z = NORMAL_95
    corrections = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    ]
    return np.polynomial.polynomial.polyval(inverse_dof, [z, *corrections])
