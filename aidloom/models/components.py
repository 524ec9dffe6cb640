"""Principal component analysis (PCA) of standardised measures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.operators.moments import (
    compute_column_moments,
    compute_cross_products,
    linear_combination,
)
from aidloom.sources.tables import inline_table

_SCHEMA = "component int, explained_variance double, measure string, mean double, deviation double, weight double"


@dataclass(frozen=True)
class Components:
    """A fitted PCA model. ``weights`` has one row per component and one column per measure."""

    measures: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    variances: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the measure columns with the component scores ``pc1``, ``pc2`` and so on."""
        standardised = _standardise(df, self.measures, self.means, self.deviations)
        scores = {
            f"pc{component}": linear_combination(self.measures, row)
            for component, row in enumerate(self.weights, 1)
        }
        return standardised.withColumns(scores).drop(*self.measures)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per component and measure."""
        rows = [
            (component, variance, *values)
            for component, (variance, weights) in enumerate(
                zip(self.variances.tolist(), self.weights.tolist()), 1
            )
            for values in zip(
                self.measures, self.means.tolist(), self.deviations.tolist(), weights
            )
        ]
        return inline_table(spark, rows, _SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> Components:
        """Load a model from the output of ``to_table``."""
        pivoted = table.toPandas().pivot(index="component", columns="measure")
        return cls(
            list(pivoted["weight"].columns),
            pivoted["mean"].to_numpy()[0],
            pivoted["deviation"].to_numpy()[0],
            pivoted["weight"].to_numpy(),
            pivoted["explained_variance"].to_numpy()[:, 0],
        )


def fit_components(
    df: DataFrame, measures: Sequence[str], anchors: Sequence[str]
) -> Components | None:
    """Fit one component per anchor measure, choosing its sign so that the anchor's weight is non-negative.

    Values must be finite. Constant measures standardise to 0. Returns None unless there are more rows than components.
    """
    count, means, stddevs = compute_column_moments(df, measures)
    if count <= len(anchors):
        return None
    correlations = compute_cross_products(
        _standardise(df, measures, means, stddevs), measures
    ) / (count - 1)
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    weights = eigenvectors.T[::-1][: len(anchors)]
    signs = [
        -1.0 if row[measures.index(anchor)] < 0 else 1.0
        for row, anchor in zip(weights, anchors)
    ]
    return Components(
        measures,
        means,
        stddevs,
        weights * np.c_[signs],
        eigenvalues[::-1][: len(anchors)],
    )


def _standardise(
    df: DataFrame, measures: Sequence[str], means: np.ndarray, stddevs: np.ndarray
):
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(measures, means.tolist(), stddevs.tolist())
        }
    )
