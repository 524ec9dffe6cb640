"""K-means clustering whose results do not depend on how the input is partitioned.

MLlib's version initialises from per-partition random samples and runs a single start. This one initialises
multiple starts with k-means++ using random draws keyed by row, updates them together in one Spark pass per
iteration, and runs the lowest-cost start to convergence. Every pass scans all rows and collects only centres.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.errors import ConvergenceError
from aidloom.functions.draws import uniform
from aidloom.operators.moments import vector_literal

N_STARTS = 20
JOINT_ITERATIONS = 8
MAX_ITERATIONS = 200


def fit_centres(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.002,
    seed: int = 0,
) -> np.ndarray:
    """Fit cluster centres, one per array row, iterating until none would move by more than ``tolerance``.

    Returns the centres of ``k`` non-empty clusters, unless there are fewer distinct points. Scans ``points``
    once per iteration, so materialize it first.
    """
    starts = _init_kmeans_plus_plus(points, key, features, k, seed)
    if not starts.size:
        return starts[0]
    centres = _select_best_start(points, features, starts)
    for _ in range(MAX_ITERATIONS):
        means = compute_cluster_means(points, features, centres)
        if len(means) < k:
            farthest = (
                assign(points, features, means).orderBy(F.desc("distance"), key).first()
            )
            if farthest["distance"] > 1e-12 * np.abs(means).max():
                centres = np.vstack([means, [farthest[name] for name in features]])
                continue
        if (
            len(means) == len(centres)
            and np.linalg.norm(means - centres, axis=1).max() <= tolerance
        ):
            return centres
        centres = means
    raise ConvergenceError(f"k-means did not settle in {MAX_ITERATIONS} iterations")


def assign(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add the index of each point's ``nearest`` centre and the ``distance`` to that centre."""
    distances_df = points.withColumn(
        "_distances", distances_to_centres(features, centres)
    )
    min_distance = F.array_min("_distances")
    nearest = F.array_position("_distances", min_distance).cast("int") - 1
    return distances_df.withColumns(
        {"nearest": nearest, "distance": min_distance}
    ).drop("_distances")


def compute_cluster_means(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Return the mean of each cluster, in the order of ``centres``. Empty clusters are omitted."""
    means = (
        assign(points, features, centres).groupBy("nearest").avg(*features).collect()
    )
    return np.array([row[1:] for row in sorted(means)]).reshape(-1, len(features))


def distances_to_centres(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return an array column of the Euclidean distances from a point to each centre."""
    squared_distances = (
        " + ".join(
            f"pow(`{name}` - double('{float(coord)!r}'), 2)"
            for name, coord in zip(features, centre)
        )
        for centre in centres
    )
    return F.array(*(F.sqrt(F.expr(sql)) for sql in squared_distances)).cast(
        "array<double>"
    )


def _init_kmeans_plus_plus(
    points: DataFrame, key: str, features: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Sample up to ``k`` centres per start, weighting points by squared distance to the nearest chosen centre.

    Each point gets an exponentially distributed sampling key with its weight as the rate; the smallest is selected.
    """
    starts = np.empty((N_STARTS, 0, len(features)))
    for centre_index in range(k):
        sample_key = -F.log(uniform(f"{seed}/{centre_index}", key, "_start")) / F.col(
            "_cost"
        )
        candidates = _assign_nearest_centres(points, features, starts).filter(
            F.col("_cost") > 0
        )
        sampled = sorted(
            candidates.groupBy("_start")
            .agg(*(F.min_by(name, sample_key) for name in features))
            .collect()
        )
        if len(sampled) < N_STARTS:
            break
        starts = np.concatenate([starts, [[row[1:]] for row in sampled]], axis=1)
    return starts


def _select_best_start(
    points: DataFrame, features: Sequence[str], starts: np.ndarray
) -> np.ndarray:
    for _ in range(JOINT_ITERATIONS):
        clusters = _assign_nearest_centres(points, features, starts).groupBy(
            "_start", "_nearest"
        )
        costs = np.zeros(N_STARTS)
        for start, nearest, cost, *mean in clusters.agg(
            F.sum("_cost"), *map(F.avg, features)
        ).collect():
            starts[start, nearest] = mean
            costs[start] += cost
    # Treat costs that differ only by floating-point summation order as ties, so reruns pick the same start.
    return starts[np.argmax(costs <= costs.min() * (1 + 1e-9))]


def _assign_nearest_centres(
    points: DataFrame, features: Sequence[str], starts: np.ndarray
) -> DataFrame:
    """Return one row per point and ``_start``, with its ``_nearest`` centre and squared distance as ``_cost``."""
    exploded_df = points.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), F.lit(N_STARTS - 1)))
    )
    squared_distances = [
        sum(
            F.pow(F.col(name) - F.get(vector_literal(coords), "_start"), 2)
            for name, coords in zip(features, centre)
        )
        for centre in starts.transpose(1, 2, 0)
    ]
    distances_df = exploded_df.withColumn(
        "_squares", F.array(*squared_distances or [F.lit(1.0)])
    )
    min_cost = F.array_min("_squares")
    return distances_df.withColumns(
        {"_cost": min_cost, "_nearest": F.array_position("_squares", min_cost) - 1}
    )
