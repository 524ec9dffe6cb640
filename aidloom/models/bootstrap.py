"""Cluster bootstrap standard errors and confidence intervals for a difference in means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.draws import uniform
from aidloom.operators.joins import join_lookup
from aidloom.operators.ordering import sort_with_position
from aidloom.operators.sizing import spread
from aidloom.storage.scratch import materialize

_SUM_COLUMNS = ("treated_sum", "treated_rows", "other_sum", "other_rows")


def bootstrap_differences(
    df: DataFrame,
    comparison_col: str,
    cluster_col: str,
    value_col: str,
    is_treated: Column,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the treated minus control mean per comparison, with its standard error and 95% percentile interval.

    Rows are first aggregated to four sums per cluster. Each resample then draws the original number of
    clusters with replacement. Resamples with an empty treated or control group are skipped.
    """
    aggregates = [
        expr
        for in_group in (is_treated, ~is_treated)
        for expr in (sum_known(value_col, in_group), F.count_if(in_group))
    ]
    clusters = df.groupBy(comparison_col, cluster_col).agg(
        *(expr.alias(name) for expr, name in zip(aggregates, _SUM_COLUMNS))
    )
    clusters = materialize(clusters)
    # Include the original sample as resample 0.
    original = clusters.withColumn("resample", F.lit(0))
    treated_mean = F.try_divide(F.sum("treated_sum"), F.sum("treated_rows"))
    control_mean = F.try_divide(F.sum("other_sum"), F.sum("other_rows"))
    differences = (
        original.unionByName(
            resample_clusters(clusters, comparison_col, cluster_col, resamples, seed)
        )
        .groupBy(comparison_col, "resample")
        .agg(
            F.count("*").alias("n_clusters"),
            (treated_mean - control_mean).alias("difference"),
        )
    )
    resampled_difference = F.when(F.col("resample") > 0, F.col("difference"))
    return differences.groupBy(comparison_col).agg(
        F.min_by("n_clusters", "resample").alias("n_clusters"),
        F.min_by("difference", "resample").alias("difference"),
        F.stddev_samp(resampled_difference).alias("std_error"),
        F.percentile(resampled_difference, 0.025).alias("ci_low"),
        F.percentile(resampled_difference, 0.975).alias("ci_high"),
    )


def resample_clusters(
    clusters: DataFrame,
    comparison_col: str,
    cluster_col: str,
    resamples: int,
    seed: int,
) -> DataFrame:
    """Sample with replacement from a materialized table with one row per cluster, numbering each ``resample`` from 1.

    Each cluster is replaced by a random one from the same comparison, so every resample preserves the row count.
    """
    indexed = sort_with_position(clusters, [comparison_col, cluster_col], "position")
    ranges = indexed.groupBy(comparison_col).agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    positions = spread(
        join_lookup(
            indexed.select(comparison_col, "position"), ranges, [comparison_col]
        ),
        "position",
    )
    sampled_position = F.col("first") + F.floor(
        uniform(seed, "position", "resample") * F.col("size")
    )
    replicated = positions.withColumn(
        "resample", F.explode(F.sequence(F.lit(1), F.lit(resamples)))
    )
    samples = replicated.select("resample", sampled_position.alias("position"))
    return join_lookup(samples, indexed, ["position"], "inner").drop("position")
