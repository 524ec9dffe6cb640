"""Compact summaries of the raw aid reports: distinct counts, quantiles and the most frequent channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.numeric import is_finite
from aidloom.functions.text import normalize_text
from aidloom.operators.grouping import overall

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_yearly_partner_sketches(reports: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of channels and recipients per donor and year."""
    return reports.groupBy("de_donorcode", "year").agg(
        F.count("*").alias("n_rows"),
        _build_hll_sketch(normalize_text("channel_name")).alias("channels"),
        _build_hll_sketch(F.col("de_recipientcode")).alias("recipients"),
    )


def estimate_partner_counts(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys`` and estimate distinct counts. Filter the sketches first to cover a year range."""
    return sketches.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("channels")).alias("n_channels"),
        F.hll_sketch_estimate(F.hll_union_agg("recipients")).alias("n_recipients"),
    )


def estimate_commitment_quantiles(
    reports: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive commitments, in millions, using a single sketch per recipient."""
    amount = F.col("usd_commitment_defl")
    quantiles = F.percentile_approx(
        amount, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        reports.filter((amount > 0) & is_finite(amount))
        .groupBy("de_recipientcode")
        .agg(
            F.count("*").alias("n_values"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_channels(reports: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return channels that appear in at least ``min_share`` of the reports with a channel name.

    The counts are exact. Map-side aggregation shuffles only one row per task for a frequent name,
    and, unlike with a single sketch, the remaining work is distributed across the cluster.
    """
    channels = reports.select(normalize_text("channel_name").alias("channel")).dropna()
    counts = channels.groupBy("channel").agg(F.count("*").alias("n_estimate"))
    counts = counts.withColumn("n_total", overall(counts, F.sum("n_estimate")))
    return counts.filter(F.try_divide("n_estimate", "n_total") >= min_share)


def _build_hll_sketch(column: Column) -> Column:
    # Hash values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS)
