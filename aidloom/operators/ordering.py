"""Global row numbers and exact medians for tables too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.errors import DataCheckError
from aidloom.operators.grouping import count_by
from aidloom.operators.joins import join_lookup
from aidloom.storage.scratch import checkpoint

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_INDEX_BITS = 33
# Spark pads file numbers to five digits, so beyond this limit file names no longer sort in numeric order.
MAX_ORDERED_FILES = 100_000
_MIN_SKETCH_ACCURACY = 1000


def sort_with_position(
    df: DataFrame, order_cols: Sequence[str], position_col: str, as_files: bool = False
) -> DataFrame:
    """Sort ascending with nulls last and prepend a 1-based global row number column.

    Output partitions are ordered, so reading the written files in name order preserves the sort. With
    ``as_files``, raise ``DataCheckError`` if there are too many partitions to guarantee this.
    Only one row count per partition is collected to the driver. ``df`` should be read directly from files,
    so that a retried task sees its rows in the same order.
    """
    # The tiebreaker lets range partitioning split a long run of equal sort keys.
    sort_keys = [*(F.col(name).asc_nulls_last() for name in order_cols), "_tiebreaker"]
    sorted_df = df.withColumn("_tiebreaker", F.monotonically_increasing_id()).orderBy(
        *sort_keys
    )
    # Range boundaries are sampled, so checkpoint to ensure counting and numbering see the same partitions.
    sorted_df = checkpoint(sorted_df.drop("_tiebreaker"))
    row_counts = dict(count_by(sorted_df, F.spark_partition_id()).collect())
    if as_files and max(row_counts, default=0) >= MAX_ORDERED_FILES:
        raise DataCheckError(
            f"a sorted export takes at most {MAX_ORDERED_FILES:,} shuffle partitions"
        )
    offsets = np.cumsum(
        [1, *(row_counts.get(index, 0) for index in range(max(row_counts, default=0)))],
        dtype="int64",
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return sorted_df.select(
        (F.get(F.lit(offsets), F.spark_partition_id()) + row_index).alias(position_col),
        "*",
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, median_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values.

    Spark's exact percentile buffers all of a group's values. This uses a quantile sketch to bound the median
    first. Values outside the bounds are only counted, so a group of n values sorts only O(sqrt(n)) of them.
    ``df`` is read three times, so materialize it first.
    """
    values = df.select(*keys, F.col(value_col).alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    accuracy = max(_MIN_SKETCH_ACCURACY, math.isqrt(df.count()))
    margin = 3 / accuracy
    bounds = F.percentile_approx(
        "_value", [0.5 - margin, 0.5 + margin], accuracy
    ).alias("_bracket")
    with_bounds = join_lookup(
        values, values.groupBy(*keys).agg(bounds), keys, match_nulls=True
    )

    value, (low, high) = F.col("_value"), (F.col("_bracket")[index] for index in (0, 1))
    side = F.when(value < low, -1).when(value > high, 1).otherwise(0).alias("_side")
    value_in_bounds = F.when(value.between(low, high), value).alias("_inside")
    bins = with_bounds.groupBy(*keys, side, value_in_bounds).agg(
        F.count("*").alias("_count"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    group_window = Window.partitionBy(*keys)
    ranked = bins.withColumns(
        {
            "_last": F.sum("_count").over(group_window.orderBy("_min")),
            "_total": F.sum("_count").over(group_window),
        }
    )
    lower, upper = (
        F.max(_value_at_rank(F.expr(f"(_total + {offset}) DIV 2"))) for offset in (1, 2)
    )
    return ranked.groupBy(*keys).agg((lower / 2 + upper / 2).alias(median_col))


def _value_at_rank(rank: Column) -> Column:
    """Return the value at ``rank`` for the bin containing that rank, and null for all other bins."""
    first_rank = F.col("_last") - F.col("_count") + 1
    last_rank = F.col("_last")
    value = (
        F.when(rank == last_rank, F.col("_max"))
        .when((rank == first_rank) | (F.col("_min") == F.col("_max")), F.col("_min"))
        .otherwise(
            F.raise_error(
                "the median lies outside the bracket that the sketch guaranteed"
            )
        )
    )
    return F.when(rank.between(first_rank, last_rank), value)
