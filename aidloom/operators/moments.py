"""Aggregate large tables into small moment matrices, the only distributed step in most model fits.

The size of each result depends only on the number of variables, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike, as_column


def compute_column_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and sample standard deviations for columns with no missing values.

    The standard deviation of a constant column is exactly 0, with no floating-point error.
    """
    long_df = df.select(F.posexplode(F.array(*columns)).alias("column", "value"))
    stddev = F.when(F.min("value") < F.max("value"), F.stddev_samp("value")).otherwise(
        0.0
    )
    moments = np.zeros((3, len(columns)))
    for col_index, *stats in (
        long_df.groupBy("column").agg(F.count("*"), F.avg("value"), stddev).collect()
    ):
        moments[:, col_index] = stats
    return int(moments[0, 0]), moments[1], moments[2]


def compute_cross_products(
    df: DataFrame, left: Sequence[ColumnLike], right: Sequence[ColumnLike] | None = None
) -> np.ndarray:
    """Return the matrix whose entry (i, j) is the sum of ``left[i] * right[j]`` over all rows.

    Grouping by i keeps the aggregate narrow enough for whole-stage code generation.
    """
    right = left if right is None else right
    right_exprs = [
        as_column(value).cast("double").alias(f"right_{index}")
        for index, value in enumerate(right)
    ]
    operands_df = df.select(
        *right_exprs,
        F.array(*map(as_column, left)).cast("array<double>").alias("lefts"),
    )
    exploded_df = operands_df.select(
        "*", F.posexplode_outer("lefts").alias("row", "left")
    )
    sums = exploded_df.groupBy("row").agg(
        *(F.expr(f"sum(left * right_{index})") for index in range(len(right)))
    )
    matrix = np.zeros((len(left), len(right)))
    for row_index, *values in sums.collect():
        matrix[row_index] = [value or 0.0 for value in values]
    return matrix


def vector_literal(values: Sequence[float]) -> Column:
    """Build a literal array of doubles as a single SQL expression."""
    items = ", ".join(f"double('{float(value)!r}')" for value in values)
    return F.expr(f"CAST(array({items}) AS array<double>)")


def linear_combination(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the columns."""
    terms = (
        f"`{name}` * double('{float(weight)!r}')"
        for name, weight in zip(columns, weights, strict=True)
    )
    return F.expr(" + ".join(terms))
