"""Arithmetic that distinguishes missing (null), undefined (NaN) and infinite values.

Spark raises an error or returns null for division by zero and log(0). The panel needs
IEEE 754 results instead, because it reserves null for missing source data.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike, as_column

THOUSAND = 1e3
MILLION = 1e6


def is_finite(value: ColumnLike) -> Column:
    """Check whether the value is finite. Return false, never null, for null, NaN and infinity."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < math.inf)


def all_finite(*values: ColumnLike) -> Column:
    """Build a filter predicate that matches rows where all the values are finite."""
    return reduce(
        operator.and_, (F.abs(as_column(value)) < math.inf for value in values)
    )


def is_positive(value: ColumnLike) -> Column:
    """Check whether the value is positive. Excludes NaN, which Spark treats as greater than any number."""
    value = as_column(value)
    return (value > 0) & (value <= math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide with IEEE 754 semantics: x/0 is signed infinity and 0/0 is NaN. Nulls propagate."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    zero_division_result = numerator * F.pow(denominator, -1.0)
    return F.when(denominator == 0, zero_division_result).otherwise(
        F.try_divide(numerator, denominator)
    )


def share(part: ColumnLike, total: ColumnLike) -> Column:
    """Return ``part / total``, replacing NaN results such as 0/0 with 0."""
    return F.nanvl(ratio(part, total), F.lit(0.0))


def log(value: ColumnLike) -> Column:
    """Return the natural logarithm, with negative infinity at 0 and NaN below 0."""
    value = as_column(value)
    return _handle_log_domain(value, 0.0, F.log(value))


def log1p(value: ColumnLike) -> Column:
    """Return the natural logarithm of ``1 + value``, with negative infinity at -1 and NaN below -1."""
    value = as_column(value)
    return _handle_log_domain(value, -1.0, F.log1p(value))


def _handle_log_domain(value: Column, lower_bound: float, log_expr: Column) -> Column:
    return (
        F.when(value == lower_bound, -math.inf)
        .when(value < lower_bound, math.nan)
        .otherwise(log_expr)
    )


def logistic(value: ColumnLike) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-as_column(value)))


def rescale(
    value: ColumnLike, source: tuple[float, float], target: tuple[float, float] = (0, 1)
) -> Column:
    """Map one range linearly onto another, without clamping. A reversed range reverses the scale."""
    scale_factor = (target[1] - target[0]) / (source[1] - source[0])
    return (as_column(value) - source[0]) * scale_factor + target[0]


def rounds_to_at_most(value: ColumnLike, limit: int) -> Column:
    """Check whether the value is at most ``limit`` after half-even rounding."""
    value = as_column(value)
    return F.when(~F.isnan(value), F.rint(value) <= limit)
