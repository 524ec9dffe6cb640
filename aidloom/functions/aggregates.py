"""Aggregates with explicit null handling. Each has constant-size state and supports partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike, as_column


def sum_known(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``. Return 0 if there are none."""
    value = as_column(value)
    return F.coalesce(
        F.sum(value if where is None else F.when(where, value)), F.lit(0.0)
    )


def sum_complete(value: ColumnLike) -> Column:
    """Sum the values. Return null if any value is null, since the true total is unknown."""
    value = as_column(value)
    return F.when(F.count(value) == F.count("*"), F.sum(value))


def only_value(value: ColumnLike) -> Column:
    """Return the distinct non-null value if there is exactly one, otherwise null."""
    value = as_column(value)
    return F.when(F.min(value) == F.max(value), F.min(value))
