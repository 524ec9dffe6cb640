"""Expressions for categorizing, recoding and bucketing values with small, static rule sets."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike, as_column


def is_in(value: ColumnLike, members: Iterable[Any]) -> Column:
    """Test membership, returning false for null so that a negated filter keeps rows with null values."""
    value = as_column(value)
    return value.isNotNull() & value.isin(list(members))


def is_in_null_safe(value: ColumnLike, members: Collection[Any]) -> Column:
    """Test membership like ``is_in``, with None in ``members`` matching null."""
    non_null_match = is_in(value, (member for member in members if member is not None))
    return (
        non_null_match | as_column(value).isNull()
        if None in members
        else non_null_match
    )


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN from ordered (condition, result) rules. A null condition falls through to the next rule."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def recode(
    value: ColumnLike, replacements: Mapping[Any, Any], default: Column | None = None
) -> Column:
    """Apply replacements without cascading. Unmapped values are unchanged, or become ``default`` if given."""
    value = as_column(value)
    rules = [(value == old, new) for old, new in replacements.items()]
    return first_match(rules, value if default is None else default)


def bucketize(value: ColumnLike, labels_by_lower_bound: Mapping[float, Any]) -> Column:
    """Return the value's bucket label, using inclusive lower bounds. Values below the lowest bound yield null."""
    value = as_column(value)
    buckets_desc = sorted(labels_by_lower_bound.items(), reverse=True)
    return first_match((value >= bound, label) for bound, label in buckets_desc)


def level_rank(value: ColumnLike, levels: Sequence[str]) -> Column:
    """Return the 1-based position of the value in ``levels``, or null if it is not listed."""
    return recode(
        value, {level: rank for rank, level in enumerate(levels, 1)}, F.lit(None)
    )


def level_or_null(value: ColumnLike, levels: Sequence[str]) -> Column:
    """Return the value if it is in ``levels``, otherwise null."""
    return F.when(is_in(value, levels), as_column(value))


def within_bounds(period: ColumnLike, start: Column, end: Column) -> Column:
    """Check whether a period is in an inclusive range. Null bounds are unbounded; a null period fails any set bound."""
    period = as_column(period)
    in_range = (start.isNull() | (period >= start)) & (end.isNull() | (period <= end))
    return F.coalesce(in_range, F.lit(False))
