"""Per-key deduplication and summaries that use partial aggregation to reduce hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from aidloom.functions.common import ColumnLike, as_column
from aidloom.functions.numeric import ratio

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` values per key. A single ordering column must be non-null."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Like ``first_per_key``, but keep the row with the highest ``order_by`` values."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count rows per key as ``n_rows``, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def flag_keys(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Return the distinct keys with ``flag_col`` set to true."""
    return df.select(*keys).distinct().withColumn(flag_col, F.lit(True))


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None = None,
) -> DataFrame:
    """Apply one aggregate function to multiple columns in a single pass, keeping their names."""
    agg_exprs = [agg_func(as_column(name)).alias(name) for name in columns]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    return df.groupBy(*keys).agg(*agg_exprs, *count_exprs)


def overall(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery, evaluated once, for use in row expressions."""
    return df.agg(agg_expr).scalar()


def scale_by_max(
    df: DataFrame, columns: Sequence[str], suffix: str = "_std"
) -> DataFrame:
    """Add a copy of each column divided by its global maximum."""
    maxima = overall(df, F.struct(*(F.max(name).alias(name) for name in columns)))
    scaled = {name + suffix: ratio(name, F.col("_maxima")[name]) for name in columns}
    return df.withColumn("_maxima", maxima).withColumns(scaled).drop("_maxima")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    agg_func: Callable,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1 and all(
        isinstance(df.schema[name].dataType, _FIXED_WIDTH_TYPES) for name in value_cols
    ):
        # Aggregating fixed-width columns separately allows hash aggregation and column pruning.
        deduplicated = df.groupBy(*keys).agg(
            *(agg_func(name, order_by[0]).alias(name) for name in value_cols)
        )
    else:
        row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
        deduplicated = df.groupBy(*keys).agg(row).select(*keys, "_row.*")
    return deduplicated.select(df.columns)
