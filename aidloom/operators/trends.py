"""Per-group least-squares trends, and imputation from trends and group means.

Each trend is a native aggregate built from running moments, so fitting millions of series takes one
``groupBy``, with no model objects and no Python code on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike, as_column
from aidloom.operators.grouping import summarize
from aidloom.operators.joins import join_lookup
from aidloom.operators.series import Series


def linear_trend(
    value: ColumnLike, period: ColumnLike, origin: int, series: Series | None = None
) -> Column:
    """Build a linear regression aggregate: a struct of ``n_points``, ``level`` at ``origin``, and ``slope``.

    Null values are ignored. Level and slope are null with fewer than two distinct periods. If ``series``
    is given, return a window expression that adds each series' trend to all of its rows.
    """
    value, time = _valid_points(value, period, origin)
    count, level, slope = _apply_group_window(
        series, F.count(time), F.regr_intercept(value, time), F.regr_slope(value, time)
    )
    return F.struct(count.alias("n_points"), level.alias("level"), slope.alias("slope"))


def quadratic_trend(
    value: ColumnLike, period: ColumnLike, origin: int, series: Series | None = None
) -> Column:
    """Like ``linear_trend``, but fit the quadratic ``level + slope * t + curvature * t^2``.

    ``t`` is the number of periods since ``origin``. Choose an origin near the data, since raw calendar years
    and their squares are almost collinear. Periods must be distinct within a group, and the coefficients are
    null with fewer than three points.
    """
    y, t = _valid_points(value, period, origin)
    t2 = t * t
    count, mean_y, mean_t, mean_t2 = _apply_group_window(
        series, F.count(t), F.avg(y), F.avg(t), F.avg(t2)
    )
    var_t, cov_t_t2, var_t2, cov_t_y, cov_t2_y = _apply_group_window(
        series,
        *(F.covar_pop(*pair) for pair in [(t, t), (t, t2), (t2, t2), (t, y), (t2, y)]),
    )
    # Partial out t from both t^2 and y; regressing the y residuals on the t^2 residuals gives the curvature.
    t2_slope = F.try_divide(cov_t_t2, var_t)
    curvature = F.when(
        count >= 3,
        F.try_divide(cov_t2_y - t2_slope * cov_t_y, var_t2 - t2_slope * cov_t_t2),
    )
    slope = F.try_divide(cov_t_y, var_t) - curvature * t2_slope
    level = mean_y - slope * mean_t - curvature * mean_t2
    return F.struct(
        count.alias("n_points"),
        level.alias("level"),
        slope.alias("slope"),
        curvature.alias("curvature"),
    )


def with_prediction(
    value: ColumnLike,
    prediction: Column,
    period: ColumnLike,
    target_period: int,
    overwrite: bool = False,
) -> Column:
    """Fill nulls in ``target_period`` with the prediction. With ``overwrite``, replace its non-null values too."""
    value = as_column(value)
    replacement = prediction if overwrite else F.coalesce(value, prediction)
    return F.when(as_column(period) == target_period, replacement).otherwise(value)


def fill_with_group_mean(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    only: Column | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Impute nulls with the mean of the group's non-null values.

    ``only`` is a predicate on the group columns that selects which groups to impute. ``count_as`` names an
    additional column holding the number of values imputed in each row.
    """
    means = summarize(
        df if only is None else df.filter(only), group_cols, columns, F.avg
    )
    means = means.select(*group_cols, F.struct(*columns).alias("_means"))
    fill_exprs = {name: F.coalesce(name, F.col("_means")[name]) for name in columns}
    if count_as:
        imputed_flags = (
            F.col(name).isNull() & fill_exprs[name].isNotNull() for name in columns
        )
        fill_exprs[count_as] = sum(flag.cast("int") for flag in imputed_flags)
    return (
        join_lookup(df, means, group_cols, match_nulls=True)
        .withColumns(fill_exprs)
        .drop("_means")
    )


def _valid_points(
    value: ColumnLike, period: ColumnLike, origin: int
) -> tuple[Column, Column]:
    """Return the value and the time since ``origin``, both null if either is null."""
    value = as_column(value)
    time = as_column(period).cast("double") - origin
    return F.when(time.isNotNull(), value), F.when(value.isNotNull(), time)


def _apply_group_window(series: Series | None, *aggregates: Column) -> Sequence[Column]:
    return (
        [series.overall(aggregate) for aggregate in aggregates]
        if series
        else aggregates
    )
