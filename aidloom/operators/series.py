"""Time series window operations for tables with one row per entity and period.

This grain keeps the windows safe at any scale: a window partition has at most one row per period,
however skewed the raw data was. Resolve duplicate keys first (see ``grouping``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike, as_column
from aidloom.functions.numeric import ratio


class Series:
    """Window expressions over each entity's time series. Expressions from one instance share a single shuffle."""

    def __init__(self, entity_cols: Sequence[str], period: str = "year"):
        self.entity = list(entity_cols)
        self.period = period

    @property
    def _whole(self) -> WindowSpec:
        return Window.partitionBy(*self.entity)

    @property
    def _ordered(self) -> WindowSpec:
        return self._whole.orderBy(self.period)

    def overall(self, aggregate: Column) -> Column:
        """Apply an aggregate as a window function over the entity's entire series."""
        return aggregate.over(self._whole)

    def previous(self, value: ColumnLike) -> Column:
        """Return the value from the entity's previous row, regardless of gaps between periods."""
        return F.lag(as_column(value)).over(self._ordered)

    def shifted(self, value: ColumnLike, periods: int) -> Column:
        """Return the value exactly ``periods`` periods later (earlier if negative), or null if that period is missing."""
        return F.first(as_column(value)).over(
            self._ordered.rangeBetween(periods, periods)
        )

    def around(self, value: ColumnLike, periods: int) -> Column:
        """Collect the values within ``periods`` periods on either side of the current row into an array."""
        return F.collect_list(as_column(value)).over(
            self._ordered.rangeBetween(-periods, periods)
        )

    def at_period(self, value: ColumnLike, period: int) -> Column:
        """Return the entity's value in the given period, or null if it has none."""
        return self.overall(
            F.max(F.when(F.col(self.period) == period, as_column(value)))
        )

    def carried_forward(self, value: ColumnLike) -> Column:
        """Forward-fill with the latest non-null value. Leading nulls stay null."""
        cumulative_window = self._ordered.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.last(as_column(value), ignorenulls=True).over(cumulative_window)

    def rolling(
        self, value: ColumnLike, agg_func: Callable[[Column], Column], window_size: int
    ) -> Column:
        """Aggregate over a trailing window of up to ``window_size`` rows, including the current row."""
        return agg_func(as_column(value)).over(
            self._ordered.rowsBetween(1 - window_size, Window.currentRow)
        )

    def in_prices_of(
        self, current: ColumnLike, constant: ColumnLike, base_period: int
    ) -> Column:
        """Rebase amounts to ``base_period`` prices, given them in current prices and constant prices of any base."""
        deflator = ratio(current, constant)
        return ratio(current, ratio(deflator, self.at_period(deflator, base_period)))

    def default_unless_empty(
        self, df: DataFrame, columns: Iterable[str], default: float
    ) -> DataFrame:
        """Fill nulls in ``columns`` with ``default``, except for entities with no value in any of them."""
        columns = list(columns)
        flagged = df.withColumn(
            "_has_data", self.overall(F.count(F.coalesce(*columns))) > 0
        )
        fill_exprs = {
            name: F.coalesce(name, F.when(F.col("_has_data"), default))
            for name in columns
        }
        return flagged.withColumns(fill_exprs).drop("_has_data")

    def completed(
        self,
        df: DataFrame,
        value_col: str,
        source_period_col: str,
        first_period: int,
        last_period: int,
    ) -> DataFrame:
        """Return one row per entity and period in the range, with the forward-filled value and its source period.

        Each input row is exploded over the periods up to the next row, which avoids building and joining a grid.
        """
        period = F.col(self.period)
        observed_period = F.when(F.col(value_col).isNotNull(), period)
        spans = df.select(
            *self.entity,
            self.carried_forward(value_col).alias(value_col),
            self.carried_forward(observed_period).alias(source_period_col),
            F.greatest(
                F.when(self.previous(period).isNotNull(), period), F.lit(first_period)
            ).alias("_from"),
            F.least(F.lead(period).over(self._ordered) - 1, F.lit(last_period)).alias(
                "_to"
            ),
        )
        panel_df = spans.filter(F.col("_from") <= F.col("_to"))
        panel_df = panel_df.withColumn(
            self.period, F.explode(F.sequence("_from", "_to"))
        )
        can_forward_fill = F.col(source_period_col) <= period
        fill_exprs = (
            F.when(can_forward_fill, F.col(name)).alias(name)
            for name in (value_col, source_period_col)
        )
        return panel_df.select(*self.entity, self.period, *fill_exprs)
