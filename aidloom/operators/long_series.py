"""Skew-tolerant window operations over raw rows, where one entity's series may be too large for one task.

A standard window sorts all rows of an entity in a single partition. Here, long series are range-partitioned,
sorted, numbered, and split into fixed-size chunks. Each chunk receives only the state it needs from earlier
chunks: their trailing rows for a rolling window, or one partial aggregate row for a running total.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.functions.common import quoted
from aidloom.operators.columns import stack
from aidloom.operators.joins import join_lookup
from aidloom.operators.ordering import sort_with_position
from aidloom.storage.scratch import materialize

PIECE_ROWS = 100_000


class LongSeries:
    """Window operations partitioned by ``entity_cols`` and ordered by ``order_cols``, ascending with nulls last.

    Every result contains the input columns, the 1-based row ``number`` within the series, and the series
    ``length``. Null entity keys are grouped like any other key. The chunk size, ``piece_rows``, only affects
    parallelism; results always match a standard window. Ties in ``order_cols`` are ordered arbitrarily.
    The input is read up to three times, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        entity_cols: Sequence[str],
        order_cols: Sequence[str],
        number: str = "row_no",
        length: str = "n_rows",
        piece_rows: int = PIECE_ROWS,
    ):
        self.entity = list(entity_cols)
        self.number = number
        self.length = length
        self.piece_rows = piece_rows
        lengths = df.groupBy(*entity_cols).agg(F.count("*").alias(length))
        long_entities = materialize(lengths.filter(F.col(length) > piece_rows))
        self._long = None
        if not long_entities.isEmpty():
            self._long = self._numbered_by_ranges(
                join_lookup(df, long_entities, entity_cols, "inner", True), order_cols
            )
            df = join_lookup(df, long_entities, entity_cols, "left_anti", True)
        ordered_window = Window.partitionBy(*entity_cols).orderBy(
            *(F.col(name).asc_nulls_last() for name in order_cols)
        )
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        counts = {
            number: F.row_number().over(ordered_window).cast("bigint"),
            length: F.count("*").over(full_window),
        }
        self._short = df.withColumns(counts)

    def with_overall(self, aggregates: Mapping[str, Column]) -> LongSeries:
        """Return a copy of the series with per-entity aggregates added as columns."""
        entity_window = Window.partitionBy(*self.entity)
        result = copy.copy(self)
        result._short = self._short.withColumns(
            {name: agg.over(entity_window) for name, agg in aggregates.items()}
        )
        if self._long is not None:
            entity_aggs = self._long.groupBy(*self.entity).agg(
                *(agg.alias(name) for name, agg in aggregates.items())
            )
            result._long = join_lookup(
                self._long, entity_aggs, self.entity, "inner", True
            )
        return result

    def numbered(self) -> DataFrame:
        """Return the numbered rows without adding further aggregates."""
        return self._short if self._long is None else stack(self._short, self._long)

    def rolling(self, window_size: int, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add aggregates over a trailing window of up to ``window_size`` rows, including the current row."""
        short_df = self._over_frames(self._short, aggregates, 1 - window_size)
        if self._long is None:
            return short_df
        last_chunk = F.least(
            self._piece_of(self.number, window_size - 1), self._piece_of(self.length)
        )
        overlapping = self._long.withColumn(
            "_piece", F.explode(F.sequence(self._piece_of(self.number), last_chunk))
        )
        long_df = self._over_frames(overlapping, aggregates, 1 - window_size, "_piece")
        return stack(
            short_df,
            long_df.filter(F.col("_piece") == self._piece_of(self.number)).drop(
                "_piece"
            ),
        )

    def running(
        self, agg_func: Callable[[str], Column], values: Mapping[str, Column]
    ) -> DataFrame:
        """Add a cumulative aggregate of each value, from the start of the series through the current row.

        ``agg_func`` must be able to merge its own partial results, like ``sum``, ``max`` and ``bit_xor``.
        The value expressions may reference the row number and series length columns.
        """
        aggregates = {name: agg_func(name) for name in values}
        short_df = self._over_frames(
            self._short.withColumns(values), aggregates, Window.unboundedPreceding
        )
        if self._long is None:
            return short_df
        chunks = self._long.withColumns(
            {**values, "_piece": self._piece_of(self.number)}
        )
        chunk_aggs = chunks.groupBy(*self.entity, "_piece").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        preceding_window = (
            Window.partitionBy(*self.entity)
            .orderBy("_piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # The prefix aggregate rows have a null row number, so each sorts first in its chunk.
        prefix_aggs = chunk_aggs.withColumns(
            {name: agg.over(preceding_window) for name, agg in aggregates.items()}
        )
        long_df = self._over_frames(
            stack(chunks, prefix_aggs), aggregates, Window.unboundedPreceding, "_piece"
        )
        return stack(
            short_df, long_df.filter(F.col(self.number).isNotNull()).drop("_piece")
        )

    def _numbered_by_ranges(
        self, df: DataFrame, order_cols: Sequence[str]
    ) -> DataFrame:
        sorted_df = sort_with_position(
            materialize(df), [*self.entity, *order_cols], "_position"
        )
        first_positions = sorted_df.groupBy(*self.entity).agg(
            F.min("_position").alias("_first")
        )
        joined_df = join_lookup(sorted_df, first_positions, self.entity, "inner", True)
        return joined_df.withColumn(
            self.number, F.col("_position") - F.col("_first") + 1
        ).drop("_position", "_first")

    def _piece_of(self, column: str, offset: int = 0) -> Column:
        return F.expr(f"({quoted(column)} + {offset} - 1) DIV {self.piece_rows}")

    def _over_frames(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        start: int,
        *chunk_cols: str,
    ) -> DataFrame:
        window = (
            Window.partitionBy(*self.entity, *chunk_cols)
            .orderBy(self.number)
            .rowsBetween(start, Window.currentRow)
        )
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
