"""Range joins against a table of time spans that is too large or too skewed to broadcast.

Joining on the entity alone would compare each row with all of its entity's spans. Instead, overlapping spans are
merged, and each merged span is assigned to the finest grid level at which it intersects at most two bins.
Each bin then holds at most about twenty spans, regardless of their lengths, and each row probes one bin per grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.categories import first_match
from aidloom.operators.joins import Keys, anti_join, join_lookup, normalise_join_keys
from aidloom.operators.long_series import PIECE_ROWS, LongSeries
from aidloom.storage.scratch import materialize

_EARLIEST, _LATEST = -(2**63), 2**63 - 1
# Base-2 logarithm of each grid's bin width.
_GRIDS = (*range(4, 63, 4), 63)


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Merge overlapping and adjacent integer spans into the minimal equivalent set per key.

    Both bounds are inclusive, and null means unbounded. Spans that end before they start or have a null key are
    dropped. A key with more than ``piece_rows`` distinct endpoints is processed by multiple tasks.
    """
    start = F.coalesce(F.col(start_col).cast("bigint"), F.lit(_EARLIEST))
    end_exclusive = F.try_add(F.col(end_col).cast("bigint"), F.lit(1))
    events = F.array(
        *(
            F.struct(point.alias("_at"), F.lit(delta).alias("_step"))
            for point, delta in ((start, 1), (end_exclusive, -1))
        )
    )
    valid_spans = spans.dropna(subset=list(keys)).filter(
        end_exclusive.isNull() | (start < end_exclusive)
    )
    deltas = (
        valid_spans.select(*keys, F.inline(events))
        .groupBy(*keys, "_at")
        .agg(F.sum("_step").alias("_step"))
    )

    def to_ordered_series(points: DataFrame) -> LongSeries:
        return LongSeries(
            materialize(points), keys, ["_at"], "_no", "_n_points", piece_rows
        )

    # A merged span starts when the active span count rises from 0 and ends when it returns to 0, so the two alternate.
    active_counts = to_ordered_series(deltas.filter("_step != 0")).running(
        F.sum, {"_n_open": F.col("_step")}
    )
    boundaries = to_ordered_series(
        active_counts.filter("_n_open IN (0, _step)").select(*keys, "_at")
    ).numbered()
    span_start, span_stop = (
        F.max(F.when(F.col("_no") % 2 == parity, F.col("_at"))) for parity in (1, 0)
    )
    by_span = boundaries.groupBy(*keys, F.expr("(_no + 1) DIV 2").alias("_span"))
    return by_span.agg(
        F.nullif(span_start, F.lit(_EARLIEST)).alias(start_col),
        (span_stop - 1).alias(end_col),
    ).drop("_span")


def bin_spans(merged_spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Fill null bounds and explode each non-overlapping span into one or two rows with ``_grid`` and ``_bin``."""
    bounded = merged_spans.fillna({start_col: _EARLIEST, end_col: _LATEST})
    grid = first_match(
        (F.shiftright(end_col, shift) - F.shiftright(start_col, shift) <= 1, shift)
        for shift in _GRIDS
    )
    return bounded.withColumn("_grid", grid).withColumn(
        "_bin", F.explode(F.sequence(_bin(start_col), _bin(end_col)))
    )


def mark_covered(
    df: DataFrame,
    spans: DataFrame,
    on: Keys,
    period_col: str,
    start_col: str,
    end_col: str,
    flag_col: str,
) -> DataFrame:
    """Flag rows whose ``period_col`` falls within a span for their key. See ``merge_spans`` for span semantics.

    Rows with a null key or period are never covered, and overlapping spans do not duplicate rows. Reads ``df`` twice.
    """
    covered = _find_covered_keys(df, spans, on, period_col, start_col, end_col)
    return join_lookup(
        df, covered.withColumn(flag_col, F.lit(True)), covered.columns
    ).fillna(False, [flag_col])


def drop_covered(
    df: DataFrame,
    spans: DataFrame,
    on: Keys,
    period_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Drop the rows that ``mark_covered`` would flag."""
    covered = _find_covered_keys(df, spans, on, period_col, start_col, end_col)
    return anti_join(df, covered, covered.columns, match_nulls=False)


def _find_covered_keys(
    df: DataFrame,
    spans: DataFrame,
    on: Keys,
    period_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return the (key, period) pairs covered by a span, looking up each distinct pair only once."""
    keys = normalise_join_keys(on)
    renamed_spans = spans.select(*keys.values(), start_col, end_col).toDF(
        *keys, "_first", "_last"
    )
    binned = materialize(
        bin_spans(
            merge_spans(renamed_spans, list(keys), "_first", "_last"), "_first", "_last"
        )
    )
    grids = F.lit(binned.agg(F.collect_set("_grid")).first()[0]).cast("array<int>")
    probes = (
        df.select(*keys, period_col)
        .distinct()
        .withColumn("_grid", F.explode(grids))
        .withColumn("_bin", _bin(period_col))
    )
    in_span = F.col(period_col).between(F.col("_first"), F.col("_last"))
    return join_lookup(
        probes, binned, [*keys, "_grid", "_bin"], "left_semi", where=in_span
    ).select(*keys, period_col)


def _bin(period_col: str) -> Column:
    return F.call_function(
        "shiftright", F.col(period_col).cast("bigint"), F.col("_grid")
    )
