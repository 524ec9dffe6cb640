"""Build panel rows from spells (date intervals) or period lists, and collapse them into consecutive runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAYS_PER_MASK = 61
_MASKS_PER_YEAR = 6


def expand_periods(
    df: DataFrame, entity_cols: Sequence[str], period_col: str, periods: Iterable[int]
) -> DataFrame:
    """Return one row per distinct entity and listed period."""
    return (
        df.select(*entity_cols)
        .distinct()
        .withColumn(period_col, F.explode(F.lit(list(periods))))
    )


def explode_spell_years(
    spells: DataFrame, start_col: str, end_col: str, first_year: int, last_year: int
) -> DataFrame:
    """Explode each spell into one row per ``year`` it overlaps within the given range.

    Both dates are inclusive, and a null end date means ongoing. Spells that end before they start are dropped.
    """
    start_year = F.greatest(F.year(start_col), F.lit(first_year))
    end_year = F.least(F.year(end_col), F.lit(last_year))
    is_valid = F.col(start_col) <= F.coalesce(end_col, start_col)
    return spells.filter(is_valid & (start_year <= end_year)).withColumn(
        "year", F.explode(F.sequence(start_year, end_year))
    )


def count_days_per_year(
    spells: DataFrame,
    entity_cols: Sequence[str],
    start_col: str,
    end_col: str,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Count distinct covered days per entity and year as ``days_present``, and add a ``full_year`` flag.

    Days are encoded as bitmasks and combined with bitwise OR, which deduplicates overlaps without sorting.
    """
    spell_years = explode_spell_years(spells, start_col, end_col, first_year, last_year)
    days_in_year = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    day_ranges = spell_years.select(
        *entity_cols,
        "year",
        F.when(F.year(start_col) == F.col("year"), F.dayofyear(start_col) - 1)
        .otherwise(0)
        .alias("days_before"),
        F.when(F.year(end_col) == F.col("year"), F.dayofyear(end_col))
        .otherwise(days_in_year)
        .alias("last_day"),
    )
    days_present = sum(
        F.bit_count(
            F.bit_or(
                _first_days_mask("last_day", mask_index)
                - _first_days_mask("days_before", mask_index)
            )
        )
        for mask_index in range(_MASKS_PER_YEAR)
    )
    day_counts = day_ranges.groupBy(*entity_cols, "year").agg(
        days_present.alias("days_present")
    )
    return day_counts.withColumn("full_year", F.col("days_present") == days_in_year)


def find_consecutive_runs(
    df: DataFrame, entity_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Group each entity's distinct periods into consecutive runs (gaps and islands).

    Each run has ``run_start``, ``run_end``, ``run_length`` and ``gap_before``, the number of missing periods
    since the previous run (null for the first run).
    """
    window = Window.partitionBy(*entity_cols).orderBy(period_col)
    # The period minus the row number is constant within a run.
    with_run_ids = df.withColumns(
        {
            "_run": F.col(period_col).cast("bigint") - F.row_number().over(window),
            "_gap": F.col(period_col) - F.lag(period_col).over(window) - 1,
        }
    )
    runs = with_run_ids.groupBy(*entity_cols, "_run").agg(
        F.min(period_col).alias("run_start"),
        F.max(period_col).alias("run_end"),
        F.count("*").cast("int").alias("run_length"),
        F.min_by("_gap", period_col).alias("gap_before"),
    )
    return runs.drop("_run")


def _first_days_mask(days_col: str, mask_index: int) -> Column:
    """Return segment ``mask_index`` of the bitmask covering the first ``days_col`` days of the year."""
    n_bits = f"least(greatest({days_col} - {mask_index * _DAYS_PER_MASK}, 0), {_DAYS_PER_MASK})"
    return F.expr(f"shiftleft(1L, {n_bits}) - 1")
