"""Aggregate armed conflicts and natural disasters, the shocks that attract aid regardless of a state's laws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.text import to_integer
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import count_by, flag_keys, summarize
from aidloom.operators.joins import semi_join
from aidloom.operators.reshape import explode_list, to_long
from aidloom.plans.spine import STATE_YEAR_KEY, count_unmatched_values
from aidloom.storage.results import Result

INTERNAL_CONFLICT = 3
LIST_SEPARATOR = ", "
FIRST_DISASTER_YEAR = 1981
# Maps source impact columns to the panel columns that hold their natural disaster totals.
IMPACT_TOTALS = {
    "total_deaths": "natural_dis_deaths",
    "no_injured": "natural_dis_injured",
    "no_affected": "natural_dis_affected",
    "no_homeless": "natural_dis_homeless",
    "total_affected": "natural_dis_total_affected",
    "total_damage": "natural_dis_total_damage",
}
# Rolling window size in years, and the minimum disaster count in that window to flag a state as highly affected.
RECENT_YEARS = 5
HIGH_DISASTER_THRESHOLD = 5


def explode_conflict_parties(conflicts: DataFrame) -> DataFrame:
    """Explode both sides of each conflict row into one row per party. ``gwcode`` is null if unparseable."""
    sides_df = conflicts.withColumnsRenamed({"gwno_a": "a", "gwno_b": "b"})
    return _explode_state_codes(
        to_long(sides_df, ["conflict_id", "year"], ["a", "b"], "side", "parties"),
        "parties",
    )


def conflict_flags(
    conflicts: DataFrame, conflict_type: int = INTERNAL_CONFLICT
) -> Result:
    """Return one flagged row per state-year with an internal conflict."""
    internal_df = conflicts.filter(F.col("type_of_conflict") == conflict_type)
    parties_df = _explode_state_codes(
        internal_df.select("conflict_id", "year", "gwno_a"), "gwno_a"
    )
    flags_df = flag_keys(
        parties_df.filter(F.col("gwcode").isNotNull()),
        STATE_YEAR_KEY,
        "internal_conflict",
    )
    return Result(
        flags_df,
        {
            "unreadable_entries": count_unmatched_values(
                parties_df, "conflict_id", "year", "piece"
            )
        },
    )


def disaster_year() -> Column:
    """Parse the year prefix of the disaster ID, returning null if there is none."""
    return to_integer(F.substring("dis_no", 1, 4), "int")


def filter_natural_disasters(disasters: DataFrame) -> DataFrame:
    """Filter to natural disasters and add ``year``. Supports batch and streaming DataFrames."""
    return disasters.filter(F.col("disaster_group") == "Natural").withColumn(
        "year", disaster_year()
    )


def disaster_totals(
    disasters: DataFrame,
    spine: DataFrame,
    places: Dictionary,
    first_year: int = FIRST_DISASTER_YEAR,
) -> Result:
    """Count natural disasters and sum their known impacts per state-year, for states in the spine."""
    natural_df = filter_natural_disasters(disasters)
    in_scope_df = semi_join(
        natural_df.filter(F.col("year") >= first_year),
        spine,
        {"iso": "iso3"},
        match_nulls=False,
    )
    mapped_df = places.by_code(in_scope_df, "iso", "iso3c", {"gwn": "gwcode"})
    matched_df = mapped_df.filter(F.col("gwcode").isNotNull()).withColumnsRenamed(
        IMPACT_TOTALS
    )
    totals_df = summarize(
        matched_df,
        STATE_YEAR_KEY,
        IMPACT_TOTALS.values(),
        sum_known,
        count_as="natural_dis_count",
    )
    reports = {
        "unresolved_codes": count_unmatched_values(mapped_df, "iso"),
        "undated_identifiers": count_by(
            natural_df.filter(F.col("year").isNull()), "dis_no"
        ),
    }
    return Result(totals_df, reports)


def _explode_state_codes(df: DataFrame, column: str) -> DataFrame:
    return explode_list(df, column, LIST_SEPARATOR).withColumn(
        "gwcode", to_integer("piece")
    )
