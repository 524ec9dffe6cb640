"""Build the panel spine: the state-years covered by the study, with their codes and names."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.categories import is_in, recode
from aidloom.operators.checks import require_unique
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import count_by
from aidloom.operators.periods import explode_spell_years
from aidloom.storage.results import Result
from aidloom.storage.scratch import materialize

STATE_YEAR_KEY = ("gwcode", "year")
SPINE_YEARS = (1980, 2024)
CENTRE_YEAR = 2000

# GW codes of states that the main sources do not cover.
OMITTED_STATES = (265, 680, 713, 31, 80, 835)
# Maps predecessor to successor GW codes; the study treats each pair as one continuous state.
SUCCESSOR_CODES = {315: 316, 340: 345}

# Maps dictionary coding schemes to spine column names.
ATTRIBUTE_COLUMNS = {
    "name": "country",
    "iso2c": "iso2",
    "iso3c": "iso3",
    "un": "un",
    "region": "region",
    "un_region": "un_region",
    "un_subregion": "un_subregion",
}
IDENTITY_COLUMNS = ("cowcode", *ATTRIBUTE_COLUMNS.values())


def exclusion_list(places: Dictionary) -> Result:
    """Look up codes by name for the established democracies excluded from the study."""
    names_df = places.corrections.of_rule("excluded_name")
    names_df = names_df.select(
        "correction_id", F.col("match_value").alias("country_name")
    )
    mapped_df = places.resolve_names(
        names_df, "country_name", {"iso3c": "iso3", "gwn": "gwcode"}
    )
    return Result(
        mapped_df.drop("correction_id"),
        {"unresolved_names": lambda df: count_unmatched_values(df, "country_name")},
    )


def panel_spine(
    states: DataFrame,
    survey: DataFrame,
    excluded: DataFrame,
    places: Dictionary,
    years: tuple[int, int] = SPINE_YEARS,
    omitted: Collection[int] = OMITTED_STATES,
    continued_as: Mapping[int, int] = SUCCESSOR_CODES,
) -> Result:
    """Build one row per surveyed, non-excluded state and year in which it existed for at least one day."""
    microstates_df = states.filter("microstate").select("gwcode")
    spells_df = states.filter(~is_in("gwcode", omitted)).join(
        microstates_df, "gwcode", "left_anti"
    )
    # Collect distinct years into an array so lookups and filters run once per state, not per state-year.
    states_df = (
        explode_spell_years(spells_df, "start_date", "end_date", *years)
        .groupBy(recode("gwcode", continued_as).alias("gwcode"))
        .agg(F.sort_array(F.collect_set("year")).alias("years"))
    )
    states_df = places.by_code(states_df, "gwcode", "gwn", {"cown": "cowcode"})
    states_df = places.by_code(states_df, "cowcode", "cown", ATTRIBUTE_COLUMNS)
    in_scope_df = (
        survey.select("gwcode").distinct().join(excluded, "gwcode", "left_anti")
    )
    states_df = materialize(
        states_df.join(
            in_scope_df.withColumn("in_study", F.lit(True)), "gwcode", "left"
        )
    )
    return Result(
        _expand_to_state_years(states_df.filter("in_study")),
        {
            "all_states": _expand_to_state_years(states_df),
            "microstates": microstates_df.distinct(),
        },
        one_row_per_state_year,
    )


def spine_lookup(spine: DataFrame) -> Result:
    """Build a lookup table with each spine state's codes, regions and year count."""
    return Result(
        count_by(spine, "gwcode", *IDENTITY_COLUMNS).withColumnRenamed(
            "n_rows", "years_included"
        )
    )


def one_row_per_state_year(stored: Result) -> None:
    """Validate that the state-year key is unique, as required of every table joined to the spine."""
    require_unique(stored.rows, STATE_YEAR_KEY)


def count_unmatched_values(
    df: DataFrame, *source_columns: str, target: str = "gwcode"
) -> DataFrame:
    """Count unmatched rows (null ``target``), grouped by ``source_columns``."""
    return count_by(df.filter(F.col(target).isNull()), *source_columns)


def _expand_to_state_years(states_df: DataFrame) -> DataFrame:
    exploded_df = states_df.withColumn("year", F.explode("years"))
    return exploded_df.select(
        *STATE_YEAR_KEY,
        (F.col("year") - CENTRE_YEAR).alias("year_c"),
        *IDENTITY_COLUMNS,
    )
