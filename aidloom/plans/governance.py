"""Prepare expert governance ratings by state and year, and derive regime classifications from them."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.categories import is_in
from aidloom.functions.numeric import rounds_to_at_most
from aidloom.operators.checks import find_duplicate_keys
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import first_per_key
from aidloom.operators.series import Series
from aidloom.plans.spine import SPINE_YEARS, STATE_YEAR_KEY, count_unmatched_values
from aidloom.sources.schemas import MEASURE_COLUMNS
from aidloom.storage.results import Result
from aidloom.storage.scratch import materialize

FIRST_YEAR = SPINE_YEARS[0]
# COW codes of states excluded from the study.
OMITTED_CODES = (265,)
# COW -> GW code overrides for cases where the ratings use COW codes differently from the dictionary.
GOVERNANCE_TRANSLATIONS = {
    403: 403,
    591: 591,
    679: 678,
    935: 935,
    816: 816,
    260: 260,
    315: 316,
}
# States whose corruption score is missing for decades and stable once it is available.
CORRUPTION_GAP_STATES = (692,)
# The regime scale runs from 0 to 9, and its lower half describes autocracies.
HIGHEST_AUTOCRACY_SCORE = 4


def keyed_governance(
    governance: DataFrame,
    places: Dictionary,
    first_year: int = FIRST_YEAR,
    omitted: Collection[int] = OMITTED_CODES,
    translations: Mapping[int, int] = GOVERNANCE_TRANSLATIONS,
) -> DataFrame:
    """Filter ratings to the study's states and years, and add ``gwcode``, which may be null or duplicated."""
    in_scope = governance.filter(
        (F.col("year") >= first_year)
        & F.col("cowcode").isNotNull()
        & ~is_in("cowcode", omitted)
    )
    # Materialize so that the source is read and its codes mapped only once for the table and its reports.
    return materialize(
        places.by_code(
            in_scope, "cowcode", "cown", {"gwn": "gwcode"}, fixed=translations
        )
    )


def governance_indicators(
    keyed: DataFrame, gap_states: Collection[int] = CORRUPTION_GAP_STATES
) -> Result:
    """Deduplicate the measures by state-year, keeping the row with the lowest ``country_id``."""
    resolved = keyed.filter(F.col("gwcode").isNotNull()).select(
        *STATE_YEAR_KEY, "country_id", *MEASURE_COLUMNS
    )
    # Repartition by state so that the deduplication and the per-state mean share one shuffle.
    deduplicated = first_per_key(
        resolved.repartition("gwcode"), STATE_YEAR_KEY, ["country_id"]
    ).drop("country_id")
    state_mean = F.when(
        is_in("gwcode", gap_states), Series(["gwcode"]).overall(F.avg("v2x_corr"))
    )
    imputed = deduplicated.withColumn("v2x_corr", F.coalesce("v2x_corr", state_mean))
    reports = {
        "unresolved_codes": count_unmatched_values(keyed, "cowcode", "country_name"),
        "repeated_state_years": find_duplicate_keys(resolved, STATE_YEAR_KEY),
    }
    return Result(imputed, reports)


def regime_classes(
    states: DataFrame,
    indicators: DataFrame,
    highest_autocracy_score: int = HIGHEST_AUTOCRACY_SCORE,
) -> Result:
    """Flag autocracies based on each state's mean regime score. The flag is null for states with no scores."""
    scores = indicators.groupBy("gwcode").agg(F.avg("v2x_regime_amb").alias("avg_row"))
    is_autocracy = rounds_to_at_most("avg_row", highest_autocracy_score)
    return Result(
        states.join(scores, "gwcode", "left").withColumn("autocracy", is_autocracy)
    )
