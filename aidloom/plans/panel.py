"""Join the cleaned sources to the spine and derive cross-source variables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.categories import recode
from aidloom.functions.numeric import log, log1p, ratio
from aidloom.operators.checks import find_duplicate_keys
from aidloom.operators.columns import map_columns, union_with_tag
from aidloom.operators.grouping import overall
from aidloom.operators.joins import join_all
from aidloom.operators.series import Series
from aidloom.plans.aid import TOTALS
from aidloom.plans.shocks import HIGH_DISASTER_THRESHOLD, RECENT_YEARS
from aidloom.plans.spine import STATE_YEAR_KEY, one_row_per_state_year
from aidloom.sources.tables import inline_table
from aidloom.storage.results import Result

ANALYSIS_YEARS = (1990, 2023)
FIRST_YEAR_AFTER_COLD_WAR = 1990


@dataclass(frozen=True)
class PanelRules:
    """State-specific coverage and naming rules, keyed by GW code."""

    # The year range of the law survey, and overrides for states whose coverage starts later.
    law_years: tuple[int, int] = (1990, 2026)
    first_law_year: Mapping[int, int] = field(
        default_factory=lambda: {345: 2006, 316: 1993, 365: 1992}
    )
    # Start years for states whose earlier years belong to a predecessor outside the study.
    first_panel_year: Mapping[int, int] = field(default_factory=lambda: {345: 2006})
    # Display name overrides, since the dictionary may return the predecessor's name.
    names: Mapping[int, str] = field(default_factory=lambda: {345: "Serbia"})

    def has_law_coverage(self) -> Column:
        """Return a predicate for the state-years covered by the law survey."""
        start_year, end_year = self.law_years
        return F.col("year").between(
            recode("gwcode", self.first_law_year, F.lit(start_year)), end_year
        )

    def belongs_in_panel(self) -> Column:
        """Return a predicate for the state-years to keep after computing rolling windows."""
        return F.col("year") >= recode("gwcode", self.first_panel_year, F.col("year"))


def assemble_panel(
    spine: DataFrame,
    gdp: DataFrame | None = None,
    demography: DataFrame | None = None,
    laws: DataFrame | None = None,
    aid: DataFrame | None = None,
    governance: DataFrame | None = None,
    conflicts: DataFrame | None = None,
    disasters: DataFrame | None = None,
    rules: PanelRules | None = None,
    shocks: DataFrame | None = None,
) -> Result:
    """Join the given sources to the spine and derive every variable whose inputs are available.

    Pass only the sources an analysis needs; the others are never read. Aid, conflicts and disasters are
    event data, so missing values mean zero; missing values in other sources stay null. ``shocks`` takes
    the precomputed output of ``build_shock_history`` in place of ``conflicts`` and ``disasters``.
    """
    rules = rules or PanelRules()
    if conflicts is not None or disasters is not None:
        shocks = build_shock_history(spine, conflicts, disasters)
    sources = [gdp, demography, laws, aid, governance, shocks]
    panel = join_all(
        spine, (source for source in sources if source is not None), STATE_YEAR_KEY
    )
    panel = panel.withColumn("post_1989", F.col("year") >= FIRST_YEAR_AFTER_COLD_WAR)

    if "country" in spine.columns:
        panel = panel.withColumn(
            "country", recode("gwcode", rules.names, F.col("country"))
        )
    if demography is not None:
        panel = panel.withColumn("population_log", log("population"))
    if demography is not None and gdp is not None:
        panel = panel.withColumn("gdpcap", ratio("un_gdp", "population")).withColumn(
            "gdpcap_log", log("gdpcap")
        )
    if laws is not None:
        panel = panel.withColumn("laws", rules.has_law_coverage())
    if aid is not None:
        panel = map_columns(_fill_nulls_with_zero(panel, aid), TOTALS, log1p, "_log")
    if aid is not None and demography is not None:
        panel = panel.withColumn("oda_per_capita", ratio("total_oda", "population"))
        panel = panel.withColumn("oda_per_capita_log", log1p("oda_per_capita"))

    return Result(panel.filter(rules.belongs_in_panel()), key=STATE_YEAR_KEY)


def build_shock_history(
    spine: DataFrame, conflicts: DataFrame | None, disasters: DataFrame | None
) -> DataFrame:
    """Join shocks to the spine keys and add rolling flags over the current and four preceding rows.

    This runs separately from the other sources so the window sorts a few columns rather than the full panel.
    """
    series = Series(["gwcode"])
    sources = (source for source in (conflicts, disasters) if source is not None)
    history_df = join_all(spine.select(*STATE_YEAR_KEY), sources, STATE_YEAR_KEY)
    rolling_flags = {}
    if conflicts is not None:
        history_df = history_df.fillna(False, ["internal_conflict"])
        rolling_flags["internal_conflict_past_5"] = series.rolling(
            "internal_conflict", F.bool_or, RECENT_YEARS
        )
    if disasters is not None:
        history_df = _fill_nulls_with_zero(history_df, disasters)
        rolling_flags["natural_dis_past_5"] = (
            series.rolling("natural_dis_count", F.sum, RECENT_YEARS)
            >= HIGH_DISASTER_THRESHOLD
        )
    return history_df.withColumns(rolling_flags)


def filter_analysis_years(
    panel: DataFrame, years: tuple[int, int] = ANALYSIS_YEARS
) -> DataFrame:
    """Filter a panel to the years covered by all sources. Compute lags, leads and rolling windows first."""
    return panel.filter(F.col("year").between(*years))


def analysis_panel(panel: DataFrame, years: tuple[int, int] = ANALYSIS_YEARS) -> Result:
    """Build the study's main table: the panel for the analysis years, with a state-year uniqueness check."""
    return Result(filter_analysis_years(panel, years), check=one_row_per_state_year)


def find_duplicate_join_keys(
    spine: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Find the spine keys that are duplicated in each ``source`` (``n_rows``) and would cause join fan-out."""
    keys_df = union_with_tag(
        {name: source.select(*STATE_YEAR_KEY) for name, source in sources.items()},
        "source",
    )
    duplicates_df = find_duplicate_keys(keys_df, ["source", *STATE_YEAR_KEY])
    return join_all(duplicates_df, [spine], STATE_YEAR_KEY, "left_semi").select(
        "source", *STATE_YEAR_KEY, "n_rows"
    )


def compute_join_row_counts(
    spine: DataFrame, duplicate_keys: DataFrame, source_names: list[str]
) -> DataFrame:
    """Compute the spine's row count before and after joining each source, without running that join."""
    sources_df = inline_table(
        spine.sparkSession, [(name,) for name in source_names], "source string"
    )
    fanout_df = duplicate_keys.groupBy("source").agg(
        F.sum(F.col("n_rows") - 1).alias("added_rows")
    )
    counts_df = (
        sources_df.join(fanout_df, "source", "left")
        .fillna(0)
        .withColumn("spine_rows", overall(spine, F.count("*")))
    )
    joined_count = F.col("spine_rows") + F.col("added_rows")
    return counts_df.select("source", "spine_rows", joined_count.alias("joined_rows"))


def _fill_nulls_with_zero(df: DataFrame, events: DataFrame) -> DataFrame:
    measure_columns = (name for name in events.columns if name not in STATE_YEAR_KEY)
    return map_columns(df, measure_columns, lambda column: F.coalesce(column, F.lit(0)))
