"""Join and lookup recipes across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.functions.categories import bucketize
from aidloom.operators.grouping import count_by
from aidloom.operators.joins import anti_join, join_all, join_lookup, semi_join
from aidloom.operators.periods import expand_periods
from aidloom.plans.aid import SECTOR_BANDS
from aidloom.plans.laws import LATEST_YEAR
from aidloom.plans.panel import ANALYSIS_YEARS
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.plans.study import Study
from aidloom.sources.tables import inline_table, read_source


def disasters_with_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich disaster records with region and subregion from the place lookup, keeping unmatched records."""
    disasters, places = Study(spark, data_dir).get("disasters", "places")
    region_cols = {"region": "region", "un_subregion": "un_subregion"}
    return places.by_code(
        disasters.select("dis_no", "iso"), "iso", "iso3c", region_cols
    )


def spine_with_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join conflict flags and disaster totals to the panel spine, without zero-filling nulls."""
    spine, *shock_dfs = Study(spark, data_dir).get(
        "panel_spine", "conflict_flags", "disaster_totals"
    )
    return join_all(spine.select(*STATE_YEAR_KEY), shock_dfs, STATE_YEAR_KEY)


def states_with_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each statehood period to the latest name of its successor state."""
    states = read_source(spark, data_dir, "states")
    latest_names = states.groupBy("gwcode").agg(
        F.max_by("country_name", "start_date").alias("successor_name")
    )
    return join_lookup(
        states.select("gwcode", "start_date", "continued_as"),
        latest_names,
        {"continued_as": "gwcode"},
    )


def reports_with_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each aid report to the sector band with the greatest lower bound at or below its sector code."""
    reports = read_source(spark, data_dir, "aid_activities").select(
        "activity_id", "reported_at", "sector_code"
    )
    return reports.withColumn("sector_grouping", bucketize("sector_code", SECTOR_BANDS))


def sector_band_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aid reports per sector band, including bands with no reports."""
    bands = inline_table(
        spark, list(SECTOR_BANDS.items()), "lower_bound int, sector_grouping string"
    )
    report_counts = count_by(reports_with_bands(spark, data_dir), "sector_grouping")
    return bands.join(report_counts, "sector_grouping", "left").fillna(0)


def disasters_in_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter disaster records to the states covered by the study."""
    disasters, spine = Study(spark, data_dir).get("disasters", "panel_spine")
    return semi_join(
        disasters.select("dis_no", "iso", "disaster_type"),
        spine,
        {"iso": "iso3"},
        match_nulls=False,
    )


def reports_to_unknown_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aid reports whose recipient code is null or not in the crosswalk."""
    reports, crosswalk = Study(spark, data_dir).get("aid_activities", "crosswalk")
    reports = reports.select(
        "activity_id", "reported_at", "de_recipientcode", "recipient_name"
    )
    return anti_join(
        reports, crosswalk, {"de_recipientcode": "iso3c"}, match_nulls=False
    )


def reports_to_study_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join aid reports to the study's states on recipient code, adding each state's ``gwcode``."""
    reports, states = Study(spark, data_dir).get("aid_activities", "spine_lookup")
    reports = reports.select("activity_id", "reported_at", "de_recipientcode")
    return join_lookup(
        reports, states.select("iso3", "gwcode"), {"de_recipientcode": "iso3"}, "inner"
    )


def coding_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complete state-year grid for all surveyed states from 1990 to 2024."""
    survey_keys = Study(spark, data_dir)["survey_keys"].dropna(subset=["gwcode"])
    return expand_periods(
        survey_keys, ["gwcode"], "year", range(ANALYSIS_YEARS[0], LATEST_YEAR + 1)
    )
