"""Jobs that track changes in laws, conflicts, ratings and statehood over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.analysis import barriers, histories
from aidloom.operators.periods import find_consecutive_runs
from aidloom.plans.ratings import clean_ratings
from aidloom.plans.study import Study
from aidloom.sources.tables import read_source


def law_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each tightening or loosening of an NGO law, with the duration of the previous rule."""
    return barriers.detect_law_changes(Study(spark, data_dir)["law_scores"])


def barrier_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each NGO restriction by region and year."""
    return barriers.compute_restriction_prevalence(
        *Study(spark, data_dir).get("law_scores", "panel_spine")
    )


def conflict_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's runs of consecutive internal conflict years, with the years of peace before each run."""
    runs = find_consecutive_runs(
        Study(spark, data_dir)["conflict_flags"], ["gwcode"], "year"
    )
    return runs.toDF(
        "gwcode", "start_year", "end_year", "n_years", "peace_years_before"
    )


def conflict_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group states into connected components linked by shared conflicts."""
    return histories.find_conflict_clusters(read_source(spark, data_dir, "conflicts"))


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect civic space upgrades and downgrades across all snapshots of the ratings pages."""
    return histories.detect_rating_changes(
        clean_ratings(*Study(spark, data_dir).get("rating_rows", "places"))
    )


def state_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each state to its present-day successor by following the full succession chain."""
    return histories.resolve_state_lineage(read_source(spark, data_dir, "states"))
