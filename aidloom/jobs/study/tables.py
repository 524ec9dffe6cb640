"""One job per cleaned table. Each reads the raw sources and writes the table with its data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.plans.study import Study


def exclusion_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the established democracies excluded from the study, with their codes. Reports unresolved names."""
    return Study(spark, data_dir).store("exclusion_list", out_dir)


def code_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the downloaded code lists into cells. Also writes one table per list and any malformed lines."""
    return Study(spark, data_dir).store("code_lists", out_dir)


def survey_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correct and map the state codes in the NGO law survey. Reports unresolved codes."""
    return Study(spark, data_dir).store("survey_keys", out_dir)


def panel_spine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the study's state-year spine with codes and regions. Also writes the all-state spine and microstates."""
    return Study(spark, data_dir).store("panel_spine", out_dir)


def spine_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a lookup table of the study's states with their codes, regions and year counts."""
    return Study(spark, data_dir).store("spine_lookup", out_dir)


def recipient_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each aid recipient code to a state. Reports codes whose names match multiple states."""
    return Study(spark, data_dir).store("recipient_states", out_dir)


def flows_tidy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the bilateral aid fact table, classified, keyed by state and partitioned by year."""
    return Study(spark, data_dir).store("flows_tidy", out_dir)


def law_items_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute gap-filled strictness scores per state, year and question. Also writes the question catalog."""
    return Study(spark, data_dir).store("law_items_long", out_dir)


def composite_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute raw and scaled scores of legal barriers to NGO advocacy, entry and funding per state-year."""
    return Study(spark, data_dir).store("composite_index", out_dir)


def governance_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the governance measures per state-year. Reports unresolved codes and duplicate state-years."""
    return Study(spark, data_dir).store("governance_indicators", out_dir)


def regime_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the study's states that are autocracies based on their mean regime score."""
    return Study(spark, data_dir).store("regime_classes", out_dir)


def development_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the downloaded demographic indicators for the study's states. Reports unresolved codes."""
    return Study(spark, data_dir).store("development_indicators", out_dir)


def demography(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build population, infant mortality and life expectancy per state-year. Reports unresolved and duplicate keys."""
    return Study(spark, data_dir).store("demography", out_dir)


def real_gdp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute GDP at 2023 prices and trade openness. Reports malformed lines, unresolved areas and duplicate cells."""
    return Study(spark, data_dir).store("real_gdp", out_dir)


def conflict_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the state-years with an internal armed conflict. Reports parties that are not numeric state codes."""
    return Study(spark, data_dir).store("conflict_flags", out_dir)


def disaster_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate natural disaster counts and impacts by state-year. Reports unresolved codes and undated records."""
    return Study(spark, data_dir).store("disaster_totals", out_dir)


def map_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the world map features, each with the country code used to join its rating."""
    return Study(spark, data_dir).store("map_features", out_dir)


def ratings_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the latest civic space ratings. Reports unresolved names and pages missing the ratings table."""
    return Study(spark, data_dir).store("ratings_clean", out_dir)


def map_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each world map feature to its latest civic space rating for plotting."""
    return Study(spark, data_dir).store("map_ratings", out_dir)
