"""Jobs that compute grouped aggregations, pivots and time series window functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.categories import recode
from aidloom.operators.columns import match_columns
from aidloom.operators.grouping import (
    count_by,
    flag_keys,
    overall,
    scale_by_max,
    summarize,
)
from aidloom.operators.reshape import REPEATED_CELLS, category_totals, to_long, to_wide
from aidloom.operators.series import Series
from aidloom.plans.aid import CHANNEL_TOTALS
from aidloom.plans.gdp import PRICE_YEAR, filter_study_items
from aidloom.plans.indicators import INDICATORS, get_latest_values
from aidloom.plans.laws import get_first_entries
from aidloom.plans.panel import build_shock_history
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.plans.study import Study
from aidloom.sources.schemas import ANSWER_COLUMNS, MEASURE_COLUMNS
from aidloom.sources.tables import read_source


def recipient_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of recipient code and name in the aid reports."""
    return (
        read_source(spark, data_dir, "aid_activities")
        .select("de_recipientcode", "recipient_name")
        .distinct()
    )


def disaster_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disaster records by group and type, including null groups and types."""
    return count_by(
        read_source(spark, data_dir, "disasters"), "disaster_group", "disaster_type"
    )


def donor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum commitments by donor and year, in millions; the total is 0 if all amounts are null."""
    reports = read_source(spark, data_dir, "aid_activities")
    return summarize(
        reports, ["de_donorcode", "year"], ["usd_commitment_defl"], sum_known
    )


def governance_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each governance measure by country across years, ignoring nulls."""
    return summarize(
        read_source(spark, data_dir, "governance"),
        ["country_id"],
        MEASURE_COLUMNS,
        F.avg,
    )


def relative_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country-year's corruption score minus the global mean."""
    scores = read_source(spark, data_dir, "governance").select(
        "country_id", "year", "v2x_corr"
    )
    return scores.withColumn(
        "above_mean", F.col("v2x_corr") - overall(scores, F.avg("v2x_corr"))
    )


def places_in_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location-years with at least one armed conflict of any type."""
    return flag_keys(
        read_source(spark, data_dir, "conflicts"),
        ["location_name", "year"],
        "any_conflict",
    )


def impacts_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each impact column and count records by country and disaster group."""
    disasters = read_source(spark, data_dir, "disasters")
    impact_cols = match_columns(disasters, "total_*", "no_*")
    return summarize(
        disasters, ["iso", "disaster_group"], impact_cols, sum_known, count_as="n_rows"
    )


def survey_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the law survey to one row per entry and question, keeping null answers."""
    survey = read_source(spark, data_dir, "law_survey")
    return to_long(
        survey, ["row_no"], match_columns(survey, "q*"), "question", "answer"
    )


def indicators_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest indicator values to one column per indicator, leaving missing values null."""
    values = get_latest_values(read_source(spark, data_dir, "indicators_long"))
    pivot_col = recode(
        "indicator_code", {code: name for name, code in INDICATORS.items()}, F.lit(None)
    )
    return to_wide(
        values, ["iso2c", "year"], pivot_col, "obs_value", list(INDICATORS)
    ).drop(REPEATED_CELLS)


def ngo_aid_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum aid for each NGO channel by recipient code and year, defaulting to 0."""
    totals = category_totals("commitment", "cso_channels", CHANNEL_TOTALS)
    return (
        Study(spark, data_dir)["flows"].groupBy("recipient_iso3", "year").agg(*totals)
    )


def zero_filled_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each state-year's null answers with 0, except for states that have no answers at all."""
    entries = get_first_entries(Study(spark, data_dir)["survey_keys"])
    return Series(["gwcode"]).default_unless_empty(entries, ANSWER_COLUMNS, 0.0)


def relative_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each disaster's total impacts by the maximum of each column."""
    disasters = read_source(spark, data_dir, "disasters")
    total_cols = match_columns(disasters, "total_*")
    return scale_by_max(disasters.select("dis_no", *total_cols), total_cols)


def recent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spine rows with an internal conflict in the state's current or four preceding rows."""
    spine, conflicts = Study(spark, data_dir).get("panel_spine", "conflict_flags")
    return build_shock_history(spine, conflicts, None).select(
        *STATE_YEAR_KEY, "internal_conflict_past_5"
    )


def recent_disasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spine rows with at least five natural disasters across the state's current and four preceding rows."""
    spine, disasters = Study(spark, data_dir).get("panel_spine", "disaster_totals")
    return build_shock_history(spine, None, disasters).select(
        *STATE_YEAR_KEY, "natural_dis_past_5"
    )


def real_gdp_by_area(
    spark: SparkSession, data_dir: str, price_year: int = PRICE_YEAR
) -> DataFrame:
    """Compute GDP at ``price_year`` prices for every area in the accounts, including those outside the study."""
    items = filter_study_items(Study(spark, data_dir)["national_accounts"]).dropna(
        subset=["area"]
    )
    wide_df = to_wide(
        items, ["area", "year"], "cell", "amount", ["current_gdp", "constant_gdp"]
    )
    real_gdp = Series(["area"]).in_prices_of("current_gdp", "constant_gdp", price_year)
    return wide_df.select("area", "year", "current_gdp", real_gdp.alias("real_gdp"))
