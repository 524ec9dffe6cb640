"""Jobs that read, select, filter and union rows and columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.functions.categories import is_in
from aidloom.operators.columns import (
    select_first_columns,
    select_as,
    stack,
    union_with_tag,
)
from aidloom.plans import aid
from aidloom.plans.laws import SURVEY_WIDTH, get_first_entries
from aidloom.plans.panel import filter_analysis_years
from aidloom.plans.shocks import disaster_year
from aidloom.plans.study import Study
from aidloom.sources.tables import read_source
from aidloom.storage.results import Result, store_result

_REPORT_KEY = ("activity_id", "reported_at")


def aid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw aid reports, validating their schema and converting NaN to null."""
    return read_source(spark, data_dir, "aid_activities")


def disasters_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the disaster records partitioned by year to enable partition pruning."""
    disasters = read_source(spark, data_dir, "disasters").withColumn(
        "year", disaster_year()
    )
    return store_result(
        Result(disasters, partition_by="year"), "disasters_by_year", out_dir
    )


def disaster_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each disaster record's country, type and casualty counts, with short column aliases."""
    aliases = {
        "dis_no": "dis_no",
        "iso": "iso3",
        "disaster_type": "kind",
        "total_deaths": "deaths",
        "no_injured": "injured",
    }
    return select_as(read_source(spark, data_dir, "disasters"), aliases)


def survey_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the law survey's leading columns, dropping the trailing coder notes."""
    return select_first_columns(
        read_source(spark, data_dir, "law_survey"), SURVEY_WIDTH
    )


def bilateral_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports of bilateral development assistance committed in the analysis years."""
    reports = filter_analysis_years(
        read_source(spark, data_dir, "aid_activities")
    ).filter(aid.is_bilateral_aid())
    return reports.select(
        *_REPORT_KEY, "year", "de_donorcode", "de_recipientcode", "usd_commitment_defl"
    )


def reports_for_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out reports of in-donor costs, keeping those with a null purpose code."""
    reports = read_source(spark, data_dir, "aid_activities")
    return reports.filter(~is_in("purpose_code", aid.IN_DONOR_PURPOSES)).select(
        *_REPORT_KEY, "purpose_code"
    )


def settled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a non-null year that are not marked as provisional or net figures."""
    reports = read_source(spark, data_dir, "aid_activities")
    return reports.filter(F.col("year").isNotNull() & aid.is_settled()).select(
        *_REPORT_KEY, "year", "initial_report"
    )


def accounts_without_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national accounts, excluding area-years in which former states overlap their successors."""
    accounts, places = Study(spark, data_dir).get("national_accounts", "places")
    return places.corrections.drop(accounts, "gdp_drop", "area", period="year")


def first_survey_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the survey by state-year, keeping the first entry."""
    return get_first_entries(Study(spark, data_dir)["survey_keys"])


def place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the names in the crosswalk and the state list, with the codes available in each source."""
    crosswalk, states = Study(spark, data_dir).get("crosswalk", "states")
    return stack(
        select_as(crosswalk, {"name": "name", "gwn": "gwcode", "iso3c": "iso3"}),
        select_as(
            states,
            {"gwcode": "gwcode", "country_name": "name", "microstate": "microstate"},
        ),
    )


def shock_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union conflict-years and disasters, tagging each row with its event type."""
    conflicts, disasters = Study(spark, data_dir).get("conflicts", "disasters")
    events = {
        "conflict": conflicts.select(
            F.col("conflict_id").cast("string"), "year", "location_name"
        ),
        "disaster": disasters.select("dis_no", disaster_year(), "country"),
    }
    return union_with_tag(
        {kind: df.toDF("event_id", "year", "place") for kind, df in events.items()},
        "kind",
    )
