"""Analysis jobs for aid recipients, delivery channels, and aid's response to laws, ratings and disasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.analysis import donors, ordinary_years, reporting, sketches
from aidloom.operators.columns import stack
from aidloom.plans.code_lists import explode_code_lists, totals_by_band
from aidloom.plans.panel import filter_analysis_years
from aidloom.plans.study import Study
from aidloom.sources.tables import read_source
from aidloom.storage.results import Result, store_result


def donor_recipient_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the donor-recipient-year aid panel with each state's barriers, zero-filling years without aid."""
    study = Study(spark, data_dir).prepare(
        "donor_digest", "panel_spine", "composite_index"
    )
    panel = donors.donor_recipient_panel(
        study["donor_digest"], filter_analysis_years(study.panel("laws"))
    )
    return store_result(Result(panel), "donor_recipient_panel", out_dir)


def cso_channel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each donor's yearly aid delivered through NGOs, with a breakdown by NGO type."""
    return donors.cso_channel_shares(Study(spark, data_dir)["flows"])


def donor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute donor concentration per recipient and year."""
    return donors.compute_donor_concentration(Study(spark, data_dir)["flows"])


def top_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recipients of contentious aid per donor and year."""
    return donors.top_recipients(
        Study(spark, data_dir)["flows"].filter(F.col("contentious") == "high")
    )


def aid_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up aid by year, sector band and donor, with subtotals and a grand total."""
    return donors.roll_up_aid(Study(spark, data_dir)["flows"])


def aid_by_code_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum yearly aid per sector, purpose and channel code, mapping unlisted codes to the next lower listed one."""
    reports, code_list_lines = Study(spark, data_dir).get(
        "aid_activities", "list_lines"
    )
    return totals_by_band(reports, explode_code_lists(code_list_lines))


def aid_with_prior_laws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each donor's yearly aid to a state with the NGO laws the donor could have known about at the time."""
    return donors.aid_with_prior_laws(
        *Study(spark, data_dir).get("donor_digest", "composite_index")
    )


def aid_by_civic_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each donor's aid by the recipient's civic space rating."""
    return donors.aggregate_aid_by_rating(
        *Study(spark, data_dir).get("flows", "ratings_clean")
    )


def disaster_aid_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum humanitarian aid to each natural disaster's location in the two years before it and from its onset."""
    return donors.aggregate_relief_around_disasters(
        *Study(spark, data_dir).get("flows", "disasters")
    )


def aid_in_ordinary_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize aid per donor and recipient outside and within periods of conflict, disaster or non-statehood."""
    flows, *event_dfs = Study(spark, data_dir).get(
        "donor_digest", "conflict_flags", "disaster_totals", "states"
    )
    return ordinary_years.summarize_aid_outside_periods(
        flows, ordinary_years.build_exclusion_periods(*event_dfs)
    )


def provisional_aid_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of activities ever reported as provisional, flagging aid that the study excludes."""
    return reporting.build_provisional_audit_trail(
        read_source(spark, data_dir, "aid_activities")
    )


def donor_rolling_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rolling total over each donor's last 100 reports, and flag negative and missing amounts."""
    return reporting.compute_rolling_report_stats(
        read_source(spark, data_dir, "aid_activities")
    )


def aid_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank score of each donor and recipient in the aid network."""
    return donors.compute_pagerank_scores(Study(spark, data_dir)["flows"])


def partner_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each donor's distinct organisation and recipient counts, per year and across all years.

    The yearly sketches are stored as ``partner_sketches``, so any range of years can be estimated later.
    """
    yearly_sketches = sketches.build_yearly_partner_sketches(
        read_source(spark, data_dir, "aid_activities")
    )
    stored_sketches = store_result(Result(yearly_sketches), "partner_sketches", out_dir)
    overall_sketches = stored_sketches.drop("year").withColumn("all_years", F.lit(True))
    combined_sketches = stack(
        stored_sketches.withColumn("all_years", F.lit(False)), overall_sketches
    )
    return sketches.estimate_partner_counts(
        combined_sketches, ["de_donorcode", "all_years", "year"]
    )


def commitment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of aid commitment amounts per recipient."""
    return sketches.estimate_commitment_quantiles(
        read_source(spark, data_dir, "aid_activities")
    )


def frequent_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the delivery organisations that each account for at least 0.5% of all aid reports."""
    return sketches.find_frequent_channels(
        read_source(spark, data_dir, "aid_activities")
    )
