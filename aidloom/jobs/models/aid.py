"""Models of how aid responds to legal barriers against NGOs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.analysis import donors, effects, patterns
from aidloom.plans.panel import filter_analysis_years
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.plans.study import PANEL_SOURCES, Study
from aidloom.sources.tables import read_source
from aidloom.storage.results import store_result
from aidloom.storage.scratch import materialize


def aid_barrier_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a within-state regression of next year's total aid on NGO barriers."""
    result = effects.fit_total_aid_regression(Study(spark, data_dir)["assemble_panel"])
    return store_result(result, "aid_barrier_regression", out_dir)


def contentious_share_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a fractional logit of next year's contentious aid share on NGO barriers."""
    result = effects.contentious_share_model(Study(spark, data_dir)["assemble_panel"])
    return store_result(result, "contentious_share_model", out_dir)


def aid_gravity_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate whether donors shift budgets away from states that raise NGO barriers, using all donor-state pairs."""
    study = Study(spark, data_dir)
    donor_digest = study["donor_digest"]
    panel = study.panel(*(group for group in PANEL_SOURCES if group != "aid"))
    panel = materialize(
        filter_analysis_years(panel).select(
            *STATE_YEAR_KEY, "barriers_total", *effects.TERMS
        )
    )
    result = effects.fit_budget_shift_model(
        donors.donor_recipient_panel(donor_digest, panel), panel
    )
    return store_result(result, "aid_gravity_model", out_dir)


def barrier_propensity_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate propensity weights that balance states about to tighten their NGO laws against other states."""
    result = effects.estimate_propensity_weights(
        Study(spark, data_dir).panel("laws", "governance")
    )
    return store_result(result, "barrier_propensity_weights", out_dir)


def propensity_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare covariate balance before and after propensity weighting."""
    panel = Study(spark, data_dir).panel("laws", "governance")
    panel = materialize(panel.select(*STATE_YEAR_KEY, *effects.TIGHTENING_TERMS))
    return effects.compute_covariate_balance(
        effects.estimate_propensity_weights(panel).rows, panel
    )


def cluster_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difference in contentious aid share per barrier, with bootstrap errors clustered by state."""
    return effects.bootstrap_contentious_share_differences(
        Study(spark, data_dir).panel("laws", "aid")
    )


def multilevel_aid_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a Bayesian hurdle model of aid receipt and amount on NGO barriers, with state-level effects."""
    result = effects.fit_aid_hurdle_model(Study(spark, data_dir)["assemble_panel"])
    return store_result(result, "multilevel_aid_model", out_dir)


def cso_channel_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate whether donors shift aid from foreign to domestic NGOs after a recipient raises barriers."""
    result = effects.fit_domestic_share_model(Study(spark, data_dir)["assemble_panel"])
    return store_result(result, "cso_channel_model", out_dir)


def multiple_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the total aid regression with incomplete state-years imputed, pooling over five imputations."""
    result = effects.fit_imputed_aid_regression(
        Study(spark, data_dir)["assemble_panel"]
    )
    return store_result(result, "multiple_imputation", out_dir)


def contentious_text_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each activity's probability of being contentious from its text, so uncoded aid can be classified.

    Also stores the model for scoring new reports, and its evaluation metrics on held-out years.
    """
    result = patterns.predict_contentious_from_text(
        read_source(spark, data_dir, "aid_activities")
    )
    return store_result(result, "contentious_text_classifier", out_dir)
