"""Estimation samples and model specifications for donor responses to NGO laws.

Pass the panel for all spine years, because the last analysis year needs the following year's aid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.numeric import (
    all_finite,
    finite_or_null,
    is_positive,
    log,
    logistic,
    ratio,
)
from aidloom.models.bootstrap import bootstrap_differences
from aidloom.models.fit import Fit
from aidloom.models.gravity import fit_gravity
from aidloom.models.imputation import generate_imputations, pool_fits
from aidloom.models.linear import fit_with_entity_effects
from aidloom.models.logit import fit_logit
from aidloom.models.multilevel import fit_multilevel
from aidloom.models.shares import fit_inflated_share
from aidloom.operators.columns import map_columns, stack, union_with_tag
from aidloom.operators.grouping import last_per_key, overall
from aidloom.operators.joins import join_all
from aidloom.operators.reshape import to_long
from aidloom.operators.series import Series
from aidloom.plans.laws import BARRIERS
from aidloom.plans.panel import filter_analysis_years
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.session import run_concurrently
from aidloom.sources.tables import inline_table
from aidloom.storage.results import Result
from aidloom.storage.scratch import materialize

STATE_SERIES = Series(["gwcode"])
COVARIATES = (*BARRIERS, "v2x_polyarchy", "v2x_corr", "gdpcap_log", "un_trade_pct_gdp")
SHOCKS = ("internal_conflict_past_5", "natural_dis_past_5")
TERMS = (*COVARIATES, *SHOCKS)
TERMS_WITH_TREND = (*TERMS, "year_c")
TIGHTENING_TERMS = ("barriers_total", "v2x_polyarchy", "v2x_corr")


def fit_total_aid_regression(panel: DataFrame) -> Result:
    """Regress next year's log aid on barriers and controls, with state fixed effects and state-clustered errors."""
    sample = _prepare_observations(
        panel, TERMS_WITH_TREND, _lead_one_year("total_oda_log")
    )
    fit = fit_with_entity_effects(sample, "outcome", TERMS_WITH_TREND, STATE_SERIES)
    coefficients = fit.coefficients(panel.sparkSession).withColumn(
        "n_states", F.lit(fit.n_groups).cast("bigint")
    )
    return Result(coefficients, {"convergence": fit.convergence(panel.sparkSession)})


def contentious_share_model(panel: DataFrame) -> Result:
    """Fit a fractional logit of next year's contentious share, for states that receive aid in that year."""
    share = F.when(
        is_positive("total_oda") & F.col("prop_contentious").between(0, 1),
        F.col("prop_contentious"),
    )
    fit = fit_logit(
        materialize(_prepare_observations(panel, TERMS, _lead_one_year(share))),
        "outcome",
        TERMS,
    )
    spark = panel.sparkSession
    return Result(
        fit.coefficients(spark).drop("std_error"),
        {"convergence": fit.convergence(spark)},
    )


def fit_budget_shift_model(pairs: DataFrame, panel: DataFrame) -> Result:
    """Fit a Poisson model of next year's aid per donor-recipient pair, including years with no aid.

    With pair and donor-year fixed effects, the estimates measure how a donor reallocates its budget
    across recipients. Amounts below half a dollar, including net repayments, are treated as 0.
    """
    aid = F.col("outcome")
    with_lead = pairs.withColumn(
        "outcome", Series(["donor_iso3", "gwcode"]).shifted("commitment", 1)
    )
    nonnegative_aid = F.when(aid >= 0.5, aid).otherwise(0.0).alias("aid")
    outcomes = with_lead.filter(all_finite(aid)).select(
        "donor_iso3", *STATE_YEAR_KEY, nonnegative_aid
    )
    sample = join_all(
        outcomes,
        [_prepare_observations(panel, TERMS, F.lit(0.0)).drop("outcome")],
        STATE_YEAR_KEY,
        "inner",
    )
    fit = fit_gravity(sample, "aid", TERMS, "donor_iso3", "gwcode", "year")
    spark = panel.sparkSession
    coefficients = (
        fit.coefficients(spark)
        .drop("std_error")
        .withColumn("n_pairs", F.lit(fit.n_groups).cast("bigint"))
    )
    return Result(coefficients, {"convergence": fit.convergence(spark)})


def estimate_propensity_weights(panel: DataFrame) -> Result:
    """Estimate each state-year's propensity to tighten laws next year and its stabilised inverse-probability weight."""
    treatment = _lead_one_year(F.nanvl("barriers_total", F.lit(None))) > F.col(
        "barriers_total"
    )
    sample = materialize(_prepare_observations(panel, TIGHTENING_TERMS, treatment))
    fit = fit_logit(sample, "outcome", TIGHTENING_TERMS)
    sample = sample.withColumns(
        {"log_odds": fit.linear_predictor(), "rate": overall(sample, F.avg("outcome"))}
    )
    treated = F.col("outcome") == 1
    log_odds = F.col("log_odds")
    base_rate = F.col("rate")
    weight = F.when(treated, ratio(base_rate, logistic(log_odds))).otherwise(
        ratio(1 - base_rate, logistic(-log_odds))
    )
    weighted = sample.select(
        *STATE_YEAR_KEY,
        treated.alias("tightened"),
        logistic(log_odds).alias("propensity"),
        weight.alias("stable_weight"),
    )
    spark = panel.sparkSession
    extras = {
        "coefficients": fit.coefficients(spark).drop("std_error"),
        "convergence": fit.convergence(spark),
    }
    return Result(weighted, extras)


def compute_covariate_balance(
    weights: DataFrame, panel: DataFrame, covariates: Sequence[str] = TIGHTENING_TERMS
) -> DataFrame:
    """Compute raw and weighted standardised mean differences between tightening and other state-years.

    Differences are in pooled standard deviations; a covariate below 0.1 is commonly considered balanced.
    """
    sample = weights.join(panel, list(STATE_YEAR_KEY))
    sample = to_long(
        sample, ["tightened", "stable_weight"], covariates, "covariate", "value"
    ).filter(all_finite("value"))
    groups = (F.col("tightened"), ~F.col("tightened"))
    value = F.col("value")
    pooled_sd = F.sqrt(
        sum(F.var_samp(F.when(in_group, value)) for in_group in groups) / 2
    )

    def compute_smd(weight: Column) -> Column:
        means = [
            F.try_divide(
                sum_known(weight * value, in_group), sum_known(weight, in_group)
            )
            for in_group in groups
        ]
        return F.try_divide(means[0] - means[1], pooled_sd)

    return sample.groupBy("covariate").agg(
        compute_smd(F.lit(1.0)).alias("raw_difference"),
        compute_smd(F.col("stable_weight")).alias("weighted_difference"),
    )


def bootstrap_contentious_share_differences(
    panel: DataFrame, resamples: int = 1000
) -> DataFrame:
    """Bootstrap the difference in contentious share with and without each barrier type, clustering by state."""
    with_aid = filter_analysis_years(panel).filter(is_positive("total_oda"))
    sample = to_long(
        with_aid, ["gwcode", "prop_contentious"], BARRIERS, "barrier", "level"
    ).dropna(subset=["level"])
    diffs = bootstrap_differences(
        sample, "barrier", "gwcode", "prop_contentious", F.col("level") > 0, resamples
    )
    placeholders = inline_table(
        panel.sparkSession,
        [(name, 0) for name in BARRIERS],
        "barrier string, n_states bigint",
    )
    return last_per_key(
        stack(diffs.withColumnRenamed("n_clusters", "n_states"), placeholders),
        ["barrier"],
        ["n_states"],
    )


def fit_aid_hurdle_model(panel: DataFrame) -> Result:
    """Fit a multilevel hurdle model of whether a state receives aid next year and, if so, the log amount.

    Both parts have a random intercept and a random ``barriers_total`` slope per state.
    """
    controls = [term for term in TERMS_WITH_TREND if term not in BARRIERS]
    sample = materialize(
        _prepare_observations(
            panel, ["barriers_total", *controls], _lead_one_year("total_oda")
        )
    )
    has_aid = F.col("outcome") > 0
    parts = {
        "any_aid": sample.withColumn("outcome", has_aid),
        "log_amount": sample.filter(has_aid).withColumn("outcome", log("outcome")),
    }

    def fit_part(part: str) -> DataFrame:
        return fit_multilevel(
            parts[part],
            "outcome",
            "gwcode",
            ["barriers_total"],
            controls,
            part == "any_aid",
        )

    posterior = union_with_tag(
        dict(zip(parts, run_concurrently(panel.sparkSession, fit_part, parts))), "part"
    )
    return Result(
        posterior.select(
            "part",
            "level",
            "gwcode",
            "term",
            "estimate",
            "posterior_sd",
            "ci_low",
            "ci_high",
        )
    )


def fit_domestic_share_model(panel: DataFrame) -> Result:
    """Fit a zero-one-inflated model of domestic NGOs' share of next year's NGO-channelled aid.

    Only aid through NGOs of known origin is included. ``new_barrier`` flags years in which barriers increased.
    """
    domestic = F.col("oda_cso_developing")
    foreign = F.col("oda_cso_international") + F.col("oda_cso_donor")
    share = F.when(
        (domestic >= 0) & (foreign >= 0), F.try_divide(domestic, domestic + foreign)
    )
    terms = ("new_barrier", *TERMS_WITH_TREND)
    flagged = panel.withColumn(
        "new_barrier",
        F.col("barriers_total") > STATE_SERIES.shifted("barriers_total", -1),
    )
    sample = materialize(_prepare_observations(flagged, terms, _lead_one_year(share)))
    fits = fit_inflated_share(sample, "outcome", terms, ["gwcode"])
    spark = panel.sparkSession
    return Result(
        union_with_tag(
            {part: fit.coefficients(spark) for part, fit in fits.items()}, "part"
        ),
        {
            "convergence": union_with_tag(
                {part: fit.convergence(spark) for part, fit in fits.items()}, "part"
            )
        },
    )


def fit_imputed_aid_regression(panel: DataFrame, n_imputations: int = 5) -> Result:
    """Fit the total aid regression on all state-years, using multiple imputation for missing covariates."""
    complete_cols = ("outcome", *SHOCKS, "year_c")
    sample = _prepare_observations(
        panel, TERMS_WITH_TREND, _lead_one_year("total_oda_log"), required=complete_cols
    )
    sample = map_columns(sample, COVARIATES, finite_or_null)
    imputed = materialize(
        generate_imputations(
            sample, COVARIATES, complete_cols, STATE_SERIES, n_imputations
        )
    )

    def fit_imputation(imputation_id: int) -> Fit:
        return fit_with_entity_effects(
            imputed.filter(F.col("imputation") == imputation_id),
            "outcome",
            TERMS_WITH_TREND,
            STATE_SERIES,
        )

    fits = run_concurrently(
        panel.sparkSession, fit_imputation, range(1, n_imputations + 1)
    )
    return Result(pool_fits(panel.sparkSession, fits), {"completed_panels": imputed})


def _lead_one_year(column: str | Column) -> Column:
    return STATE_SERIES.shifted(column, 1)


def _prepare_observations(
    panel: DataFrame,
    terms: Sequence[str],
    outcome: Column,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Select ``outcome`` and terms as doubles for analysis-year rows with finite ``required`` columns (default: all)."""
    term_cols = (F.col(term).cast("double") for term in terms)
    sample = filter_analysis_years(
        panel.select(
            *STATE_YEAR_KEY, outcome.cast("double").alias("outcome"), *term_cols
        )
    )
    return sample.filter(all_finite(*(required or ("outcome", *terms))))
