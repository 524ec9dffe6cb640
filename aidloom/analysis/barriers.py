"""Analyses of NGO law changes and of aid in the years around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.numeric import all_finite, finite_or_null
from aidloom.operators.columns import stack
from aidloom.operators.joins import join_all
from aidloom.operators.series import Series
from aidloom.plans.laws import BARRIERS, unpivot_questions, get_available_questions
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.sources.tables import inline_table


def detect_law_changes(scores: DataFrame) -> DataFrame:
    """Return each score change per state and question, with the number of years the old score was in effect."""
    state_series = Series(["gwcode"])
    # Compute lags before unpivoting so that only changed rows go through the second sort.
    score_pairs = {
        item.question: F.struct(
            state_series.previous(item.question).alias("old"),
            F.col(item.question).alias("new"),
        )
        for item in get_available_questions(scores)
    }
    long_df = unpivot_questions(
        scores.withColumns(
            {**score_pairs, "first_year": state_series.overall(F.min("year"))}
        )
    )
    old_score = F.col("score.old")
    new_score = F.col("score.new")
    effective_from = F.coalesce(
        Series(["gwcode", "question"]).previous("year"), "first_year"
    )
    return long_df.filter(new_score != old_score).select(
        "gwcode",
        "question",
        "year",
        "barrier",
        old_score.alias("old_score"),
        new_score.alias("new_score"),
        F.when(new_score > old_score, "tightened")
        .otherwise("loosened")
        .alias("direction"),
        (F.col("year") - effective_from).alias("years_standing"),
    )


def compute_restriction_prevalence(scores: DataFrame, spine: DataFrame) -> DataFrame:
    """Compute the count and share of spine states restricting NGOs, and mean score, by region, year and question."""
    with_region = join_all(
        scores, [spine.select(*STATE_YEAR_KEY, "region")], STATE_YEAR_KEY, "inner"
    )
    scored = unpivot_questions(with_region).filter(F.col("score").isNotNull())
    n_restricting = F.count_if(F.col("score") > 0)
    return scored.groupBy("region", "year", "question_clean").agg(
        F.count("*").alias("n_states"),
        n_restricting.alias("n_restricting"),
        (n_restricting / F.count("*")).alias("share_restricting"),
        F.avg("score").alias("mean_score"),
    )


def run_tightening_event_study(panel: DataFrame, horizon: int = 5) -> DataFrame:
    """Compute mean aid by barrier type and year offset from an increase in that barrier."""
    state_series = Series(["gwcode"])
    increased_barriers = (
        F.when(F.col(name) > state_series.shifted(name, -1), name) for name in BARRIERS
    )
    outcomes = F.struct(
        F.col("year").alias("outcome_year"), "total_oda", "prop_contentious"
    )
    event_windows = panel.select(
        "year",
        F.array_compact(F.array(*increased_barriers)).alias("risen"),
        state_series.around(outcomes, horizon).alias("outcomes"),
    )
    observed = event_windows.withColumn("barrier", F.explode("risen")).select(
        "barrier", "year", F.inline("outcomes")
    )
    observed = observed.withColumn("year_offset", F.col("outcome_year") - F.col("year"))
    # Placeholder rows keep every barrier and offset in the output, even those with no events.
    offsets = [
        (name, offset) for name in BARRIERS for offset in range(-horizon, horizon + 1)
    ]
    placeholders = inline_table(
        panel.sparkSession, offsets, "barrier string, year_offset int"
    )
    return (
        stack(observed, placeholders)
        .groupBy("barrier", "year_offset")
        .agg(
            F.count("year").alias("n_events"),
            F.avg(finite_or_null("total_oda")).alias("mean_oda"),
            F.avg(finite_or_null("prop_contentious")).alias("mean_prop_contentious"),
        )
    )


def estimate_first_tightening_effects(
    panel: DataFrame, outcome: str = "total_oda_log", horizon: int = 5
) -> DataFrame:
    """Estimate difference-in-differences effects of a state's first barrier increase (Callaway and Sant'Anna, 2021).

    Each cohort of states first treated in the same year is compared with not-yet-treated states on the change in
    outcome from the year before treatment. Effects are averaged across cohorts, weighted by number of states.
    Pre-treatment offsets should show no effect; otherwise the parallel trends assumption is violated.
    """
    state_series = Series(["gwcode"])
    increase_year = F.when(
        F.col("barriers_total") > state_series.shifted("barriers_total", -1),
        F.col("year"),
    )
    with_treatment = panel.withColumn("rise", increase_year).withColumn(
        "first_rise", state_series.overall(F.min("rise"))
    )
    observed = with_treatment.filter(all_finite("barriers_total", outcome))
    outcome_window = state_series.around(
        F.struct(F.col("year").alias("other_year"), F.col(outcome).alias("other")),
        horizon + 1,
    )
    # Each row is the baseline for the cohort treated in the following year.
    pairs = observed.select(
        "first_rise",
        outcome,
        (F.col("year") + 1).alias("cohort"),
        outcome_window.alias("nearby"),
    )
    pairs = pairs.select("*", F.inline("nearby")).withColumn(
        "year_offset", F.col("other_year") - F.col("cohort")
    )

    outcome_change = F.col("other") - F.col(outcome)
    treated = F.col("first_rise") == F.col("cohort")
    not_yet_treated = F.col("first_rise").isNull() | (
        F.col("first_rise") > F.greatest("cohort", "other_year")
    )
    effect = F.avg(F.when(treated, outcome_change)) - F.avg(
        F.when(not_yet_treated, outcome_change)
    )
    cohort_effects = (
        pairs.filter(F.abs("year_offset") <= horizon)
        .groupBy("cohort", "year_offset")
        .agg(F.count_if(treated).alias("n_states"), effect.alias("effect"))
    )
    return (
        cohort_effects.dropna()
        .groupBy("year_offset")
        .agg(
            F.count("*").alias("n_cohorts"),
            F.sum("n_states").alias("n_states"),
            (F.sum(F.col("effect") * F.col("n_states")) / F.sum("n_states")).alias(
                "effect"
            ),
        )
    )
