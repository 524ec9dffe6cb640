"""Jobs that build the state-year panel and its component tables, or run the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.operators.reshape import to_long
from aidloom.operators.sizing import get_shuffle_partitions
from aidloom.plans import panel
from aidloom.plans.build import Build
from aidloom.plans.laws import items_with_barrier_scores, question_catalog
from aidloom.plans.panel_store import load_panel_from_parts, store_parts
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.plans.study import Study
from aidloom.plans.vintages import Vintage, diff_tables
from aidloom.session import run_concurrently
from aidloom.sources.schemas import ANSWER_COLUMNS
from aidloom.sources.tables import read_source
from aidloom.storage.results import store_result
from aidloom.storage.scratch import materialize, resolve_output_folder


def assemble_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join all sources to the spine for 1980 to 2024. Fails on join fan-out."""
    return Study(spark, data_dir).store("assemble_panel", out_dir)


def analysis_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the study's main table: aid, NGO laws, governance, economy and shocks per state, 1990 to 2023."""
    return Study(spark, data_dir).store("analysis_panel", out_dir)


def bucketed_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the panel's components as bucketed tables under ``panel_parts``, then join them without a shuffle."""
    out_dir = resolve_output_folder(spark, out_dir)
    store_parts(
        Study(spark, data_dir), f"{out_dir}/panel_parts", get_shuffle_partitions(spark)
    )
    return store_result(
        load_panel_from_parts(spark, f"{out_dir}/panel_parts"),
        "bucketed_panel",
        out_dir,
    )


def panel_vintage_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recorded_before: str = "2025-01-01",
    fetched_before: str = "2026-01-02",
) -> DataFrame:
    """Return a cell-level diff between a point-in-time snapshot of the panel and the current panel.

    The snapshot, stored as ``earlier_panel``, uses only aid and disasters recorded before
    ``recorded_before``, and indicators and files fetched before ``fetched_before``.
    """
    current = Study(spark, data_dir)
    cutoffs = dict.fromkeys(("aid_activities", "disasters"), recorded_before)
    snapshot = Vintage(
        current,
        cutoffs | dict.fromkeys(("indicators_long", "stored_files"), fetched_before),
    )
    builds = (
        lambda: store_result(
            snapshot.result("analysis_panel"), "earlier_panel", out_dir
        ),
        lambda: materialize(current["analysis_panel"]),
    )
    return diff_tables(
        *run_concurrently(spark, lambda build: build(), builds), STATE_YEAR_KEY
    )


def scored_questions(
    spark: SparkSession, data_dir: str, survey: str | None = None
) -> DataFrame:
    """Return each question present in a survey edition with its score and its barrier category's score."""
    return items_with_barrier_scores(
        Study(spark, data_dir, {"law_survey": survey} if survey else None)["law_scores"]
    )


def aid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aid totals and shares per recipient state and year, split by contentiousness and NGO channel."""
    return Study(spark, data_dir)["aid_totals"]


def shock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag state-years with internal conflict or at least five natural disasters in a trailing five-year window."""
    shocks = panel.build_shock_history(
        *Study(spark, data_dir).get("panel_spine", "conflict_flags", "disaster_totals")
    )
    return shocks.select(
        *STATE_YEAR_KEY,
        "internal_conflict",
        "natural_dis_count",
        "internal_conflict_past_5",
        "natural_dis_past_5",
    )


def question_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the law question catalog with the number of non-null survey answers per question."""
    survey = read_source(spark, data_dir, "law_survey")
    wide_counts = survey.agg(*(F.count(name).alias(name) for name in ANSWER_COLUMNS))
    answer_counts = to_long(wide_counts, [], ANSWER_COLUMNS, "question", "n_answers")
    return question_catalog(spark).join(answer_counts, "question", "left").fillna(0)


def build_spine_then_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store every stage in two runs, and list the stages that the second run built or reused.

    The first run builds up to the spine, which is cheap and fails fast if the crosswalk or the survey is
    invalid. The second receives only the data and output directories and resumes from the completed stages.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    Build(spark, data_dir, out_dir).run(["panel_spine"])
    return Build(spark, data_dir, out_dir).run().summary()
