"""Build an index of legal barriers per state and year from the hand-coded NGO law survey."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.functions.categories import is_in, recode
from aidloom.functions.numeric import rescale
from aidloom.operators.columns import map_columns, stack
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import first_per_key, scale_by_max
from aidloom.operators.periods import expand_periods
from aidloom.operators.series import Series
from aidloom.plans.spine import (
    STATE_YEAR_KEY,
    one_row_per_state_year,
    count_unmatched_values,
)
from aidloom.sources.schemas import is_question_column
from aidloom.sources.tables import inline_table
from aidloom.storage.results import Result
from aidloom.storage.scratch import materialize


class Question(NamedTuple):
    """Metadata for a survey question: source column, barrier category and panel column name."""

    question: str
    barrier: str | None = None
    question_clean: str | None = None
    ignore_in_index: bool | None = None
    label: str | None = None


# The full question catalog. A survey file may contain only a subset of these columns.
QUESTIONS = (
    Question(
        "q1a",
        "association",
        "const_assoc",
        True,
        "The constitution grants a right to associate",
    ),
    Question(
        "q1b", "association", "political_parties", True, "Citizens may form parties"
    ),
    Question("q2a", "entry", "ngo_register", True, "NGOs must register"),
    Question("q2b", "entry", "ngo_register_burden", False, "Registering is burdensome"),
    Question(
        "q2c",
        "entry",
        "ngo_register_appeal",
        False,
        "A refused registration cannot be appealed",
    ),
    Question(
        "q2d",
        "entry",
        "ngo_barrier_foreign_funds",
        False,
        "Foreign funds make registering harder",
    ),
    Question(
        "q3a", "funding", "ngo_disclose_funds", True, "NGOs must disclose their funds"
    ),
    Question(
        "q3b",
        "funding",
        "ngo_foreign_fund_approval",
        False,
        "Foreign funds need prior approval",
    ),
    Question(
        "q3c",
        "funding",
        "ngo_foreign_fund_channel",
        False,
        "Foreign funds pass through the state",
    ),
    Question(
        "q3d",
        "funding",
        "ngo_foreign_fund_restrict",
        False,
        "Foreign funds are restricted",
    ),
    Question(
        "q3e", "funding", "ngo_foreign_fund_prohibit", False, "Foreign funds are banned"
    ),
    Question(
        "q3f",
        "funding",
        "ngo_type_foreign_fund_prohibit",
        False,
        "Some NGOs may take no foreign funds",
    ),
    Question("q4a", "advocacy", "ngo_politics", False, "Political work is restricted"),
    Question(
        "q4b",
        "advocacy",
        "ngo_politics_intimidation",
        True,
        "Political work meets intimidation",
    ),
    Question(
        "q4c",
        "advocacy",
        "ngo_politics_foreign_fund",
        False,
        "Foreign funds limit political work",
    ),
)
BARRIERS = ("advocacy", "entry", "funding")

# Covers the row number, three identifiers and the answers; the remaining columns are coder notes.
SURVEY_WIDTH = 16
# COW codes of states whose answers are too sparse to use.
UNUSABLE_CODES = (483,)
# COW-to-GW overrides for codes that the survey uses differently from the dictionary.
SURVEY_TRANSLATIONS = {
    679: 678,
    818: 816,
    816: 816,
    342: 345,
    341: 347,
    348: 341,
    315: 316,
}
# Laws are forward-filled to this year for states that have not been coded for it yet.
LATEST_YEAR = 2024
# State-years missing from the survey that are known from other sources to have had no barriers.
BARRIER_FREE_STATE_YEARS = ((365, 1990), (365, 1991), (437, 1990))

_MAX_ROW_POSITION = 2**63 - 1


def question_catalog(spark: SparkSession) -> DataFrame:
    """Return the question catalog as a DataFrame."""
    schema = "question string, barrier string, question_clean string, ignore_in_index boolean, label string"
    return inline_table(spark, QUESTIONS, schema)


def get_available_questions(df: DataFrame) -> list[Question]:
    """Return the questions that have a column in ``df``: catalog questions first, then unlabelled ones."""
    catalog = {q.question: q for q in QUESTIONS}
    unlabelled = [
        Question(name)
        for name in df.columns
        if is_question_column(name) and name not in catalog
    ]
    return [q for q in QUESTIONS if q.question in df.columns] + unlabelled


def survey_keys(
    law_survey: DataFrame,
    places: Dictionary,
    unusable: Collection[int] = UNUSABLE_CODES,
    translations: Mapping[int, int] = SURVEY_TRANSLATIONS,
) -> Result:
    """Correct the survey's COW codes and map them to ``gwcode``."""
    survey_df = law_survey.drop("notes")
    survey_df = survey_df.filter(F.col("ccode").isNotNull() & ~is_in("ccode", unusable))
    corrected_df = places.corrections.replace(
        survey_df, "survey_code", "country", target="ccode", period="year"
    )
    mapped_df = places.by_code(
        corrected_df, "ccode", "cown", {"gwn": "gwcode"}, fixed=translations
    )
    return Result(
        mapped_df,
        {"unresolved_codes": lambda df: count_unmatched_values(df, "ccode", "country")},
    )


def get_first_entries(
    survey: DataFrame, placeholder_years: Sequence[int] = ()
) -> DataFrame:
    """Keep the first entry per state-year, adding null rows for any ``placeholder_years`` a state is missing."""
    answer_columns = [q.question for q in get_available_questions(survey)]
    entries_df = survey.dropna(subset=list(STATE_YEAR_KEY)).select(
        *STATE_YEAR_KEY, "row_no", *answer_columns
    )
    if placeholder_years:
        placeholders_df = expand_periods(
            entries_df, ["gwcode"], "year", placeholder_years
        )
        entries_df = stack(
            entries_df, placeholders_df.withColumn("row_no", F.lit(_MAX_ROW_POSITION))
        )
    return first_per_key(entries_df, STATE_YEAR_KEY, ["row_no"]).drop("row_no")


def scale_to_strictness(df: DataFrame) -> DataFrame:
    """Normalize all answers to a scale from 0 (no restriction) to 1 (strictest)."""
    score_exprs = {
        "q2c": rescale("q2c", (0, 1), (1, 0)),
        **{name: rescale(name, (0, 2)) for name in ("q3e", "q3f", "q4a")},
        # -1 means looser rules for foreign-funded NGOs, which counts as no restriction.
        **{name: recode(name, {-1: 0.0}) for name in ("q2d", "q4c")},
    }
    return df.withColumns(
        {name: expr for name, expr in score_exprs.items() if name in df.columns}
    )


def law_scores(survey: DataFrame, latest_year: int = LATEST_YEAR) -> DataFrame:
    """Compute scores per state-year in wide format, with one column per question.

    Missing scores are forward-filled, and default to 0 before a law's first record. States with no
    answers stay null. The result is materialized because downstream steps read it more than once.
    """
    answer_columns = [q.question for q in get_available_questions(survey)]
    series = Series(["gwcode"])
    filled_df = map_columns(
        scale_to_strictness(get_first_entries(survey, [latest_year])),
        answer_columns,
        series.carried_forward,
    )
    return materialize(series.default_unless_empty(filled_df, answer_columns, 0.0))


def law_items_long(scores: DataFrame) -> Result:
    """Return the scores in long format, one row per state, year and question, with catalog metadata."""
    return Result(
        unpivot_questions(scores),
        {"question_catalog": question_catalog(scores.sparkSession)},
    )


def items_with_barrier_scores(scores: DataFrame) -> DataFrame:
    """Unpivot the scores and add ``barrier_score``, the sum over the index questions for each row's barrier.

    The sum is null if any of those scores is null, or if the survey has no index question for that barrier.
    """
    questions = get_available_questions(scores)
    index_barriers = sorted(
        {q.barrier for q in questions if q.ignore_in_index is False}
    )
    long_df = unpivot_questions(
        scores.withColumns(
            {barrier: _barrier_sum(questions, barrier) for barrier in index_barriers}
        )
    )
    barrier_score = recode(
        "barrier",
        {barrier: F.col(barrier) for barrier in index_barriers},
        F.lit(None).cast("double"),
    )
    return long_df.withColumn("barrier_score", barrier_score).drop(*index_barriers)


def unpivot_questions(scores: DataFrame) -> DataFrame:
    """Unpivot the question columns into rows with metadata and a ``score``, keeping all other columns."""
    field_types = {
        "question": "string",
        "question_clean": "string",
        "barrier": "string",
        "ignore_in_index": "boolean",
    }
    question_structs = {}
    for q in get_available_questions(scores):
        metadata_columns = (
            F.lit(getattr(q, name)).cast(dtype).alias(name)
            for name, dtype in field_types.items()
        )
        question_structs[q.question] = F.struct(
            *metadata_columns, F.col(q.question).alias("score")
        )
    return scores.select("*", F.inline(F.array(*question_structs.values()))).drop(
        *question_structs
    )


def composite_index(
    scores: DataFrame,
    barrier_free: Sequence[tuple[int, int]] = BARRIER_FREE_STATE_YEARS,
) -> Result:
    """Compute raw and max-scaled advocacy, entry and funding barrier scores and their totals per state-year."""
    questions = [q for q in get_available_questions(scores) if q.barrier]
    barrier_sums = {barrier: _barrier_sum(questions, barrier) for barrier in BARRIERS}
    scaled_columns = [f"{barrier}_std" for barrier in BARRIERS]
    totals = {
        "barriers_total": sum(map(F.col, BARRIERS)),
        "barriers_total_std": sum(map(F.col, scaled_columns)),
    }
    index_columns = [*BARRIERS, *scaled_columns, *totals]
    index_df = scale_by_max(scores.withColumns(barrier_sums), BARRIERS).withColumns(
        totals
    )
    answer_columns = (F.col(q.question).alias(q.question_clean) for q in questions)

    backfill_df = inline_table(
        scores.sparkSession, barrier_free, "gwcode bigint, year int"
    )
    surveyed_df = scores.filter(is_in("gwcode", {state for state, _ in barrier_free}))
    backfill_df = backfill_df.join(surveyed_df, list(STATE_YEAR_KEY), "left_anti")
    combined_df = stack(
        index_df.select(*STATE_YEAR_KEY, *index_columns, *answer_columns),
        backfill_df.withColumns(dict.fromkeys(index_columns, F.lit(0.0))),
    )
    return Result(combined_df, check=one_row_per_state_year)


def _barrier_sum(questions: Sequence[Question], barrier: str) -> Column:
    index_questions = (
        q for q in questions if q.barrier == barrier and not q.ignore_in_index
    )
    return sum((F.col(q.question) for q in index_questions), F.lit(0.0))
