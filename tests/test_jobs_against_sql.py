"""Check that every job with a reference SQL query returns the same rows and uses a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aidloom.analysis.reporting import compute_rolling_report_stats
from aidloom.errors import DataCheckError
from aidloom.jobs import discover_jobs
from aidloom.jobs.definitions import find_sql_files, render_sql
from aidloom.plans.study import Study
from tests.support import assert_matches_sql, data_dir, physical_plan

JOBS = discover_jobs()


def compare_with_statement(spark, name):
    result = JOBS[name](spark, data_dir("sf0.01"))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan(result)
    assert_matches_sql(result, data_dir("sf0.01"), render_sql(name))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Return a comparison future per selected job. Jobs run concurrently because none saturates the machine."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare_with_statement, spark, name) for name in job_names
        }


@pytest.mark.parametrize("name", sorted(JOBS.keys() & find_sql_files().keys()))
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("join_strategy", ["adaptive", "salted"], indirect=True)
def test_panel_matches_sql_without_broadcast(spark, join_strategy):
    assert_matches_sql(
        JOBS["analysis_panel"](spark, data_dir("sf0.01")),
        data_dir("sf0.01"),
        render_sql("analysis_panel"),
    )


@pytest.mark.parametrize("name", ["accounts_by_area"])
def test_strict_mode_reports_duplicate_keys(spark, name):
    with pytest.raises(DataCheckError, match="'year': "):
        JOBS[name](spark, data_dir("sf0.01"), strict=True)


def test_aid_scan_pushes_down_filters_and_prunes_text_columns(spark, configure):
    configure("spark.sql.maxMetadataStringLength", "5000")
    plan = physical_plan(JOBS["cso_channel_shares"](spark, data_dir("sf0.001")))
    assert "EqualTo(category,10)" in plan and "EqualTo(bi_multi,1)" in plan
    assert "long_description" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("aid_with_prior_laws", "aid_activities"),
        ("donor_recipient_panel", "aid_activities"),
        ("aid_by_code_band", "aid_activities"),
        ("governance_indicators", "governance"),
        ("analysis_panel", "crosswalk"),
    ],
)
def test_job_scans_source_once_across_all_outputs(
    spark, configure, written_plans, name, source
):
    configure("spark.sql.maxMetadataStringLength", "5000")
    result_plan = physical_plan(JOBS[name](spark, data_dir("sf0.001")))
    assert (
        sum(plan.count(f"/{source}.parquet") for plan in (*written_plans, result_plan))
        == 1
    )


def test_demography_pushes_down_series_and_substituted_state_filters(spark, configure):
    configure("spark.sql.maxMetadataStringLength", "5000")
    plan = physical_plan(Study(spark, data_dir("sf0.01"))["demography"])
    (pushed_filters,) = (
        line.partition("PushedFilters")[2]
        for line in plan.splitlines()
        if "indicators_long" in line
    )
    assert (
        "EqualTo(iso2c," in pushed_filters
        and pushed_filters.count("SP.") == 3
        and "NY.GDP" not in pushed_filters
    )


def test_question_coverage_counts_answers(spark):
    coverage = {
        row.question: row.n_answers
        for row in JOBS["question_coverage"](spark, data_dir("sf0.001")).collect()
    }
    answer_counts = (
        JOBS["survey_answers_long"](spark, data_dir("sf0.001"))
        .dropna()
        .groupBy("question")
        .count()
    )
    assert coverage == {"q1a": 0, "q1b": 0, "q4b": 0} | dict(answer_counts.collect())


@pytest.mark.parametrize("join_strategy", ["adaptive"], indirect=True)
@pytest.mark.parametrize("name", ["provisional_aid_trail", "aid_in_ordinary_years"])
def test_key_and_period_joins_match_sql_without_broadcast(spark, join_strategy, name):
    compare_with_statement(spark, name)


def test_rolling_stats_match_sql_when_donor_partitions_are_chunked(spark):
    input_dir = data_dir("sf0.01")
    chunked_stats = compute_rolling_report_stats(
        Study(spark, input_dir)["aid_activities"], piece_rows=150
    )
    assert_matches_sql(chunked_stats, input_dir, render_sql("donor_rolling_history"))
