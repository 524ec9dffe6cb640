"""Tests for stopping, resuming and refreshing a full study build, including through the CLI."""

import shutil
from pathlib import Path

import pytest

from aidloom import cli
from aidloom.errors import SchemaError
from aidloom.jobs.definitions import render_sql
from aidloom.jobs.study.panel import build_spine_then_all
from aidloom.plans.build import STAGES, Build
from aidloom.plans.study import Study
from aidloom.sources.tables import read_source, source_path
from aidloom.storage.results import read_result
from tests.support import assert_matches_sql, data_dir, get_file_mtimes

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("build")
    return folder, {
        row.stage: row
        for row in build_spine_then_all(spark, data_dir(SCALE), folder).collect()
    }


@pytest.fixture
def built(first_build, tmp_path):
    """Return a per-test copy of a completed build's output directory."""
    return Path(shutil.copytree(first_build[0], tmp_path / "out"))


def get_rebuilt_stages(build):
    return {stage for stage, reused in build.reused.items() if not reused}


def test_resumed_build_matches_reference_sql(spark, first_build):
    folder, summary = first_build
    assert set(summary) == set(STAGES)
    assert {stage for stage, row in summary.items() if row.reused} == {
        "exclusion_list",
        "survey_keys",
        "panel_spine",
    }
    for stage in STAGES:
        stored_table = read_result(spark, folder, stage).toArrow()
        assert stored_table.num_rows == summary[stage].row_count
        assert_matches_sql(stored_table, data_dir(SCALE), render_sql(stage))


def test_rerunning_completed_build_is_noop(spark, built):
    mtimes_before = get_file_mtimes(built)
    assert get_rebuilt_stages(Build(spark, data_dir(SCALE), built).run()) == set()
    assert get_file_mtimes(built) == mtimes_before


def test_partially_written_stage_is_rebuilt(spark, first_build, tmp_path):
    def ignore_version_metadata(folder, _):
        return ["_versions"] if Path(folder).name == "conflict_flags" else []

    out_dir = shutil.copytree(
        first_build[0], tmp_path / "out", ignore=ignore_version_metadata
    )
    assert get_rebuilt_stages(Build(spark, data_dir(SCALE), out_dir).run()) == {
        "conflict_flags"
    }


def test_new_aid_rebuilds_only_downstream_stages(spark, built, tmp_path):
    reports = read_source(spark, data_dir(SCALE), "aid_activities")
    aid_path = str(tmp_path / "aid")
    reports.union(reports).write.parquet(aid_path)
    old_panel = read_result(spark, built, "analysis_panel")
    build = Build(
        spark, data_dir(SCALE), built, paths={"aid_activities": aid_path}
    ).run()
    assert get_rebuilt_stages(build) == {
        "flows_tidy",
        "assemble_panel",
        "analysis_panel",
    }
    old_total, new_total = (
        df.groupBy().sum("total_oda").first()[0]
        for df in (old_panel, build["analysis_panel"])
    )
    assert new_total == pytest.approx(2 * old_total) and old_total > 0


def test_changed_option_rebuilds_its_stage(spark, built):
    options = {"conflict_flags": {"conflict_type": 2}}
    build = Build(spark, data_dir(SCALE), built, options=options).run(
        ["conflict_flags", "map_features"]
    )
    assert build.reused == {"conflict_flags": False, "map_features": True}


def test_source_schema_mismatch_fails_build_before_writing(spark, tmp_path):
    paths = {"disasters": source_path(data_dir(SCALE), "conflicts")}
    with pytest.raises(SchemaError, match="dis_no is absent"):
        Build(spark, data_dir(SCALE), tmp_path, paths).run()
    assert get_file_mtimes(tmp_path) == {}


def test_unknown_options_are_rejected(spark):
    with pytest.raises(KeyError, match="real_gpd"):
        Study(spark, data_dir(SCALE), options={"real_gpd": {}})


def test_cli_commands(spark, built, tmp_path, capsys):
    path_args = ["--data", data_dir(SCALE), "--out", str(built)]
    cli.main(["list"])
    assert "top_recipients" in capsys.readouterr().out
    cli.main(["build", "--stage", "panel_spine", *path_args])
    assert "survey_keys/unresolved_codes" in capsys.readouterr().out
    cli.main(["run", "top_recipients", *path_args])
    assert_matches_sql(
        read_result(spark, built, "top_recipients"),
        data_dir(SCALE),
        render_sql("top_recipients"),
    )
    read_source(spark, data_dir(SCALE), "disasters").write.parquet(
        source_path(tmp_path, "disasters")
    )
    cli.main(
        ["follow", "frequency_alerts", "--data", str(tmp_path), "--out", str(built)]
    )
    assert "n_disasters" in capsys.readouterr().out
