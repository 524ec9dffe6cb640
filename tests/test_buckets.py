"""Tests for assembling the panel from bucketed parts and checking key uniqueness on write."""

import pytest
from pyspark.sql import functions as F

from aidloom.errors import DataCheckError
from aidloom.operators.joins import join_all
from aidloom.plans.panel_store import load_panel_from_parts, store_parts
from aidloom.plans.study import Study
from aidloom.storage.buckets import read_bucketed, write_bucketed
from aidloom.storage.results import Result, read_result, store_result
from tests.support import assert_rows, data_dir, physical_plan


def clear_catalog(spark):
    """Drop the aidloom tables from the catalog to simulate a new session. Data files are kept."""
    for table in spark.catalog.listTables(pattern="aidloom_*"):
        spark.sql(f"DROP TABLE {table.name}")


def test_bucketed_parts_join_into_panel_without_shuffle(spark, tmp_path, written_plans):
    study = Study(spark, data_dir("sf0.001"))
    store_parts(study, f"{tmp_path}/parts", 3, ["spine", "aid", "shocks"])
    clear_catalog(spark)
    stored_df = store_result(
        load_panel_from_parts(spark, f"{tmp_path}/parts", ["aid", "shocks"]),
        "panel",
        tmp_path,
    )
    assert (
        written_plans[-1].count("SortMergeJoin") == 2
        and "Exchange" not in written_plans[-1]
    )
    assert_rows(stored_df, study.panel("aid", "conflicts", "disasters").collect())


def test_overwriting_part_keeps_previous_version_readable(spark, tmp_path):
    spine_df = write_bucketed(spark.range(50), f"{tmp_path}/it's a spine", ["id"], 4)
    old_df, _ = (
        write_bucketed(
            spark.range(n).withColumn("x", F.lit(n)), f"{tmp_path}/part", ["id"], 4
        )
        for n in (9, 20)
    )
    clear_catalog(spark)
    parts = [
        read_bucketed(spark, f"{tmp_path}/{name}") for name in ("it's a spine", "part")
    ]
    joined_df = join_all(parts[0], parts[1:], ["id"])
    assert "Exchange" not in physical_plan(joined_df)
    assert_rows(joined_df, [(i, 20 if i < 20 else None) for i in range(50)])
    assert old_df.count() == 9 and len(spine_df.inputFiles()) == 4


def test_uniqueness_check_blocks_publishing_duplicates_without_extra_job(
    spark, tmp_path
):
    df = write_bucketed(
        spark.range(100).union(spark.range(7, 8)), f"{tmp_path}/rows", ["id"], 4
    )
    with pytest.raises(
        DataCheckError, match='expected 100 rows, found 101; one repeat is {"id":7}'
    ):
        store_result(Result(df, key=["id"]), "table", tmp_path)
    with pytest.raises(FileNotFoundError):
        read_result(spark, tmp_path, "table")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    stored_df = store_result(
        Result(df.filter("id != 7"), key=["id"]), "table", tmp_path
    )
    assert max(get_job_ids()) == last_job_id + 1 and stored_df.count() == 99


@pytest.mark.parametrize("nothing", ["false", "hash(id) = 0"])
def test_uniqueness_check_accepts_empty_table(spark, tmp_path, nothing):
    empty_df = join_all(spark.range(9).filter(nothing), [spark.range(9)], ["id"])
    assert store_result(Result(empty_df, key=["id"]), "table", tmp_path).isEmpty()
