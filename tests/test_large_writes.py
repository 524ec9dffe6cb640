"""Tests that the per-task cost of writing a table does not grow with table size."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from aidloom.plans.build import Build
from aidloom.session import shared_setting
from aidloom.storage.files import write_table
from aidloom.storage.results import Result, store_result
from tests.support import assert_rows, write_files

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def method_limits(spark, monkeypatch):
    """Record the codegen method size limit in effect at each Parquet write during a test."""
    limits = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        limits.append(int(spark.conf.get(METHOD_LIMIT_SETTING)))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return limits


def last_executed_plan(spark) -> str:
    """Return the physical plan of the latest action, including any operators added by the writer."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


def test_write_with_few_partitions_skips_sort(spark, tmp_path):
    df = spark.range(90).withColumn("kind", F.col("id") % 3)
    stored = write_table(df, str(tmp_path / "table"), "kind", rebalance=False)
    plan = last_executed_plan(spark)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_rows(stored, [(i, i % 3) for i in range(90)])


def test_shared_setting_is_restored_after_last_context_exits(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    first_context = shared_setting(spark, config_key, "3")
    first_context.__enter__()
    with shared_setting(spark, config_key, "3"):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key) == original_value


def test_wide_result_is_written_with_jit_method_limit(spark, tmp_path, method_limits):
    original_limit = spark.conf.get(METHOD_LIMIT_SETTING)
    wide_df = spark.range(3).select(
        *((F.col("id") / i).alias(f"c{i}") for i in range(1, 96))
    )
    stored = store_result(Result(wide_df), "wide", str(tmp_path))
    assert_rows(stored, [[row_id / i for i in range(1, 96)] for row_id in range(3)])
    assert (
        method_limits == [8000]
        and spark.conf.get(METHOD_LIMIT_SETTING) == original_limit
    )


def test_build_writes_intermediate_tables_with_jit_method_limit(
    spark, tmp_path, method_limits
):
    downloads = write_files(tmp_path / "in", {"codes/a.csv": "code\n7\n"})
    build = Build(
        spark, str(tmp_path / "no tables"), tmp_path / "out", downloads=downloads
    ).run(["code_lists"])
    assert_rows(build["code_lists"], [("a", 2, 1, "code", "7")])
    assert set(method_limits) == {8000}
