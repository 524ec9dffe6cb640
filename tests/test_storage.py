"""Tests for result publishing and incremental table updates, including mid-write failures."""

import itertools
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from aidloom.errors import DataCheckError
from aidloom.operators.checks import require_unique
from aidloom.plans.revisions import IndicatorHistory, LatestReportsTable
from aidloom.sources.tables import inline_table
from aidloom.storage.files import Folder
from aidloom.storage.results import Result, read_result, store_result
from aidloom.storage.scratch import materialize, scratch_scope, get_shared_folder
from aidloom.storage.tables import KeyedTable, PeriodTable, partition_by_key_range
from aidloom.storage.versions import VersionLog
from tests.support import assert_rows, at, get_file_mtimes, source


def pairs(spark, *rows):
    return inline_table(spark, rows, "year int, x int")


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
        folder = Folder(spark, file.rpartition("/")[0])
        assert folder.names()
    assert not folder.names()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a cluster session with no checkpoint directory.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_result_is_not_published_if_validation_fails(spark, tmp_path):
    def make_result(*rows):
        return Result(
            pairs(spark, *rows),
            {"notes": spark.range(2)},
            lambda res: require_unique(res.rows, ["year"]),
        )

    with pytest.raises(FileNotFoundError):
        read_result(spark, tmp_path, "table")
    store_result(make_result((1, 1)), "table", tmp_path)
    with pytest.raises(DataCheckError):
        store_result(make_result((2, 1), (2, 2)), "table", tmp_path)
    assert_rows(read_result(spark, tmp_path, "table"), [(1, 1)])
    assert read_result(spark, tmp_path, "table", "notes").count() == 2
    assert VersionLog(spark, tmp_path / "table").superseded() == []
    store_result(make_result((3, 1)), "table", tmp_path)
    assert len(VersionLog(spark, tmp_path / "table").superseded()) == 2


@pytest.mark.parametrize(
    "rows", [[], [(None, 1), (2000, 2)]], ids=["empty", "null period"]
)
def test_partitioned_results_preserve_rows_and_column_order(spark, tmp_path, rows):
    assert_rows(
        store_result(
            Result(pairs(spark, *rows), partition_by="year"),
            "table",
            tmp_path / "out[1]",
        ),
        rows,
    )


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    versions = VersionLog(spark, tmp_path)
    versions.publish({}, writer="first")
    with pytest.raises(FileExistsError):
        versions.publish({}, writer="second")
    assert versions.latest()["writer"] == "first"


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = PeriodTable(spark, tmp_path)
    table.write(pairs(spark, (None, 0), (2020, 0), (2021, 0), (2021, 0), (2022, 0)))
    before = get_file_mtimes(tmp_path)
    for _ in range(2):
        table.replace([2021, 2022, 2023], pairs(spark, (2021, 1), (2023, 1)))
        assert_rows(table.read(), [(None, 0), (2020, 0), (2021, 1), (2023, 1)])
    table.replace([2023], pairs(spark, (2023, 2)))
    with pytest.raises(DataCheckError, match="2020"):
        table.replace([2021], pairs(spark, (2020, 9)))
    assert_rows(table.read(), [(None, 0), (2020, 0), (2021, 1), (2023, 2)])
    assert before.items() <= get_file_mtimes(tmp_path).items()


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, tmp_path, ["year"], keep=F.col("x") > 0, max_updates=2)

    open_table().upsert(pairs(spark, (1, 1), (2, 1), (None, 1)), batch_id=0)
    open_table().upsert(pairs(spark, (2, 0), (None, 2)), batch_id=1)
    open_table().upsert(pairs(spark, (1, 99)), batch_id=1)
    assert_rows(open_table().read(), [(1, 1), (None, 2)])
    assert_rows(open_table().read(keys_of=pairs(spark, (None, 0), (2, 0))), [(None, 2)])
    open_table().upsert(pairs(spark, (3, 3)), batch_id=2)
    assert_rows(open_table().read(), [(1, 1), (None, 2), (3, 3)])
    assert (
        len({file.rpartition("/")[0] for file in open_table().read().inputFiles()}) == 1
    )


def test_small_batch_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    table = KeyedTable(
        spark,
        tmp_path,
        ["id"],
        max_updates=2,
        parts=partition_by_key_range("id", 10_000),
    )
    table.upsert(spark.range(200_000).withColumn("x", F.lit(1).cast("bigint")))
    batch = inline_table(spark, [(31_000, 1), (32_000, 1)], "id bigint, x bigint")
    before = get_file_mtimes(tmp_path)
    assert spark.read.parquet(*table.read(keys_of=batch).inputFiles()).count() == 10_000
    for _ in range(2):
        table.merge(batch, lambda df: df.groupBy("id").agg(F.sum("x").alias("x")))
    new_files = [
        str(file)
        for file in get_file_mtimes(tmp_path).keys() - before.keys()
        if file.suffix == ".parquet"
    ]
    # Two updates of two rows each, plus one compacted partition.
    assert spark.read.parquet(*new_files).count() == 2 + 2 + 10_000
    assert_rows(table.read().groupBy("x").count(), [(1, 199_998), (3, 2)])


def test_latest_reports_table_handles_late_duplicate_and_failed_batches(
    spark, tmp_path
):
    def make_batch(*reports):
        rows = [
            {"activity_id": key, "reported_at": at(day), "year": year}
            for key, day, year in reports
        ]
        return source(spark, "aid_activities", rows)

    table = LatestReportsTable(spark, tmp_path)
    late = make_batch(
        (1, "2001-01-01", 2000),
        (2, "2003-01-01", None),
        (2, "2003-01-01", None),
        (3, "2001-01-01", 3),
    )
    for batch in (
        make_batch((1, "2002-01-01", 2001), (2, "2002-01-01", 2001)),
        late,
        late,
        make_batch(),
    ):
        table.merge(batch)
    failing = (
        make_batch((1, "2009-01-01", 9))
        .repartition(1)
        .withColumn("aid_t", F.raise_error("stop").cast("string"))
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(failing)
    assert_rows(
        LatestReportsTable(spark, tmp_path).read().select("activity_id", "year"),
        [(1, 2001), (2, None), (3, 3)],
    )


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_indicator_history_is_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [(1, 5.0), (1, 5.0), (3, 5.0)],
        [(2, 6.0), (4, 5.0)],
        [(5, None), (6, float("nan"))],
    ]
    history = IndicatorHistory(spark, tmp_path)
    for index in (*order, order[0]):
        rows = [
            {"fetched_at": at(f"2025-0{month}-01"), "obs_value": value}
            for month, value in batches[index]
        ]
        history.merge(
            source(
                spark,
                "indicators_long",
                rows,
                iso2c="NA",
                indicator_code="X",
                year=2000,
            )
        )
    january, february, march, may = (at(f"2025-0{month}-01") for month in (1, 2, 3, 5))
    versions = [
        (5.0, january, february, False),
        (6.0, february, march, False),
        (5.0, march, may, False),
    ]
    assert_rows(
        history.read().drop("iso2c", "indicator_code", "year"),
        [*versions, (None, may, None, True)],
    )
    assert_rows(history.as_of("2025-02-01"), [("NA", "X", 2000, 6.0)])
