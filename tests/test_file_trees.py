"""Tests for listing and reading download directories on executors. All file contents are synthetic."""

import pytest
from pyspark.sql import DataFrameReader

from aidloom.sources import downloads, file_trees
from tests.support import assert_rows, write_files

VISIBLE_FILES = {
    "a.csv": "1",
    "b/c/d/e/f é+.gz": "\N{ZERO WIDTH NO-BREAK SPACE}2\r\n",
    "b/empty": "",
    "_k=v/g": "3" * 99,
}
HIDDEN_FILES = {
    "_SUCCESS": "",
    "b/.draft": "4",
    "b/c/_temporary/h": "5",
    "i._COPYING_": "6",
}


@pytest.fixture
def driver_listings(monkeypatch):
    """Record the paths passed to ``DataFrameReader.load``, which Spark lists from the driver."""
    paths, original_load = [], DataFrameReader.load

    def record_and_load(reader, path, **options):
        paths.append(path)
        return original_load(reader, path, **options)

    monkeypatch.setattr(DataFrameReader, "load", record_and_load)
    return paths


def test_ingestion_avoids_driver_side_listing(
    spark, tmp_path, monkeypatch, driver_listings
):
    monkeypatch.setattr(file_trees, "BYTES_PER_BATCH", 2)
    days = range(10, 20)
    files = {
        f"202401{day}T000000/{name}": text
        for day in days
        for name, text in (VISIBLE_FILES | HIDDEN_FILES).items()
    }
    ingested = downloads.ingest_downloads(
        spark, write_files(tmp_path / "in [50%] é", files), str(tmp_path / "table")
    )
    expected = [
        (day, name, text) for day in days for name, text in VISIBLE_FILES.items()
    ]
    assert_rows(ingested.selectExpr("day(fetched_at)", "file_path", "body"), expected)
    assert driver_listings == []


def test_can_list_rejects_missing_directories_and_unsupported_file_systems(tmp_path):
    assert file_trees.can_list(tmp_path.as_uri())
    assert not file_trees.can_list(
        (tmp_path / "absent").as_uri()
    ) and not file_trees.can_list("viewfs://store/in")


def test_executor_side_reads_match_spark_file_scan(
    spark, tmp_path, monkeypatch, driver_listings
):
    input_dir = write_files(
        tmp_path / "in",
        VISIBLE_FILES | HIDDEN_FILES | {"%5Fj%2B50%25": "7", "k%zz": "8"},
    )
    executor_rows = downloads.read_downloads(spark, input_dir).collect()
    assert driver_listings == []
    assert {row.file_path: row.body for row in executor_rows} == VISIBLE_FILES | {
        "_j+50%": "7",
        "k%zz": "8",
    }
    monkeypatch.setattr(downloads, "can_list", lambda uri: False)
    assert_rows(downloads.read_downloads(spark, input_dir), executor_rows)
