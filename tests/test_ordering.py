"""Test global row numbering and exact medians."""

import random
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aidloom.errors import DataCheckError
from aidloom.operators.ordering import exact_medians, sort_with_position
from aidloom.sources.tables import inline_table
from tests.support import assert_rows


def test_file_name_order_preserves_global_sort_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", "false")
    rng = random.Random(6)
    rows = [
        (rng.choice(["a", "Z", "é", None]), rng.choice([*range(50), None]))
        for _ in range(500)
    ]
    df = inline_table(spark, rows, "code string, year int").repartition(5)
    sort_with_position(df, ["code", "year"], "position").write.parquet(
        str(tmp_path / "sorted")
    )

    files = sorted((tmp_path / "sorted").glob("*.parquet"))
    written_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    assert len(files) > 1
    assert written_rows == [
        (position, *row) for position, row in enumerate(sorted_rows, 1)
    ]


def test_duplicate_sort_keys_are_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    sorted_df = sort_with_position(
        spark.range(0, 8000, 1, 4).select(F.sign("id").alias("key")),
        ["key"],
        "position",
    )
    assert (
        sorted_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )
    assert sorted(row.position for row in sorted_df.collect()) == list(range(1, 8001))


def test_sorting_empty_input_returns_no_rows(spark):
    assert sort_with_position(spark.range(0), ["id"], "position").collect() == []


def test_medians_are_exact(spark):
    rng = random.Random(7)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 999, 20_000, 20_001)
    }
    groups[None] = [0.0] * 3000 + [1.0] * 3000
    groups[0] = [0.0] * 9000 + [rng.random() for _ in range(500)]
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(-1, None)]
    df = inline_table(spark, rows, "key int, x double").repartition(7)
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(exact_medians(df, ["key"], "x", "median"), expected, tolerance=0)


def test_ordered_export_raises_when_file_limit_is_exceeded(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("aidloom.operators.ordering.MAX_ORDERED_FILES", 4)
    with pytest.raises(DataCheckError, match="at most 4 shuffle partitions"):
        sort_with_position(spark.range(1000), ["id"], "position", as_files=True)
