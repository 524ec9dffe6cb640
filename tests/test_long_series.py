"""Test chunked window operations against standard Spark window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aidloom.operators.long_series import LongSeries
from aidloom.sources.tables import inline_table
from tests.support import assert_rows

SCHEMA = "donor string, day int, id int, amount long"


@pytest.fixture(scope="module")
def reports(spark):
    """Return two long series (one with a null key), one of exactly 50 rows, and several short ones."""
    rng = random.Random(0)
    donors = (
        ["long"] * 600
        + [None] * 151
        + ["fifty"] * 50
        + [f"short {i % 9}" for i in range(60)]
    )
    days = [None, *range(40)]
    amounts = [None, 1, -7, 300]
    rows = [
        (donor, rng.choice(days), i, rng.choice(amounts))
        for i, donor in enumerate(donors)
    ]
    return inline_table(spark, rng.sample(rows, len(rows)), SCHEMA)


def plain(df, aggregates, frame_start):
    window = Window.partitionBy("donor").orderBy(F.asc_nulls_last("day"), "id")
    count_cols = {
        "row_no": F.row_number().over(window),
        "n_rows": F.count("*").over(Window.partitionBy("donor")),
    }
    agg_cols = {
        name: aggregate.over(window.rowsBetween(frame_start, 0))
        for name, aggregate in aggregates.items()
    }
    return df.withColumns(count_cols | agg_cols).collect()


@pytest.mark.parametrize(
    ("piece_rows", "frame_rows"), [(50, 1), (50, 5), (50, 51), (7, 100), (1000, 5)]
)
def test_rolling_windows_span_chunk_boundaries(reports, piece_rows, frame_rows):
    aggregates = {
        "total": F.sum("amount"),
        "any_negative": F.bool_or(F.col("amount") < 0),
    }
    series = LongSeries(reports, ["donor"], ["day", "id"], piece_rows=piece_rows)
    assert_rows(
        series.rolling(frame_rows, aggregates),
        plain(reports, aggregates, 1 - frame_rows),
    )


def test_running_aggregates_span_chunk_boundaries(reports, join_strategy):
    series = LongSeries(reports, ["donor"], ["day", "id"], piece_rows=50)
    late = F.when(F.col("day") > 20, F.col("amount"))
    for aggregate in (F.sum, F.max):
        expected = plain(
            reports,
            {"all": aggregate("amount"), "late": aggregate(late)},
            Window.unboundedPreceding,
        )
        assert_rows(
            series.running(aggregate, {"all": F.col("amount"), "late": late}), expected
        )


def test_overall_aggregates_cover_all_chunks(reports):
    series = LongSeries(reports, ["donor"], ["id"], piece_rows=50).with_overall(
        {"total": F.sum("amount")}
    )
    expected_df = reports.select(
        "id", F.sum("amount").over(Window.partitionBy("donor"))
    )
    assert_rows(series.numbered().select("id", "total"), expected_df.collect())


def test_skewed_series_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(40_000).withColumn("donor", F.lit("only"))
    rolling_df = LongSeries(df, ["donor"], ["id"], piece_rows=500).rolling(
        3, {"total": F.sum("id")}
    )
    assert rolling_df.filter(
        "row_no != id + 1 OR (id > 0 AND total != 3 * id - 3 + int(id = 1))"
    ).isEmpty()
    partition_sizes = [
        row["count"]
        for row in rolling_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 10_000


def test_empty_input_returns_no_rows(spark):
    series = LongSeries(inline_table(spark, [], SCHEMA), ["donor"], ["id"])
    assert (
        series.numbered().collect()
        == series.rolling(5, {"total": F.sum("amount")}).collect()
        == []
    )
