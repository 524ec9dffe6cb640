"""Tests for lookup, semi, anti and as-of joins, with and without broadcasting."""

import random

import pytest
from pyspark.sql import functions as F

from aidloom.operators.joins import (
    anti_join,
    asof_join,
    floor_join,
    join_lookup,
    semi_join,
)
from aidloom.operators.sizing import estimated_bytes
from aidloom.sources.tables import inline_table
from aidloom.storage.files import write_table
from aidloom.storage.scratch import checkpoint
from tests.support import assert_rows, physical_plan

FACTS = [(1, 0)] * 60 + [(None, 0)] * 40 + [(key, key) for key in range(2, 30)]
LOOKUP = [(1, "hot"), (1, "hot again"), (None, "unknown"), (2, "cold"), (99, "unused")]


def nested_loop_join(how, match_nulls):
    for key, value in FACTS:
        labels = [
            label
            for code, label in LOOKUP
            if code == key and (match_nulls or key is not None)
        ]
        if how in ("left", "inner"):
            yield from (
                (key, value, label) for label in labels or [None] * (how == "left")
            )
        elif bool(labels) == (how == "left_semi"):
            yield key, value


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_nested_loop_join(spark, join_strategy, how, match_nulls):
    facts = inline_table(spark, FACTS, "key int, value int").repartition(6)
    lookup = inline_table(spark, LOOKUP, "code bigint, label string")
    assert_rows(
        join_lookup(facts, lookup, {"key": "code"}, how, match_nulls),
        nested_loop_join(how, match_nulls),
    )


@pytest.mark.parametrize("join_strategy", ["salted"], indirect=True)
def test_salted_join_spreads_hot_key_across_partitions(spark, configure, join_strategy):
    configure("spark.sql.adaptive.enabled", "false")
    facts = spark.range(0, 24_000, 1, 16).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup = spark.range(24_000).select(
        F.col("id").alias("key"), F.lit("label").alias("label")
    )
    partition_sizes = (
        join_lookup(facts, lookup, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 24_000
    assert max(size for _, size in partition_sizes) < 24_000 / 6


@pytest.mark.parametrize("join_strategy", ["adaptive"], indirect=True)
def test_aqe_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, join_strategy
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts = spark.range(0, 60_000, 1, 16).select(
        "id", F.least("id", F.lit(5000)).alias("key")
    )
    lookup = facts.groupBy("key").agg(F.count("*").alias("size"))
    totals = (
        join_lookup(facts, lookup, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("size")))
    )
    assert len(totals.collect()) == 5001
    assert "skew=true" in physical_plan(totals)


def test_small_lookup_is_broadcast_despite_overestimated_size(spark):
    overestimated = (
        spark.range(50_000_000).filter("id < 3").withColumnRenamed("id", "key")
    )
    joined = join_lookup(spark.range(50_000_000), overestimated, {"id": "key"}, "inner")
    assert "BroadcastHashJoin" in physical_plan(joined)
    assert "Exchange hashpartitioning" not in physical_plan(joined)


@pytest.mark.parametrize(
    ("n_rows", "width"),
    [(5_000_000, 1), (20_000, 5_000)],
    ids=["many rows", "wide rows"],
)
def test_large_compressible_lookup_is_not_broadcast(spark, tmp_path, n_rows, width):
    compressible_df = spark.range(n_rows).select(
        F.lit(1).alias("id"), F.lit("x" * width).alias("label")
    )
    lookup = write_table(compressible_df, str(tmp_path / "lookup"))
    assert estimated_bytes(lookup) < 1_000_000
    for table in (lookup, checkpoint(lookup)):
        assert "Broadcast" not in physical_plan(
            join_lookup(spark.range(10), table, ["id"])
        )


def test_lookup_rejects_join_types_that_duplicate_salted_rows(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_semi_and_anti_joins_handle_duplicate_and_null_keys(spark):
    left = inline_table(spark, [(1,), (1,), (2,), (None,)], "key int")
    right = inline_table(spark, [(1,), (1,), (None,)], "key int")
    assert_rows(semi_join(left, right, ["key"]), [(1,), (1,), (None,)])
    assert_rows(anti_join(left, right, ["key"]), [(2,)])
    assert_rows(anti_join(left, right, ["key"], match_nulls=False), [(2,), (None,)])


@pytest.mark.parametrize("strictly_before", [False, True])
def test_asof_join_matches_brute_force(spark, strictly_before):
    rng = random.Random(1)
    history = [
        (key, since) for key in range(4) for since in rng.sample(range(20), 5)
    ] + [(0, None)]
    rows = [(rng.randrange(5), rng.randrange(-2, 23)) for _ in range(80)] + [
        (0, None),
        (None, 5),
    ]

    def find_asof_match(key, timestamp):
        candidates = (
            since for k, since in history if k == key and None not in (since, timestamp)
        )
        return max(
            (since for since in candidates if since <= timestamp - strictly_before),
            default=None,
        )

    left = inline_table(spark, rows, "key int, at int")
    right = inline_table(spark, history, "key int, since int")
    joined = asof_join(left, right, ["key"], "at", "since", strictly_before)
    assert_rows(joined, [(*row, find_asof_match(*row)) for row in rows])


def test_floor_join_matches_brute_force_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    lower_bounds = {0: rng.sample(range(200), 40), 1: rng.sample(range(200), 2)}
    bound_rows = [
        (key, low, f"from {low}") for key in lower_bounds for low in lower_bounds[key]
    ]
    rows = [(rng.randrange(3), rng.randrange(-5, 210)) for _ in range(300)] + [
        (0, None),
        (None, 5),
    ]

    def find_floor_match(key, value):
        candidates = (
            row[1:]
            for row in bound_rows
            if row[0] == key and value is not None and row[1] <= value
        )
        return max(candidates, default=(None, None))

    left = inline_table(spark, rows, "key int, x int")
    right = inline_table(spark, bound_rows, "key int, low int, label string")
    assert_rows(
        floor_join(left, right, "x", "low", ["key"]),
        [(*row, *find_floor_match(*row)) for row in rows],
    )
