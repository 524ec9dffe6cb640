"""Tests for Bloom filters and their use to reduce shuffle volume in semi and anti joins."""

import pytest
from pyspark.sql import functions as F

from aidloom.operators.bloom import BloomFilter
from aidloom.operators.joins import anti_join, semi_join
from aidloom.sources.tables import inline_table
from tests.support import assert_rows, physical_plan, count_shuffled_rows


@pytest.fixture
def no_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter(spark.range(0, 400_000, 20))
    probe_df = spark.range(400_000).select(F.col("id").cast("int"))
    positive_counts = dict(
        bloom.possible(probe_df, ["id"])
        .groupBy(F.col("id") % 20 == 0)
        .count()
        .collect()
    )
    assert positive_counts[True] == 20_000 and positive_counts[False] < 0.006 * 380_000
    assert (
        bloom.impossible(probe_df, ["id"]).count() == 380_000 - positive_counts[False]
    )
    assert "hashpartitioning" not in physical_plan(bloom.possible(probe_df, ["id"]))
    with pytest.raises(TypeError):
        bloom.possible(probe_df.select(F.col("id").cast("string")), ["id"])


def test_max_bytes_caps_size_and_increases_false_positives(spark):
    bloom = BloomFilter(spark.range(0, 100_000, 2), max_bytes=16_384)
    positive_counts = dict(
        bloom.possible(spark.range(100_000), ["id"])
        .groupBy(F.col("id") % 2 == 0)
        .count()
        .collect()
    )
    assert (
        bloom.n_pages == 32
        and positive_counts[True] == 50_000
        and 5_000 < positive_counts[False] < 20_000
    )


@pytest.mark.parametrize(("join", "n_kept"), [(semi_join, 2_000), (anti_join, 198_000)])
def test_few_unmatched_rows_are_shuffled(spark, no_broadcasts, join, n_kept):
    result = join(
        spark.range(200_000), spark.range(0, 200_000, 100).toDF("key"), {"id": "key"}
    )
    ids = result.toArrow()["id"].to_pylist()
    assert len(set(ids)) == len(ids) == n_kept and all(
        (id_ % 100 == 0) == (join is semi_join) for id_ in ids
    )
    # Only the join keys, the matching rows and under 1% of the unmatched rows are shuffled.
    assert 4_000 <= count_shuffled_rows(result) < 4_000 + 1_980


def test_join_skips_bloom_filter_when_keys_would_saturate_it(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("aidloom.operators.joins.MAX_USEFUL_KEYS", 49)
    result = anti_join(spark.range(100), spark.range(0, 100, 2), ["id"])
    assert "_words" not in physical_plan(result)
    assert_rows(result, zip(range(1, 100, 2)))


@pytest.mark.parametrize("match_nulls", [True, False])
def test_composite_keys_with_nulls_and_duplicates(spark, no_broadcasts, match_nulls):
    rows = [(code, year) for code in ("a", "b", None) for year in (1, 2, None)] * 2
    keys = [("a", 1), ("a", 1), (None, 2), ("b", None), (None, None), ("c", 1)]
    facts_df = inline_table(spark, rows, "code string, year int")
    keys_df = inline_table(spark, keys, "code string, year long")
    matching = {key for key in keys if match_nulls or None not in key}
    assert_rows(
        semi_join(facts_df, keys_df, ["code", "year"], match_nulls),
        [row for row in rows if row in matching],
    )
    assert_rows(
        anti_join(facts_df, keys_df, ["code", "year"], match_nulls),
        [row for row in rows if row not in matching],
    )


def test_implicitly_cast_join_keys_and_empty_right_side(spark, no_broadcasts):
    string_ids_df = inline_table(spark, [("01",), ("7",)], "id string")
    assert_rows(semi_join(string_ids_df, spark.range(3), ["id"]), [("01",)])
    assert_rows(
        anti_join(string_ids_df, string_ids_df.filter("false"), ["id"]),
        string_ids_df.collect(),
    )
