"""Tests for column expressions, focusing on edge cases where they differ from Spark's built-ins."""

from math import inf, log, nan

import pytest
from pyspark.sql import functions as F

from aidloom.functions import aggregates, categories, draws, numeric, text
from aidloom.sources.tables import inline_table
from tests.support import assert_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper that checks an expression against ``(*inputs, expected)`` cases."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_expression(expression, schema, cases):
        input_df = inline_table(
            spark, [case[:-1] for case in cases], schema
        ).repartition(1)
        assert_rows(input_df.select("*", expression), cases)

    return assert_expression


def test_ratio_follows_ieee_rules(check):
    cases = [(1.0, 4.0, 0.25), (5.0, 0.0, inf), (-5.0, 0.0, -inf), (0.0, 0.0, nan)]
    cases += [(None, 0.0, None), (1.0, None, None)]
    check(numeric.ratio("a", "b"), "a double, b double", cases)


def test_share_returns_zero_for_zero_over_zero(check):
    cases = [(0.0, 0.0, 0.0), (5.0, 0.0, inf), (1.0, 4.0, 0.25), (None, 1.0, None)]
    check(numeric.share("a", "b"), "a double, b double", cases)


def test_logarithms_handle_boundary_and_out_of_domain_inputs(check):
    check(
        numeric.log("x"),
        "x double",
        [(2.0, log(2)), (0.0, -inf), (-1.0, nan), (None, None), (nan, nan), (inf, inf)],
    )
    check(numeric.log1p("x"), "x double", [(0.0, 0.0), (-1.0, -inf), (-2.0, nan)])


def test_is_finite_never_returns_null(check):
    check(
        numeric.is_finite("x"),
        "x double",
        [(1.0, True), (None, False), (nan, False), (inf, False), (-inf, False)],
    )


def test_rounds_half_to_even(check):
    cases = [(4.5, True), (4.51, False), (5.5, False), (None, None), (nan, None)]
    check(numeric.rounds_to_at_most("x", 4), "x double", cases)


def test_rescale_reverses_and_does_not_clamp(check):
    check(
        numeric.rescale("x", (0, 2), (1, 0)),
        "x double",
        [(0.0, 1.0), (2.0, 0.0), (4.0, -1.0), (None, None)],
    )


def test_to_number_parses_only_decimal_and_scientific_notation(check):
    valid_cases = [(" 1.5\t", 1.5), ("-2e3", -2000.0), ("+7\n", 7.0)]
    invalid_inputs = [
        "",
        "...",
        "1 000",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    check(
        text.to_number("t"),
        "t string",
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_to_integer_truncates_toward_zero_and_preserves_large_integers(check):
    cases = [
        ("1.9", 1),
        ("-1.9", -1),
        ("1.5e3", 1500),
        ("9007199254740993", 9007199254740993),
        ("1e30", None),
    ]
    check(
        text.to_integer("t"),
        "t string",
        [*cases, ("9223372036854775808", None), ("1,2", None)],
    )
    check(
        text.to_integer("t", "int"),
        "t string",
        [("2147483647.9", 2147483647), ("2147483648", None)],
    )


def test_words_splits_on_non_letters(check):
    cases = [("Côte-d'Or 2", ["côte", "d", "or"]), ("42", []), (None, None)]
    check(text.words("t"), "t string", cases)


def test_extract_group_returns_null_without_match(check):
    check(
        text.extract_group("t", r"\A([0-9]+)/"),
        "t string",
        [("42/100", "42"), ("n/a", None), (None, None)],
    )


def test_negated_is_in_keeps_nulls(check):
    check(
        ~categories.is_in("x", [5, 9]), "x int", [(5, False), (1, True), (None, True)]
    )
    check(categories.is_in("x", []), "x int", [(5, False), (None, False)])


def test_recode_does_not_chain_mappings(check):
    check(
        categories.recode("x", {348: 341, 341: 347}),
        "x int",
        [(348, 341), (341, 347), (1, 1), (None, None)],
    )


def test_bucketize_uses_nearest_lower_bound(check):
    cases = [
        (99, None),
        (100, "low"),
        (199, "low"),
        (200, "high"),
        (9999, "high"),
        (None, None),
    ]
    check(categories.bucketize("x", {200: "high", 100: "low"}), "x int", cases)


def test_level_rank_requires_exact_match(check):
    check(
        categories.level_rank("t", ["Closed", "Open"]),
        "t string",
        [("Open", 2), ("open", None), (None, None)],
    )


def test_null_period_matches_only_unbounded_range(check):
    cases = [
        (5, 5, 5, True),
        (4, 5, None, False),
        (None, None, None, True),
        (None, 1, None, False),
    ]
    check(
        categories.within_bounds("p", F.col("a"), F.col("b")),
        "p int, a int, b int",
        cases,
    )


def test_aggregate_null_handling(spark):
    rows = [("some", 1.0), ("some", None), ("none", None), ("all", 1.0), ("all", 2.0)]
    agg_exprs = [
        agg_fn("x")
        for agg_fn in (
            aggregates.sum_known,
            aggregates.sum_complete,
            aggregates.only_value,
        )
    ]
    result = (
        inline_table(spark, rows, "k string, x double").groupBy("k").agg(*agg_exprs)
    )
    assert_rows(
        result,
        [("some", 1.0, None, 1.0), ("none", 0.0, None, None), ("all", 3.0, 3.0, None)],
    )


def test_standard_normal_has_expected_moments_and_is_partition_independent(spark):
    def compute_stats(n_partitions):
        samples = spark.range(0, 40_000, 1, n_partitions).select(
            draws.standard_normal(1, "id").alias("z")
        )
        return samples.agg(F.avg("z"), F.stddev("z"), F.max("z")).first()

    mean, stddev, max_value = compute_stats(1)
    assert (mean, stddev) == pytest.approx((0, 1), abs=0.02)
    assert compute_stats(7)[2] == max_value
