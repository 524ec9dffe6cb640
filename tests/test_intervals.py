"""Check interval merging and binning against a brute-force comparison of every row with every span."""

import random

from pyspark.sql import functions as F

from aidloom.operators.intervals import (
    bin_spans,
    drop_covered,
    mark_covered,
    merge_spans,
)
from aidloom.sources.tables import inline_table
from tests.support import assert_rows

SPANS_SCHEMA = "state int, since long, until long"
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def is_covered(state, year, spans):
    return None not in (state, year) and any(
        span_state == state
        and (start is None or start <= year)
        and (end is None or year <= end)
        for span_state, start, end in spans
    )


def test_merge_spans_handles_nested_adjacent_unbounded_and_reversed_spans(spark):
    spans = [
        (1, 1, 9),
        (1, 1, 9),
        (1, 3, 4),
        (1, 10, 10),
        (1, 12, 12),
        (1, 30, 20),
        (1, 40, None),
        (1, 50, 60),
    ]
    spans += [
        (2, None, 5),
        (2, None, 3),
        (2, 7, HIGHEST),
        (3, None, None),
        (3, 1, 1),
        (None, 1, 2),
        (4, 2, 1),
    ]
    expected = [
        (1, 1, 10),
        (1, 12, 12),
        (1, 40, None),
        (2, None, 5),
        (2, 7, None),
        (3, None, None),
    ]
    for chunk_size in (2, 100):
        assert_rows(
            merge_spans(
                inline_table(spark, spans, SPANS_SCHEMA),
                ["state"],
                "since",
                "until",
                chunk_size,
            ),
            expected,
        )


def test_span_coverage_matches_brute_force(spark, join_strategy):
    rng = random.Random(0)
    spans = [(7, None, None), (None, None, None), (8, None, -300), (8, 4000, None)]
    for _ in range(200):
        start = rng.randrange(-5000, 5000)
        spans.append(
            (
                rng.randrange(6),
                start,
                start + rng.choice([-3, 0, 1, 15, 16, 17, 40, 300, 1200]),
            )
        )
    years = {
        bound + offset
        for _, *bounds in spans
        for bound in bounds
        if bound is not None
        for offset in (-1, 0, 1)
    }
    rows = [
        (state, year)
        for state in (None, *range(9))
        for year in (None, LOWEST, HIGHEST, 0, 0, *years)
    ]
    span_args = (
        inline_table(spark, spans, SPANS_SCHEMA),
        {"place": "state"},
        "year",
        "since",
        "until",
    )
    facts = inline_table(spark, rows, "place long, year long")
    assert_rows(
        mark_covered(facts, *span_args, "hit"),
        [(*row, is_covered(*row, spans)) for row in rows],
    )
    assert_rows(
        drop_covered(facts, *span_args),
        [row for row in rows if not is_covered(*row, spans)],
    )


def test_spans_per_bin_are_bounded_for_single_entity(spark):
    # Generate disjoint spans of increasing length, each split into two overlapping spans.
    ids_df = spark.range(2, 20_000).select(
        F.lit(1).alias("state"), "id", F.explode(F.lit([0, 1])).alias("shift")
    )
    spans = ids_df.selectExpr(
        "state", "id * id + shift AS since", "id * id + id + shift AS until"
    )
    merged = merge_spans(spans, ["state"], "since", "until", piece_rows=5_000)
    assert_rows(merged, [(1, i * i, i * i + i + 1) for i in range(2, 20_000)])
    bin_counts = bin_spans(merged, "since", "until").groupBy("_grid", "_bin").count()
    max_bin_size, n_rows = bin_counts.agg(F.max("count"), F.sum("count")).first()
    assert max_bin_size <= 18 and n_rows <= 2 * 20_000


def test_drop_covered_keeps_all_rows_when_spans_are_empty(spark):
    facts = inline_table(spark, [(1, 2000)], "state int, year int")
    assert_rows(
        drop_covered(
            facts,
            inline_table(spark, [], SPANS_SCHEMA),
            ["state"],
            "year",
            "since",
            "until",
        ),
        [(1, 2000)],
    )
