"""Tests for descriptive analyses, using hand-written rows for edge cases the sample data rarely covers."""

from math import inf

import pytest
from pyspark.sql import functions as F

from aidloom.analysis import barriers, donors, effects, sketches, variables
from aidloom.sources.tables import inline_table
from tests.support import assert_rows, source

FLOWS_SCHEMA = "donor_iso3 string, recipient_iso3 string, year int, sector_grouping string, commitment double"


def test_whole_dollar_ties_are_broken_by_lowest_code(spark):
    rows = [
        ("B", "X", 2.5),
        ("A", "X", 1.6),
        ("C", "X", 0.5),
        ("D", "X", -3.0),
        (None, "X", 9.0),
        ("B", "W", 1.5),
    ]
    flows = inline_table(
        spark,
        [(donor, recipient, 2000, None, amount) for donor, recipient, amount in rows],
        FLOWS_SCHEMA,
    )
    expected = [("X", 2000, 2, 4.0, 0.5, "A", 0.5), ("W", 2000, 1, 2.0, 1.0, "B", 1.0)]
    assert_rows(donors.compute_donor_concentration(flows), expected)
    assert_rows(
        donors.top_recipients(flows, count=1).filter("donor_iso3 = 'B'"),
        [("B", 2000, 1, "W", 2.0)],
    )


def test_rollup_distinguishes_null_groups_from_subtotals(spark):
    flows = inline_table(
        spark,
        [(None, "X", 2000, None, 1.0), (None, "X", 2000, None, None)],
        FLOWS_SCHEMA,
    )
    expected = [
        (depth, 2000 if depth else None, None, None, 2, 1, 1.0) for depth in range(4)
    ]
    assert_rows(donors.roll_up_aid(flows), expected)
    assert_rows(donors.roll_up_aid(flows.limit(0)), [(0, None, None, None, 0, 0, 0.0)])


def test_correlations_use_pairwise_finite_rows(spark):
    rows = [
        (1.0, 6.0, 0.1, None),
        (2.0, 4.0, 0.1, None),
        (3.0, 2.0, 0.1, None),
        (inf, None, 7.0, None),
    ]
    df = inline_table(spark, rows, "a double, b double, c double, d double")
    undefined_pairs = [
        ("a", "c", 3),
        ("b", "c", 3),
        ("a", "d", 0),
        ("b", "d", 0),
        ("c", "d", 0),
    ]
    expected = [("a", "b", 3, -1.0), *((*pair, None) for pair in undefined_pairs)]
    assert_rows(
        variables.compute_pairwise_correlations(df, ["d", "c", "b", "a"]), expected
    )


@pytest.fixture
def one_state(spark):
    """Build a one-state panel whose entry barrier rises in 2001. The 2003 rise follows a gap, so it is not an event."""
    observations = [(2000, 0.0, 1.0), (2001, 1.0, inf), (2003, 2.0, 3.0)]
    rows = [(1, year, None, entry, 0.0, aid, 0.5) for year, entry, aid in observations]
    measures_ddl = "advocacy double, entry double, funding double, total_oda double, prop_contentious double"
    return inline_table(spark, rows, f"gwcode bigint, year int, {measures_ddl}")


def test_event_study_has_a_row_for_every_offset(one_state):
    result = barriers.run_tightening_event_study(one_state)
    assert result.count() == 33
    expected = [
        ("entry", -1, 1, 1.0, 0.5),
        ("entry", 0, 1, None, 0.5),
        ("entry", 2, 1, 3.0, 0.5),
    ]
    assert_rows(result.filter("n_events > 0"), expected)


def test_bootstrap_includes_barriers_without_comparison_group(one_state):
    expected = [
        ("advocacy", 0, *[None] * 4),
        ("entry", 1, *[0.0] * 4),
        ("funding", 1, *[None] * 4),
    ]
    assert_rows(
        effects.bootstrap_contentious_share_differences(one_state, resamples=10),
        expected,
    )


def test_difference_in_differences_controls_for_state_effects_and_common_trends(spark):
    treatment_years = {1: 2003, 2: 2003, 3: 2005, 4: 2099}
    rows = [
        (
            state,
            year,
            float(year >= start_year),
            10.0 * state + (year - 2000) ** 2 - max(year - start_year + 1, 0),
        )
        for state, start_year in treatment_years.items()
        for year in range(2000, 2008)
    ]
    panel = inline_table(
        spark,
        rows,
        "gwcode bigint, year int, barriers_total double, total_oda_log double",
    )
    expected = [(offset, 2, 3, -max(offset + 1, 0)) for offset in range(-2, 3)]
    assert_rows(barriers.estimate_first_tightening_effects(panel, horizon=2), expected)


def test_sketches_normalize_channel_names_and_skip_missing_or_invalid_values(spark):
    entries = [
        (" Relief Fund\t", "A", 1.0),
        ("RELIEF FUND", "", 2.0),
        ("Rélief Fund", None, inf),
        (" ", None, -1.0),
    ]
    rows = [
        dict(zip(["channel_name", "de_recipientcode", "usd_commitment_defl"], entry))
        for entry in entries
    ]
    reports = source(
        spark,
        "aid_activities",
        [*rows, {"de_donorcode": "D", "usd_commitment_defl": 5.0}],
    )
    partner_counts = sketches.estimate_partner_counts(
        sketches.build_yearly_partner_sketches(reports), ["de_donorcode"]
    )
    assert_rows(partner_counts, [(None, 4, 2, 2), ("D", 1, 0, 0)])
    assert_rows(
        sketches.find_frequent_channels(reports, min_share=0.5), [("relief fund", 2, 3)]
    )
    assert_rows(
        sketches.estimate_commitment_quantiles(reports, [50]),
        [("A", 1, 1.0), ("", 1, 2.0), (None, 1, 5.0)],
    )


def test_sketches_stay_accurate_on_a_large_group(spark):
    n_rows = 200_000
    id_string = F.col("id").cast("string")
    columns = {
        "channel_name": id_string,
        "usd_commitment_defl": F.col("id") + 1.0,
        "year": F.length(id_string),
    }
    constant_keys = dict.fromkeys(["de_donorcode", "de_recipientcode"], F.lit("A"))
    reports = spark.range(0, n_rows, 1, 9).withColumns(columns | constant_keys)
    partner_counts = sketches.estimate_partner_counts(
        sketches.build_yearly_partner_sketches(reports), []
    )
    assert partner_counts.first().n_channels == pytest.approx(n_rows, rel=0.04)
    ranks = [quantile * n_rows for quantile in (0.1, 0.5, 0.9, 0.99)]
    assert list(
        sketches.estimate_commitment_quantiles(reports).first()[2:]
    ) == pytest.approx(ranks, abs=0.001 * n_rows)
