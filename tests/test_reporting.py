"""Tests for provisional aid audit trails, rolling statistics and exclusion periods, using synthetic reports."""

from datetime import date
from math import inf

from aidloom.analysis.ordinary_years import (
    summarize_aid_outside_periods,
    build_exclusion_periods,
)
from aidloom.analysis.reporting import (
    build_provisional_audit_trail,
    compute_rolling_report_stats,
)
from aidloom.sources.tables import inline_table
from tests.support import assert_rows, at, source

DEFAULT_FLOW = {
    "category": 10,
    "bi_multi": 1,
    "de_recipientcode": "ARL",
    "recipient_name": "Arland",
}


def make_report(activity_id, day, **overrides):
    return {
        "activity_id": activity_id,
        "reported_at": at(f"2020-01-0{day}"),
        **overrides,
    }


def test_aid_is_flagged_lost_only_if_excluded_solely_for_being_provisional(
    spark, join_strategy
):
    rows = [make_report(1, 1, initial_report=5)] * 2 + [
        make_report(1, 2, initial_report=5),
        make_report(1, 3, initial_report=9),
    ]
    rows += [make_report(2, 2, initial_report=5), make_report(2, 1)]
    rows += [
        make_report(3, 1, initial_report=5, recipient_name=None),
        make_report(4, 1),
        make_report(5, 1, initial_report=9),
    ]
    audit_trail = build_provisional_audit_trail(
        source(spark, "aid_activities", rows, **DEFAULT_FLOW)
    )
    expected = [(1, 2, False, True), (1, 1, False, True), (1, 1, False, True)]
    expected += [(2, 1, False, False), (2, 1, True, False), (3, 1, False, False)]
    assert_rows(
        audit_trail.select("activity_id", "n_copies", "counted", "lost"), expected
    )


def test_rolling_windows_deduplicate_reports_and_sum_only_finite_amounts(spark):
    amounts = [None, inf, 2.0, -0.5, 1.0, 1.0]
    rows = [
        make_report(9 - day, day, usd_commitment_defl=amount)
        for day, amount in enumerate(amounts, 1)
    ] * 2
    stats = compute_rolling_report_stats(
        source(spark, "aid_activities", rows), frame_reports=2, many=2, piece_rows=2
    )
    expected = [
        (0, False, False),
        (0, False, True),
        (2e6, False, False),
        (1.5e6, True, False),
        (5e5, True, False),
    ]
    assert [row[4:] for row in stats.orderBy("report_no").collect()] == [
        *expected,
        (2e6, False, False),
    ]


def test_overlapping_periods_exclude_a_flow_once(spark):
    spans = [(1, 1960, 1970), (1, 1980, 2010), (2, 1990, 1995), (2, 1999, None)]
    rows = [
        {"gwcode": code, "start_date": date(a, 6, 1), "end_date": b and date(b, 6, 1)}
        for code, a, b in spans
    ]
    conflicts = inline_table(spark, [(1, 2000), (1, 2001)], "gwcode long, year int")
    deaths = inline_table(
        spark,
        [(1, 2005, 1e3), (1, 2008, 999.0)],
        "gwcode long, year int, natural_dis_deaths double",
    )
    periods = build_exclusion_periods(conflicts, deaths, source(spark, "states", rows))
    years = {
        1: [None, 1960, 1975, 1999, 2007, 2008, 2010, 1959, 2000, 2005, 2006, 2011],
        2: [2030, 1989],
        None: [2000],
    }
    flows = [
        ("D", state, year, 2, 1.5)
        for state, state_years in years.items()
        for year in state_years
    ]
    totals = inline_table(
        spark,
        flows,
        "donor_iso3 string, gwcode long, year int, n_rows long, total_oda double",
    )
    expected = [
        ("D", 1, 14, 10, 10.5, 7.5),
        ("D", 2, 2, 2, 1.5, 1.5),
        ("D", None, 2, 0, 1.5, 0.0),
    ]
    assert_rows(summarize_aid_outside_periods(totals, periods), expected)
