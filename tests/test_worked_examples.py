"""Tests of analyses on small synthetic datasets with hand-computed expected values."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aidloom.analysis import (
    audits,
    barriers,
    coverage,
    donors,
    effects,
    histories,
    variables,
)
from aidloom.plans import aid, code_lists, laws, vintages
from aidloom.sources.tables import inline_table
from tests.dense import logistic
from tests.support import assert_rows, at, dictionary, source

KEY_SCHEMA = "gwcode bigint, year int"
PLACES = [
    {"name": name, "name_words": [name.lower()], "gwn": gwn}
    for name, gwn in (("Arland", 1), ("Borvia", 2))
]
BORVIA = {"de_recipientcode": "BOR", "recipient_name": "Borvia"}
UNKNOWN_RECIPIENT = {"de_recipientcode": "NOW", "recipient_name": "Nowhere"}


def make_reports(spark, *rows):
    """Build aid reports from ``(year, millions[, overrides])``, defaulting to flows from donor A to Arland."""
    defaults = {
        "category": 10,
        "bi_multi": 1,
        "de_donorcode": "A",
        "de_recipientcode": "ARL",
        "recipient_name": "Arland",
    }
    records = [
        {"year": year, "usd_commitment_defl": amount, **dict(*overrides)}
        for year, amount, *overrides in rows
    ]
    return source(spark, "aid_activities", records, **defaults)


def donor_digest(spark, *rows):
    flows = aid.flows(make_reports(spark, *rows))
    return aid.flow_digest(
        flows, source(spark, "states", []), dictionary(spark, PLACES), by=["donor_iso3"]
    )


def test_law_changes_include_years_since_last_change(spark):
    rows = [
        (1, 1990, 0.0, 1.0),
        (1, 1993, 1.0, 1.0),
        (1, 1994, 1.0, 1.0),
        (1, 2000, 0.5, 0.0),
        (2, 1995, None, None),
    ]
    changes = barriers.detect_law_changes(
        inline_table(
            spark, [*rows, (3, 1999, 1.0, 1.0)], f"{KEY_SCHEMA}, q2b double, q4a double"
        )
    )
    expected = [
        (1, "q2b", 1993, "entry", 0.0, 1.0, "tightened", 3),
        (1, "q2b", 2000, "entry", 1.0, 0.5, "loosened", 7),
        (1, "q4a", 2000, "advocacy", 1.0, 0.0, "loosened", 10),
    ]
    assert_rows(changes, expected)


def test_restriction_prevalence_counts_only_scored_states_in_spine(spark):
    scores = [
        (1, 2000, 0.5),
        (2, 2000, 0.0),
        (3, 2000, None),
        (4, 2000, 1.0),
        (5, 2000, 1.0),
        (1, 2001, 1.0),
    ]
    regions = [(1, 2000, "N"), (2, 2000, "N"), (3, 2000, "N"), (4, 2000, None)]
    spine = inline_table(spark, regions, f"{KEY_SCHEMA}, region string")
    prevalence = barriers.compute_restriction_prevalence(
        inline_table(spark, scores, f"{KEY_SCHEMA}, q4a double"), spine
    )
    assert_rows(
        prevalence,
        [
            ("N", 2000, "ngo_politics", 2, 1, 0.5, 0.25),
            (None, 2000, "ngo_politics", 1, 1, 1.0, 1.0),
        ],
    )


def test_rating_changes_compare_latest_valid_rating_per_year(spark):
    dates = [
        "2018-01-01",
        "2018-07-01",
        "2019-07-01",
        "2020-07-01",
        "2021-01-01",
        "2021-07-01",
    ]
    ratings = [
        ("Closed", 1),
        ("Open", 5),
        ("Open", 5),
        (None, None),
        ("Repressed", 2),
        (None, None),
    ]
    rows = [
        ("ARL", at(date), file_id, 1, *rating)
        for file_id, (date, rating) in enumerate(zip(dates, ratings))
    ]
    schema = "iso3 string, fetched_at timestamp_ntz, file_id bigint, row_no int, rating string, rating_rank int"
    changes = histories.detect_rating_changes(inline_table(spark, rows, schema))
    assert_rows(changes, [("ARL", 2021, 2019, "Open", "Repressed", -3)])


def test_relief_sums_humanitarian_aid_in_two_year_windows_around_disaster(spark):
    relief_rows = [
        (1997 + offset, 2.0**offset, {"sector_code": 720}) for offset in range(6)
    ]
    other_rows = [
        (2000, 64.0, {"sector_code": 720, "de_donorcode": "B"}),
        (2000, 128.0, {"sector_code": 151}),
    ]
    events = [{"dis_no": "2000-1", "iso": "ARL"}] * 2 + [
        {"dis_no": "2000-2", "iso": "BOR"}
    ]
    events.append({"dis_no": "2000-3", "iso": "ARL", "disaster_group": "Technological"})
    disasters = source(spark, "disasters", events, disaster_group="Natural")
    result = donors.aggregate_relief_around_disasters(
        aid.flows(make_reports(spark, *relief_rows, *other_rows)), disasters
    )
    assert_rows(
        result,
        [("2000-1", "ARL", 2000, 6e6, 88e6, 2), ("2000-2", "BOR", 2000, 0.0, 0.0, 0)],
    )


def test_donor_recipient_panel_zero_fills_missing_years_for_pairs_with_aid(spark):
    rows_2000 = (
        (2000, 1.0, {"sector_code": 151}),
        (2000, 2.0, {"aid_t": "B01", "recipient_name": "ARLAND"}),
        (2000, None),
    )
    excluded_rows = (
        (1985, 4.0, BORVIA),
        (2000, 8.0, UNKNOWN_RECIPIENT),
        (2000, 16.0, {"de_donorcode": None}),
    )
    digest = donor_digest(spark, *rows_2000, *excluded_rows)
    panel = inline_table(
        spark,
        [(1, 2000, 3.0), (1, 2001, None), (2, 2000, 0.0)],
        f"{KEY_SCHEMA}, barriers_total double",
    )
    expected = [
        ("A", 1, 2000, 3, 3e6, 1e6, 2e6, 3.0),
        ("A", 1, 2001, 0, 0.0, 0.0, 0.0, None),
    ]
    assert_rows(donors.donor_recipient_panel(digest, panel), expected)


def test_aid_by_rating_deduplicates_countries_keeping_lowest_rating(spark):
    rows = (
        (2000, 1.0),
        (2001, 2.0, {"aid_t": "B01"}),
        (2000, 4.0, BORVIA),
        (2000, 8.0, UNKNOWN_RECIPIENT),
    )
    flows = aid.flows(make_reports(spark, *rows))
    ratings = inline_table(
        spark,
        [("ARL", 4), ("ARL", 2), ("BOR", 2), ("CES", 5)],
        "iso3 string, rating_rank int",
    )
    assert_rows(
        donors.aggregate_aid_by_rating(flows, ratings),
        [("A", 2, 2, 7e6, 2e6), ("A", None, 1, 8e6, 0.0)],
    )


def test_aid_by_regime_uses_pooled_shares_and_excludes_nan_from_recipient_count(spark):
    rows = [
        (1, 2000, 10.0, 5.0, 2.0),
        (2, 2000, 30.0, 5.0, None),
        (3, 2000, 0.0, 0.0, 4.0),
    ]
    rows += [(4, 2000, 0.0, 0.0, 1.0), (5, 2000, nan, 0.0, None)]
    panel = inline_table(
        spark,
        rows,
        f"{KEY_SCHEMA}, total_oda double, oda_contentious_high double, barriers_total double",
    )
    regimes = inline_table(
        spark,
        [(1, True), (2, True), (3, True), (4, False)],
        "gwcode bigint, autocracy boolean",
    )
    expected = [
        (2000, True, 3, 2, 40.0, 0.25, 3.0),
        (2000, False, 1, 0, 0.0, None, 1.0),
        (2000, None, 1, 0, nan, nan, None),
    ]
    assert_rows(variables.aggregate_aid_by_regime(panel, regimes), expected)


def test_cso_channel_shares_classify_recipient_country_ngos_as_domestic(spark):
    amounts_by_channel = {
        23000: 1.0,
        21000: 2.0,
        22000: 4.0,
        20000: 8.0,
        24000: 16.0,
        11000: 69.0,
    }
    rows = [
        (2000, amount, {"channel_code": code})
        for code, amount in amounts_by_channel.items()
    ]
    shares = donors.cso_channel_shares(
        aid.flows(make_reports(spark, *rows, (2001, 5.0), (2001, -5.0)))
    )
    assert_rows(
        shares,
        [
            ("A", 2000, 100e6, 0.31, 0.01, 0.06, 0.08),
            ("A", 2001, 0.0, None, None, None, None),
        ],
    )


def test_populations_agree_within_five_percent_of_workbook(spark):
    workbook_rows = [
        (1, 2000, 100.0),
        (2, 2000, 100.0),
        (3, 2000, 7.0),
        (4, 2000, None),
        (347, 2010, 1.0),
        (1, 1979, 1.0),
    ]
    indicator_rows = [
        (1, 2000, 95.0, "AA"),
        (1, 2000, 1.0, "ZZ"),
        (2, 2000, 105.2, "BB"),
        (4, 2000, 9.0, "DD"),
    ]
    schema = f"{KEY_SCHEMA}, population double"
    indicators = inline_table(spark, indicator_rows, f"{schema}, iso2c string")
    result = audits.compare_populations(
        inline_table(spark, workbook_rows, schema), indicators
    )
    expected = [
        (1, 2000, 100.0, 95.0, 0.95, "agree"),
        (2, 2000, 100.0, 105.2, 1.052, "differ"),
        (3, 2000, 7.0, None, None, "only_workbook"),
        (4, 2000, None, 9.0, None, "only_indicator"),
    ]
    assert_rows(result, expected)


def test_within_component_is_deviation_from_state_mean(spark):
    rows = [
        (1, 2000, 1.0),
        (1, 2001, 4.0),
        (1, 2002, None),
        (2, 2000, 9.0),
        (3, 2000, None),
    ]
    result = variables.decompose_within_between(
        inline_table(spark, rows, f"{KEY_SCHEMA}, x double"), ["x"]
    )
    components = [(2.5, -1.5), (2.5, 1.5), (2.5, None), (9.0, 0.0), (None, None)]
    assert_rows(
        result,
        [
            (*row[:2], "x", row[2], *between_within)
            for row, between_within in zip(rows, components)
        ],
    )


def test_aid_attrition_attributes_each_report_to_first_failed_rule(spark):
    overrides_by_outcome = {
        "in_panel": {},
        "not_bilateral_aid": {"category": None, "initial_report": 5},
        "not_settled": {"initial_report": 5, "aid_t": "E01"},
        "spent_in_donor_country": {"aid_t": "E01", "de_recipientcode": "F_X"},
        "no_single_recipient": {"recipient_name": None},
        "state_unresolved": UNKNOWN_RECIPIENT,
        "state_not_studied": BORVIA,
    }
    reports = make_reports(
        spark,
        *((2000, 2.0, overrides) for overrides in overrides_by_outcome.values()),
        (1985, 1.0),
        (1985, None),
    )
    recipients = inline_table(
        spark,
        [("ARL", 1), ("BOR", 2), ("NOW", None)],
        "de_recipientcode string, gwcode bigint",
    )
    result = coverage.summarize_aid_attrition(
        reports, recipients, inline_table(spark, [(1, 2000)], KEY_SCHEMA)
    )
    assert_rows(
        result,
        [
            *((2000, outcome, 1, 2e6) for outcome in overrides_by_outcome),
            (1985, "year_not_studied", 2, 1e6),
        ],
    )


def test_coverage_gap_ends_at_finite_value_or_missing_year(spark):
    values_by_year = {
        2000: None,
        2001: nan,
        2002: -inf,
        2003: 0.0,
        2004: None,
        2006: None,
    }
    rows = [*((1, *item) for item in values_by_year.items()), (2, 2007, None)]
    gaps = coverage.find_coverage_gaps(
        inline_table(spark, rows, f"{KEY_SCHEMA}, x double"), ["x"]
    )
    expected = [
        (1, "x", 2000, 2002, 3),
        (1, "x", 2004, 2004, 1),
        (1, "x", 2006, 2006, 1),
        (2, "x", 2007, 2007, 1),
    ]
    assert_rows(gaps, expected)


def test_concentration_and_pagerank_exclude_donors_with_nan_total(spark):
    donor_b = {"de_donorcode": "B"}
    flows = aid.flows(
        make_reports(spark, (2000, 3.0), (2000, inf, donor_b), (2000, -inf, donor_b))
    )
    assert_rows(
        donors.compute_donor_concentration(flows),
        [("ARL", 2000, 1, 3e6, 1.0, "A", 1.0)],
    )
    assert_rows(
        donors.compute_pagerank_scores(flows),
        [("donor", "A", 0.5), ("recipient", "ARL", 0.5)],
    )


def test_bootstrap_excludes_states_with_nan_aid(spark):
    rows = [
        (1, 2000, 5.0, 0.75, 1.0),
        (2, 2000, 5.0, 0.25, 0.0),
        (3, 2000, nan, 0.0, 0.0),
    ]
    panel = inline_table(
        spark,
        rows,
        f"{KEY_SCHEMA}, total_oda double, prop_contentious double, entry double",
    )
    differences = effects.bootstrap_contentious_share_differences(
        panel.withColumns(dict.fromkeys(("advocacy", "funding"), F.col("entry"))), 10
    )
    assert_rows(differences.select("n_states", "difference"), [(2, 0.5)] * 3)


def test_unlisted_code_maps_to_nearest_lower_listed_code(spark):
    lines = {
        2: ("200", "Economy"),
        3: ("1.5e2", "Society"),
        4: ("150", "Again"),
        5: ("n/a", "None"),
    }
    columns = (1, 2, 3), ("code", "name", "code")
    cells = [
        ("sector", line_no, *cell)
        for line_no, line in lines.items()
        for cell in zip(*columns, (*line, "1"))
    ]
    schema = "list_name string, line_no bigint, column_no int, column_name string, cell string"
    reports = make_reports(
        spark,
        *((2000, 1.0, {"sector_code": code}) for code in (None, 149, 150, 199, 998)),
    )
    totals = code_lists.totals_by_band(reports, inline_table(spark, cells, schema))
    expected_by_sector = [
        (None, 2000, None, 2, 1, 2e6),
        (150, 2000, "Society", 2, 1, 2e6),
        (200, 2000, "Economy", 1, 1, 1e6),
    ]
    expected_unmatched = [
        (name, None, 2000, None, 5, 0, 5e6) for name in ("purpose", "channel")
    ]
    assert_rows(
        totals, [*(("sector", *row) for row in expected_by_sector), *expected_unmatched]
    )


def test_barrier_scores_use_available_survey_questions(spark):
    schema = f"{KEY_SCHEMA}, q1a double, q4a double, q4b double, q4c double, q9 double"
    result = laws.items_with_barrier_scores(
        inline_table(spark, [(1, 2000, 1.0, 0.5, 1.0, 1.0, 2.0)], schema)
    )
    advocacy_rows = [(question, "advocacy", 1.5) for question in ("q4a", "q4b", "q4c")]
    expected = [("q1a", "association", None), *advocacy_rows, ("q9", None, None)]
    assert_rows(result.select("question", "barrier", "barrier_score"), expected)


def test_diff_tables_ignores_rounding_and_classifies_changes(spark):
    unchanged = [(1e12, 1e12 + 1), (0.0, 1e-10), (nan, None), (inf, inf)]
    changed = [(1.0, 1.00001, "revised"), (inf, -inf, "revised"), (5.0, inf, "revised")]
    changed += [(None, 2.0, "filled"), (2.0, None, "withdrawn")]
    cases = list(enumerate(changed + unchanged))
    schema = "id int, x double, flag boolean, name string"
    old_df, new_df = (
        inline_table(
            spark,
            [
                (key, values[version], key < version, str(version))
                for key, values in cases
            ],
            schema,
        )
        for version in (0, 1)
    )
    expected = [
        (0, "flag", 0.0, 1.0, "revised"),
        *((key, "x", *change) for key, change in enumerate(changed)),
    ]
    assert_rows(vintages.diff_tables(old_df, new_df, ["id"]), expected)


def test_domestic_share_model_recovers_positive_effect_of_new_barriers(spark):
    rng = np.random.default_rng(0)
    panel = pd.MultiIndex.from_product(
        [range(150), range(1995, 2015)], names=["gwcode", "year"]
    ).to_frame(index=False)
    panel = panel.assign(
        **{term: rng.normal(size=len(panel)) for term in effects.TERMS_WITH_TREND}
    )
    has_new_barrier = pd.Series(rng.random(len(panel)) < 0.3)
    mixed_share = logistic(
        has_new_barrier.shift(1, fill_value=False)
        - 0.5
        + 0.3 * rng.normal(size=len(panel))
    )
    domestic_share = np.where(
        rng.random(len(panel)) < 0.2, rng.random(len(panel)) < mixed_share, mixed_share
    )
    channels = {
        "oda_cso_developing": domestic_share,
        "oda_cso_international": 1 - domestic_share,
        "oda_cso_donor": 0.0,
    }
    panel = panel.assign(barriers_total=has_new_barrier.cumsum(), **channels)
    result = effects.fit_domestic_share_model(spark.createDataFrame(panel)).rows.where(
        "term = 'new_barrier'"
    )
    estimates = dict(result.select("part", "estimate").collect())
    assert estimates["mixed_share"] == pytest.approx(1, abs=0.1)
    assert estimates["average_effect"] == pytest.approx(
        logistic(0.5) - logistic(-0.5), abs=0.04
    )
