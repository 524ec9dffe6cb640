"""Tests for the study's cleaning rules. All values and most place names are synthetic."""

from datetime import date
from math import inf, log, nan

import pytest

from aidloom.errors import DataCheckError
from aidloom.operators.dictionary import Dictionary
from aidloom.plans import (
    aid,
    code_lists,
    demography,
    gdp,
    governance,
    indicators,
    laws,
    panel,
    ratings,
    shocks,
    spine,
)
from aidloom.sources.tables import inline_table
from aidloom.sources.world_corrections import build_world_corrections
from aidloom.storage.results import read_result, store_result
from tests.support import assert_rows, at, corrections, dictionary, source

ENTRIES = [
    {
        "name": "Arland",
        "name_words": ["arland"],
        "gwn": 1,
        "cown": 1,
        "un": 101,
        "iso2c": "NA",
        "iso3c": "ARL",
    },
    {
        "name": "Borvia",
        "name_words": ["borvia"],
        "gwn": 2,
        "cown": 2,
        "un": 102,
        "iso2c": "BO",
        "iso3c": "BOR",
    },
]
DEFAULT_FLOW = {
    "year": 2000,
    "category": 10,
    "bi_multi": 1,
    "de_recipientcode": "ARL",
    "recipient_name": "Arland",
}


def files(spark, bodies):
    rows = [
        {"file_id": i, "file_path": path, "body": body}
        for i, (path, body) in enumerate(bodies.items())
    ]
    return source(spark, "stored_files", rows, fetched_at=at("2025-01-01"))


def make_state_years(spark, gwcode, years):
    return inline_table(
        spark, [(gwcode, year) for year in years], "gwcode bigint, year int"
    )


def test_drops_reports_that_are_not_bilateral_flows(spark):
    invalid = [
        {"category": 21},
        {"bi_multi": None},
        {"de_recipientcode": "AFR_X"},
        {"de_recipientcode": None},
        {"recipient_name": "Highlands, REGIONAL"},
        {"recipient_name": None},
        {"initial_report": 5},
        {"aid_t": "E01"},
        {"purpose_code": 93018},
    ]
    valid = [
        {"activity_id": 1},
        {
            "activity_id": 2,
            "aid_t": "e01",
            "purpose_code": 93019,
            "de_recipientcode": "AX",
        },
    ]
    reports = source(spark, "aid_activities", invalid + valid, **DEFAULT_FLOW)
    assert_rows(aid.flows(reports).select("activity_id"), [(1,), (2,)])


def test_classifies_and_aggregates_flows(spark):
    cases = [
        ("C01", 21000, 151, 1.0, True, "cso_international", "high", "social"),
        ("B01", 22000, 200, 2.0, True, "cso_unspecified", "low", "economic"),
        (None, None, None, 3.0, False, None, "low", None),
        ("C01", 24000, 860, 4.0, True, None, "low", "humanitarian"),
        ("C01", 23000, 152, None, True, "cso_developing", "high", "social"),
    ]
    input_cols = ["aid_t", "channel_code", "sector_code", "usd_commitment_defl"]
    flows = aid.flows(
        source(
            spark,
            "aid_activities",
            [dict(zip(input_cols, case)) for case in cases],
            **DEFAULT_FLOW,
        )
    )
    assert_rows(
        flows.select(
            *input_cols, "cso_flow", "cso_channels", "contentious", "sector_grouping"
        ),
        cases,
    )

    recipients = aid.recipient_states(
        flows, source(spark, "states", []), dictionary(spark, ENTRIES)
    ).rows
    tidy_flows = aid.flows_tidy(flows, recipients).rows
    output_cols = [
        "gwcode",
        "total_oda",
        "prop_contentious",
        "prop_cso_int",
        "oda_cso_developing",
        "prop_cso",
    ]
    assert_rows(
        aid.aid_totals(tidy_flows).select(output_cols), [(1, 1e7, 0.1, 0.1, 0.0, 0.3)]
    )
    assert_rows(
        aid.aid_totals(tidy_flows, cso_total_counts_cso_flows=True).select("prop_cso"),
        [(0.7,)],
    )


def test_recipient_code_resolves_only_if_names_map_to_one_state(spark):
    spellings = [
        ("A", "Arland"),
        ("A", "ARLAND"),
        ("A", "Arlnd"),
        ("B", "Arland"),
        ("B", "Borvia"),
        ("C", "Tiny Isle"),
    ]
    rows = [
        {"de_recipientcode": code, "recipient_name": name} for code, name in spellings
    ]
    flows = aid.flows(source(spark, "aid_activities", rows + rows[:1], **DEFAULT_FLOW))
    states = source(
        spark,
        "states",
        [{"gwcode": 7}, {"gwcode": 7}],
        country_name="Tiny Isle",
        microstate=True,
    )
    result = aid.recipient_states(flows, states, dictionary(spark, ENTRIES))
    assert_rows(
        result.rows, [("A", 1, 3, 1, 4), ("B", None, 2, 2, 2), ("C", 7, 1, 1, 1)]
    )
    assert_rows(result.extras["conflicting_codes"].select("de_recipientcode"), [("B",)])
    assert aid.flows_tidy(flows, result.rows).rows.count() == 7


def test_spine_merges_successor_states_and_drops_excluded_states(spark):
    state_periods = [
        {"gwcode": 345, "start_date": date(2022, 12, 31), "end_date": date(2023, 6, 4)},
        {"gwcode": 340, "start_date": date(2023, 6, 5)},
        {"gwcode": 1},
        {"gwcode": 2},
        {"gwcode": 3},
        {"gwcode": 4},
        {
            "gwcode": 4,
            "start_date": date(1920, 1, 1),
            "end_date": date(1921, 1, 1),
            "microstate": True,
        },
        {"gwcode": 713},
    ]
    result = spine.panel_spine(
        source(
            spark,
            "states",
            state_periods,
            start_date=date(2024, 12, 31),
            microstate=False,
        ),
        inline_table(
            spark, [(345,), (1,), (1,), (2,), (4,), (713,), (None,)], "gwcode bigint"
        ),
        inline_table(spark, [(2,), (None,)], "gwcode bigint"),
        dictionary(spark, ENTRIES),
    )
    expected = [
        (1, 2024, 24, "NA"),
        (345, 2022, 22, None),
        (345, 2023, 23, None),
        (345, 2024, 24, None),
    ]
    assert_rows(result.rows.select("gwcode", "year", "year_c", "iso2"), expected)
    assert_rows(
        result.extras["all_states"].select("gwcode").distinct(),
        [(1,), (2,), (3,), (345,)],
    )
    assert_rows(result.extras["microstates"], [(4,)])


def test_law_scores_are_forward_filled_and_summed_into_index(spark):
    entries = [
        {"ccode": 1, "year": 2021},
        {
            "ccode": 1,
            "year": 2022,
            "q2b": 1.0,
            "q2c": 0.0,
            "q2d": -1.0,
            "q3e": 1.0,
            "q4a": 2.0,
        },
        {"ccode": 1, "year": 2023, "q3e": 2.0, "q2a": 1.0, "q2b": nan},
        {"ccode": 1, "year": 2022, "q3b": 1.0},
        {"ccode": 1, "year": None, "q3b": 1.0},
        {"ccode": 2, "year": 2023},
        {"ccode": 483, "year": 2023, "q3b": 1.0},
    ]
    raw_df = source(
        spark, "law_survey", [entry | {"row_no": i} for i, entry in enumerate(entries)]
    )
    scores = laws.law_scores(laws.survey_keys(raw_df, dictionary(spark, ENTRIES)).rows)
    index = laws.composite_index(scores, barrier_free=[(1, 2022), (9, 1990)]).rows
    expected = [
        (1, 2021, 0, 0, 0, 0, 0),
        (1, 2022, 2, 0.5, 1, 3.5, 2.5),
        (1, 2023, 2, 1, 1, 4, 3),
        (1, 2024, 2, 1, 1, 4, 3),
        (2, 2023, None, None, None, None, None),
        (2, 2024, None, None, None, None, None),
        (9, 1990, 0, 0, 0, 0, 0),
    ]
    score_cols = [
        "entry",
        "funding",
        "advocacy",
        "barriers_total",
        "barriers_total_std",
    ]
    assert_rows(index.select("gwcode", "year", *score_cols), expected)


def test_adds_latest_year_only_if_missing(spark):
    entries = [
        (1, 2023, 0.0),
        (1, 2024, 1.0),
        (2, 2020, 1.0),
        (2, 2025, 0.0),
        (3, 2026, 1.0),
    ]
    rows = [(i, *entry) for i, entry in enumerate(entries)]
    scores = laws.law_scores(
        inline_table(spark, rows, "row_no bigint, gwcode bigint, year int, q2b double")
    )
    assert_rows(scores, [*entries, (2, 2024, 1.0), (3, 2024, 0.0)])


def test_regime_class_uses_mean_score_of_first_listed_country(spark):
    scores = [
        (1, 1, 2000, 4.0),
        (1, 1, 2001, 5.0),
        (9, 1, 2001, 9.0),
        (1, 1, 1979, 9.0),
        (2, 2, 2000, 5.0),
    ]
    cols = ["country_id", "cowcode", "year", "v2x_regime_amb"]
    raw_df = source(
        spark,
        "governance",
        [dict(zip(cols, row)) for row in [*scores, (5, 55, 2000, 0.0)]],
    )
    cleaned = governance.governance_indicators(
        governance.keyed_governance(raw_df, dictionary(spark, ENTRIES))
    )
    classes = governance.regime_classes(
        inline_table(spark, [(1,), (2,), (3,)], "gwcode bigint"), cleaned.rows
    )
    assert_rows(classes.rows, [(1, 4.5, True), (2, 5.0, False), (3, None, None)])
    assert_rows(cleaned.extras["repeated_state_years"], [(1, 2001, 2)])
    assert_rows(cleaned.extras["unresolved_codes"], [(55, None, 1)])


def test_later_download_can_overwrite_indicator_with_null(spark):
    rows = [
        {
            "indicator_code": "SP.POP.TOTL",
            "obs_value": 5.0,
            "country": "Zed",
            "fetched_at": at("2024-01-01"),
        },
        {"indicator_code": "SP.POP.TOTL", "obs_value": nan},
        {"indicator_code": "SP.DYN.LE00.IN", "obs_value": 70.0, "country": "Arland"},
        {"indicator_code": "OTHER", "obs_value": 1.0, "country": "Zed", "year": 2001},
    ]
    downloads = source(
        spark,
        "indicators_long",
        rows,
        iso2c="NA",
        year=2000,
        fetched_at=at("2025-01-01"),
    )
    extract = indicators.indicator_extract(downloads).select(
        "iso2c", "country", "population", "life_expectancy", "gdp"
    )
    assert_rows(extract, [("NA", "Arland", None, 70.0, None)])


def test_substituted_state_uses_predictions_over_observed_values(spark):
    series = [
        (
            347,
            2008 + t,
            "XK",
            1.0,
            20 - 1.1 * t + 0.025 * t * t,
            60.0 if t in (12, 13) else 70 + 0.25 * t,
        )
        for t in range(16)
    ]
    measure_schema = "infant_mortality double, life_expectancy double"
    downloads = inline_table(
        spark,
        [*series, (347, 2024, "XK", 1.0, None, None), (347, 2024, "ZZ", 9.0, 9.0, 9.0)],
        f"gwcode bigint, year int, iso2c string, population double, {measure_schema}",
    )
    entries = [(347, "a", 1, 9.0), (1, "a", 9, 2.0), (1, "b", 1, 3.0)]
    workbooks = inline_table(
        spark,
        [
            (code, 2024, file, row_no, 0, "", thousands, None, None)
            for code, file, row_no, thousands in entries
        ],
        "gwcode bigint, year int, file_name string, row_no bigint, location_code bigint, location_name string, "
        f"population_thousands double, {measure_schema}",
    )
    df = demography.demography(workbooks, downloads).rows
    assert_rows(
        df.filter("year = 2024"),
        [(347, 2024, 1.0, 8.8, 74.0), (1, 2024, 2000.0, None, None)],
    )


def test_maps_gdp_of_former_states_to_successors(spark):
    header = "Country or Area,Year,Item,Value\n"
    item = "Gross Domestic Product (GDP)"
    current_price_lines = [
        f"Old Realm,2022,{item},110",
        f"Old Realm,2023,{item},999",
        f"Arland,2023,{item},150",
        f"Arland,2023,{item},151",
        "Arland,2023,Exports of goods and services,30",
        "Arland,2023,Imports of goods and services,45",
        f"Atlantis,2023,{item},1",
    ]
    bodies = {
        "gdp/current/a.csv": header + "\n".join(current_price_lines),
        "gdp/constant/a.csv": f"{header}Old Realm,2022,{item},100\nArland,2023,{item},120\nfootnote",
    }
    lookup = dictionary(
        spark,
        ENTRIES,
        ("gdp_drop", "Old Realm", None, 2023),
        ("gdp_rename", "Old Realm", "Arland"),
    )
    accounts = gdp.national_accounts(files(spark, bodies))
    cells = gdp.accounts_of_heirs(accounts.rows, lookup)
    result = gdp.real_gdp(
        cells,
        inline_table(spark, [("ARL", 1)] * 2, "iso3 string, gwcode bigint"),
        lookup,
    )
    assert_rows(result.rows, [(1, 2022, None, 125.0), (1, 2023, 0.5, 150.0)])
    assert_rows(result.extras["repeated_cells"], [(1, 2023, "current_gdp", 2)])
    assert_rows(result.extras["unresolved_areas"], [("Atlantis", 1)])
    assert_rows(
        accounts.extras["malformed_lines"], [("gdp/constant/a.csv", 4, "footnote")]
    )


def test_flags_only_internal_conflicts_with_parseable_party_codes(spark):
    conflicts = [(3, "1, 2"), (3, " 1 "), (4, "3"), (3, "4,5"), (3, None)]
    rows = [
        {"conflict_id": i, "type_of_conflict": kind, "gwno_a": codes}
        for i, (kind, codes) in enumerate(conflicts)
    ]
    result = shocks.conflict_flags(source(spark, "conflicts", rows, year=2000))
    assert_rows(result.rows, [(1, 2000, True), (2, 2000, True)])
    assert_rows(
        result.extras["unreadable_entries"].select("piece"), [("4,5",), (None,)]
    )


def test_aggregates_disasters_for_study_states_after_1980(spark):
    rows = [
        {"dis_no": "2001-1", "total_deaths": 5.0},
        {"dis_no": "2001-2", "total_deaths": nan},
        {"dis_no": "2001-3", "disaster_group": "Technological"},
        {"dis_no": "2001-4", "iso": "BOR"},
        {"dis_no": "1980-1"},
        {"dis_no": "XXXX-1"},
    ]
    disasters = source(spark, "disasters", rows, iso="ARL", disaster_group="Natural")
    study_states = inline_table(spark, [("ARL",), ("ARL",), (None,)], "iso3 string")
    result = shocks.disaster_totals(disasters, study_states, dictionary(spark, ENTRIES))
    assert_rows(result.rows, [(1, 2001, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 2)])
    assert_rows(result.extras["undated_identifiers"], [("XXXX-1", 1)])


def test_rekeys_map_features_and_preserves_geometry(spark):
    cols = ["feature_id", "iso_a3", "iso_a3_eh", "name"]
    shapes = [
        (1, "ICE", "ICE", "Ice"),
        (2, "ISL", "ISL", "Isle"),
        (3, "-99", "-99", "Isle"),
        (4, "-99", None, "Rock"),
    ]
    features = source(
        spark,
        "features",
        [dict(zip(cols, row)) for row in shapes],
        geometry_wkb=b"\x00\xff",
    )
    rules = corrections(
        spark,
        ("map_drop", "ICE"),
        ("map_code", "ISL", "ARL"),
        ("map_name", "Isle", "BOR"),
    )
    ratings_df = inline_table(
        spark,
        [("ARL", "Arland", 1.0, "Open", 5)] * 2 + [(None, "Nowhere", 1.0, "Closed", 1)],
        "iso3 string, country string, score double, rating string, rating_rank int",
    )
    df = ratings.map_ratings(
        ratings.map_features(features, rules).rows, ratings_df
    ).rows
    expected = [
        (2, "ARL", "Open"),
        (2, "ARL", "Open"),
        (3, "BOR", None),
        (4, None, None),
    ]
    assert_rows(
        df.select("feature_id", "iso3", "rating", "geometry_wkb"),
        [(*row, b"\x00\xff") for row in expected],
    )


def test_stores_each_code_list_with_its_own_schema(spark, tmp_path):
    bodies = {
        "codes/flow.kind.csv": "code,,Code\n1,a,b\nshort",
        "codes/...csv": "only header",
        "codes/deep/er.csv": "code\n1",
        "codes/about.txt": "code\n1",
    }
    code_files = code_lists.list_files(files(spark, bodies))
    cells = store_result(
        code_lists.code_lists(code_files, code_lists.list_lines(code_files)),
        "codes",
        tmp_path,
    )
    assert_rows(
        cells,
        [
            ("flow.kind", 2, *cell)
            for cell in [(1, "code", "1"), (2, None, "a"), (3, "Code", "b")]
        ],
    )
    code_list_df = read_result(spark, tmp_path, "codes", "lists/flow.kind")
    assert code_list_df.first().asDict() == {
        "code": "1",
        "column_2": "a",
        "Code_3": "b",
    }
    assert read_result(spark, tmp_path, "codes", "lists/%2E.").columns == [
        "only header"
    ]
    assert read_result(spark, tmp_path, "codes", "malformed_lines").count() == 1


def test_quarantines_invalid_reports_with_their_failed_checks(spark, tmp_path):
    code_rows = [("sector", "code", "151")] * 2 + [
        ("sector", "name", "152"),
        ("purpose", "code", "07"),
    ]
    cells = inline_table(
        spark, code_rows, "list_name string, column_name string, cell string"
    )
    rows = [
        {"sector_code": 151},
        {"sector_code": 152, "year": None},
        {"purpose_code": 7, "aid_t": "C01"},
    ]
    result = code_lists.validate_reports(
        source(spark, "aid_activities", rows, **DEFAULT_FLOW), cells
    )
    validated_df = store_result(result, "checked", tmp_path)
    assert_rows(
        code_lists.count_failures_per_donor(validated_df),
        [(None, 3, 1, 0, 1, 1, 1, 0, 2)],
    )
    quarantine = spark.read.parquet(
        f"{tmp_path}/checked/*/rows/verdict=quarantine"
    ).select("failed_tests")
    assert_rows(
        quarantine, [(["no_year", "bad_sector"],), (["bad_aid_type", "bad_purpose"],)]
    )


def test_lookback_windows_are_computed_before_year_filter(spark):
    years = make_state_years(spark, 1, range(1985, 1995)).union(
        make_state_years(spark, 345, range(2004, 2008))
    )
    flags = [(1, 1988, True), (345, 2005, True)]
    conflicts = inline_table(
        spark, flags, "gwcode bigint, year int, internal_conflict boolean"
    )
    df = panel.filter_analysis_years(
        panel.assemble_panel(years, conflicts=conflicts).rows
    )
    expected = [
        (1990, True),
        (1991, True),
        (1992, True),
        (1993, False),
        (1994, False),
        (2006, True),
        (2007, True),
    ]
    assert_rows(df.select("year", "internal_conflict_past_5"), expected)


def test_missing_aid_is_zero_filled_and_missing_population_stays_null(spark):
    schema = ", ".join(f"{name} double" for name in aid.TOTALS)
    aid_df = inline_table(
        spark,
        [(1, 2000, *[9.0] * 8), (1, 2001, *[-9.0] * 8)],
        f"gwcode bigint, year int, {schema}",
    )
    population_df = inline_table(
        spark,
        [(1, 2000, 0.0), (1, 2001, 3.0)],
        "gwcode bigint, year int, population double",
    )
    df = panel.assemble_panel(
        make_state_years(spark, 1, [2000, 2001, 2002]),
        demography=population_df,
        aid=aid_df,
    ).rows
    expected = [
        (2000, log(10), inf, -inf),
        (2001, nan, -3.0, log(3)),
        (2002, 0.0, None, None),
    ]
    assert_rows(
        df.select("year", "total_oda_log", "oda_per_capita", "population_log"), expected
    )


def test_panel_rules_override_state_name(spark):
    states = inline_table(
        spark,
        [(1, 2010, "Old Name"), (2, 2010, "Borvia")],
        "gwcode bigint, year int, country string",
    )
    df = panel.assemble_panel(states, rules=panel.PanelRules(names={1: "Arland"})).rows
    assert_rows(df.select("country"), [("Arland",), ("Borvia",)])


def test_detects_duplicate_join_keys_in_source(spark, tmp_path):
    years = make_state_years(spark, 1, [2000, 2001])
    duplicated_df = make_state_years(
        spark, 1, [2000, 2000, 2000, 1970, 1970, None, None]
    )
    duplicate_keys = panel.find_duplicate_join_keys(
        years, {"bad": duplicated_df, "good": years}
    )
    assert_rows(duplicate_keys, [("bad", 1, 2000, 3)])
    assert_rows(
        panel.compute_join_row_counts(years, duplicate_keys, ["bad", "good"]),
        [("bad", 2, 4), ("good", 2, 2)],
    )
    with pytest.raises(DataCheckError, match="expected 2 rows, found 4"):
        store_result(
            panel.assemble_panel(years, governance=duplicated_df), "panel", tmp_path
        )


def test_world_corrections_fix_law_survey_codes(spark):
    entries = [
        {"name": f"State {code}", "cown": code, "gwn": code}
        for code in (530, 531, 625, 626)
    ]
    lookup = Dictionary(
        source(spark, "crosswalk", entries), build_world_corrections(spark)
    )
    rows = [
        ("South Sudan", 525, 2012),
        ("Sudan", 626, 2012),
        ("Ethiopia", 531, 2023),
        ("Eritrea", 531, 2023),
    ]
    raw_df = source(
        spark,
        "law_survey",
        [dict(zip(["country", "ccode", "year"], row)) for row in rows],
    )
    expected = [
        ("South Sudan", 626),
        ("Sudan", 625),
        ("Ethiopia", 530),
        ("Eritrea", 531),
    ]
    assert_rows(
        laws.survey_keys(raw_df, lookup).rows.select("country", "gwcode"), expected
    )
