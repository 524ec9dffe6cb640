"""Test panel construction, reshaping and time series operators."""

import random
from collections import Counter
from datetime import date, timedelta
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from aidloom.errors import DataCheckError
from aidloom.operators import columns, grouping, periods, reshape, trends
from aidloom.operators.checks import require_unique
from aidloom.operators.series import Series
from aidloom.sources.tables import inline_table
from tests.support import assert_rows

SERIES = Series(["id"])


def make_series_df(spark, rows):
    return inline_table(spark, rows, "id int, year int, x double").repartition(3)


def test_days_per_year_match_brute_force_count(spark):
    rng = random.Random(3)
    starts = [date(1997, 1, 1) + timedelta(rng.randrange(3000)) for _ in range(40)]
    intervals = [
        (rng.randrange(8), start, start + timedelta(rng.randrange(-50, 600)))
        for start in starts
    ]
    intervals += [
        (8, date(1999, 12, 31), date(2001, 1, 1)),
        (9, date(2003, 6, 1), None),
        (10, date(2030, 1, 1), None),
    ]
    days = {
        (key, start + timedelta(offset))
        for key, start, end in intervals
        for offset in range(((end or date(2010, 1, 1)) - start).days + 1)
    }
    counts = Counter((key, day.year) for key, day in days if 1999 <= day.year <= 2004)
    df = inline_table(spark, intervals, "id int, start date, end date")
    expected = [
        (key, year, n, n == 365 + (year % 4 == 0)) for (key, year), n in counts.items()
    ]
    assert_rows(
        periods.count_days_per_year(df, ["id"], "start", "end", 1999, 2004), expected
    )


def test_consecutive_periods_form_runs(spark):
    df = inline_table(
        spark,
        [(1, 1990), (1, 1991), (1, 1993), (1, 2000), (1, 2001), (2, 1992)],
        "id int, year int",
    )
    expected = [
        (1, 1990, 1991, 2, None),
        (1, 1993, 1993, 1, 1),
        (1, 2000, 2001, 2, 6),
        (2, 1992, 1992, 1, None),
    ]
    assert_rows(periods.find_consecutive_runs(df, ["id"], "year"), expected)


def test_shifts_are_year_based_and_rolling_windows_are_row_based(spark):
    df = make_series_df(
        spark, [(1, 2000, 1.0), (1, 2001, 2.0), (1, 2003, 4.0), (2, 2002, 8.0)]
    )
    result_df = df.select(
        "year",
        SERIES.shifted("x", -1),
        SERIES.shifted("x", -2),
        SERIES.rolling("x", F.sum, 2),
    )
    expected = [
        (2000, None, None, 1.0),
        (2001, 1.0, None, 3.0),
        (2003, None, 2.0, 6.0),
        (2002, None, None, 8.0),
    ]
    assert_rows(result_df, expected)


def test_completed_series_match_reference_forward_fill(spark):
    rng = random.Random(4)
    years = {
        key: rng.sample(range(1995, 2012), rng.randrange(1, 6)) for key in range(25)
    }
    rows = [
        (key, year, rng.choice([None, rng.random()]))
        for key in years
        for year in years[key]
    ]

    def get_last_observation(key, year):
        observations = [
            (y, x) for k, y, x in rows if k == key and y <= year and x is not None
        ]
        return max(observations, default=(None, None))[::-1]

    expected = [
        (key, year, *get_last_observation(key, year))
        for key in years
        for year in range(2000, 2006)
    ]
    assert_rows(
        SERIES.completed(make_series_df(spark, rows), "x", "since", 2000, 2005),
        expected,
    )


def test_prices_are_restated_in_the_base_year(spark):
    rows = [(1, 2022, 110.0, 100.0), (1, 2023, 150.0, 120.0), (2, 2022, 1.0, 1.0)]
    df = inline_table(spark, rows, "id int, year int, current double, constant double")
    rebased_df = df.select(
        "id", "year", SERIES.in_prices_of("current", "constant", 2023)
    )
    assert_rows(rebased_df, [(1, 2022, 125.0), (1, 2023, 150.0), (2, 2022, None)])


def test_trends_match_numpy_polyfit(spark):
    rng = random.Random(5)
    points = {
        n: [(year, rng.uniform(0, 90)) for year in rng.sample(range(2008, 2026), n)]
        for n in range(9)
    }
    rows = [
        (n, year, x)
        for n, series in points.items()
        for year, x in [*series, (1990, None)]
    ]
    fits_df = (
        make_series_df(spark, rows)
        .groupBy("id")
        .agg(
            trends.linear_trend("x", "year", 2024).alias("line"),
            trends.quadratic_trend("x", "year", 2024).alias("curve"),
        )
    )

    def polyfit(series, degree):
        if len(series) <= degree:
            return [len(series), *[None] * (degree + 1)]
        years, values = np.array(series).T
        return [len(series), *np.polyfit(years - 2024, values, degree)[::-1].tolist()]

    expected = [
        (n, *polyfit(series, 1), *polyfit(series, 2)) for n, series in points.items()
    ]
    assert_rows(fits_df.select("id", "line.*", "curve.*"), expected, tolerance=1e-8)


def test_mean_imputation_fills_only_selected_groups(spark):
    df = make_series_df(
        spark,
        [
            (1, 1, None),
            (1, 2, 0.4),
            (1, 3, 0.6),
            (2, 1, None),
            (2, 2, 0.2),
            (3, 1, None),
        ],
    )
    filled_df = trends.fill_with_group_mean(
        df, ["id"], ["x"], only=F.col("id") != 2, count_as="n"
    )
    expected = [
        (1, 1, 0.5, 1),
        (1, 2, 0.4, 0),
        (1, 3, 0.6, 0),
        (2, 1, None, 0),
        (2, 2, 0.2, 0),
        (3, 1, None, 0),
    ]
    assert_rows(filled_df, expected)


@pytest.mark.parametrize("order", [["year"], ["year", "id"]])
def test_deduplication_keeps_entire_row_including_nulls(spark, order):
    df = make_series_df(
        spark, [(1, 1, None), (1, 2, 5.0), (1, 2, 5.0), (None, 1, 7.0), (None, 3, None)]
    )
    assert_rows(
        grouping.first_per_key(df, ["id"], order), [(1, 1, None), (None, 1, 7.0)]
    )
    assert_rows(
        grouping.last_per_key(df, ["id"], order), [(1, 2, 5.0), (None, 3, None)]
    )


def test_scaling_by_zero_maximum_returns_nan(spark):
    df = inline_table(
        spark, [(1.0, 0.0), (4.0, 0.0), (None, None)], "a double, b double"
    )
    assert_rows(
        grouping.scale_by_max(df, ["a", "b"]).drop("a", "b"),
        [(0.25, nan), (1.0, nan), (None, None)],
    )


def test_unpivot_and_pivot_round_trip(spark):
    rows = [(1, 1.0, None), (2, None, None), (None, 3.0, 4.0)]
    long_df = reshape.to_long(
        inline_table(spark, rows, "id int, a double, b double"),
        ["id"],
        ["a", "b"],
        "name",
        "x",
    )
    assert long_df.count() == 6
    assert_rows(
        reshape.to_wide(long_df, ["id"], "name", "x", ["a", "b"], strict=True),
        [(*row, []) for row in rows],
    )


def test_pivot_reports_duplicate_cells_without_summing_them(spark):
    long_df = inline_table(
        spark,
        [(1, "a", 2.0), (1, "a", 2.0), (1, "b", 3.0)],
        "id int, name string, x double",
    )
    assert_rows(
        reshape.to_wide(long_df, ["id"], "name", "x", ["a", "b", "c"]),
        [(1, None, 3.0, None, ["a"])],
    )
    with pytest.raises(DataCheckError, match=r"'id': 1, 'repeated_cells': \['a'\]"):
        reshape.to_wide(long_df, ["id"], "name", "x", ["a", "b"], strict=True)


def test_explode_list_preserves_empty_elements_and_null_lists(spark):
    df = inline_table(
        spark, [(1, "a. b. "), (2, ""), (3, None), (4, "ab c")], "id int, list string"
    )
    expected = [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 3, ""),
        (2, 1, ""),
        (3, 1, None),
        (4, 1, "ab c"),
    ]
    assert_rows(reshape.explode_list(df, "list", ". "), expected)


def test_columns_with_special_characters_can_be_mapped_and_renamed(spark):
    df = inline_table(spark, [(1, 2)], "`No. Injured` int, other int")
    doubled_df = columns.map_columns(
        df, columns.match_columns(df, "No.*"), lambda value: value * 2, "_twice"
    )
    assert columns.select_as(
        doubled_df, {"No. Injured_twice": "n"}
    ).first().asDict() == {"n": 2}


def test_uniqueness_check_reports_duplicate_key(spark):
    with pytest.raises(DataCheckError, match="'id': 7, 'year': 1, 'n_rows': 2"):
        require_unique(
            make_series_df(spark, [(7, 1, 0.0), (7, 1, 1.0), (7, 2, 0.0)]),
            ["id", "year"],
        )
