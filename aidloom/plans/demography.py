"""Extract population, infant mortality and life expectancy by state and year from the population workbooks."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.categories import is_in, recode
from aidloom.functions.numeric import THOUSAND
from aidloom.functions.text import to_integer, to_number, trim_to_null
from aidloom.operators.checks import find_duplicate_keys
from aidloom.operators.columns import stack
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import first_per_key
from aidloom.operators.joins import semi_join
from aidloom.operators.series import Series
from aidloom.operators.trends import with_prediction
from aidloom.plans.indicators import (
    DEMOGRAPHICS,
    INDICATORS,
    TREND_START,
    UNPUBLISHED_YEAR,
    indicator_extract,
    longevity_trend,
    mortality_trend,
)
from aidloom.plans.spine import STATE_YEAR_KEY, count_unmatched_values
from aidloom.sources.sheets import CellRange, header_problems, read_range
from aidloom.storage.results import Result
from aidloom.storage.scratch import materialize

ESTIMATES = CellRange.of("Estimates!A17:AV22000")
# Output column name -> workbook header.
TITLES = {
    "location_name": "Region, subregion, country or area *",
    "location_code": "Location code",
    "year": "Year",
    "population_thousands": "Total Population, as of 1 July (thousands)",
    "infant_mortality": "Infant Mortality Rate (infant deaths per 1,000 live births)",
    "life_expectancy": "Life Expectancy at Birth, both sexes (years)",
}
# GW codes of states missing from the workbooks, which fall back to the development indicators.
SUBSTITUTED_STATES = (347,)


def population_estimates(sheet_rows: DataFrame, area: CellRange = ESTIMATES) -> Result:
    """Parse the estimates sheet of every workbook into typed rows."""
    rows = read_range(sheet_rows, area, TITLES).withColumns(
        {
            "location_name": trim_to_null("location_name"),
            "location_code": to_integer("location_code"),
            "year": to_integer("year", "int"),
            "population_thousands": to_number("population_thousands"),
            "infant_mortality": to_number("infant_mortality"),
            "life_expectancy": to_number("life_expectancy"),
        }
    )
    return Result(rows, {"header_problems": header_problems(sheet_rows, area, TITLES)})


def keyed_estimates(
    estimates: DataFrame, spine: DataFrame, places: Dictionary
) -> DataFrame:
    """Filter to the study's states and non-null years, and add ``gwcode``, which may be null or duplicated."""
    in_scope = semi_join(
        estimates.dropna(subset=["year"]),
        spine,
        {"location_code": "un"},
        match_nulls=False,
    )
    # Materialize so that the cells are parsed only once for the table and its reports.
    return materialize(
        places.by_code(in_scope, "location_code", "un", {"gwn": "gwcode"})
    )


def from_sources(
    keyed: DataFrame,
    downloads: DataFrame,
    spine: DataFrame,
    places: Dictionary,
    substituted: Collection[int] = SUBSTITUTED_STATES,
    **options,
) -> Result:
    """Run ``demography``, reading only the substituted states' three demographic series from ``downloads``."""
    codes = places.by_code(
        spine.select("iso2").dropna(), "iso2", "iso2c", {"gwn": "gwcode"}
    )
    # Collect the substituted states' codes (one row per spine year) to push the filter down to the scan.
    iso2_to_gwcode = dict(codes.filter(is_in("gwcode", substituted)).collect())
    indicator_codes = {name: INDICATORS[name] for name in DEMOGRAPHICS}
    extract = indicator_extract(
        downloads.filter(is_in("iso2c", iso2_to_gwcode)), indicator_codes
    )
    substitutes = extract.withColumn(
        "gwcode", recode("iso2c", iso2_to_gwcode, F.lit(None)).cast("bigint")
    )
    return demography(keyed, substitutes, substituted, **options)


def demography(
    keyed: DataFrame,
    indicators: DataFrame,
    substituted: Collection[int] = SUBSTITUTED_STATES,
    substitute_from: int = TREND_START,
    predicted_year: int = UNPUBLISHED_YEAR,
) -> Result:
    """Return one row per state-year, using indicators for substituted states and otherwise the first workbook row."""
    resolved = keyed.filter(F.col("gwcode").isNotNull())
    estimates = resolved.withColumn(
        "population", F.col("population_thousands") * THOUSAND
    )
    substitutes = indicators.filter(
        is_in("gwcode", substituted) & (F.col("year") >= substitute_from)
    )
    candidates = stack(
        _with_predictions(substitutes, predicted_year).withColumn(
            "from_workbook", F.lit(False)
        ),
        estimates.select(
            *STATE_YEAR_KEY,
            *DEMOGRAPHICS,
            F.lit(True).alias("from_workbook"),
            "file_name",
            "row_no",
        ),
    )
    deduplicated = first_per_key(
        candidates, STATE_YEAR_KEY, ["from_workbook", "file_name", "row_no"]
    )
    reports = {
        "unresolved_codes": count_unmatched_values(
            keyed, "location_code", "location_name"
        ),
        "repeated_state_years": find_duplicate_keys(resolved, STATE_YEAR_KEY),
    }
    return Result(deduplicated.select(*STATE_YEAR_KEY, *DEMOGRAPHICS), reports)


def _with_predictions(indicators: DataFrame, year: int) -> DataFrame:
    series = first_per_key(
        indicators.select(*STATE_YEAR_KEY, "iso2c", *DEMOGRAPHICS),
        STATE_YEAR_KEY,
        ["iso2c"],
    )
    trends = {"infant_mortality": mortality_trend, "life_expectancy": longevity_trend}
    predictions = {
        name: trend(name, Series(["gwcode"]), year)["level"]
        for name, trend in trends.items()
    }
    updates = {
        name: with_prediction(name, level, "year", year, overwrite=True)
        for name, level in predictions.items()
    }
    return series.withColumns(updates).drop("iso2c")
