"""Deduplicate and pivot development indicators, which arrive as repeated downloads in long format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.categories import is_in, recode
from aidloom.functions.common import ColumnLike, as_column
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import last_per_key
from aidloom.operators.joins import semi_join
from aidloom.operators.series import Series
from aidloom.operators.trends import linear_trend, quadratic_trend
from aidloom.plans.spine import count_unmatched_values
from aidloom.storage.results import Result

# Output column name -> publisher's indicator code.
INDICATORS = {
    "gdp_percap": "NY.GDP.PCAP.PP.KD",
    "gdp": "NY.GDP.MKTP.PP.KD",
    "trade_pct_gdp": "NE.TRD.GNFS.ZS",
    "population": "SP.POP.TOTL",
    "infant_mortality": "SP.DYN.IMRT.IN",
    "life_expectancy": "SP.DYN.LE00.IN",
}
INDICATOR_YEARS = (1980, 2025)
DEMOGRAPHICS = ("population", "infant_mortality", "life_expectancy")
SERIES = ("iso2c", "indicator_code")
PLACE_DESCRIPTIONS = ("country", "region", "income")
# Overrides for attributes missing from the downloads, keyed by column and GW code.
DESCRIPTION_PATCHES = {
    "region": {343: "Europe & Central Asia"},
    "income": {343: "Upper middle income"},
}

TREND_START = 2008
UNPUBLISHED_YEAR = 2024
PANDEMIC_YEARS = (2020, 2021)


def get_latest_values(downloads: DataFrame) -> DataFrame:
    """Return the latest ``obs_value`` for each series and year, even if it is null (withdrawn)."""
    values = downloads.select(*SERIES, "year", "obs_value", "fetched_at")
    return last_per_key(values, [*SERIES, "year"], ["fetched_at"]).drop("fetched_at")


def indicator_extract(
    downloads: DataFrame,
    indicators: Mapping[str, str] = INDICATORS,
    years: tuple[int, int] = INDICATOR_YEARS,
) -> DataFrame:
    """Pivot to one row per location and year, with its attributes and each selected indicator's latest value.

    Deduplication and pivoting happen in a single aggregation, so the values are shuffled only once.
    """
    filtered = downloads.filter(
        is_in("indicator_code", indicators.values()) & F.col("year").between(*years)
    )
    agg_exprs = []
    for name, code in indicators.items():
        fetched_at = F.when(F.col("indicator_code") == code, F.col("fetched_at"))
        agg_exprs.append(F.max_by("obs_value", fetched_at).alias(name))
        agg_exprs.append(
            F.max_by(F.struct(*PLACE_DESCRIPTIONS), fetched_at).alias(f"_about_{name}")
        )
    attributes = (
        F.array_max(F.array(*(f"_about_{name}.{field}" for name in indicators))).alias(
            field
        )
        for field in PLACE_DESCRIPTIONS
    )
    return (
        filtered.groupBy("iso2c", "year")
        .agg(*agg_exprs)
        .select("iso2c", "year", *attributes, *indicators)
    )


def development_indicators(
    extract: DataFrame,
    spine: DataFrame,
    places: Dictionary,
    patches: Mapping[str, Mapping[int, str]] = DESCRIPTION_PATCHES,
) -> Result:
    """Return the demographic indicators for the study's states, keyed by ``gwcode``."""
    in_scope = semi_join(extract, spine, {"iso2c": "iso2"}, match_nulls=False)
    keyed = places.by_code(in_scope, "iso2c", "iso2c", {"gwn": "gwcode"})
    # With a null gwcode it is unknown whether a patch applies, so the attribute is set to null too.
    patched_columns = {
        name: F.when(F.col("gwcode").isNotNull(), recode("gwcode", patch, F.col(name)))
        for name, patch in patches.items()
    }
    rows = keyed.withColumns(patched_columns)
    rows = rows.select(
        "iso2c", "country", "gwcode", "year", "region", "income", *DEMOGRAPHICS
    )
    return Result(
        rows,
        {"unresolved_codes": lambda stored: count_unmatched_values(stored, "iso2c")},
    )


def mortality_trend(
    value: ColumnLike, along: Series | None = None, origin: int = UNPUBLISHED_YEAR
) -> Column:
    """Fit a quadratic trend to infant mortality, because its decline flattens out."""
    return quadratic_trend(value, "year", origin, along)


def longevity_trend(
    value: ColumnLike, along: Series | None = None, origin: int = UNPUBLISHED_YEAR
) -> Column:
    """Fit a linear trend to life expectancy, excluding the dip in the pandemic years."""
    return linear_trend(
        F.when(~is_in("year", PANDEMIC_YEARS), as_column(value)), "year", origin, along
    )
