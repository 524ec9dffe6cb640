"""Compute real GDP and trade openness by state and year from CSV exports of national accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.categories import first_match, is_in, recode
from aidloom.functions.numeric import ratio
from aidloom.functions.text import starts_with_any, to_integer, to_number
from aidloom.operators.checks import require_count
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.joins import join_lookup
from aidloom.operators.reshape import to_long
from aidloom.operators.series import Series
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.sources.csv_text import count_data_lines, parse_csv_lines, malformed_lines
from aidloom.sources.downloads import get_latest_downloads
from aidloom.storage.results import Result
from aidloom.storage.scratch import materialize

PRICE_BASES = {"gdp/constant/": "Constant", "gdp/current/": "Current"}
TITLES = {"area": "Country or Area", "year": "Year", "item": "Item", "amount": "Value"}
# National accounts items used in the study, mapped to their short names.
ITEMS = {
    "Gross Domestic Product (GDP)": "gdp",
    "Exports of goods and services": "exports",
    "Imports of goods and services": "imports",
}
CELLS = tuple(
    f"{basis.lower()}_{item}"
    for basis in PRICE_BASES.values()
    for item in ITEMS.values()
)
# Base year of the prices in which aid is reported.
PRICE_YEAR = 2023


def national_accounts(stored_files: DataFrame) -> Result:
    """Parse the latest constant- and current-price exports into one typed table, quarantining malformed lines."""
    is_export = starts_with_any("file_path", *PRICE_BASES) & F.col(
        "file_path"
    ).endswith(".csv")
    exports = get_latest_downloads(stored_files.filter(is_export))
    basis = first_match(
        (F.col("file_path").startswith(folder), name)
        for folder, name in PRICE_BASES.items()
    )
    # Materialize to avoid reparsing the text each time the accounts are read.
    lines = materialize(
        parse_csv_lines(exports, TITLES).select(
            "file_path",
            "line_no",
            basis.alias("price_basis"),
            "area",
            to_integer("year", "int").alias("year"),
            "item",
            to_number("amount").alias("amount"),
            "well_formed",
            F.when(~F.col("well_formed"), F.col("line")).alias("line"),
        )
    )

    def check_line_count(stored: Result) -> None:
        stored_lines = stored.rows.select("line_no").union(
            stored.extras["malformed_lines"].select("line_no")
        )
        require_count(
            stored_lines.count(),
            count_data_lines(exports),
            "parsed and quarantined lines",
        )

    valid_rows = lines.filter("well_formed").drop("well_formed", "line")
    return Result(
        valid_rows, {"malformed_lines": malformed_lines(lines)}, check_line_count
    )


def filter_study_items(accounts: DataFrame) -> DataFrame:
    """Filter to the study's items and non-null years, and add the pivot key ``cell`` (price basis and item)."""
    cell = F.concat_ws("_", F.lower("price_basis"), recode("item", ITEMS))
    return accounts.filter(F.col("year").isNotNull() & is_in("item", ITEMS)).withColumn(
        "cell", cell
    )


def accounts_of_heirs(accounts: DataFrame, places: Dictionary) -> DataFrame:
    """Pivot items by file, area and year, then drop former states' excluded years and map them to successors."""
    filtered = places.corrections.drop(
        _aggregate_cells_per_file(accounts), "gdp_drop", "area", period="year"
    )
    return materialize(places.corrections.replace(filtered, "gdp_rename", "area"))


def real_gdp(
    cells: DataFrame, spine: DataFrame, places: Dictionary, price_year: int = PRICE_YEAR
) -> Result:
    """Compute GDP in ``price_year`` prices and trade as a fraction of GDP from ``accounts_of_heirs`` output.

    If several lines map to the same state, year and cell, the first in file order is used, even if its amount
    is null.
    """
    line_counts = [F.col(f"{cell}_count") for cell in CELLS]
    areas = cells.groupBy("area").agg(F.sum(sum(line_counts)).alias("n_rows"))
    areas = places.resolve_names(areas, "area", {"iso3c": "iso3"})
    areas = materialize(
        join_lookup(areas, spine.select("iso3", "gwcode").distinct(), ["iso3"])
    )

    grouped = join_lookup(
        cells, areas.select("area", "gwcode").dropna(), ["area"], "inner"
    ).groupBy(*STATE_YEAR_KEY)
    n_lines = F.struct(
        *(F.sum(count).alias(cell) for cell, count in zip(CELLS, line_counts))
    )
    aggregated = grouped.agg(
        *(_first_amount(cell).alias(cell) for cell in CELLS), n_lines.alias("n_lines")
    )
    rows = aggregated.select(
        *STATE_YEAR_KEY,
        ratio(F.col("current_imports") + F.col("current_exports"), "current_gdp").alias(
            "un_trade_pct_gdp"
        ),
        Series(["gwcode"])
        .in_prices_of("current_gdp", "constant_gdp", price_year)
        .alias("un_gdp"),
    )
    counts = aggregated.select(*STATE_YEAR_KEY, "n_lines.*")
    reports = {
        "unresolved_areas": areas.filter(F.col("iso3").isNull()).select(
            "area", "n_rows"
        ),
        "repeated_cells": to_long(
            counts, STATE_YEAR_KEY, CELLS, "cell", "n_rows"
        ).filter(F.col("n_rows") > 1),
    }
    return Result(rows, reports)


def _aggregate_cells_per_file(accounts: DataFrame) -> DataFrame:
    """Compute each cell's first amount, first line number and line count by file, area and year."""
    agg_exprs = []
    for cell in CELLS:
        line_no = F.when(F.col("cell") == cell, F.col("line_no"))
        agg_exprs += [
            F.min_by("amount", line_no).alias(cell),
            F.min(line_no).alias(f"{cell}_line"),
            F.count(line_no).alias(f"{cell}_count"),
        ]
    return (
        filter_study_items(accounts)
        .groupBy("file_path", "area", "year")
        .agg(*agg_exprs)
    )


def _first_amount(cell: str) -> Column:
    line_no = F.col(f"{cell}_line")
    return F.min_by(cell, F.when(line_no.isNotNull(), F.struct("file_path", line_no)))
