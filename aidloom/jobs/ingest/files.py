"""Jobs that parse raw downloads and exports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.operators.ordering import sort_with_position
from aidloom.operators.reshape import REPEATED_CELLS, to_wide
from aidloom.plans.gdp import CELLS, filter_study_items
from aidloom.plans.shocks import explode_conflict_parties
from aidloom.plans.study import Study
from aidloom.sources.tables import read_source
from aidloom.storage.results import Result, store_result


def national_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the national accounts CSV exports into one table, quarantining malformed lines."""
    return Study(spark, data_dir).store("national_accounts", out_dir)


def accounts_by_area(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Pivot GDP, exports and imports at both price bases by area and year, counting duplicate cells.

    Duplicate cells are set to null. In strict mode, a duplicate raises an error that identifies the cell.
    """
    long_df = filter_study_items(Study(spark, data_dir)["national_accounts"]).dropna(
        subset=["area"]
    )
    wide_df = to_wide(long_df, ["area", "year"], "cell", "amount", CELLS, strict)
    return wide_df.withColumn(REPEATED_CELLS, F.size(REPEATED_CELLS))


def population_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each population workbook's estimates sheet into typed rows, reporting workbooks with invalid headers."""
    return Study(spark, data_dir).store("population_estimates", out_dir)


def rating_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the ratings table from current and historical page snapshots, reporting pages that lack it."""
    return Study(spark, data_dir).store("rating_rows", out_dir)


def indicator_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current values of six development indicators per place and year, one column per indicator."""
    return Study(spark, data_dir)["indicator_extract"]


def parties_to_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the state lists for both sides of each conflict-year into one row per entry."""
    conflicts = read_source(spark, data_dir, "conflicts")
    return explode_conflict_parties(
        conflicts.select("conflict_id", "year", "gwno_a", "gwno_b").distinct()
    )


def sorted_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all aid reports with row numbers, globally sorted by recipient and year across the output files."""
    sort_cols = ["de_recipientcode", "year", "activity_id", "reported_at"]
    reports = read_source(spark, data_dir, "aid_activities").select(sort_cols)
    sorted_df = sort_with_position(reports, sort_cols, "sort_position", as_files=True)
    return store_result(Result(sorted_df), "sorted_reports", out_dir)
