"""Parse the code lists of the aid reporting standard and validate reports against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.text import to_integer
from aidloom.operators.checks import require_count
from aidloom.operators.grouping import first_per_key, summarize
from aidloom.operators.joins import floor_join, join_lookup
from aidloom.plans.aid import commitment
from aidloom.sources.csv_dialect import DEFAULT_DIALECT
from aidloom.sources.csv_text import parse_csv_headers, parse_csv_lines, malformed_lines
from aidloom.sources.downloads import get_latest_downloads
from aidloom.sources.headers import column_names
from aidloom.storage.files import encode_path_segment, write_table
from aidloom.storage.results import Result
from aidloom.storage.scratch import materialize, new_scratch_path

LISTS_FOLDER = "codes/"
_LIST_PATH = rf"\A{LISTS_FOLDER}([^/]+)\.csv\z"

# Validation checks for coded columns: check name -> (report column, code list of allowed values).
CODE_TESTS = {
    "bad_aid_type": ("aid_t", "aid_type"),
    "bad_sector": ("sector_code", "sector"),
    "bad_purpose": ("purpose_code", "purpose"),
    "bad_channel": ("channel_code", "channel"),
}
TESTS = ("no_year", "no_recipient", *CODE_TESTS)
# Numeric code lists, mapped to the report column that each describes.
NUMBERED_LISTS = {
    "sector": "sector_code",
    "purpose": "purpose_code",
    "channel": "channel_code",
}


def list_files(stored_files: DataFrame) -> DataFrame:
    """Return the latest download of each ``codes/NAME.csv``."""
    path = F.col("file_path")
    # The prefix filter is pushed down to the Parquet scan; the regex cannot be.
    return get_latest_downloads(
        stored_files.filter(path.startswith(LISTS_FOLDER) & path.rlike(_LIST_PATH))
    )


def list_lines(files: DataFrame) -> DataFrame:
    """Parse each code list line into a ``cells`` array and persist the result, partitioned by list."""
    new_columns = {
        "cells": DEFAULT_DIALECT.values("fields"),
        "list_key": F.xxhash64("file_path"),
    }
    lines = parse_csv_lines(files).withColumns(new_columns)
    return write_table(
        lines.drop("fields"),
        new_scratch_path(files.sparkSession),
        "list_key",
        rebalance=False,
    )


def explode_code_lists(lines: DataFrame) -> DataFrame:
    """Explode well-formed lines to one row per field, so that lists with different headers share a schema."""
    cells = lines.filter("well_formed").select(
        "*", F.posexplode("cells").alias("offset", "cell")
    )
    return cells.select(
        F.regexp_extract("file_path", _LIST_PATH, 1).alias("list_name"),
        "line_no",
        (F.col("offset") + 1).alias("column_no"),
        F.get("header", "offset").alias("column_name"),
        "cell",
    )


def code_lists(files: DataFrame, lines: DataFrame) -> Result:
    """Return all code lists in long format, plus each list in wide format as a ``lists/NAME`` extra."""
    extras = {"malformed_lines": malformed_lines(lines)}
    # Each list needs its own schema, so collect the headers, and nothing else, to the driver.
    for path, header in parse_csv_headers(files).collect():
        list_name = path.removeprefix(LISTS_FOLDER).removesuffix(".csv")
        columns = (
            F.get("cells", index).alias(name)
            for index, name in enumerate(column_names(header))
        )
        file_lines = lines.filter(
            (F.col("list_key") == F.xxhash64(F.lit(path)))
            & (F.col("file_path") == path)
        )
        extras[f"lists/{encode_path_segment(list_name)}"] = file_lines.filter(
            "well_formed"
        ).select(*columns)
    return Result(explode_code_lists(lines), extras)


def with_test_results(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """Add a boolean column for each check in ``TESTS``, true where the aid report fails that check."""
    codes = cells.filter(F.col("column_name") == "code")
    failure_flags = {
        "no_year": F.col("year").isNull(),
        "no_recipient": F.col("de_recipientcode").isNull()
        | F.col("recipient_name").isNull(),
    }
    joined = reports
    for check, (column, list_name) in CODE_TESTS.items():
        valid_codes = (
            codes.filter(F.col("list_name") == list_name).select("cell").distinct()
        )
        joined = joined.withColumn("_code", F.col(column).cast("string"))
        joined = join_lookup(
            joined,
            valid_codes.withColumn(f"_in_{list_name}", F.lit(True)),
            {"_code": "cell"},
        )
        failure_flags[check] = (
            F.col(column).isNotNull() & F.col(f"_in_{list_name}").isNull()
        )
    return joined.withColumns(failure_flags).select(*reports.columns, *TESTS)


def validate_reports(reports: DataFrame, cells: DataFrame) -> Result:
    """Every report with its ``failed_tests``, in the partitions ``verdict=accepted`` and ``verdict=quarantine``.

    Both are written in the same single pass over the reports.
    """
    reasons = F.array_compact(
        F.array(*(F.when(F.col(check), check) for check in TESTS))
    )
    verdict = F.when(F.greatest(*TESTS), "quarantine").otherwise("accepted")
    rows = (
        with_test_results(reports, cells)
        .withColumns({"failed_tests": reasons, "verdict": verdict})
        .drop(*TESTS)
    )

    def check_row_count(stored: Result) -> None:
        require_count(
            stored.rows.count(), reports.count(), "quarantined and accepted reports"
        )

    return Result(rows, check=check_row_count, partition_by="verdict", rebalance=False)


def count_failures_per_donor(validated_reports: DataFrame) -> DataFrame:
    """Count reports, failures per check and failed reports by donor, from stored ``validate_reports`` output."""
    return validated_reports.groupBy("de_donorcode").agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(F.array_contains("failed_tests", check)).alias(check)
            for check in TESTS
        ),
        F.count_if(F.col("verdict") == "quarantine").alias("n_failed"),
    )


def build_code_bands(cells: DataFrame) -> DataFrame:
    """Return each list's distinct integer codes as ``lower_bound``, with the first occurrence's ``band_name``."""
    aliases = {"code": "code", "name": "band_name"}
    positions = {
        name: F.when(F.col("column_name") == header, F.col("column_no"))
        for header, name in aliases.items()
    }
    first_cells = (
        F.min_by("cell", position).alias(name) for name, position in positions.items()
    )
    lines = (
        cells.groupBy("list_name", "line_no")
        .agg(*first_cells)
        .withColumn("lower_bound", to_integer("code"))
    )
    bands = first_per_key(
        lines.dropna(subset=["lower_bound"]), ["list_name", "lower_bound"], ["line_no"]
    )
    return bands.drop("code", "line_no")


def totals_by_band(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """Aggregate report counts and dollar commitments by numeric code list, year and band.

    A report's band is the greatest listed code less than or equal to its own, or null if its code is null or
    below all listed codes. ``n_unlisted`` counts the reports whose code has no exact match. The reports are
    scanned once and pre-aggregated by code before the join.
    """
    codes = F.map_from_arrays(
        F.lit(list(NUMBERED_LISTS)),
        F.array(*NUMBERED_LISTS.values()).cast("array<bigint>"),
    )
    exploded = reports.select(
        "year",
        commitment().alias("commitment"),
        F.explode(codes).alias("list_name", "code"),
    )
    totals = summarize(
        exploded,
        ["list_name", "code", "year"],
        ["commitment"],
        F.sum,
        count_as="n_rows",
    )
    banded = floor_join(
        materialize(totals),
        materialize(build_code_bands(cells)),
        "code",
        "lower_bound",
        ["list_name"],
    )
    is_unlisted = F.col("code").isNotNull() & ~F.col("code").eqNullSafe(
        F.col("lower_bound")
    )
    return banded.groupBy("list_name", "lower_bound", "year", "band_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(is_unlisted, F.col("n_rows")).otherwise(0)).alias("n_unlisted"),
        sum_known("commitment").alias("commitment"),
    )
