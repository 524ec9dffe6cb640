"""Readers for cell ranges of workbooks ingested as ``(file_name, sheet, row_no, cells)`` rows."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.text import trim
from aidloom.operators.joins import join_lookup
from aidloom.sources.headers import cell_at, header_positions


@dataclass(frozen=True)
class CellRange:
    """A rectangular cell range in one sheet, with 1-based indices and the header in its first row."""

    sheet: str
    first_column: int
    header_row: int
    last_column: int
    last_row: int

    @classmethod
    def of(cls, address: str) -> CellRange:
        """The range with an address such as ``Estimates!A17:AV22000``."""
        match = re.fullmatch(r"(.+)!([A-Z]+)([0-9]+):([A-Z]+)([0-9]+)", address)
        if not match:
            raise ValueError(f"not a cell range: {address!r}")
        sheet, left, top, right, bottom = match.groups()
        return cls(
            sheet, _column_number(left), int(top), _column_number(right), int(bottom)
        )


def read_range(
    sheet_rows: DataFrame, cell_range: CellRange, column_headers: Mapping[str, str]
) -> DataFrame:
    """Read the range's data rows from every workbook, with one string column per entry in ``column_headers``.

    Columns are resolved against each workbook's own header. Workbooks without a header row produce no rows.
    """
    data_rows = _slice_range(
        sheet_rows, cell_range, cell_range.header_row + 1, cell_range.last_row
    )
    with_positions = join_lookup(
        data_rows,
        _read_header_positions(sheet_rows, cell_range, column_headers),
        ["file_name"],
        "inner",
    )
    cells = (
        cell_at("cells", F.col("positions")[name]).alias(name)
        for name in column_headers
    )
    return with_positions.select("file_name", "row_no", *cells)


def header_problems(
    sheet_rows: DataFrame, cell_range: CellRange, column_headers: Mapping[str, str]
) -> DataFrame:
    """Return workbooks missing the header row (``has_header``) or any expected header names (``missing_titles``)."""
    workbooks = sheet_rows.select("file_name").distinct()
    positions = F.col("positions")
    missing = [
        F.when(positions.isNull() | (positions[name] == 0), header_name)
        for name, header_name in column_headers.items()
    ]
    return (
        workbooks.join(
            _read_header_positions(sheet_rows, cell_range, column_headers),
            "file_name",
            "left",
        )
        .select(
            "file_name",
            positions.isNotNull().alias("has_header"),
            F.array_compact(F.array(*missing)).alias("missing_titles"),
        )
        .filter(F.size("missing_titles") > 0)
    )


def _read_header_positions(
    sheet_rows: DataFrame, cell_range: CellRange, column_headers: Mapping[str, str]
) -> DataFrame:
    rows = _slice_range(
        sheet_rows, cell_range, cell_range.header_row, cell_range.header_row
    )
    return rows.select(
        "file_name",
        header_positions(F.transform("cells", trim), column_headers).alias("positions"),
    )


def _slice_range(
    sheet_rows: DataFrame, cell_range: CellRange, first_row: int, last_row: int
) -> DataFrame:
    rows = sheet_rows.filter(
        (F.col("sheet") == cell_range.sheet)
        & F.col("row_no").between(first_row, last_row)
    )
    width = cell_range.last_column - cell_range.first_column + 1
    return rows.select(
        "file_name",
        "row_no",
        F.slice("cells", cell_range.first_column, width).alias("cells"),
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
