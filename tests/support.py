"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aidloom.operators.dictionary import Dictionary
from aidloom.sources.schemas import SCHEMAS, get_schema_ddl
from aidloom.sources.tables import conform_to_schema, inline_table


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp without a time zone."""
    return datetime.fromisoformat(timestamp)


def source(
    spark: SparkSession, name: str, rows: Iterable[dict], **defaults
) -> DataFrame:
    """Build a raw source DataFrame from partial rows. Missing columns fall back to ``defaults``, then to null."""
    schema = SCHEMAS[name]
    values = [[(defaults | row).get(column) for column in schema] for row in rows]
    return conform_to_schema(inline_table(spark, values, get_schema_ddl(name)), schema)


def corrections(spark: SparkSession, *rules: Sequence) -> DataFrame:
    """Build corrections with sequential IDs from ``(rule_name, match_value[, new_value[, from_year[, to_year]]])``."""
    columns = ("rule_name", "match_value", "new_value", "from_year", "to_year")
    rows = [
        dict(zip(columns, rule), correction_id=index)
        for index, rule in enumerate(rules)
    ]
    return source(spark, "corrections", rows)


def dictionary(
    spark: SparkSession, entries: Iterable[dict], *rules: Sequence
) -> Dictionary:
    """Build a ``Dictionary`` from partial crosswalk rows and correction rules."""
    return Dictionary(source(spark, "crosswalk", entries), corrections(spark, *rules))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
):
    """Assert that rows match in any order. Floats are compared within ``tolerance``; NaN equals NaN but not null."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
        assert (
            rows_match
        ), f"found {left}, expected {right} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, folder: str, sql: str) -> None:
    """Assert that columns, types and rows match the result of a DuckDB query over the sources in ``folder``."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = pa.table(connect_duckdb(folder).sql(sql))
    assert {field.name: field.type for field in actual_table.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_rows(
        _arrow_to_tuples(actual_table),
        _arrow_to_tuples(expected.select(actual_table.column_names)),
        tolerance=1e-7,
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write each text to its relative path under ``folder`` without newline translation, and return the folder."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when this exact DataFrame instance was collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _arrow_to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, abs_tol=tolerance
        )
    return left == right


def _sort_key(row: tuple) -> list[str]:
    return [_to_normalized_text(value) for value in row]


def _to_normalized_text(value) -> str:
    """Format a value for sorting, ignoring rounding error and int/float differences."""
    if not isinstance(value, float):
        return repr(value)
    rounded = round(float(f"{value:.9g}"), 5)
    return repr(int(rounded) if rounded.is_integer() else rounded)
