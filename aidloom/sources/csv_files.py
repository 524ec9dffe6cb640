"""Readers for sources that arrive as CSV exports rather than as Parquet.

Each file is parsed using its own header, so column order may differ between files. Nothing is repaired or
skipped: every byte belongs to a record, and every record has a status.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from aidloom.errors import DataCheckError, SchemaError
from aidloom.functions.categories import first_match
from aidloom.functions.common import as_column
from aidloom.functions.text import to_type, trim
from aidloom.operators.guessing import (
    infer_types,
    explain_inferred_types,
    cast_to_inferred_types,
)
from aidloom.operators.joins import join_lookup
from aidloom.session import run_concurrently
from aidloom.sources.csv_dialect import NULL_VALUES, DEFAULT_DIALECT, Dialect
from aidloom.sources.csv_splits import OVERSIZED, UNCLOSED, Paths, split_records
from aidloom.sources.headers import cell_at, column_names
from aidloom.sources.schemas import SCHEMAS
from aidloom.storage.files import Folder, literal_path
from aidloom.storage.scratch import materialize

FILE, PLACE, STATUS, TEXT = RECORD_COLUMNS = (
    "csv_file",
    "csv_place",
    "csv_status",
    "csv_text",
)
OK = "ok"
HEADER = "header"
BLANK = "blank"
SHORT = "short"
LONG = "long"
MISQUOTED = "misquoted"
HEADLESS = "headless"
UNDECODABLE = "undecodable"
# Maps each malformed-record status to its description in error messages.
ERROR_DESCRIPTIONS = {
    SHORT: "too short",
    LONG: "too long",
    MISQUOTED: "wrongly quoted",
    UNDECODABLE: "not in the stated encoding",
    HEADLESS: "without a readable header",
    UNCLOSED: "cut off inside quotes",
    OVERSIZED: "too large to hold",
}

_MAX_PREVIEW_CHARS = 200


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: Mapping[str, str] | None = None,
    missing: Sequence[str] = NULL_VALUES,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read CSV files with headers into one DataFrame. Raise ``DataCheckError`` if any record is malformed.

    With a ``schema`` (name to type), columns are selected by header name and unparseable values become null.
    Otherwise the result has the columns of all files, each cast to the narrowest type that fits all its values.
    """
    records = read_csv_records(spark, paths, schema, missing, dialect)
    if (
        bad_row := malformed_records(records)
        .withColumn("text", F.left("text", F.lit(_MAX_PREVIEW_CHARS)))
        .first()
    ):
        raise DataCheckError(
            f"{bad_row.file} has a record that is {ERROR_DESCRIPTIONS[bad_row.reason]} in line {bad_row.line_no}: {bad_row.text}"
        )
    valid_df = select_valid_records(records)
    return (
        valid_df
        if schema
        else cast_to_inferred_types(valid_df, infer_types(valid_df, valid_df.columns))
    )


def read_csv_records(
    spark: SparkSession,
    paths: Paths,
    schema: Mapping[str, str] | None = None,
    missing: Sequence[str] = NULL_VALUES,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read every record, including headers and blank lines, with its parsed values and the ``RECORD_COLUMNS``.

    Fields are trimmed, and values in ``missing`` become null; pass ``[""]`` where ``NA`` is a country code.
    Every file must have the columns in ``schema``. Without a schema, every header name becomes a string column,
    which is null for files that lack it. For duplicate header names the leftmost is used, and blank names are
    dropped. Every column keeps its original header name in its ``title`` metadata, even if renamed for Spark.

    ``csv_place`` holds ``record_no`` (the header is 0), ``line_no``, ``byte_offset`` and ``n_bytes``. A record whose
    status is in ``ERROR_DESCRIPTIONS`` also has its ``csv_text`` and any values that can be recovered by position.
    In the default ``dialect``, a stray quote merges all lines up to the next quote into one record.
    """
    text = F.col("text")
    read_error = F.coalesce("fault", F.when(~dialect.is_decodable(text), UNDECODABLE))
    records = split_records(spark, paths, dialect).withColumns(
        {"fault": read_error, "text": dialect.decoded(text)}
    )
    # Use a generator so the split is evaluated once; a projection would be re-evaluated in downstream filters.
    records = records.withColumn(
        "fields", F.explode(F.array(F.when(F.isnull("fault"), dialect.split(text))))
    )
    header = F.when(dialect.covers("fields", text), dialect.values("fields", missing))
    headers = materialize(
        records.filter("is_first").select("file", header.alias("header")).dropna()
    )
    header_names = (
        _require_column_names(headers, list(schema), paths)
        if schema
        else _collect_column_names(headers)
    )

    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in header_names)
    ).cast("array<int>")
    layouts = headers.select(
        "file", F.size("header").alias("n_titles"), positions.alias("positions")
    )
    status_rules = [
        (F.isnotnull("fault"), F.col("fault")),
        (~dialect.covers("fields", text), MISQUOTED),
        (F.col("is_first"), HEADER),
        ((trim(text) == "") & (F.size("fields") == 1), BLANK),
        (F.isnull("n_titles"), HEADLESS),
        (F.size("fields") < F.col("n_titles"), SHORT),
        (F.size("fields") > F.col("n_titles"), LONG),
    ]
    value_cols = column_names(header_names, RECORD_COLUMNS)
    values = (
        dialect.value(cell_at("fields", F.col("positions")[i]), missing)
        for i in range(len(header_names))
    )
    classified_df = join_lookup(records, layouts, ["file"]).withColumn(
        "status", first_match(status_rules, OK)
    )
    parsed_df = classified_df.select(
        *(
            value.alias(name, metadata={"title": title})
            for value, name, title in zip(values, value_cols, header_names)
        ),
        F.col("file").alias(FILE),
        F.struct("record_no", "line_no", "byte_offset", "n_bytes").alias(PLACE),
        F.col("status").alias(STATUS),
        F.when(F.col("status").isin(*ERROR_DESCRIPTIONS), text).alias(TEXT),
    )
    types = map(DataType.fromDDL, schema.values() if schema else ())
    return parsed_df.withColumns(
        {name: to_type(name, dtype) for name, dtype in zip(value_cols, types)}
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return the ``explain_inferred_types`` report per ``column_name`` for records read without a schema.

    ``records`` comes from ``read_csv_records``. Only valid records are used, so the result is empty if there are none.
    """
    value_cols = [name for name in records.columns if name not in RECORD_COLUMNS]
    values = F.posexplode(
        F.array(*map(as_column, value_cols)).cast("array<string>")
    ).alias("position", "text")
    cells_df = records.filter(F.col(STATUS) == OK).select(
        F.col(FILE).alias("file"), f"{PLACE}.line_no", values
    )
    column_name = F.get(F.lit(value_cols).cast("array<string>"), "position").alias(
        "column_name"
    )
    return (
        explain_inferred_types(cells_df, ["position"])
        .select(column_name, "*")
        .drop("position")
    )


def filter_data_records(records: DataFrame) -> DataFrame:
    """Drop headers and blank lines from the output of ``read_csv_records``."""
    return records.filter(~F.col(STATUS).isin(HEADER, BLANK))


def select_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records from ``read_csv_records``, without the metadata columns."""
    return records.filter(F.col(STATUS) == OK).drop(*RECORD_COLUMNS)


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed records from ``read_csv_records`` as ``file``, ``line_no``, ``reason`` and ``text``."""
    malformed_df = records.filter(F.col(STATUS).isin(*ERROR_DESCRIPTIONS))
    return malformed_df.select(FILE, f"{PLACE}.line_no", STATUS, TEXT).toDF(
        "file", "line_no", "reason", "text"
    )


def build_record_index(records: DataFrame) -> DataFrame:
    """Return one row per data record with its ``file``, position, ``status`` and, if it is valid, its values.

    Fragments of the same record are merged into one row, so its byte range can be extracted and inspected.
    """
    value_cols = [name for name in records.columns if name not in RECORD_COLUMNS]
    metadata_cols = (
        F.col(FILE).alias("file"),
        f"{PLACE}.*",
        F.col(STATUS).alias("status"),
    )
    valid_df = records.filter(F.col(STATUS) == OK).select(
        *metadata_cols, F.struct(*map(as_column, value_cols)).alias("values")
    )
    fragments = (
        records.filter(F.col(STATUS).isin(*ERROR_DESCRIPTIONS))
        .select(*metadata_cols)
        .groupBy("file", "record_no", "status")
    )
    start_positions = (F.min(name).alias(name) for name in ("line_no", "byte_offset"))
    malformed_df = fragments.agg(*start_positions, F.sum("n_bytes").alias("n_bytes"))
    return valid_df.unionByName(malformed_df, allowMissingColumns=True).select(
        *valid_df.columns[:-1], "values.*"
    )


def get_null_values(source: str) -> Sequence[str]:
    """Return the strings read as null for a source, excluding ``NA`` where it can be a two-letter country code."""
    return [""] if "iso2c" in SCHEMAS[source] else NULL_VALUES


def list_csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each ``NAME.csv`` file or directory in ``folder``, keyed by ``NAME``."""
    names = Folder(spark, folder).names()
    return {
        name.removesuffix(".csv"): f"{folder}/{name}"
        for name in names
        if name.endswith(".csv")
    }


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each ``NAME.csv`` in ``folder`` into a DataFrame with an inferred schema, keyed by ``NAME``."""
    paths = list_csv_files(spark, folder)
    return dict(
        zip(
            paths,
            run_concurrently(
                spark, lambda path: read_csv(spark, literal_path(path)), paths.values()
            ),
        )
    )


def _require_column_names(
    headers: DataFrame, required_cols: list[str], paths: Paths
) -> list[str]:
    missing_cols = F.array_except(F.lit(required_cols), "header").alias("absent")
    least_complete_header = (
        headers.select("file", missing_cols)
        .orderBy(F.size("absent").desc(), "file")
        .first()
    )
    if not least_complete_header:
        raise SchemaError(f"{paths}: no header")
    if least_complete_header.absent:
        raise SchemaError(
            f"{least_complete_header.file}: no column named {', '.join(least_complete_header.absent)}"
        )
    return required_cols


def _collect_column_names(headers: DataFrame) -> list[str]:
    """Return the distinct header names in order of first occurrence, by file and then by position.

    The names define the output schema, so they must be collected to the driver.
    """
    names_df = headers.select(
        "file", F.posexplode("header").alias("position", "title")
    ).dropna()
    first_occurrences = (
        names_df.groupBy("title")
        .agg(F.min(F.struct("file", "position")).alias("first"))
        .collect()
    )
    return [row.title for row in sorted(first_occurrences, key=lambda row: row.first)]
