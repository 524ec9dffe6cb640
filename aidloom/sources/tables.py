"""Parquet source readers with schema validation, and a helper for small inline tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aidloom.errors import SchemaError
from aidloom.functions.common import quoted
from aidloom.sources.absences import require_columns_in_every_file
from aidloom.sources.schemas import SCHEMAS, is_question_column

# Alternative types accepted for each expected type, since exports vary in numeric width and time zone handling.
_INTEGERS = {"tinyint", "smallint", "int", "bigint"}
_COMPATIBLE_TYPES = {
    "int": _INTEGERS,
    "bigint": _INTEGERS,
    "double": {*_INTEGERS, "float", "decimal"},
    "timestamp_ntz": {"timestamp"},
}


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a source's Parquet file or directory, named ``<name>.parquet``."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw source with its declared schema, converting NaN to null."""
    return read_with_schema(spark, source_path(data_dir, name), SCHEMAS[name])


def read_with_schema(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read the ``schema`` columns from Parquet, failing if one has an incompatible type or is missing from any file.

    Passing the schema to Spark's reader instead would silently fill missing columns with nulls.
    """
    return _validate_and_conform(spark.read.parquet(path), path, schema)


def read_survey(spark: SparkSession, path: str) -> DataFrame:
    """Read an edition of the law survey, treating every column that starts with ``q`` as a question."""
    df = spark.read.parquet(path)
    *keys, notes = (
        column
        for column in SCHEMAS["law_survey"].items()
        if not is_question_column(column[0])
    )
    answers = [(name, "double") for name in df.columns if is_question_column(name)]
    if not answers:
        raise SchemaError(f"{path}: no column holds a question")
    return _validate_and_conform(df, path, dict([*keys, *answers, notes]))


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the ``schema`` columns, converting NaN to null so missing values are represented consistently."""

    def build_cast_expr(name: str, dtype: str) -> str:
        value = f"CAST({quoted(name)} AS {dtype})"
        return f"{f'nanvl({value}, NULL)' if dtype == 'double' else value} AS {quoted(name)}"

    return df.selectExpr(
        *(build_cast_expr(name, dtype) for name, dtype in schema.items())
    )


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, embedded in the plan so its size is known and no Python worker runs."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def _validate_and_conform(
    df: DataFrame, path: str, schema: Mapping[str, str]
) -> DataFrame:
    actual_types = {name: dtype.partition("(")[0] for name, dtype in df.dtypes}
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) not in {dtype, *_COMPATIBLE_TYPES.get(dtype, ())}
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
    # Spark infers the schema from a single file, so the others must be checked too.
    if len(df.inputFiles()) > 1:
        require_columns_in_every_file(
            df.sparkSession, path, StructType([df.schema[name] for name in schema])
        )
    return conform_to_schema(df, schema)
