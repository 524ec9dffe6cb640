"""Detect columns missing from some of a table's Parquet files, which Spark would otherwise read as nulls.

The read schema defaults each missing column to a sentinel value outside the range of real data, and a filter
then selects the rows that contain it. The predicate is pushed down to Parquet, so each task uses column
statistics to skip the files that have the column, and scans only columns written without statistics.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from aidloom.errors import SchemaError
from aidloom.functions.common import as_column
from aidloom.operators.columns import stack

# SQL literal template for each type. The placeholder takes a digit that selects the sentinel variant.
_SENTINEL_TEMPLATES = {
    "int": "-214748311{}",
    "bigint": "-922337203685477511{}L",
    "double": "-1.7976931{}E308D",
    "string": "'\U0010ffff absent {}'",
    "binary": "X'FFFFFFFFFFFFFFF{}'",
    "date": "DATE '9999-11-1{}'",
    "timestamp": "TIMESTAMP '9999-11-1{} 00:00:00Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-11-1{} 00:00:00'",
    "array<string>": "ARRAY('\U0010ffff absent {}')",
}


def require_columns_in_every_file(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    """Raise ``SchemaError`` if a non-empty file is missing a column of ``schema``.

    Real data can match a sentinel, which is unavoidable for boolean columns. To rule out false positives,
    matches are rechecked with a second sentinel: only a missing column matches both.
    """

    def find_sentinel_columns(variant: int) -> DataFrame:
        first_rows = (
            spark.read.schema(with_sentinel_defaults(schema, variant))
            .parquet(path)
            .filter("_metadata.row_index = 0")
        )
        matches = (
            first_rows.filter(_has_any_sentinel(fields, variant)).select(
                "_metadata.file_path",
                F.explode(_sentinel_column_names(fields, variant)),
            )
            for fields in _group_fields_by_stats_support(schema)
        )
        return stack(*matches)

    candidates_df = find_sentinel_columns(0)
    try:
        first_missing = (
            candidates_df.count()
            and candidates_df.intersect(find_sentinel_columns(1)).first()
        )
    except Py4JJavaError as error:
        # The reader cannot apply a default to a binary column, and only raises when one is actually missing.
        if "Cannot assign default column value" not in str(error):
            raise
        binary_names = " or ".join(
            field.name for field in schema if isinstance(field.dataType, BinaryType)
        )
        raise SchemaError(f"{path}: {binary_names} is absent from a file") from error
    if first_missing:
        raise SchemaError(f"{first_missing.file_path}: {first_missing.col} is absent")


def with_sentinel_defaults(schema: StructType, variant: int = 0) -> StructType:
    """Return a schema that makes Spark's reader fill missing columns with sentinel values."""
    defaults = (
        (field, {"EXISTS_DEFAULT": _sentinel_sql(field, variant)}) for field in schema
    )
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=default)
            for field, default in defaults
        ]
    )


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Return ``df`` with a check that raises an error at execution time if a row contains a sentinel.

    ``df`` must come directly from a reader using a ``with_sentinel_defaults`` schema. This is useful for streams,
    whose files cannot be validated up front. The check runs in separate union branches, so filters can still be
    pushed down to the main scan.
    """
    check_dfs = []
    for fields in _group_fields_by_stats_support(
        field
        for field in df.schema
        if field.dataType.simpleString() in _SENTINEL_TEMPLATES
    ):
        message = F.concat_ws(
            " ",
            "_metadata.file_path",
            F.lit("has no column"),
            _sentinel_column_names(fields, 0),
        )
        error_expr = F.when(F.length(message) > 0, F.raise_error(message)).otherwise(
            F.lit(None).cast(df.schema)
        )
        # The generator blocks predicate pushdown, so a downstream filter cannot drop the row before it raises.
        check_dfs.append(
            df.filter(_has_any_sentinel(fields, 0)).select(
                F.inline(F.array(error_expr))
            )
        )
    return stack(df, *check_dfs)


def _group_fields_by_stats_support(
    schema: Iterable[StructField],
) -> list[list[StructField]]:
    """Group fields into fractional, string and other types.

    Parquet statistics are missing for columns with NaN or long strings. Checking those types separately avoids
    scanning the other columns.
    """
    groups: dict[tuple, list[StructField]] = {}
    for field in schema:
        group_key = isinstance(field.dataType, FractionalType), isinstance(
            field.dataType, StringType
        )
        groups.setdefault(group_key, []).append(field)
    return list(groups.values())


def _sentinel_sql(field: StructField, variant: int) -> str:
    dtype = field.dataType.simpleString()
    return _SENTINEL_TEMPLATES.get(dtype, f"CAST({{}} AS {dtype})").format(variant)


def _is_sentinel(field: StructField, variant: int) -> Column:
    return as_column(field.name) == F.expr(_sentinel_sql(field, variant))


def _has_any_sentinel(fields: Sequence[StructField], variant: int) -> Column:
    return reduce(operator.or_, (_is_sentinel(field, variant) for field in fields))


def _sentinel_column_names(fields: Sequence[StructField], variant: int) -> Column:
    """Return an array with the names of the columns that equal their sentinel value."""
    return F.array_compact(
        F.array(*(F.when(_is_sentinel(field, variant), field.name) for field in fields))
    )
