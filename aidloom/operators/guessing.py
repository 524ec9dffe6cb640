"""Infer the narrowest type compatible with every value in a string column.

Each value's compatible types are encoded as a bitmask. Masks are merged with bitwise AND, which is commutative
and associative, so one aggregation covers all rows of all files. A single word in the last row makes the column
a string, whereas inferring from the first rows would cast that word to null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.functions.categories import first_match
from aidloom.functions.common import as_column
from aidloom.functions.text import to_number

# In order of preference. The last type accepts any value, and an empty or all-null column gets the first.
TYPES = ("boolean", "bigint", "double", "date", "string")
MISSING = "missing"


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the ``TYPES`` a string can be parsed as. Null is compatible with all of them."""
    is_integer = text.rlike(r"\A[+-]?[0-9]++\z") & text.try_cast("bigint").isNotNull()
    is_date = (
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & text.try_cast("date").isNotNull()
    )
    return (
        F.when(text.isNull(), _types_to_mask(*TYPES))
        .when(is_integer, _types_to_mask("bigint", "double", "string"))
        .when(to_number(text).isNotNull(), _types_to_mask("double", "string"))
        .when(is_date, _types_to_mask("date", "string"))
        .when(text.rlike(r"(?i)\A(true|false)\z"), _types_to_mask("boolean", "string"))
        .otherwise(_types_to_mask("string"))
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each given string column to the first of ``TYPES`` compatible with all its values, in one scan."""
    if not columns:
        return {}
    # Unpivoting to long format keeps the query plan small, even with thousands of columns.
    cells = df.select(
        F.posexplode(F.array(*map(as_column, columns))).alias("position", "text")
    )
    mask_by_position = dict(
        cells.groupBy("position")
        .agg(F.bit_and(compatible_type_mask(F.col("text"))))
        .collect()
    )
    masks = (
        mask_by_position.get(position, _types_to_mask(*TYPES))
        for position in range(len(columns))
    )
    return {
        name: next(dtype for dtype in TYPES if mask & _types_to_mask(dtype))
        for name, mask in zip(columns, masks)
    }


def explain_inferred_types(cells: DataFrame, column_keys: Sequence[str]) -> DataFrame:
    """Report the value types behind each column's inferred type.

    ``cells`` has the ``column_keys`` that identify a column, plus ``text``, ``file`` and ``line_no``.

    Returns one row per column and ``value_type`` (the first of ``TYPES`` compatible with a value, or ``missing``),
    with ``n_values``, the ``file`` and ``line_no`` of the first occurrence, and the inferred ``column_type``.
    A single word that forces a numeric column to string therefore gets its own row showing its location.
    """
    with_masks = cells.withColumn("_fits", compatible_type_mask(F.col("text")))
    # Grouping by file first keeps the aggregates numeric, which avoids sorting the cells.
    per_file = with_masks.groupBy(*column_keys, "_fits", "file").agg(
        F.count("*").alias("_n"), F.min("line_no").alias("line_no")
    )
    first_location = F.min(F.struct("file", "line_no")).alias("_first")
    type_counts = per_file.groupBy(*column_keys, "_fits").agg(
        F.sum("_n").alias("n_values"), first_location
    )
    value_type = F.when(F.col("_fits") == _types_to_mask(*TYPES), MISSING).otherwise(
        _first_compatible_type(F.col("_fits"))
    )
    merged = type_counts.withColumn(
        "_all_fit", F.bit_and("_fits").over(Window.partitionBy(*column_keys))
    )
    column_type = _first_compatible_type(F.col("_all_fit")).alias("column_type")
    return merged.select(
        *column_keys,
        column_type,
        value_type.alias("value_type"),
        "n_values",
        "_first.*",
    )


def cast_to_inferred_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their inferred types, preserving metadata. Values that fail to cast become null."""
    columns = (
        (
            as_column(field.name)
            .try_cast(types[field.name])
            .alias(field.name, metadata=field.metadata)
            if field.name in types
            else as_column(field.name)
        )
        for field in df.schema
    )
    return df.select(*columns)


def _first_compatible_type(mask: Column) -> Column:
    return first_match(
        (mask.bitwiseAND(_types_to_mask(dtype)) != 0, dtype) for dtype in TYPES
    )


def _types_to_mask(*types: str) -> int:
    return sum(1 << TYPES.index(dtype) for dtype in types)
