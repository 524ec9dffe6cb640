"""Pivot, unpivot and explode operations. Pivot columns are declared, so schemas never depend on the data."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.common import ColumnLike, as_column
from aidloom.operators.checks import require_empty

REPEATED_CELLS = "repeated_cells"


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and listed column, including null values.

    Unlike ``DataFrame.unpivot``, this preserves the input partitioning, so a subsequent window
    needs no additional shuffle.
    """
    structs = [
        F.struct(F.lit(column).alias(name_col), as_column(column).alias(value_col))
        for column in columns
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def to_wide(
    df: DataFrame,
    id_cols: Sequence[str],
    pivot_key: ColumnLike,
    value_col: str,
    columns: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Pivot ``value_col`` into the declared ``columns`` by ``pivot_key``, without summing duplicates.

    A cell is null unless exactly one row maps to it. The ``repeated_cells`` array lists the columns with
    duplicates, which raise an error in strict mode. To pivot on two keys, concatenate them as ``pivot_key``.
    """
    long_df = df.select(
        *id_cols, as_column(pivot_key).alias("_cell"), value_col
    ).filter(F.col("_cell").isin(list(columns)))
    conditions = {column: F.col("_cell") == column for column in columns}
    pivot_exprs = [
        F.when(F.count_if(cond) == 1, F.max(F.when(cond, F.col(value_col)))).alias(
            column
        )
        for column, cond in conditions.items()
    ]
    duplicate_cells = F.array_compact(
        F.array(
            *(
                F.when(F.count_if(cond) > 1, column)
                for column, cond in conditions.items()
            )
        )
    )
    wide_df = long_df.groupBy(*id_cols).agg(
        *pivot_exprs, duplicate_cells.alias(REPEATED_CELLS)
    )
    if strict:
        duplicates_df = wide_df.filter(F.size(REPEATED_CELLS) > 0).select(
            *id_cols, REPEATED_CELLS
        )
        require_empty(duplicates_df, "several rows for one cell")
    return wide_df


def category_totals(
    value: ColumnLike, category: ColumnLike, aliases: Mapping[object, str]
) -> list[Column]:
    """Build one sum per category in ``aliases`` (category to column name). Absent categories sum to 0."""
    return [
        sum_known(value, as_column(category) == level).alias(name)
        for level, name in aliases.items()
    ]


def explode_list(df: DataFrame, column: str, separator: str) -> DataFrame:
    """Replace a delimited string column with one row per element (``piece``) and its 1-based ``piece_no``.

    Empty elements are kept, and a null input produces one row with a null ``piece``.
    """
    elements = F.posexplode_outer(F.split(column, re.escape(separator))).alias(
        "piece_no", "piece"
    )
    exploded_df = df.select("*", elements).drop(column)
    return exploded_df.withColumn(
        "piece_no", F.coalesce(F.col("piece_no") + 1, F.lit(1))
    )
