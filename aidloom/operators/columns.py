"""Select, rename and transform multiple columns at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.common import as_column


def match_columns(df: DataFrame, *patterns: str) -> list[str]:
    """Return the column names that match any of the glob patterns, such as ``oda_*``, in schema order."""
    return [
        name
        for name in df.columns
        if any(fnmatchcase(name, pattern) for pattern in patterns)
    ]


def select_as(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using an old-to-new mapping. The old names may contain special characters."""
    return df.select(
        *(as_column(old).alias(new) for old, new in column_mapping.items())
    )


def select_first_columns(df: DataFrame, count: int) -> DataFrame:
    """Select the first ``count`` columns, for example to drop a spreadsheet's trailing notes columns."""
    return df.select(*map(as_column, df.columns[:count]))


def map_columns(
    df: DataFrame,
    columns: Iterable[str],
    transform: Callable[[Column], Column],
    suffix: str = "",
) -> DataFrame:
    """Apply ``transform`` to each of ``columns``, replacing them or adding new columns if a suffix is given."""
    return df.withColumns(
        {name + suffix: transform(as_column(name)) for name in columns}
    )


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, adding a leading column that identifies each row's source."""
    return stack(
        *(df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items())
    )
