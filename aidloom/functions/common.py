"""Helpers for accepting either a column name or a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots, commas and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnLike) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value
