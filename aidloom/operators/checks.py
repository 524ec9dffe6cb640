"""Data quality checks. Each runs at most one Spark job and reports a sample of invalid rows on failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from aidloom.errors import DataCheckError
from aidloom.operators.grouping import count_by

MAX_ERROR_EXAMPLES = 10


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row counts as ``n_rows``."""
    return count_by(df, *keys).filter(F.col("n_rows") > 1)


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise ``DataCheckError`` with the first few rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataCheckError(f"{message}: {[row.asDict() for row in examples]}")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DataCheckError`` if there are duplicate keys."""
    require_empty(
        find_duplicate_keys(df, keys), f"more than one row per {', '.join(keys)}"
    )


def observe_duplicate_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Callable[[], None]]:
    """Return the observed DataFrame and a callback that raises if duplicate keys were found while computing it.

    An ``Observation`` counts the duplicates, so this needs no extra job, and no extra shuffle directly after a join
    on the keys. Run one action that fully evaluates the returned DataFrame before invoking the callback.
    """
    is_duplicate = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)) > 1
    example = F.max(F.when(F.col("_is_repeat"), F.to_json(F.struct(*keys))))
    observation = Observation()
    metrics = (
        F.count("*").alias("n_rows"),
        F.count_if("_is_repeat").alias("n_repeats"),
        example.alias("example"),
    )

    def require_no_duplicates() -> None:
        if (stats := observation.get).get("n_repeats"):
            n_keys = stats["n_rows"] - stats["n_repeats"]
            raise DataCheckError(
                f"expected {n_keys} rows, found {stats['n_rows']}; one repeat is {stats['example']}"
            )

    return (
        df.withColumn("_is_repeat", is_duplicate)
        .observe(observation, *metrics)
        .drop("_is_repeat"),
        require_no_duplicates,
    )


def require_count(actual: int, expected: int, description: str) -> None:
    """Raise ``DataCheckError`` if the row count differs from the expected count."""
    if actual != expected:
        raise DataCheckError(f"{description}: expected {expected} rows, found {actual}")
