"""Helpers for document tables: word tokenization and a row key that tolerates null or duplicate ``doc_id`` values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("doc_key", "text_key")
_MAX_ID = 2**63 - 1


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def extract_words(text: ColumnLike, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words. Null input gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def count_matches(text: ColumnLike, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of ``pattern`` (words by default). Null input gives 0."""
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("bigint")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def row_key(*extra_key_cols: str) -> list[Column]:
    """Build ``doc_key`` and ``text_key``, the composite key used to join results back to their source rows.

    ``doc_key`` is the document id, with null mapped to the maximum id so that it sorts last. ``text_key`` is a
    hash that distinguishes rows that share an id but differ in their text or in ``extra_key_cols``.
    """
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc_key"),
        F.xxhash64(null_to_empty("text"), *extra_key_cols).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the row key, ``text`` with nulls replaced by empty strings, and any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        *row_key(),
        null_to_empty("text").alias("text"),
        *extra_cols,
    )


def select_keyed_rows(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Select the row key and a ``row`` struct containing all input columns, regardless of their names."""
    return docs.select(
        *row_key(*extra_key_cols), F.struct(*map(as_column, docs.columns)).alias("row")
    )


def select_distinct_keyed_rows(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Return the output of ``select_keyed_rows``, deduplicated by row key."""
    return deduplicate_by_row_key(select_keyed_rows(docs, *extra_key_cols))


def deduplicate_by_row_key(df: DataFrame) -> DataFrame:
    """Keep one arbitrary row per row key. Each task drops its local duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return df.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")
