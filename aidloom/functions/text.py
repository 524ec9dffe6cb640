"""Expressions for cleaning, tokenizing and parsing raw text."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from aidloom.functions.common import ColumnLike, as_column

BLANKS = " \t\r\n"

# Spark's casts already trim whitespace but are too permissive, so validate against this pattern first.
_NUMBER_PATTERN = (
    r"\A[ \t\r\n]*+[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?[ \t\r\n]*+\z"
)


def trim(text: ColumnLike) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks. Spark's ``trim`` strips only spaces."""
    return F.btrim(as_column(text), F.lit(BLANKS))


def trim_to_null(text: ColumnLike) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(trim(text), F.lit(""))


def normalize_text(text: ColumnLike) -> Column:
    """Trim and lowercase text for comparison, converting empty strings to null."""
    return F.lower(trim_to_null(text))


def words(text: ColumnLike) -> Column:
    """Split text into an array of lowercase words, each a run of consecutive Unicode letters."""
    return F.regexp_extract_all(F.lower(as_column(text)), F.lit(r"\p{L}+"), 0)


def tokenize(text: ColumnLike) -> Column:
    """Split text into an array of lowercase tokens made of Unicode letters and ASCII digits."""
    return F.regexp_extract_all(F.lower(as_column(text)), F.lit(r"[\p{L}0-9]+"), 0)


def contains_any(text: ColumnLike, *substrings: str) -> Column:
    """Check whether the text contains any of the substrings (case-insensitive). Nulls propagate."""
    lowercase_text = F.lower(as_column(text))
    return reduce(
        operator.or_,
        (lowercase_text.contains(substring.lower()) for substring in substrings),
    )


def starts_with_any(text: ColumnLike, *prefixes: str) -> Column:
    """Check whether the text starts with any of the prefixes (case-sensitive). Nulls propagate."""
    return reduce(operator.or_, map(as_column(text).startswith, prefixes))


def extract_group(text: ColumnLike, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group, returning null if it is empty or there is no match."""
    return F.nullif(F.regexp_extract(as_column(text), pattern, group), F.lit(""))


def to_number(text: ColumnLike) -> Column:
    """Parse decimal or scientific notation, ignoring padding. Other input, including "NaN" and "1d", yields null."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_integer(text: ColumnLike, dtype: str | DataType = "bigint") -> Column:
    """Parse a number and truncate it toward zero. Return null if it is invalid or overflows ``dtype``.

    Decimal notation is never cast to double, so 64-bit codes keep full precision.
    """
    text = as_column(text)
    is_scientific = text.contains("e") | text.contains("E")
    truncated = F.when(
        is_scientific, text.try_cast("double").try_cast(dtype)
    ).otherwise(F.substring_index(text, ".", 1).try_cast(dtype))
    return F.when(text.rlike(_NUMBER_PATTERN), truncated)


def to_type(text: ColumnLike, dtype: DataType) -> Column:
    """Parse text as ``dtype``, returning null for invalid input."""
    if isinstance(dtype, IntegralType):
        return to_integer(text, dtype)
    if isinstance(dtype, NumericType):
        return to_number(text).try_cast(dtype)
    return as_column(text).try_cast(dtype)
