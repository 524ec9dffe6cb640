"""Fuzzy matching of words at edit distance 1 without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.operators.grouping import overall


def find_single_edit_matches(
    words: DataFrame, word_col: str, vocabulary: DataFrame, entry_col: str
) -> DataFrame:
    """Return all distinct (word, vocabulary entry) pairs with an edit distance of exactly 1.

    Both sides are expanded into patterns with a single wildcard, either substituted for a character or inserted.
    Two different words share a pattern if and only if they are one edit apart, so an equi-join on the
    patterns finds every pair with no false positives.
    """
    entries = vocabulary.select(entry_col).distinct()
    # A matching word can be at most one character longer than the longest vocabulary entry.
    candidates = words.select(word_col).filter(
        F.length(word_col) <= overall(entries, F.max(F.length(entry_col))) + 1
    )
    pairs = _build_wildcard_patterns(candidates.distinct(), word_col).join(
        _build_wildcard_patterns(entries, entry_col), ["_before", "_after"]
    )
    return (
        pairs.filter(F.col(word_col) != F.col(entry_col))
        .select(word_col, entry_col)
        .distinct()
    )


def _build_wildcard_patterns(words: DataFrame, word_col: str) -> DataFrame:
    """Return the prefix and suffix around the wildcard for each of the 2n + 1 patterns of an n-character word."""
    slots = words.withColumn(
        "_slot", F.explode(F.sequence(F.lit(0), 2 * F.length(word_col)))
    )
    prefix_length = F.shiftright("_slot", 1)
    n_replaced = F.col("_slot").bitwiseAND(1)
    return slots.select(
        word_col,
        F.left(word_col, prefix_length).alias("_before"),
        F.substr(word_col, prefix_length + n_replaced + 1).alias("_after"),
    )
