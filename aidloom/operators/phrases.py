"""Match multi-word phrases in names using an equi-join on token n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike
from aidloom.functions.text import tokenize
from aidloom.operators.grouping import overall
from aidloom.operators.joins import join_lookup


def normalise_phrase(text: ColumnLike) -> Column:
    """Tokenize the text and join the tokens with single spaces. Return null if there are no tokens."""
    return F.nullif(F.concat_ws(" ", tokenize(text)), F.lit(""))


def find_longest_matches(
    names: DataFrame, name_col: str, phrases: DataFrame, phrase_col: str
) -> DataFrame:
    """Return one row per phrase occurrence in a name, excluding those contained in a longer match.

    ``names`` must have no duplicate rows, and ``phrases`` must have one row per ``normalise_phrase`` value.
    The result has the columns of both plus ``n_tokens``. N-grams are generated only for the token counts
    that occur in ``phrases``.
    """
    phrase_lengths = overall(phrases, F.collect_set(F.size(F.split(phrase_col, " "))))
    start = F.col("_start")
    n_tokens = F.col("n_tokens")
    ngrams = (
        names.withColumns({"_tokens": tokenize(name_col), "_lengths": phrase_lengths})
        .withColumn("n_tokens", F.explode("_lengths"))
        .filter(n_tokens <= F.size("_tokens"))
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(1), F.size("_tokens") - n_tokens + 1))
        )
        .select(
            *names.columns,
            start,
            n_tokens,
            F.concat_ws(" ", F.slice("_tokens", start, n_tokens)).alias(phrase_col),
        )
    )
    ordered_window = Window.partitionBy(*names.columns).orderBy(start, n_tokens.desc())
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    matches = join_lookup(ngrams, phrases, [phrase_col], "inner").withColumn(
        "_reach", F.max(start + n_tokens).over(preceding_window)
    )
    return matches.filter(start + n_tokens > F.coalesce("_reach", F.lit(0))).drop(
        "_start", "_reach"
    )
