"""Match many texts against many regular expressions, using an n-gram index to avoid a cross join.

Nearly every pattern has literal substrings that any match must contain. Each pattern branch is indexed by the
most selective n-gram of those literals, the one found in the fewest texts. An equi-join on the texts' n-grams
produces candidate pairs, and only these are checked against the full regex. See Cox, "Regular Expression
Matching with a Trigram Index", 2012. Longer n-grams are allowed here because trigrams become common in a large
corpus. N-grams are case-folded, so one index serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.operators import literals
from aidloom.operators.grouping import count_by
from aidloom.operators.joins import join_lookup, semi_join
from aidloom.operators.sizing import spread
from aidloom.storage.scratch import materialize

# Each literal uses the largest of these n-gram sizes that does not exceed its length.
GRAM_LENGTHS = (0, 1, 2, 3, 4, 6, 8)

# Pickle the pattern analysis module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(literals)


def find_pattern_matches(
    texts: DataFrame, text: str, patterns: DataFrame, pattern: str
) -> DataFrame:
    """Return distinct (``text``, ``pattern``) pairs where the pattern matches anywhere in the text.

    Patterns use Java regex syntax, with ``.`` also matching line breaks. Invalid patterns raise an error, and
    nulls never match. A pattern with no required literal, such as ``\\w+``, is indexed by the empty n-gram,
    which makes every text a candidate.
    """
    candidates = find_candidate_pairs(
        texts.select(text).toDF("text"), patterns.select(pattern).toDF("pattern")
    )
    return (
        candidates.filter(_matches_pattern(F.col("text")))
        .distinct()
        .toDF(text, pattern)
    )


def find_candidate_pairs(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return candidate (``text``, ``pattern``) pairs, a superset of the actual matches."""
    pattern_ngrams = materialize(_extract_branch_ngrams(patterns.dropna().distinct()))
    lengths = pattern_ngrams.agg(F.collect_set(F.length("gram"))).first()[0]
    # Key n-grams by a hash of the source text, which may be long. A collision only adds a false candidate.
    keyed_texts = materialize(
        texts.dropna().distinct().withColumn("key", F.xxhash64("text"))
    )
    all_ngrams = F.flatten(
        F.transform(
            F.lit(lengths).cast("array<int>"),
            lambda size: _extract_ngrams(F.col("text"), size),
        )
    )
    casefolded_texts = spread(keyed_texts, "key").withColumn(
        "text", _fold_case(F.col("text"))
    )
    text_ngrams = casefolded_texts.select("key", F.explode(all_ngrams).alias("gram"))
    text_ngrams = materialize(semi_join(text_ngrams, pattern_ngrams, ["gram"]))

    ngram_counts = join_lookup(
        pattern_ngrams, count_by(text_ngrams, "gram"), ["gram"]
    ).fillna(0, ["n_rows"])
    index = ngram_counts.groupBy("pattern", "branch").agg(
        F.min(F.struct("n_rows", "gram"))["gram"].alias("gram")
    )
    candidates = join_lookup(
        text_ngrams, index.select("pattern", "gram").distinct(), ["gram"], "inner"
    )
    return join_lookup(candidates, keyed_texts, ["key"], "inner").select(
        "text", "pattern"
    )


def _extract_branch_ngrams(patterns: DataFrame) -> DataFrame:
    """Extract required n-grams: a text can match a ``pattern`` only if it has every ``gram`` of some ``branch``."""
    literals_udf = F.udf(
        literals.required_literals, "array<array<string>>", useArrow=True
    )
    # Evaluate each pattern once so an invalid regex fails even if it has no candidate texts.
    validated_pattern = F.when(
        _matches_pattern(F.lit("")).cast("int") >= 0, F.col("pattern")
    )
    branches = patterns.select(
        "pattern",
        F.posexplode(literals_udf(validated_pattern)).alias("branch", "stretches"),
    )

    def extract_literal_ngrams(literal: Column) -> Column:
        return _extract_ngrams(
            literal,
            F.array_max(
                F.filter(
                    F.lit(list(GRAM_LENGTHS)), lambda size: size <= F.length(literal)
                )
            ),
        )

    ngrams = F.flatten(
        F.transform(F.transform("stretches", _fold_case), extract_literal_ngrams)
    )
    return branches.select("pattern", "branch", F.explode(ngrams).alias("gram"))


def _fold_case(text: Column) -> Column:
    """Case-fold text consistently with Java's case-insensitive matching, preserving substring containment."""
    # Lowercasing U+0130 adds a combining dot. Removing it here also stops the optimizer from eliminating lower().
    return F.upper(F.replace(F.lower(text), F.lit("\N{COMBINING DOT ABOVE}")))


def _extract_ngrams(text: Column, size: Column) -> Column:
    ngram_count = F.length(text) - size + 1
    return F.array_distinct(
        F.transform(
            F.array_repeat(size, ngram_count),
            lambda _, start: text.substr(start + 1, size),
        )
    )


def _matches_pattern(text: Column) -> Column:
    return F.regexp_like(text, F.concat(F.lit("(?s)"), "pattern"))
