"""Rule-based quality filtering. Text is scanned once into a ledger of metrics and failure bitmasks.

Policies are then evaluated with bitwise operations on the stored ledger:

    ledger = write_table(rule_ledger(docs), folder)
    apply_policy(ledger, POLICIES["v2"])              # which documents pass the policy
    compute_rule_ablations(ledger, POLICIES["v2"])    # the impact of each rule
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.llm.documents import (
    WORD_PATTERN,
    bind,
    count_matches,
    null_to_empty,
    extract_words,
)
from aidloom.llm.stop_words import STOP_WORDS

PHRASE_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """A quality rule with a SQL failure predicate over the metrics. Ledgers persist ``bit``, so never change it."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "repeated_lines", "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(3, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(5, "few_letters", "100 * n_letterless_words > 40 * n_words"),
    Rule(6, "shouting", "100 * n_capital_runs > 40 * n_words"),
    Rule(7, "no_stop_words", "n_words >= 50 AND n_stop_word_kinds < 2"),
    Rule(8, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
)

# Rules enforced by each policy version. Published versions are immutable; add a new version instead.
BASE_RULES = ("too_few_words", "repeated_phrases")
_NOISE_RULES = (
    "repeated_lines",
    "many_symbols",
    "odd_word_length",
    "few_letters",
    "shouting",
)
POLICIES = {
    "v1": BASE_RULES,
    "v2": (*BASE_RULES, *_NOISE_RULES),
    "v3": (
        *BASE_RULES,
        *_NOISE_RULES,
        "no_stop_words",
        "mostly_bullets",
        "cut_off_lines",
    ),
}
DEFAULT_POLICY = POLICIES["v2"]


def rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failed_bits`` for each input row, without a shuffle.

    Words are delimited by ASCII whitespace, and lines without words are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line; ``n_repeat_words`` counts words covered by a 5-gram that repeats within the text. Null
    text is treated as empty: all metrics are 0 and it fails ``too_few_words``. Null and duplicate ids pass through
    unchanged. A text of n words takes O(n log n) time.
    """
    if len({rule.bit for rule in rules} & set(range(63))) != len(rules):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    tokenized_df = docs.select(
        "doc_id",
        "text",
        extract_words("text").alias("words"),
        F.filter(
            F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches("text", "[#*$%&|<>]"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind(F.col("words"), _count_repeated_phrase_words),
        "n_letterless_words": count_matches(
            F.concat(F.lit(" "), "text"), r"\s[^\s\p{L}]++(?!\S)"
        ),
        "n_capital_runs": count_matches("text", r"\p{Lu}{2,}"),
        "n_stop_word_kinds": F.size(
            F.array_intersect(
                "words", F.split(F.lit(" ".join(sorted(STOP_WORDS))), " ")
            )
        ),
        "n_bullet_lines": F.size(
            F.filter(
                "lines",
                lambda line: F.left(F.ltrim(line), F.lit(1)).isin("-", "*", "•"),
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter("lines", lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    metrics_df = tokenized_df.select(
        "doc_id", *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )
    failed_bits = (
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return metrics_df.withColumn(
        "failed_bits", sum(failed_bits, F.lit(0).cast("bigint"))
    )


def get_policy_mask(policy: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask of the named rules. Raises ``KeyError`` for an unknown rule name."""
    bits_by_name = {rule.name: 1 << rule.bit for rule in rules}
    return reduce(operator.or_, (bits_by_name[name] for name in policy), 0)


def fails_policy(policy: Iterable[str], rules: Sequence[Rule] = RULES) -> Column:
    """Return a boolean column that is true when a ledger row fails any of the named rules."""
    return F.col("failed_bits").bitwiseAND(get_policy_mask(policy, rules)) != 0


def apply_policy(
    ledger: DataFrame,
    policy: Sequence[str] = DEFAULT_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``kept`` (whether the row passes the policy) and ``reasons`` (the policy rules it fails) to the ledger."""
    failed_rules = F.array(
        *(F.when(fails_policy([name], rules), name) for name in policy)
    ).cast("array<string>")
    return ledger.withColumns(
        {"kept": ~fails_policy(policy, rules), "reasons": F.array_compact(failed_rules)}
    )


def compute_rule_ablations(
    ledger: DataFrame,
    policy: Sequence[str] = DEFAULT_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Count the documents that fail each rule and the impact of removing it from, or adding it to, the policy.

    ``n_docs_changed`` and ``n_words_changed`` count what removing an ``enforced`` rule would recover, or what adding
    an unenforced rule would filter out. The ledger is pre-aggregated to one row per distinct bitmask.
    """
    policy_mask = get_policy_mask(policy, rules)
    failed_bits = F.col("failed_bits")
    rule_bit = F.col("bit")
    bitmask_counts = ledger.groupBy(failed_bits).agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    bits_by_name = F.create_map(
        *(F.lit(item) for rule in rules for item in (rule.name, 1 << rule.bit))
    )
    fails_rule = failed_bits.bitwiseAND(rule_bit) != 0
    is_only_failure = (
        failed_bits.bitwiseAND(rule_bit.bitwiseOR(policy_mask)) == rule_bit
    )

    def sum_if(condition: Column, col_name: str) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    per_rule = bitmask_counts.select("*", F.explode(bits_by_name).alias("rule", "bit"))
    return per_rule.groupBy(
        "rule", (rule_bit.bitwiseAND(policy_mask) != 0).alias("enforced")
    ).agg(
        sum_if(fails_rule, "n_docs").alias("n_docs_failing"),
        sum_if(is_only_failure, "n_docs").alias("n_docs_changed"),
        sum_if(is_only_failure, "n_words").alias("n_words_changed"),
    )


def _count_repeated_phrase_words(words: Column) -> Column:
    phrases = F.transform(
        F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(PHRASE_WORDS))
        ),
    )

    def count_repeated_words(phrases: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                phrases,
                lambda text, index: F.struct(text.alias("text"), index.alias("at")),
            )
        )
        has_duplicates = F.size(F.array_distinct(phrases)) < F.size(phrases)
        return F.when(
            has_duplicates,
            bind(bind(ordered, _find_duplicate_phrase_starts), _count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(words) > PHRASE_WORDS, bind(phrases, count_repeated_words)
    ).otherwise(0)


def _find_duplicate_phrase_starts(ordered: Column) -> Column:
    def is_duplicate(phrase: Column, index: Column) -> Column:
        return phrase["text"].isin(
            F.get(ordered, index - 1)["text"], F.get(ordered, index + 1)["text"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by phrases at the given ascending start positions, counting overlaps once."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(PHRASE_WORDS)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, words: acc + words)
