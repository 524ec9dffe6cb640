"""Tests for the quality rule ledger against a brute-force reference, and for the filter policies that use it."""

from collections import Counter

import pytest

from aidloom.llm import queries
from aidloom.llm.quality import (
    POLICIES,
    RULES,
    Rule,
    compute_rule_ablations,
    rule_ledger,
    apply_policy,
)
from aidloom.storage.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    random_text,
    has_no_python_udfs,
    sample,
    table,
    words,
)
from tests.support import assert_rows, data_dir, physical_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic low-quality texts, each designed to violate exactly one rule.
RULE_VIOLATIONS = {
    "too_few_words": "the cat and the hat",
    "repeated_phrases": "buy one and get one free " * 3 + random_text(1, 20),
    "repeated_lines": "Home\nHome\nHome\n" + random_text(2, 20),
    "many_symbols": random_text(3, 20).replace(" ", "## "),
    "odd_word_length": " ".join("abcdefghijkl"),
    "few_letters": " ".join(str(number) for number in range(100, 120)),
    "shouting": "THIS IS THE BEST OFFER THAT YOU WILL EVER SEE HERE",
    "no_stop_words": " ".join(f"term{number}" for number in range(60)),
    "mostly_bullets": "\n".join(f"- {random_text(seed, 6)}" for seed in range(4)),
    "cut_off_lines": random_text(5, 20) + "...",
}


def measure(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        *RULE_VIOLATIONS.values(),
        "It was a bright day in April, and the clocks of the town were slow.",
        "## ##",
    ]
    return materialize(rule_ledger(table(spark, list(enumerate(texts)))))


def test_metrics_match_reference_on_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (1, "a a a a a"),
        (2, "a a a a a a"),
        (3, "x\n\n \n \nx\nx \nx\r\n"),
        (4, "b c " * 20_000),
    ]
    result = rule_ledger(table(spark, rows))
    assert_rows(
        result.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *measure(text)) for doc_id, text in rows],
    )
    assert has_no_python_udfs(result) and "Exchange" not in physical_plan(result)


def test_each_rule_flags_only_its_own_violation(ledger):
    reasons = dict(
        apply_policy(ledger, POLICIES["v3"]).select("doc_id", "reasons").collect()
    )
    assert [reasons[doc_id] for doc_id in range(len(RULE_VIOLATIONS) + 1)] == [
        *([name] for name in RULE_VIOLATIONS),
        [],
    ]


def test_later_policies_are_stricter(ledger):
    assert [
        apply_policy(ledger, policy).filter("kept").count()
        for policy in POLICIES.values()
    ] == [9, 4, 1]


def test_ablations_match_toggling_each_rule(ledger):
    policy = set(POLICIES["v2"])
    rows = apply_policy(ledger, POLICIES["v3"]).collect()

    def reference_ablation(name):
        changed = [
            row
            for row in rows
            if policy.isdisjoint(row.reasons)
            != (policy ^ {name}).isdisjoint(row.reasons)
        ]
        n_failing = sum(name in row.reasons for row in rows)
        return (
            name,
            name in policy,
            n_failing,
            len(changed),
            sum(row.n_words for row in changed),
        )

    assert_rows(
        compute_rule_ablations(ledger),
        [reference_ablation(rule.name) for rule in RULES],
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        rule_ledger(
            table(spark, []), [*RULES, Rule(0, "too_many_words", "n_words > 1000")]
        )


def test_empty_table(spark):
    empty_ledger = rule_ledger(table(spark, []))
    assert (
        apply_policy(empty_ledger).collect()
        == compute_rule_ablations(empty_ledger).collect()
        == []
    )


def test_query_matches_reference_metrics_and_labels_on_sample_data(spark):
    rows = queries.quality_verdicts(spark, data_dir("sf0.01")).collect()
    expected = [
        (doc_id, *measure(text))
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    assert_rows(
        [row[:7] for row in rows],
        [(*row, row[1] < 10 or 5 * row[5] > row[1]) for row in expected],
    )
    labels = dict(sample("labels", "doc_id", "quality"))
    confusion = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
