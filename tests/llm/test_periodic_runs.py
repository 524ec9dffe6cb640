"""Tests for periodic run detection against a brute-force search over all periods and positions."""

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aidloom.llm.kernels.basic_factors import find_runs
from aidloom.llm.kernels.batches import lengths_to_offsets
from aidloom.llm.periodic_runs import collapse_runs, remove_periodic_repeats
from aidloom.llm.queries import run_digests
from tests.llm.corpus import make_edge_case_rows, random_text, sha256, table, words
from tests.support import assert_rows, physical_plan


def reference_runs(tokens, min_length=6, min_exponent=4):
    """Return ``(start, length, period)`` per run. Periods are tried in ascending order, so the smallest is kept."""
    period_by_span = {}
    codes = np.unique(np.array(tokens, object), return_inverse=True)[1]
    for period in range(1, len(tokens) // min_exponent + 1):
        matches = codes[period:] == codes[:-period]
        start = 0
        for is_equal, group in (
            groupby(matches.tolist()) if matches.sum() >= period else ()
        ):
            size = len(list(group))
            if is_equal and size + period >= max(min_length, min_exponent * period):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(text):
    """Collapse each run to its first period and return ``(n_words, n_dropped, runs, text)``."""
    tokens = words(text)
    runs = reference_runs(tokens)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        len(tokens),
        len(dropped),
        runs,
        " ".join(word for i, word in enumerate(tokens) if i not in dropped),
    )


def reference_digests(text):
    """Return the expected ``run_digests`` row for a text, excluding the document ID."""
    n_words, n_dropped, runs, collapsed_text = reference_collapse(text)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *longest_run_stats,
        sha256(serialized_runs),
        sha256(collapsed_text),
        n_words,
        n_dropped,
    )


periodic_sequences = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.builds(
        lambda pattern, repeats, suffix: pattern * repeats + suffix,
        inner,
        st.integers(1, 5),
        inner,
    ),
    max_leaves=4,
)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(periodic_sequences, max_size=4), st.integers(1, 8), st.integers(3, 5))
def test_find_runs_returns_each_run_once(rows, min_length, min_exponent):
    offsets = lengths_to_offsets(np.array([len(row) for row in rows], np.int64))
    actual = find_runs(
        np.array(sum(rows, []), np.int32), offsets, min_length, min_exponent
    )
    expected = [
        (offset + start, length, period)
        for offset, row in zip(offsets, rows)
        for start, length, period in reference_runs(row, min_length, min_exponent)
    ]
    assert list(zip(*actual)) == expected


ROWS = make_edge_case_rows() + [
    (1, "no " * 5),
    (2, "no\t" * 6),
    (3, "so " + "a b c " * 3 + "a b end"),
    (4, "so " + "a b c\n" * 4 + "a end"),
    (5, ("x " * 7 + "y ") * 4),
    (6, "a b " * 4 + "a " * 7 + "A " * 8),
    (7, f"{random_text(1, 50)} " + f"{random_text(2, 1025)} " * 4 + random_text(3, 9)),
    (8, "é " * 3000),
    *(
        (10 + seed, " ".join(random.Random(seed).choices("ab", [3, 1], k=400)))
        for seed in range(20)
    ),
]


def test_collapse_runs_matches_reference_without_shuffle(spark):
    collapsed_df = collapse_runs(table(spark, ROWS))
    actual = [
        (*row[:3], list(map(tuple, row.runs)), row.text)
        for row in collapsed_df.collect()
    ]
    assert_rows(actual, [(doc_id, *reference_collapse(text)) for doc_id, text in ROWS])
    text_by_doc = {row[0]: row[-1] for row in actual}
    assert [text_by_doc[doc_id] for doc_id in (1, 2, 4, 5, 900)] == [
        "no no no no no",
        "no",
        "so a b c end",
        "x y",
        "",
    ]
    plan = physical_plan(collapsed_df)
    assert "Exchange" not in plan and plan.count("search(") == 1


def test_remove_periodic_repeats_preserves_whitespace_and_columns(spark):
    def reference_remove_repeats(text):
        runs = reference_runs(words(text))
        segments = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        dropped = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        return "".join(
            segment for i, segment in enumerate(segments) if i not in dropped
        )

    rows = [*ROWS, (50, "Title\n\n" + "  buy it now\r\n" * 5 + "\tThe end\n")]
    cleaned_df = remove_periodic_repeats(docs := table(spark, rows))
    assert cleaned_df.columns == docs.columns and "Exchange" not in physical_plan(
        cleaned_df
    )
    actual = cleaned_df.select("doc_id", "text").collect()
    assert_rows(
        actual,
        [(doc_id, text and reference_remove_repeats(text)) for doc_id, text in rows],
    )
    assert dict(actual)[50] == "Title\n\n  buy it now\r\n\tThe end\n"
    assert_rows(
        remove_periodic_repeats(table(spark, [(1, ""), (2, None)])).select("text"),
        [("",), (None,)],
    )


def test_digests_and_longest_run_match_reference(spark):
    assert_rows(
        run_digests(table(spark, ROWS)),
        [(doc_id, *reference_digests(text)) for doc_id, text in ROWS],
    )


def test_runs_do_not_cross_document_boundaries(spark):
    assert (
        collapse_runs(table(spark, [(doc_id, "ha ha ha") for doc_id in range(50)]))
        .filter("n_dropped > 0")
        .isEmpty()
    )


def test_collapses_million_word_document(spark):
    (row,) = collapse_runs(
        table(spark, [(1, "go " + "round and round we go " * 200_000)])
    ).collect()
    assert (row.runs, row.text) == ([(0, 1_000_001, 5)], "go round and round we")


def test_handles_empty_table_and_rejects_low_min_exponent(spark):
    assert run_digests(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(table(spark, []), min_exponent=2)
