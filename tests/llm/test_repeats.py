"""Tests for byte-level and passage-level deduplication against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from aidloom.llm import queries
from aidloom.llm.substring_dedup import remove_seen_passages
from aidloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import make_edge_case_rows, random_text, sample, table, words
from tests.support import assert_matches_sql, assert_rows, data_dir


def windows(tokens, length):
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def cut(tokens, length, should_remove):
    """Remove matching windows and return the removed spans and the remaining tokens (bytes or words)."""
    removed = [False] * len(tokens)
    for start, window in enumerate(windows(tokens, length)):
        if should_remove(window):
            removed[start : start + length] = [True] * length
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs], [
        token for token, is_removed in zip(tokens, removed) if not is_removed
    ]


def without_repeated_bytes(rows, length):
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window for text in encoded_texts for window in windows(text, length)
    )
    for (doc_id, _), text in zip(rows, encoded_texts):
        spans, remaining = cut(text, length, lambda window: counts[window] > 1)
        yield doc_id, len(text), len(text) - len(remaining), spans, bytes(remaining)


def without_seen_passages(rows, length):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, tuple(words(text)))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, tokens in ranked_docs:
        for window in windows(tokens, length):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for rank, doc_id, tokens in ranked_docs:
        spans, remaining = cut(
            tokens, length, lambda window, rank=rank: min_rank_by_window[window] < rank
        )
        yield doc_id, len(tokens), len(tokens) - len(remaining), spans, " ".join(
            remaining
        )


def plain(df):
    return [
        (*row[:3], [tuple(span) for span in row.spans], row[4]) for row in df.collect()
    ]


def test_remove_repeated_bytes_handles_edge_case_rows(spark):
    passage = random_text(1, 200).encode("ascii", "replace").decode()
    rows = make_edge_case_rows() + [
        (1, f"<{passage[:400]}>{random_text(2, 50)}"),
        (2, f"{random_text(3, 50)}[{passage[:400]}]"),
        (3, f"({passage[500:899]})"),
        (4, f"{{{passage[500:899]}}}"),
        (5, "x" * 400),
        (6, "y" * 401),
        (7, "ab" * 3000),
        (8, f"é{random_text(4, 90)}é and again ©{random_text(4, 90)}è"),
        (9, random_text(5, 90)[:200]),
        (10, random_text(5, 90)[200:]),
        (11, random_text(5, 90)),
    ]
    result = remove_repeated_bytes(table(spark, rows))
    actual = plain(result)
    assert_rows(actual, without_repeated_bytes(rows, 400))
    removed_counts = {row[0]: row[2] for row in actual}
    assert [removed_counts[doc_id] for doc_id in range(1, 8)] == [
        400,
        400,
        0,
        0,
        0,
        401,
        6000,
    ]
    assert result.filter("doc_id = 8").first().text.startswith("é and again ¨")


def test_remove_seen_passages_handles_edge_case_rows(spark):
    passage = words(random_text(1, 40))
    rows = make_edge_case_rows() + [
        (1, " ".join(passage * 2)),
        (2, "before\n" + "\t ".join(passage[:13]) + "\nafter"),
        (3, "before " + " ".join(passage[20:32]) + " after"),
        (4, " ".join(passage).upper()),
        (5, "la " * 500),
        (6, "la " * 13),
        (7, random_text(900, 90)),
        (2**62, random_text(905, 30_000)),
    ]
    actual = plain(remove_seen_passages(table(spark, rows)))
    assert_rows(actual, without_seen_passages(rows, 13))
    removed_counts = {row[0]: row[2] for row in actual}
    assert [removed_counts[doc_id] for doc_id in (*range(1, 8), 2**62)] == [
        0,
        13,
        0,
        0,
        0,
        13,
        0,
        30_000,
    ]


@pytest.mark.parametrize(
    ("operator", "expected", "separator"),
    [
        (remove_repeated_bytes, without_repeated_bytes, ""),
        (remove_seen_passages, without_seen_passages, " "),
    ],
)
def test_matches_reference_when_skewed_anchors_exceed_shard_size(
    spark, operator, expected, separator
):
    rng = random.Random(0)
    rows = [
        (doc_id, separator.join(rng.choices("aab", k=rng.randint(0, 120))))
        for doc_id in range(120)
    ]
    assert_rows(plain(operator(table(spark, rows), 16, 200)), expected(rows, 16))


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_seen_passages])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).collect() == []


def test_queries_match_reference_on_sample_data(spark):
    rows = sample("documents", "doc_id", "text", scale="sf0.001")
    deduped = without_repeated_bytes(rows, 400)
    byte_digests = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in deduped
    ]
    passage_digests = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in without_seen_passages(rows, 13)
    ]
    assert any(row[2] for row in byte_digests) and any(
        row[2] for row in passage_digests
    )
    assert_rows(queries.repeated_bytes(spark, data_dir("sf0.001")), byte_digests)
    assert_rows(queries.seen_passages(spark, data_dir("sf0.001")), passage_digests)


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.seen_passages(spark, input_dir),
        input_dir,
        queries.get_reference_sql()["seen_passages"],
    )
