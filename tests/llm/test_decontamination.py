"""Tests for benchmark overlap detection against a brute-force reference."""

import hashlib
import re
from collections import defaultdict

import pytest

from aidloom.llm import queries
from aidloom.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    drop_contaminated,
)
from tests.llm.corpus import make_edge_case_rows, random_text, sample, table
from tests.support import assert_rows, data_dir

ITEMS_SCHEMA = "item_id long, text string"
# A synthetic benchmark question.
QUESTION = "Which of the four rivers named below is the longest, and where does it meet the sea?"


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_overlap(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - 9, min(len(tokens), 1))):
            ngram_index[tuple(tokens[start : start + 10])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    matched_positions |= set(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), len(matched_positions), sorted(
            matched_ids - {None}
        ), bool(matched_positions)


@pytest.mark.parametrize("max_broadcast_shingles", [0, 1000])
def test_edge_case_rows_and_items_match_reference(spark, max_broadcast_shingles):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (10, QUESTION[:52]),
        (2, "Élan vital"),
        (3, "zork"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, random_text(903, 12)),
        (6, "no " * 12),
        (7, " ".join(random_text(905, 30_000).split()[-10:])),
    ]
    rows = make_edge_case_rows() + [
        (1, f"Quiz: {QUESTION.upper().replace(' ', ' - ')} Answer below."),
        (2, " ".join(QUESTION.split()[2:11])),
        (3, " ".join(reversed(QUESTION.split()))),
        (4, "élan vital, Élan VITAL and zork_zork"),
        (5, "no " * 9 + "yes " + "no " * 25),
    ]
    match_config = MatchConfig(max_broadcast_shingles=max_broadcast_shingles)
    result = detect_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), match_config
    )
    actual = result.drop("spans").collect()
    assert_rows(actual, reference_overlap(rows, items))
    hit_counts = {row.doc_id: row.n_hit for row in actual}
    assert [hit_counts[doc_id] for doc_id in (1, 2, 3, 4, 5, 905)] == [
        17,
        0,
        0,
        4,
        25,
        10,
    ]


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [
        (1, item.replace("five", "5")),
        (2, item.replace("three", "3").replace("eight", "8")),
        (3, None),
    ]
    docs = table(spark, rows)
    clean_docs = drop_contaminated(
        docs,
        table(spark, [(1, item)], ITEMS_SCHEMA),
        MatchConfig(shingle_words=2, containment=0.7),
    )
    assert clean_docs.columns == docs.columns
    assert_rows(clean_docs.select("doc_id", "text"), rows[1:])


def test_empty_tables(spark):
    assert (
        detect_contamination(
            table(spark, []), table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert_rows(
        detect_contamination(
            table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
        ),
        [(1, 2, 0, [], [], False)],
    )


def test_query_matches_reference_on_sample_data(spark):
    expected = [
        (
            *fields,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *fields, ids, is_contaminated in reference_overlap(
            sample("documents", "doc_id", "text"),
            sample("benchmark", "item_id", "text"),
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, data_dir("sf0.01")), expected)
