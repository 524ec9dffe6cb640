"""Tests for the prefix trie against a dictionary of all prefixes. All conversations are synthetic."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aidloom.llm import centroids
from aidloom.llm.digests import compute_id_list_digests
from aidloom.llm.prefix_trie import ROOT, build_prefix_trie, find_shared_prefixes
from aidloom.llm.queries import trie_digests
from aidloom.sources.tables import inline_table
from tests.llm.corpus import random_text, sha256, table, words
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
COUNT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def reference_trie(conversations):
    """Yield the expected ``trie_digests`` rows, given each conversation's list of ``(role, text)`` turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    totals = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].append(prefix)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_totals = ids_by_prefix[prefix], [
            totals[child] for child in children[prefix]
        ]
        node_savings = (len(ids) - 1) * len(words(prefix[-1][1])) if prefix else 0
        totals[prefix] = max(
            sum(leaves for leaves, _ in child_totals), 1
        ), node_savings + sum(saved for _, saved in child_totals)
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        yield ids[0], len(prefix), parent_id, len(ids), len(child_totals), *totals[
            prefix
        ], sha256(terminal_ids)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return table(spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def make_branching_conversations(n_conversations, max_new_turns):
    """Generate conversations that each extend a random prefix of an earlier one."""
    rng, conversations = random.Random(1), {-3: []}
    for conv_id in rng.sample(range(10_000), n_conversations):
        base_turns = rng.choice(list(conversations.values()))
        roles = rng.choices(["user", "assistant"], k=rng.randint(0, max_new_turns))
        new_turns = [(role, "word " * rng.randrange(3)) for role in roles]
        conversations[conv_id] = (
            base_turns[: rng.randint(len(base_turns) // 2, len(base_turns))] + new_turns
        )
    return conversations


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(1, 9), st.integers(-5, 5)),
        min_size=1,
        max_size=60,
    )
)
def test_in_memory_centroid_decomposition_computes_subtree_sums(nodes):
    parents = np.array(
        [
            max(index - parent_offset, 0)
            for index, (parent_offset, _, _) in enumerate(nodes)
        ]
    )
    node_values = np.array([node[1:] for node in nodes])
    expected = node_values.copy()
    for index in reversed(np.flatnonzero(parents != np.arange(len(nodes)))):
        expected[parents[index]] += expected[index]
    assert np.array_equal(
        centroids.decompose(parents, expected[:, 0], node_values), expected
    )


def test_digests_with_duplicate_and_empty_conversations(spark):
    conversations = make_branching_conversations(300, 3)
    conv_ids_df = inline_table(
        spark, [(conv_id,) for conv_id in (*conversations, -3, None)], "conv_id long"
    )
    assert_rows(
        trie_digests(make_turns_df(spark, conversations), conv_ids_df),
        reference_trie(conversations),
    )


def test_splitting_components_and_conversations_across_tasks_preserves_results(spark):
    conversations = {
        conv_id: turns
        for conv_id, turns in make_branching_conversations(60, 6).items()
        if turns
    }
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), local_nodes=8, piece_turns=4
    )
    assert_rows(
        trie.nodes.select(*COUNT_COLUMNS),
        [row[:-1] for row in reference_trie(conversations)],
    )
    assert trie.paths.count() == sum(
        map(len, conversations.values())
    ) and trie.ends.count() == len(conversations)


def test_shared_prefixes_match_pairwise_comparison_and_root_totals(spark):
    conversations = make_branching_conversations(80, 3) | {-1: []}
    expected = []
    for conv_id, turns in conversations.items():
        earlier_ids = [other for other in conversations if other < conv_id]
        matches = [
            (-n, other)
            for other in earlier_ids
            for n in range(1, len(turns) + 1)
            if conversations[other][:n] == turns[:n]
        ]
        neg_prefix_length, shared_with = min(matches, default=(0, None))
        n_words = sum(len(words(text)) for _, text in turns[:-neg_prefix_length])
        ids_with_prefix = [
            other
            for other in conversations
            if conversations[other][: len(turns)] == turns
        ]
        is_redundant = any(
            other < conv_id or len(conversations[other]) > len(turns)
            for other in ids_with_prefix
        )
        expected.append(
            (
                conv_id,
                len(turns),
                -neg_prefix_length,
                n_words,
                shared_with,
                is_redundant,
            )
        )

    trie = build_prefix_trie(
        make_turns_df(spark, conversations),
        inline_table(spark, list(zip(conversations)), "conv_id long"),
    )
    actual = find_shared_prefixes(trie).collect()
    root = trie.nodes.filter("depth = 0").first()
    assert_rows(actual, expected)
    assert sum(row.n_shared_words for row in actual) == root.saved_tokens
    assert sum(not row.is_redundant for row in actual) == root.n_leaves


def test_deep_chain_has_logarithmic_decomposition_depth(spark, monkeypatch):
    split_calls = []
    original_split = centroids._split_at_centroids
    monkeypatch.setattr(
        centroids,
        "_split_at_centroids",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    chain = [("user", "again and again")] * 1600
    conversations = {1: chain, 2: chain[:1000], 3: [*chain[:700], ("user", "enough")]}
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), local_nodes=300, piece_turns=500
    )
    assert_rows(
        trie.nodes.select(*COUNT_COLUMNS),
        [row[:-1] for row in reference_trie(conversations)],
    )
    assert 2 <= len(split_calls) <= 4


def test_digests_handle_edge_case_rows(spark):
    long_text = random_text(0, 30_000)
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
    ]
    rows += [
        (3, 0, "us", "er"),
        (3, 0, "us", "er"),
        (4, 0, "use", "r"),
        (None, 0, "a", "b"),
    ]
    conversations = {
        1: [("", ""), ("user", long_text)],
        3: [("us", "er")] * 2,
        4: [("use", "r")],
    }
    assert_rows(
        trie_digests(table(spark, rows, TURNS_SCHEMA)),
        reference_trie(conversations | {2: conversations[1]}),
    )


def test_turn_number_ties_are_broken_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    assert_rows(
        build_prefix_trie(table(spark, rows, TURNS_SCHEMA)).nodes.select(
            "depth", "n_convs"
        ),
        [(0, 2), (1, 2), (2, 2)],
    )


def test_empty_turns_table(spark):
    assert trie_digests(table(spark, [], TURNS_SCHEMA)).collect() == []
    trie = build_prefix_trie(
        table(spark, [], TURNS_SCHEMA), inline_table(spark, [(8,)], "conv_id int")
    )
    assert_rows(trie.nodes, [(ROOT, None, 8, 0, None, 0, 1, 0, 1, 0)])


def test_long_id_list_is_hashed_across_chunks_and_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    ids_by_key = {b"long": range(-500, 3000, 3), b"short": [9, 10], b"one": [4]}
    members = inline_table(
        spark,
        [(key, id_) for key, ids in ids_by_key.items() for id_ in ids],
        "key binary, id long",
    )
    expected = [
        (key, sha256(",".join(map(str, ids)))) for key, ids in ids_by_key.items()
    ]
    assert_rows(compute_id_list_digests(members, chunk_bits=5), expected)
