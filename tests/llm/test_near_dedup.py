"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aidloom.llm import near_dedup, queries
from aidloom.llm.components import component_roots
from aidloom.llm.kernels.bitmaps import (
    Bitmaps,
    find_cross_block_candidates,
    may_match_rowwise,
    bitmap,
)
from aidloom.llm.near_dedup import (
    LSHForestConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from aidloom.sources.tables import inline_table
from aidloom.storage.scratch import materialize
from tests.llm.corpus import make_edge_case_rows, random_text, sample, table, words
from tests.support import assert_matches_sql, assert_rows, data_dir


def reference_clusters(rows, size):
    """Return ``(doc_id, n_shingles, component_id, kept)`` rows using all-pairs Jaccard similarity."""
    tokenized = [words((text or "").encode().lower().decode()) for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}
        - {()}
        for tokens in tokenized
    ]
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            for index in merged:
                clusters[index] = merged
    roots = [
        min({rows[index][0] for index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingles), root, doc_id == root)
        for (doc_id, _), shingles, root in zip(rows, shingle_sets, roots)
    ]


def numbered(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


ROWS = make_edge_case_rows() + [
    (1, numbered(0, 104)),
    (2, numbered(0, 84).upper().replace(" ", "\n ")),
    (3, numbered(200, 304)),
    (4, numbered(200, 283)),
    (5, "Too short"),
    (6, "too  SHORT"),
    (7, "too short too"),
    (8, "É"),
    (9, "é"),
    (10, random_text(900, 89)),
    (11, random_text(905, 29_000)),
    *((100 - step, numbered(1000 + 8 * step, 1104 + 8 * step)) for step in range(40)),
]


def test_clustering_handles_threshold_transitive_matches_and_edge_cases(spark):
    actual = cluster_near_duplicates(table(spark, ROWS)).collect()
    assert_rows(actual, reference_clusters(ROWS, 5))
    component_by_doc = {row.doc_id: row.component_id for row in actual}
    assert [component_by_doc[doc_id] for doc_id in (2, 4, 6, 7, 9, 100, 901, 905)] == [
        1,
        4,
        5,
        7,
        9,
        61,
        901,
        11,
    ]


def test_keeps_one_row_per_cluster(spark):
    docs = table(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        {row for row, ref in zip(ROWS, reference_clusters(ROWS, 5)) if ref[3]},
    )


def test_finds_all_matches_in_dense_regions(spark):
    # These texts share a template. Those with 24 extra words match only the few that have almost none.
    template, rng = numbered(0, 104), random.Random(0)
    rows = [
        (doc_id, f"{template} {random_text(doc_id, rng.choice([24, 24, 26, 40]))}")
        for doc_id in range(300)
    ]
    rows += [
        (300, f"{template} end"),
        *(
            (301 + variant, numbered(500, 900) + f" v{variant}")
            for variant in range(60)
        ),
    ]
    expected = reference_clusters(rows, 5)
    assert 100 < sum(row[3] for row in expected) < 200
    assert_rows(cluster_near_duplicates(table(spark, rows)), expected)


def test_finds_all_matches_near_similarity_threshold(spark):
    # Each copy replaces a few of the same eight words, giving one dense region with many pairs on either side of 0.8.
    rng, rows = random.Random(1), []
    for doc_id in range(250):
        edited_positions = rng.sample(range(5, 100, 12), rng.choice([3, 3, 4]))
        rows.append(
            (
                doc_id,
                " ".join(
                    f"x{rng.randrange(6)}" if i in edited_positions else f"w{i}"
                    for i in range(90)
                ),
            )
        )
    expected = reference_clusters(rows, 5)
    assert 20 < sum(row[3] for row in expected) < 200
    assert_rows(
        cluster_near_duplicates(
            table(spark, rows), LSHForestConfig(max_depth=4, leaf_size=1)
        ),
        expected,
    )


def test_external_node_pairs_only_with_smallest_member_when_overlaps_are_equal(spark):
    template = numbered(0, 104)
    smallest_node = 77
    external_node = 500
    texts = [
        (node, f"{template} a{node}" + ("" if node == smallest_node else f" b{node}"))
        for node in range(external_node)
    ]
    texts.append((external_node, f"{template} {numbered(900, 920)}"))
    members = inline_table(
        spark, [(node, "crowd") for node, _ in texts], "node long, region string"
    )
    roots = inline_table(
        spark, [(node, 0) for node in range(1, external_node)], "node long, root long"
    )
    node_texts = near_dedup._with_bitmaps(
        inline_table(spark, texts, "node long, text string"), LSHForestConfig()
    )
    assert_rows(
        near_dedup._find_skipped_candidates(
            members, roots, node_texts, LSHForestConfig()
        ),
        [(smallest_node, external_node)],
    )


def make_templated_docs(n_docs):
    """Return rows and their near-duplicate pairs from a 200-word template with 12 slots of 8 possible words each."""
    choices = np.random.default_rng(0).integers(8, size=(n_docs, 12))
    texts = [
        " ".join(f"v{slots[i // 17]}" if i % 17 == 8 else f"w{i}" for i in range(200))
        for slots in choices
    ]
    # Each differing word changes four of the 197 shingles, so a matching pair can differ in up to five words.
    return list(enumerate(texts)), np.argwhere(
        np.triu((choices[:, None] != choices).sum(axis=2) <= 5, 1)
    )


def test_templated_docs_keep_all_matches_and_prune_candidates_before_verification(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    monkeypatch.setattr(near_dedup, "_BLOCK_SETS", 64)
    rows, edges = make_templated_docs(1500)
    actual = cluster_near_duplicates(
        table(spark, rows), LSHForestConfig(shingle_words=4)
    ).collect()
    component_by_doc = {row.doc_id: row.component_id for row in actual}
    assert all(
        component_by_doc[left] == component_by_doc[right] for left, right in edges
    )
    assert {
        doc_id for doc_id in component_by_doc if component_by_doc[doc_id] != doc_id
    } <= set(edges.ravel())
    assert len(edges) > 200 and sum(pair_counts) < 12 * len(edges)


def test_large_components_are_compared_blockwise(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_SETS", 8)
    monkeypatch.setattr(near_dedup, "_LANE_BLOCKS", 2)
    rows, edges = make_templated_docs(600)
    root_by_node = {node: node % 3 if node < 450 else node for node, _ in rows}
    members = inline_table(
        spark, [(node, "crowd") for node in root_by_node], "node long, region string"
    )
    config = LSHForestConfig(shingle_words=4)
    roots = inline_table(spark, list(root_by_node.items()), "node long, root long")
    node_texts = near_dedup._with_bitmaps(
        inline_table(spark, rows, "node long, text string"), config
    )
    candidates = near_dedup._find_skipped_candidates(members, roots, node_texts, config)
    actual = near_dedup._confirmed(candidates, node_texts, config)
    assert_rows(
        actual,
        [
            (left, right)
            for left, right in edges.tolist()
            if root_by_node[left] != root_by_node[right]
        ],
    )


def test_bitmap_filter_has_no_false_negatives_across_widths():
    rng = np.random.default_rng(1)
    hashes = rng.integers(2**63, size=700, dtype=np.uint64)
    sets = [
        set(hashes[start : start + size])
        for size in range(1, 600, 7)
        for start in (0, size // 9, size // 4)
    ]
    bitmaps = Bitmaps.of(
        pa.array(map(len, sets)),
        pa.array(bitmap(np.array(list(hash_set))) for hash_set in sets),
    )
    candidates = {
        pair
        for batch in find_cross_block_candidates(bitmaps, bitmaps, (4, 5))
        for pair in zip(*batch)
    }
    matches = {
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
        if 5 * len(a & b) >= 4 * len(a | b)
    }
    assert matches <= candidates and len(candidates) < 1.2 * len(matches)
    shifted = Bitmaps(
        *(field if field is bitmaps.words else np.roll(field, -4) for field in bitmaps)
    )
    assert may_match_rowwise(bitmaps, shifted, (4, 5)).tolist() == [
        (i, i + 4) in candidates for i in range(len(sets))
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_single_null_text(spark, rows):
    assert_rows(
        cluster_near_duplicates(table(spark, rows)), reference_clusters(rows, 5)
    )


def test_connected_components_span_multiple_blocks(spark):
    path = random.Random(0).sample(range(1000, 1200), 200)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100)),
        (700, 701),
        (701, 700),
    ]
    edges_df = materialize(inline_table(spark, edges, "a long, b long").repartition(6))
    expected = [(node, 1000) for node in range(1001, 1200)] + [
        (node, 0) for node in (*range(1, 100), 500)
    ]
    assert_rows(component_roots(edges_df, block_edges=50), [*expected, (701, 700)])


def test_query_matches_reference_on_sample_data(spark):
    expected = reference_clusters(
        sample("documents", "doc_id", "text", scale="sf0.001"), 4
    )
    assert not all(row[3] for row in expected)
    assert_rows(queries.near_duplicates(spark, data_dir("sf0.001")), expected)


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.near_duplicates(spark, input_dir),
        input_dir,
        queries.get_reference_sql()["near_duplicates"],
    )
