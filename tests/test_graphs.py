"""Check chain traversal, connected components and PageRank against pure Python reference implementations."""

import random

import pytest

from aidloom.operators.graphs import (
    bipartite_pagerank,
    connected_components,
    follow_chains,
)
from aidloom.sources.tables import inline_table
from tests.support import assert_rows


def follow_successors(successors, node):
    visited = []
    while successors.get(node) is not None:
        if node in visited:
            return None, None
        visited.append(node)
        node = successors[node]
    return node, len(visited)


def test_follow_chains_finds_terminal_nodes_and_detects_cycles(spark):
    successors = {node: node + 1 for node in range(1000, 1300)}
    successors |= {1: None, 2: 1, 3: 3, 4: 5, 5: 6, 6: 4, 7: 4, 8: 9, 9: 8}
    successors |= {node: 1200 for node in range(100, 200)}
    edges_df = inline_table(spark, list(successors.items()), "node bigint, next bigint")
    assert_rows(
        follow_chains(edges_df, "node", "next"),
        [(node, *follow_successors(successors, node)) for node in successors],
    )


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(8)
    path = rng.sample(range(1000, 2000), 70)
    groups = [*zip(path, path[1:]), range(3000, 3200), (5000,), (5001, 5001)]
    groups += [rng.sample(range(150), rng.randrange(1, 4)) for _ in range(70)]
    components = []
    for group in map(set, groups):
        disjoint = [component for component in components if not component & group]
        components = [
            *disjoint,
            group.union(*(component for component in components if component & group)),
        ]

    rows = [(group_id, node) for group_id, group in enumerate(groups) for node in group]
    actual = connected_components(
        inline_table(spark, rows, "party int, node bigint"), "party", "node"
    )
    assert_rows(
        actual,
        [(node, min(component)) for component in components for node in component],
    )


@pytest.mark.parametrize(
    "max_dense_side, iterations",
    [(10, 20), (10, 1), (2, 3)],
    ids=["folded", "once", "joined"],
)
def test_pagerank_matches_power_iteration(spark, max_dense_side, iterations):
    rng = random.Random(9)
    weights = {
        (rng.choice("ABCD"), rng.choice("ABEFGHIJK")): rng.uniform(1, 9)
        for _ in range(25)
    }
    edges = {(("giver", a), ("taker", b)): weight for (a, b), weight in weights.items()}
    edges |= {(dst, src): weight for (src, dst), weight in edges.items()}
    out_weights = {
        node: sum(w for (src, _), w in edges.items() if src == node)
        for node, _ in edges
    }
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(iterations):
        inflow = {
            n: sum(
                scores[a] * w / out_weights[a] for (a, b), w in edges.items() if b == n
            )
            for n in scores
        }
        scores = {node: 0.15 / len(scores) + 0.85 * inflow[node] for node in scores}

    edges_df = inline_table(
        spark,
        [(*pair, w) for pair, w in weights.items()],
        "giver string, taker string, w double",
    )
    actual = bipartite_pagerank(
        edges_df, ("giver", "taker"), "w", iterations, max_dense_side=max_dense_side
    )
    assert_rows(
        actual, [(*node, score) for node, score in scores.items()], tolerance=1e-12
    )


def test_empty_graphs_return_empty_results(spark):
    empty_df = inline_table(spark, [], "a bigint, b bigint, w double")
    assert follow_chains(empty_df, "a", "b").count() == 0
    assert connected_components(empty_df, "a", "b").count() == 0
    assert bipartite_pagerank(empty_df, ("a", "b"), "w", iterations=1).count() == 0
