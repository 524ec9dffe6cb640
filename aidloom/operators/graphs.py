"""Chain traversal, connected components and PageRank, with iteration counts that barely grow with graph size.

Each iteration is materialized to shared storage to truncate lineage, so a lost executor costs only one task.
Intermediate results are deleted once the final result is materialized.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.numeric import ratio
from aidloom.operators.columns import union_with_tag
from aidloom.operators.joins import join_lookup
from aidloom.operators.moments import compute_cross_products, linear_combination
from aidloom.sources.tables import inline_table
from aidloom.storage.scratch import (
    keeping_only_result,
    materialize,
    materialize_and_measure,
)

MAX_DENSE_SIDE = 96


@keeping_only_result
def follow_chains(links: DataFrame, node: str, successor: str) -> DataFrame:
    """Resolve each node to the end of its successor chain, returning ``node``, ``chain_end`` and ``n_steps``.

    ``links`` has one row per node. A chain ends when the successor is null or has no row. Both outputs are
    null for nodes on or leading into a cycle. Pointer jumping doubles the distance covered in each iteration.
    """
    pointers = links.select(
        node,
        F.coalesce(successor, node).alias("reached"),
        F.col(successor).isNotNull().cast("bigint").alias("n_steps"),
        F.col(successor).isNull().alias("ended"),
    )
    unresolved_count = F.count_if(~F.col("ended"))
    pointers, metrics = materialize_and_measure(pointers, n_open=unresolved_count)
    previous_metrics = None
    # Each iteration resolves at least one node of any unresolved finite chain. No progress means only cycles remain.
    while metrics["n_open"] and metrics != previous_metrics:
        next_hops = pointers.select(
            node, F.struct("reached", "n_steps", "ended").alias("onward")
        )
        advanced = join_lookup(
            pointers.filter(~F.col("ended")), next_hops, {"reached": node}
        ).select(
            node,
            F.coalesce("onward.reached", "reached").alias("reached"),
            (F.col("n_steps") + F.coalesce("onward.n_steps", F.lit(0))).alias(
                "n_steps"
            ),
            F.coalesce("onward.ended", F.lit(True)).alias("ended"),
        )
        previous_metrics = metrics
        pointers, metrics = materialize_and_measure(
            pointers.filter("ended").union(advanced), n_open=unresolved_count
        )
    is_resolved = F.col("ended")
    return pointers.select(
        node,
        F.when(is_resolved, F.col("reached")).alias("chain_end"),
        F.when(is_resolved, F.col("n_steps")).alias("n_steps"),
    )


@keeping_only_result
def connected_components(memberships: DataFrame, group: str, node: str) -> DataFrame:
    """Label each node with ``component``, the minimum node reachable through shared groups.

    Each group is represented as a star around its minimum member to avoid generating all pairs. The stars
    are merged by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), which shorten long paths geometrically without increasing the edge count.
    """
    group_minima = memberships.groupBy(group).agg(F.min(node).alias("low"))
    edges = join_lookup(memberships, group_minima, [group]).select(
        F.col(node).alias("high"), "low"
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    changed = True
    while changed:
        large_star_edges = materialize(_deduplicate_edges(_large_star(edges)))
        edges, metrics = materialize_and_measure(
            _deduplicate_edges(_small_star(large_star_edges)), moving=F.bool_or("moved")
        )
        changed = metrics["moving"]
    labelled = (
        memberships.select(node)
        .distinct()
        .join(edges, F.col(node) == F.col("high"), "left")
    )
    return labelled.select(node, F.coalesce("low", node).alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    joined = join_lookup(edges, _find_min_neighbours(edges), {"low": "high"})
    return joined.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    is_redirected = F.col("low") != F.col("lowest")
    return join_lookup(edges, _find_min_neighbours(edges), ["high"]).select(
        F.when(is_redirected, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (is_redirected | F.col("moved")).alias("moved"),
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def bipartite_pagerank(
    links: DataFrame,
    sides: tuple[str, str],
    weight: str,
    iterations: int = 20,
    damping: float = 0.85,
    max_dense_side: int = MAX_DENSE_SIDE,
) -> DataFrame:
    """Compute weighted PageRank on an undirected bipartite graph, starting from uniform scores.

    ``links`` has one row per pair of non-null nodes, with a positive weight. The result has ``side``
    (the name of the node's column), ``node`` and ``score``. If the first side has at most
    ``max_dense_side`` nodes, all iterations together cost one pass over the other side; otherwise each
    iteration requires a join.
    """
    links = materialize(links)
    totals = links.groupBy(sides[0]).agg(F.sum(weight)).take(max_dense_side + 1)
    if 0 < len(totals) <= max_dense_side:
        return _pagerank_by_projection(
            links, sides, weight, dict(sorted(totals)), iterations, damping
        )
    return _pagerank_by_joins(links, sides, weight, iterations, damping)


def _pagerank_by_projection(
    links: DataFrame,
    sides: tuple[str, str],
    weight: str,
    hubs: dict,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute PageRank on a hub-to-hub projection, since every two-step path from a hub ends at a hub."""
    hub, spoke = sides
    weight_cols = [f"weight_{index}" for index in range(len(hubs))]
    weight_sums = (
        F.sum(F.when(F.col(hub) == hub_id, F.col(weight)).otherwise(0.0))
        for hub_id in hubs
    )
    spokes = links.groupBy(spoke).agg(
        F.sum(weight).alias("total"),
        *(total.alias(name) for total, name in zip(weight_sums, weight_cols)),
    )
    spokes, metrics = materialize_and_measure(spokes, n_spokes=F.count("*"))
    cross_products = compute_cross_products(
        spokes,
        [ratio(name, "total") for name in weight_cols],
        [*weight_cols, F.lit(1.0)],
    )
    hub_totals = np.array(list(hubs.values()))
    transition_matrix = cross_products[:, :-1] / hub_totals
    unit_inflow = cross_products[:, -1]

    # A spoke's score is always `base` plus the hub contributions from the previous iteration.
    n_nodes = len(hubs) + metrics["n_spokes"]
    teleport = (1 - damping) / n_nodes
    hub_scores = np.full(len(hubs), 1 / n_nodes)
    base = 1 / n_nodes
    hub_outflow = np.zeros(len(hubs))
    for _ in range(iterations):
        hub_inflow = base * unit_inflow + transition_matrix @ hub_outflow
        hub_scores, base, hub_outflow = (
            teleport + damping * hub_inflow,
            teleport,
            damping * hub_scores,
        )

    schema = f"node {links.schema[hub].dataType.simpleString()}, score double"
    spoke_score = base + linear_combination(weight_cols, hub_outflow / hub_totals)
    scores = {
        hub: inline_table(
            links.sparkSession, list(zip(hubs, hub_scores.tolist())), schema
        ),
        spoke: spokes.select(F.col(spoke).alias("node"), spoke_score.alias("score")),
    }
    return union_with_tag(scores, "side")


@keeping_only_result
def _pagerank_by_joins(
    links: DataFrame,
    sides: tuple[str, str],
    weight: str,
    iterations: int,
    damping: float,
) -> DataFrame:
    endpoints = [
        F.struct(F.lit(side).alias("side"), F.col(side).alias("node")) for side in sides
    ]
    directed_pairs = [
        F.struct(src.alias("source"), dst.alias("target"))
        for src, dst in (endpoints, endpoints[::-1])
    ]
    edges = links.select(F.inline(F.array(*directed_pairs)), weight)
    nodes = edges.groupBy("source").agg(F.sum(weight).alias("total"))
    nodes, metrics = materialize_and_measure(nodes, n_nodes=F.count("*"))
    n_nodes = max(metrics["n_nodes"], 1)
    edges = join_lookup(edges, nodes, ["source"]).select(
        "source", "target", ratio(weight, "total").alias("share")
    )
    edges = materialize(edges)
    scores = nodes.select("source", F.lit(1 / n_nodes).alias("score"))
    for _ in range(iterations):
        score = (1 - damping) / n_nodes + damping * F.sum(
            F.col("score") * F.col("share")
        )
        new_scores = (
            join_lookup(edges, scores, ["source"])
            .groupBy("target")
            .agg(score.alias("score"))
        )
        scores = materialize(new_scores.withColumnRenamed("target", "source"))
    return scores.select("source.side", "source.node", "score")
