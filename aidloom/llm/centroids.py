"""Compute subtree sums over a forest by centroid decomposition, in few passes regardless of depth or width.

Within a component, the nodes whose subtrees hold more than half of its weight form a path from the root, and
the deepest of them is the centroid. The centroid's subtree is summed once and added to every node on that
path. Removing the centroid leaves components of at most half the weight, which are processed recursively.
Each node therefore contributes to each ancestor exactly once, through the first centroid between the two.

Large components are split with joins and aggregations, one level at a time. Small ones are distributed to
tasks, which continue the same recursion in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.llm.steps import shuffle_join, stored_step
from aidloom.operators.columns import stack
from aidloom.operators.joins import join_lookup
from aidloom.operators.sizing import get_shuffle_partitions
from aidloom.storage.scratch import materialize

MAX_LOCAL_NODES = 2_000
_BLOCK_NODES = 200_000
_BLOCKS_PER_PARTITION = 4


@stored_step
def subtree_totals(
    forest: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    local_nodes: int = MAX_LOCAL_NODES,
) -> DataFrame:
    """Replace the integer ``values`` columns of a materialized ``forest`` with each node's subtree sums.

    ``forest`` has one row per ``node``, with its ``parent``, ``depth``, root (``top``) and subtree weight
    (``load``); node weights can be any positive values. ``path`` identifies a downward path through the node, and
    ``paths`` has the ``node`` and ``parent`` at each ``depth`` of each ``path``. Other columns pass through.
    Components of up to ``local_nodes`` nodes are processed in memory within tasks; this does not affect the result.
    """
    n_blocks = max(
        math.ceil(forest.count() / _BLOCK_NODES),
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(forest.sparkSession),
    )
    nodes = forest.withColumns(
        {_total(name): F.lit(0).cast("bigint") for name in values}
    )
    small_components = []
    while not (
        large_components := _find_large_components(nodes, local_nodes)
    ).isEmpty():
        small_components.append(
            join_lookup(nodes, large_components, ["top"], "left_anti")
        )
        nodes = _split_at_centroids(
            join_lookup(nodes, large_components, ["top"], "inner"), paths, values
        )
    output_schema = forest.drop("top", "load").schema

    def sum_block_subtrees(block: pa.Table) -> pa.Table:
        parent_idx = pc.index_in(block["parent"], block["node"]).fill_null(0).to_numpy()
        parents = np.where(
            pc.equal(block["node"], block["top"]).to_numpy(),
            np.arange(len(block)),
            parent_idx,
        )
        inputs, acc = (
            np.column_stack([block[name].to_numpy() for name in names])
            for names in (values, total_cols)
        )
        sums = acc + decompose(parents, block["load"].to_numpy(), inputs)
        columns = {name: block[name] for name in output_schema.names} | dict(
            zip(values, sums.T)
        )
        return pa.table(columns)

    total_cols = [_total(name) for name in values]
    blocks = stack(nodes, *small_components).withColumn(
        "block", F.pmod(F.xxhash64("top"), F.lit(n_blocks))
    )
    return blocks.groupBy("block").applyInArrow(
        sum_block_subtrees, output_schema.toNullable()
    )


def decompose(parents: np.ndarray, load: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute subtree sums in memory, splitting all components at once. In ``parents``, a root points to itself."""
    sums = np.zeros_like(values)
    nodes = np.arange(len(parents))
    while len(nodes):
        index = np.arange(len(nodes))
        roots = _find_roots(parents)
        on_path = 2 * load > load[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != index)]] = False
        in_subtree = is_centroid[_find_roots(np.where(is_centroid, index, parents))]

        subtotals = np.zeros_like(values, shape=(len(nodes), values.shape[1]))
        centroid_load = np.zeros_like(load)
        np.add.at(subtotals, roots[in_subtree], values[nodes[in_subtree]])
        centroid_load[roots[is_centroid]] = load[is_centroid]
        sums[nodes[on_path]] += subtotals[roots[on_path]]

        keep_mask = ~is_centroid
        parents = (np.cumsum(keep_mask) - 1)[
            np.where(is_centroid[parents], index, parents)
        ][keep_mask]
        nodes = nodes[keep_mask]
        load = (load - on_path * centroid_load[roots])[keep_mask]
    return sums


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents


def _find_large_components(nodes: DataFrame, local_nodes: int) -> DataFrame:
    sizes = nodes.groupBy("top").agg(
        F.count("*").alias("n_nodes"), F.max("load").alias("whole_load")
    )
    return materialize(
        sizes.filter(F.col("n_nodes") > max(local_nodes, 1)).drop("n_nodes")
    )


@stored_step
def _split_at_centroids(
    nodes: DataFrame, paths: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Run one level of the decomposition. Each centroid becomes a single-node component with zeroed values."""
    on_path = 2 * F.col("load") > F.col("whole_load")
    centroids = (
        nodes.filter(on_path)
        .groupBy("top")
        .agg(F.max(F.struct("depth", "node", "load")).alias("centroid"))
    )
    df = join_lookup(nodes, materialize(centroids), ["top"], "inner")
    # A node descends from the centroid if its ancestor at centroid depth + 1 is the centroid's child (its new root).
    ancestors = paths.select(
        "path",
        F.col("depth").alias("step"),
        F.struct("node", "parent").alias("ancestor"),
    )
    joined_df = shuffle_join(
        df.withColumn("step", F.col("centroid.depth") + 1),
        ancestors,
        ["path", "step"],
        "left",
    )
    joined_df = materialize(joined_df)

    is_centroid = F.col("node") == F.col("centroid.node")
    is_descendant = (F.col("depth") >= F.col("step")) & (
        F.col("ancestor.parent") == F.col("centroid.node")
    )
    sums = F.struct(*(F.sum(name).alias(name) for name in values)).alias("subtotal")
    subtotals = materialize(
        joined_df.filter(is_centroid | is_descendant).groupBy("top").agg(sums)
    )
    updates = {
        "top": F.when(is_centroid, F.col("node"))
        .when(is_descendant, F.col("ancestor.node"))
        .otherwise(F.col("top")),
        "load": F.col("load")
        - F.when(on_path & ~is_centroid, F.col("centroid.load")).otherwise(0),
    }
    for name in values:
        updates[_total(name)] = F.col(_total(name)) + F.when(
            on_path, F.col("subtotal")[name]
        ).otherwise(0)
        updates[name] = F.when(is_centroid, 0).otherwise(F.col(name))
    updated_df = join_lookup(joined_df, subtotals, ["top"], "inner").withColumns(
        updates
    )
    return updated_df.select(nodes.drop("whole_load").columns)


def _total(name: str) -> str:
    return f"{name}_so_far"
