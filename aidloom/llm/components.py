"""Connected components for graphs with dense clusters, using local edge contraction to reduce shuffle size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.llm.steps import shuffle_join, stored_step
from aidloom.storage.scratch import materialize

_EDGE_SCHEMA = "node long, root long"


@stored_step
def component_roots(links: DataFrame, block_edges: int = 500_000) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is a materialized two-column edge list. Root nodes have no row in the output.

    Each task contracts about ``block_edges`` edges at a time into stars centered on their smallest nodes.
    The stars are then merged by alternating pointer jumping with contraction of edges grouped by node, as in
    Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. A root's edges never need to be
    colocated in one partition, regardless of component size.
    """
    n_blocks = max(1, math.ceil(links.count() / block_edges))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= block_edges:
                yield from _contract_edges(pa.Table.from_batches(buffer)).to_batches()
                buffer = []
        if buffer:
            yield from _contract_edges(pa.Table.from_batches(buffer)).to_batches()

    edges = materialize(
        links.toDF("node", "root")
        .coalesce(n_blocks)
        .mapInArrow(contract_partition, _EDGE_SCHEMA)
    )
    while not _is_star_forest(edges):
        parents = materialize(
            edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        )
        reparented = shuffle_join(edges, parents, "root", "left").select(
            "node", F.coalesce("parent", "root").alias("root")
        )
        blocks = (
            reparented.distinct()
            .withColumn("block", F.pmod(F.xxhash64("node"), F.lit(n_blocks)))
            .groupBy("block")
        )
        edges = materialize(blocks.applyInArrow(_contract_edges, _EDGE_SCHEMA))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n_edges")
    )
    return node_stats.filter("is_leaf = 1 AND n_edges > 1").count() == 0


def _contract_edges(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.table({"node": nodes[leaves], "root": nodes[parent[leaves]]})
