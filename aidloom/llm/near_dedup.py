"""Near-duplicate clustering with an LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

1. Documents with identical shingle sets are collapsed into one node.
2. Each tree sorts the nodes by a label of MinHash digits. Neighbours in that order become candidate pairs if they
   share the minimum prefix in a sparse region, or a longer prefix in a dense region.
3. Candidates are prefiltered by parity bitmap, verified on their full sets, and merged into connected components.
4. Requiring longer prefixes skips some pairs. These are irrelevant if a dense region is already a single component;
   other regions are resolved exactly. Sets from different components that share a rare shingle are grouped into
   blocks whose bitmaps are compared within a task, so only the few pairs that may match are emitted as rows.

Two matching sets therefore end up in the same cluster whenever they share the minimum prefix in any tree. With the
default config, the false negative rate is three in a million at similarity 0.8, and two in 100 million at 0.85.
The candidate count is linear in the corpus size and the number of matches. Only the bitmap comparison in step 4
grows faster: it is quadratic in the number of texts from one template that are similar but below the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.llm.components import component_roots
from aidloom.llm.documents import (
    ROW_KEY,
    select_keyed_rows,
    select_keyed_texts,
    deduplicate_by_row_key,
)
from aidloom.llm.kernels.batches import ByteSequences, split_batches
from aidloom.llm.kernels.bitmaps import (
    Bitmaps,
    find_cross_block_candidates,
    may_match_rowwise,
    bitmap,
)
from aidloom.llm.kernels.minhash import (
    hash_shingle_sets,
    find_candidate_pairs,
    shingle_set,
    signature,
)
from aidloom.llm.steps import shuffle_join, bloom_filtered_join, stored_step
from aidloom.operators.bloom import BloomFilter
from aidloom.storage.scratch import materialize

_DIGIT_BYTES = 2
_BLOCK_SETS, _LANE_BLOCKS = 256, 16


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity settings and LSH forest parameters for near-duplicate detection.

    A pair with similarity s is missed with probability ``(1 - s ** min_depth) ** n_trees``, so a lower
    threshold needs more trees or less depth. ``max_depth`` and ``leaf_size`` only shift work between steps.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_trees: int = 24
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 4
    seed: int = 0

    def __post_init__(self):
        sizes = (self.shingle_words, self.n_trees, self.min_depth, self.leaf_size)
        if (
            min(sizes) < 1
            or self.max_depth < self.min_depth
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, depths in order, and the threshold in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the cluster) and ``kept`` for each row.

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single
    shingle; a text that is null or has no words has no shingles and matches nothing. Texts are never truncated.
    Rows with duplicate ids are each clustered by their own text. A null id sorts last, so it is kept
    only if its cluster has no other id.
    """
    clusters = _assign_clusters(select_keyed_texts(docs), forest)
    return clusters.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.equal_null("doc_id", "component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep a single copy of the row with the lowest id in each cluster, preserving all columns."""
    key_counts = (
        _assign_clusters(select_keyed_texts(docs), forest)
        .groupBy(*ROW_KEY, "is_first")
        .count()
    )
    # Most rows are the only or first member of their cluster, and the Bloom filter lets them skip the shuffle.
    duplicate_filter = BloomFilter(
        materialize(key_counts.filter("count > 1 OR NOT is_first").select(*ROW_KEY))
    )
    rows = select_keyed_rows(docs)
    keys_to_keep = duplicate_filter.possible(key_counts.filter("is_first"), ROW_KEY)
    deduplicated = shuffle_join(
        deduplicate_by_row_key(duplicate_filter.possible(rows, ROW_KEY)),
        keys_to_keep,
        ROW_KEY,
        "left_semi",
    )
    return deduplicated.unionByName(duplicate_filter.impossible(rows, ROW_KEY)).select(
        "row.*"
    )


@stored_step
def _assign_clusters(texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    schema = "doc_id long, doc_key long, text_key long, n_shingles long, set_key binary, signature binary"
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_batches, forest=forest), schema)
    )
    current_doc = F.struct(*ROW_KEY, "doc_id")
    identical_sets = sketches.filter("n_shingles > 0").groupBy(
        "set_key", "n_shingles", "signature"
    )
    nodes = identical_sets.agg(F.min(current_doc).alias("first"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    node_roots = materialize(
        _with_roots(
            nodes.select("node", "set_key", "first"),
            _find_connected_components(nodes, texts, forest),
        )
    )
    canonical_docs = materialize(
        node_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    canonical_by_set = shuffle_join(
        node_roots.drop("first"), canonical_docs, "root"
    ).select("set_key", "first")
    canonical_doc = F.coalesce("first", current_doc)
    return shuffle_join(sketches, canonical_by_set, "set_key", "left").select(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc == current_doc).alias("is_first"),
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    scan_results = materialize(_scan_forest(nodes, forest))
    candidate_nodes = (
        scan_results.select(F.explode(F.array("node", "other")).alias("node"))
        .dropna()
        .distinct()
    )
    node_keys = shuffle_join(nodes, candidate_nodes, "node", "left_semi").select(
        "node", "first.doc_key", "first.text_key"
    )
    node_texts = _with_bitmaps(
        bloom_filtered_join(texts, materialize(node_keys), ROW_KEY), forest
    )

    candidates = (
        scan_results.filter("other IS NOT NULL").select("node", "other").distinct()
    )
    roots = component_roots(
        _confirmed(
            _filter_by_bitmaps(candidates, node_texts, forest), node_texts, forest
        )
    )
    skipped_pairs = _find_skipped_candidates(
        scan_results.filter("other IS NULL").select("node", "region"),
        roots,
        node_texts,
        forest,
    )
    if (
        skipped_pairs.isEmpty()
        or (new_edges := _confirmed(skipped_pairs, node_texts, forest)).isEmpty()
    ):
        return roots
    return component_roots(roots.union(new_edges))


def _scan_forest(nodes: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return candidate pairs (``node``, ``other``) and the members of dense regions (``node``, ``region``).

    All trees share one range-partitioned sort, so even a very large region is spread across tasks.
    """
    label_bytes = _DIGIT_BYTES * forest.max_depth
    tree = F.col("tree")
    tree_digit = F.unhex(F.lpad(F.hex(tree), 2 * _DIGIT_BYTES, "0"))
    label = F.concat(
        tree_digit, F.substring("signature", tree * label_bytes + 1, label_bytes)
    )
    leaves = nodes.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.n_trees - 1)))
    )
    leaves = leaves.select(label.alias("label"), "node", "n_shingles")
    sorted_leaves = leaves.repartitionByRange("label", "node").sortWithinPartitions(
        "label", "node"
    )
    return sorted_leaves.mapInArrow(
        partial(_scan_candidate_pairs, forest=forest),
        "node long, other long, region binary",
    )


def _with_bitmaps(texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return one ``text`` per ``node``, with the ``size`` and ``bitmap`` of its shingle set."""
    schema = "node long, text string, size long, bitmap binary"
    return materialize(
        texts.select("node", "text")
        .distinct()
        .mapInArrow(partial(_compute_bitmaps, forest=forest), schema)
    )


def _filter_by_bitmaps(
    pairs: DataFrame, node_texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Prefilter candidate pairs using their bitmaps, which are much smaller than the texts."""
    bitmaps = node_texts.select("node", "size", "bitmap")
    joined = shuffle_join(
        shuffle_join(pairs, bitmaps, "node"),
        bitmaps.toDF("other", "other_size", "other_bitmap"),
        "other",
    )
    return joined.mapInArrow(
        partial(_filter_pairs_by_bitmap, forest=forest), "node long, other long"
    )


@stored_step
def _confirmed(
    pairs: DataFrame, node_texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    texts = node_texts.select("node", F.col("text").cast("binary"))
    joined = shuffle_join(
        shuffle_join(pairs, texts, "node"), texts.toDF("other", "other_text"), "other"
    )
    return joined.mapInArrow(
        partial(_verify_candidate_pairs, forest=forest), "node long, other long"
    )


@stored_step
def _find_skipped_candidates(
    members: DataFrame, roots: DataFrame, node_texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Find all pairs that could still merge two components, among nodes in dense regions with multiple components."""
    members = materialize(_with_roots(members, roots))
    mixed_regions = materialize(
        members.groupBy("region").agg(_has_multiple_roots()).filter("is_mixed")
    )
    unresolved_nodes = (
        shuffle_join(members, mixed_regions, "region", "left_semi")
        .select("node", "root")
        .distinct()
    )
    node_rows = shuffle_join(
        node_texts.select("node", "text"), unresolved_nodes, "node"
    )
    schema = "node long, root long, size long, shingle long"
    node_rows = materialize(
        node_rows.mapInArrow(partial(_explode_shingles, forest=forest), schema)
    )
    prefix_passages = materialize(
        _select_prefix_passages(
            materialize(_find_shared_passages(node_rows)), *forest.ratio
        )
    )
    return _find_cross_component_pairs(prefix_passages, node_texts, forest)


def _find_shared_passages(node_shingles: DataFrame) -> DataFrame:
    """Find the passages (groups of shingles that occur in the same sets) each set shares with other components."""
    passage_key = F.bit_xor(F.xxhash64("node")).alias("passage")
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(passage_key, F.count("*").alias("n_sets"), _has_multiple_roots())
        .filter("is_mixed")
    )
    members = shuffle_join(node_shingles, materialize(shared_shingles), "shingle")
    return members.groupBy("node", "root", "size", "passage", "n_sets").count()


def _select_representatives(passages: DataFrame) -> DataFrame:
    """Select the smallest node from each group with the same component and identical shared passages.

    These nodes have the same overlap with any set outside the component, so if any matches it, the smallest does.
    """
    profiles = passages.groupBy("node", "root", "size").agg(
        F.bit_xor(F.xxhash64("passage")).alias("profile")
    )
    representatives = profiles.groupBy("root", "profile").agg(
        F.min(F.struct("size", "node")).alias("smallest")
    )
    return representatives.select("smallest.node")


def _select_prefix_passages(
    passages: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Apply prefix filtering to each representative's passages.

    A passage's ``rank`` is the set's cumulative shingle count, most frequent passages first. Matching sets overlap
    in at least the threshold fraction of each set, so their rarest shared passage has at least that rank in both.
    """
    representative_passages = shuffle_join(
        passages, _select_representatives(passages), "node", "left_semi"
    )
    rank = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("n_sets"), "passage")
    )
    return representative_passages.withColumn("rank", rank).filter(
        F.col("rank") * denominator >= F.col("size") * numerator
    )


def _find_cross_component_pairs(
    prefix_passages: DataFrame, node_texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Compare each passage's sets block by block, skipping block pairs from the same single-component bundle."""
    numerator, denominator = forest.ratio
    # The smaller set of a matching pair must overlap the other in an even shorter prefix, which prunes most templates.
    may_be_smaller = F.col("rank") * (numerator + denominator) >= F.col("size") * (
        2 * numerator
    )
    members = prefix_passages.select(
        "passage", "root", "node", may_be_smaller.alias("may_be_smaller")
    )
    members = shuffle_join(
        members, materialize(_bucket_components(members)), ["passage", "root"]
    )
    block_members = members.withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
    member_bitmaps = shuffle_join(
        block_members, node_texts.select("node", "size", "bitmap"), "node"
    )
    node_struct = F.struct("node", "root", "size", "bitmap")
    blocks = member_bitmaps.groupBy("passage", "bundle", "block")
    aggregations = {
        "sets": F.collect_list(node_struct),
        "smaller": F.collect_list(F.when(F.col("may_be_smaller"), node_struct)),
    }
    blocks = materialize(
        blocks.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )

    # Pair lanes (groups of blocks) before shuffling any block data, and split a large passage's work by lane.
    blocks = blocks.withColumn(
        "lane", F.struct("bundle", F.expr(f"block DIV {_LANE_BLOCKS}").alias("number"))
    )
    left = blocks.select("passage", "lane", "sets")
    right = blocks.filter(F.size("smaller") > 0).select(
        "passage", F.col("lane").alias("other_lane"), "smaller"
    )
    lane_pairs = shuffle_join(
        left.drop("sets").distinct(), right.drop("smaller").distinct(), "passage"
    )
    lane_pairs = lane_pairs.filter(
        "lane.bundle != other_lane.bundle OR lane.bundle < 0"
    )
    left_with_lanes = shuffle_join(left, lane_pairs, ["passage", "lane"])
    block_pairs = shuffle_join(
        left_with_lanes, right, ["passage", "other_lane"]
    ).select("sets", "smaller")
    return block_pairs.mapInArrow(
        partial(_compare_bitmap_blocks, forest=forest), "node long, other long"
    ).distinct()


def _bucket_components(members: DataFrame) -> DataFrame:
    """Return ``bundle`` and its ``n_blocks`` per ``passage`` and ``root``, for passages where components could match.

    A component large enough to fill a block gets its own bundle, keyed by its root. All others share bundle -1.
    """
    aggregations = F.count("*").alias("n_sets"), F.bool_or("may_be_smaller").alias(
        "may_be_smaller"
    )
    bundle = F.when(F.col("n_sets") >= _BLOCK_SETS, F.col("root")).otherwise(-1)
    groups = materialize(
        members.groupBy("passage", "root")
        .agg(*aggregations)
        .withColumn("bundle", bundle)
    )
    passages = (
        groups.groupBy("passage")
        .agg(_has_multiple_roots(), aggregations[1])
        .filter("is_mixed AND may_be_smaller")
    )
    bundle_sizes = groups.groupBy("passage", "bundle").agg(
        F.ceil(F.sum("n_sets") / _BLOCK_SETS).alias("n_blocks")
    )
    # A semi-join would be pushed below the aggregation, sending all of a passage's components to one task.
    candidate_bundles = materialize(
        shuffle_join(bundle_sizes, materialize(passages.select("passage")), "passage")
    )
    return shuffle_join(
        groups.select("passage", "root", "bundle"),
        candidate_bundles,
        ["passage", "bundle"],
    )


def _has_multiple_roots() -> Column:
    return (F.min("root") != F.max("root")).alias("is_mixed")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return shuffle_join(df, roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    n_digits = forest.n_trees * forest.max_depth
    multipliers = (
        np.random.default_rng(forest.seed).integers(
            2**32, size=n_digits, dtype=np.uint32
        )
        | 1
    )
    for batch in split_batches(batches):
        shingle_sets = list(hash_shingle_sets(batch["text"], forest.shingle_words))
        sketch = {
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "set_key": [
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in shingle_sets
            ],
            "signature": [
                signature(hashes, multipliers).tobytes() for hashes in shingle_sets
            ],
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", *ROW_KEY)} | sketch
        )


def _scan_candidate_pairs(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = forest.ratio
    for batch in filter(len, batches):
        nodes = batch["node"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        digits = (
            ByteSequences(batch["label"]).symbols.reshape(len(nodes), -1).view("<u2")
        )
        # The first digit is the tree index, so labels from different trees get a common prefix length of -1.
        prefix_lengths = np.append(
            np.logical_and.accumulate(digits[:-1] == digits[1:], axis=1).sum(axis=1)
            - 1,
            -1,
        )
        left, right, is_dense = find_candidate_pairs(
            prefix_lengths, forest.min_depth, forest.leaf_size
        )
        is_similar_size = (
            np.minimum(sizes[left], sizes[right]) * denominator
            >= np.maximum(sizes[left], sizes[right]) * numerator
        )
        low_ids, high_ids = np.sort(
            [nodes[left[is_similar_size]], nodes[right[is_similar_size]]], axis=0
        )
        yield pa.record_batch(
            {
                "node": low_ids,
                "other": high_ids,
                "region": pa.nulls(len(low_ids), pa.binary()),
            }
        )

        # A region at a batch boundary may continue in another batch, so treat its pairs as skipped too.
        region_ids = np.cumsum(np.roll(prefix_lengths, 1) < forest.min_depth)
        members = np.flatnonzero(
            is_dense | (region_ids == region_ids[0]) | (region_ids == region_ids[-1])
        )
        prefixes = pa.array(
            [prefix.tobytes() for prefix in digits[members, : forest.min_depth + 1]]
        )
        yield pa.record_batch(
            {
                "node": nodes[members],
                "other": pa.nulls(len(members), pa.int64()),
                "region": prefixes,
            }
        )


def _compute_bitmaps(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = list(hash_shingle_sets(batch["text"], forest.shingle_words))
        summary = {
            "size": list(map(len, shingle_sets)),
            "bitmap": list(map(bitmap, shingle_sets)),
        }
        yield pa.record_batch({"node": batch["node"], "text": batch["text"]} | summary)


def _filter_pairs_by_bitmap(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = (
            Bitmaps.of(batch[f"{side}size"], batch[f"{side}bitmap"])
            for side in ("", "other_")
        )
        yield batch.select(["node", "other"]).filter(
            may_match_rowwise(*bitmaps, forest.ratio)
        )


def _compare_bitmap_blocks(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [np.zeros((2, 0), np.int64)]
        for block_pair in zip(batch["sets"], batch["smaller"]):
            (left_nodes, left_roots, *left_cols), (
                right_nodes,
                right_roots,
                *right_cols,
            ) = (block.values.flatten() for block in block_pair)
            for left, right in find_cross_block_candidates(
                Bitmaps.of(*left_cols), Bitmaps.of(*right_cols), forest.ratio
            ):
                is_cross_component = (
                    left_roots.to_numpy()[left] != right_roots.to_numpy()[right]
                )
                pairs.append(
                    np.sort(
                        [left_nodes.to_numpy()[left], right_nodes.to_numpy()[right]],
                        axis=0,
                    )[:, is_cross_component]
                )
        yield pa.record_batch(
            dict(zip(("node", "other"), np.concatenate(pairs, axis=1)))
        )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = forest.ratio
    get_shingles = lru_cache(maxsize=4)(partial(shingle_set, size=forest.shingle_words))

    def is_near_duplicate(text: bytes, other_text: bytes) -> bool:
        left = get_shingles(text)
        right = get_shingles(other_text)
        overlap = len(left & right)
        return overlap * denominator >= (len(left) + len(right) - overlap) * numerator

    for batch in split_batches(batches):
        match_mask = list(
            map(
                is_near_duplicate,
                batch["text"].to_pylist(),
                batch["other_text"].to_pylist(),
            )
        )
        yield batch.select(["node", "other"]).filter(pa.array(match_mask))


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = list(hash_shingle_sets(batch["text"], forest.shingle_words))
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        id_cols = {
            name: batch[name].to_numpy().repeat(sizes) for name in ("node", "root")
        }
        yield pa.record_batch(
            id_cols
            | {
                "size": sizes.repeat(sizes),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }
        )
