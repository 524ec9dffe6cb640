"""Build a prefix trie over conversation turns and compute the savings from prefix sharing.

Shared prefixes are common in chat data, such as one system prompt across a million conversations or several answers
to one question. To compute each prefix only once, a trainer or server needs to know where conversations branch and
how many words each branch shares.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.llm.centroids import MAX_LOCAL_NODES, subtree_totals
from aidloom.llm.documents import count_matches, null_to_empty
from aidloom.llm.steps import corpus_settings, shuffle_join, stored_step
from aidloom.operators.columns import stack
from aidloom.operators.long_series import PIECE_ROWS, LongSeries
from aidloom.storage.scratch import materialize

ROOT = bytes(16)
_COUNT_COLUMNS = ("n_words", "n_convs", "n_children", "n_leaves", "saved_tokens")


@dataclass(frozen=True)
class Trie:
    """A prefix trie over conversation turns.

    ``nodes`` has one row per distinct prefix, including the empty prefix (``ROOT``), with these columns:

    - ``node``, ``parent``: 128-bit prefix hashes.
    - ``conv_id``, ``parent_conv_id``: the smallest conversation id with this prefix and with its parent prefix.
    - ``depth``: the number of turns in the prefix.
    - ``n_words``: the word count of the last turn.
    - ``n_convs``: the number of conversations with this prefix.
    - ``n_children``: the number of child nodes.
    - ``n_leaves``, ``saved_tokens``: subtree totals of leaves and of words that need no reprocessing.

    ``paths`` maps each ``conv_id`` and ``depth`` to a ``node``. ``ends`` maps each ``conv_id`` to its terminal node.
    """

    nodes: DataFrame
    paths: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    local_nodes: int = MAX_LOCAL_NODES,
    piece_turns: int = PIECE_ROWS,
) -> Trie:
    """Build a trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) without truncating any text.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. A null role or
    text is treated as empty, and a null turn sorts first. Rows with the same turn number are all included, ordered by
    SHA-256. Rows with a null ``conv_id`` are dropped. With no conversations the trie has no nodes, not even a root.

    Text is never shuffled. ``local_nodes`` and ``piece_turns`` limit how much of a subtree and of a conversation,
    respectively, one task processes. They do not affect the result.
    """
    turns = turns.select(
        F.col("conv_id").cast("bigint"), "turn", "role", "text"
    ).dropna(subset=["conv_id"])
    prefixes = _hash_prefixes(turns, piece_turns)
    ends = prefixes.filter("depth = n_turns").select("conv_id", "node")
    if conversations is not None:
        conv_ids = (
            conversations.select(F.col("conv_id").cast("bigint")).dropna().distinct()
        )
        with corpus_settings(turns.sparkSession):
            empty_convs = materialize(
                shuffle_join(conv_ids, ends, "conv_id", "left_anti")
            )
        ends = ends.union(empty_convs.withColumn("node", F.lit(ROOT)))
    return Trie(
        _build_nodes(prefixes, ends, local_nodes),
        prefixes.select("conv_id", "depth", "node"),
        ends,
    )


def find_shared_prefixes(trie: Trie) -> DataFrame:
    """Return statistics per ``conv_id`` on the shared prefix that training can skip.

    The first ``n_shared_turns`` of its ``n_turns``, totalling ``n_shared_words``, are also a prefix of a conversation
    with a smaller id. ``shared_with`` is the smallest such id, or null if nothing is shared. Masking those turns
    counts each trie node once. ``is_redundant`` flags a prefix of a longer conversation or a duplicate of one with a
    smaller id. The remaining conversations, one per leaf, still cover every node.
    """
    empty_convs = trie.ends.filter(F.col("node") == F.lit(ROOT)).withColumn(
        "depth", F.lit(0)
    )
    return _aggregate_shared_prefixes(stack(trie.paths, empty_convs), trie.nodes)


@stored_step
def _aggregate_shared_prefixes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    shared_nodes = nodes.filter("n_convs > 1").select(
        "node", F.col("conv_id").alias("owner"), "n_words", "n_children"
    )
    is_duplicate = F.col("owner") < F.col("conv_id")
    is_shared = is_duplicate & (F.col("depth") > 0)
    return (
        shuffle_join(paths, shared_nodes, "node", "left")
        .groupBy("conv_id")
        .agg(
            F.max("depth").alias("n_turns"),
            F.count_if(is_shared).alias("n_shared_turns"),
            F.sum(F.when(is_shared, F.col("n_words")).otherwise(0)).alias(
                "n_shared_words"
            ),
            # A node's conversations are a subset of its parent's, so the deepest node has the largest owner id.
            F.max(F.when(is_shared, F.col("owner"))).alias("shared_with"),
            F.max_by(
                F.coalesce(is_duplicate | (F.col("n_children") > 0), F.lit(False)),
                "depth",
            ).alias("is_redundant"),
        )
    )


@stored_step
def _hash_prefixes(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Compute each turn's prefix hash (``node``), its ``parent`` hash and the first turn's hash (``top``).

    A prefix hash is the XOR of its turn hashes, each of which includes the turn's depth. Unlike a
    chained hash, this is a running aggregate and can be computed in chunks.
    """
    digest = F.unhex(
        F.sha2(F.concat(F.sha2(null_to_empty("role"), 256), null_to_empty("text")), 256)
    )
    turn_cols = {
        "has_turn": F.col("turn").isNotNull(),
        "digest": digest,
        "n_words": count_matches("text"),
    }
    digests = materialize(turns.withColumns(turn_cols).drop("role", "text"))
    series = LongSeries(
        digests,
        ["conv_id"],
        ["has_turn", "turn", "digest"],
        "depth",
        "n_turns",
        piece_turns,
    )
    high, low = (
        F.xxhash64("depth", F.substring("digest", start, 16)) for start in (1, 17)
    )
    is_first = F.col("depth") == 1
    hash_halves = {
        "high": high,
        "low": low,
        "top_high": F.when(is_first, high),
        "top_low": F.when(is_first, low),
    }
    keys = {
        "node": _key(F.col("high"), F.col("low")),
        "parent": _key(high.bitwiseXOR(F.col("high")), low.bitwiseXOR(F.col("low"))),
        "top": _key(F.col("top_high"), F.col("top_low")),
    }
    return (
        series.running(F.bit_xor, hash_halves)
        .withColumns(keys)
        .select("conv_id", "depth", "n_turns", "n_words", *keys)
    )


@stored_step
def _build_nodes(prefixes: DataFrame, ends: DataFrame, local_nodes: int) -> DataFrame:
    # Centroids are balanced by turn count. A node's weight is its number of conversations, so its subtree's weight
    # is the number of turns remaining in those conversations, including this one.
    subtree_weight = F.sum(F.col("n_turns") - F.col("depth") + 1).alias("load")
    node_aggs = (
        F.min("conv_id").alias("path"),
        F.count("*").alias("n_convs"),
        subtree_weight,
    )
    distinct_nodes = materialize(
        prefixes.groupBy("node", "parent", "top", "depth", "n_words").agg(*node_aggs)
    )
    child_counts = distinct_nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    node_metrics = {
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.col("n_children").isNull().cast("bigint"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_words"),
    }
    forest = materialize(
        shuffle_join(distinct_nodes, child_counts, "node", "left").withColumns(
            node_metrics
        )
    )
    paths = prefixes.withColumnRenamed("conv_id", "path")
    rolled_up = subtree_totals(forest, paths, ["n_leaves", "saved_tokens"], local_nodes)
    nodes = stack(
        rolled_up.withColumnRenamed("path", "conv_id"),
        materialize(_build_root_node(rolled_up, ends)),
    )
    parents = (
        nodes.filter("n_children > 0")
        .select("node", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    nodes_with_parents = shuffle_join(nodes, parents, "parent", "left")
    return nodes_with_parents.select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS
    )


def _build_root_node(rolled_up: DataFrame, ends: DataFrame) -> DataFrame:
    root_inputs = stack(
        ends.select("conv_id"),
        rolled_up.filter("depth = 1").select("n_leaves", "saved_tokens"),
    )
    root = root_inputs.agg(
        F.min("conv_id").alias("conv_id"),
        F.count("conv_id").alias("n_convs"),
        F.count("n_leaves").alias("n_children"),
        F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    return root.filter("n_convs > 0").withColumns(
        {"node": F.lit(ROOT), "depth": F.lit(0), "n_words": F.lit(0)}
    )


def _key(high: Column, low: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (high, low))))
