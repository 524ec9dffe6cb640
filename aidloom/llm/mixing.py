"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The mix is a sequence of blocks, split into shards. If a source's target needs n blocks (the last may be partial),
its k-th block has the quotient n / (2k - 1), and blocks are allocated in descending quotient order. Every prefix of
the shards is therefore a valid apportionment: training can stop after any shard and still have seen the target mix.

To fill the quotas, each source's documents are concatenated in a seeded random order and repeated up to the
epoch limit, and the resulting stream is split into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.functions.draws import uniform
from aidloom.llm.documents import (
    ROW_KEY,
    count_matches,
    select_distinct_keyed_rows,
    row_key,
)
from aidloom.llm.steps import corpus_settings, shuffle_join
from aidloom.operators.joins import join_lookup
from aidloom.operators.long_series import LongSeries
from aidloom.operators.ordering import sort_with_position
from aidloom.operators.sizing import get_shuffle_partitions
from aidloom.storage.scratch import materialize, materialize_and_measure

BLOCK_WORDS, SHARD_WORDS = 1024, 10_000_000

_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. It references documents but does not store their text.

    ``quotas``: the ``n_blocks`` allocated per ``shard`` and ``source``.
    ``spans``: the word ranges to read into each ``shard``: ``doc_id``, ``epoch``, ``first_word`` and ``n_words``.
    ``documents``: one row per input row, with its ``size``, its source's ``source_size`` and ``target``, the number
    of words ``taken`` (including repeats), and ``n_epochs``, the number of epochs that use the document.
    """

    quotas: DataFrame
    spans: DataFrame
    documents: DataFrame


def weight_by_source_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def weight_round_robin(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, ordered by name with nulls last."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("source_no") - 1) % len(weights)).cast("int"),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the total word count of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weight`` is an expression over ``source``, ``source_no`` and ``source_size``; null or negative weights count
    as 0. Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    A null source is treated as its own source. A text that is null or has no words has size 0 and is never selected.
    Every row is a separate document, even with a null or duplicate id, and long documents may span blocks and
    shards. Tied quotients go to the source that sorts first. The mix is deterministic for a given seed.
    """
    if fraction < 0 or min(max_epochs, block_words, shard_words) < 1:
        raise ValueError(
            "the share must not be negative, and epochs, blocks and shards must not be empty"
        )
    with corpus_settings(docs.sparkSession):
        doc_sizes = materialize(_compute_sizes_and_draws(docs, seed))
        sources = _compute_capped_targets(
            _build_weighted_sources(doc_sizes, weight), fraction, max_epochs
        )
        quotas, streams, spans = _allocate_quotas_and_spans(
            doc_sizes, sources, max_epochs, block_words, shard_words
        )

    doc_usage = spans.groupBy("row_no").agg(
        F.sum("n_words").alias("taken"), (F.max("epoch") + 1).alias("n_epochs")
    )
    documents = shuffle_join(streams, doc_usage, "row_no", "left").fillna(
        0, ["taken", "n_epochs"]
    )
    return MixPlan(
        quotas.select("shard", "source", "n_blocks"),
        spans.select("shard", "source", "doc_id", "epoch", "first_word", "n_words"),
        documents.select(
            "doc_id",
            *ROW_KEY,
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "n_epochs",
        ),
    )


def select_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs`` once per epoch in which the plan uses it.

    Texts are not truncated, so a source can exceed its quota by the remainder of the document in which its last
    block ends. Rows with the same id, source and text are all emitted as copies of one representative row.
    """
    epoch_counts = plan.documents.filter("n_epochs > 0").select(*ROW_KEY, "n_epochs")
    selected_rows = shuffle_join(
        select_distinct_keyed_rows(docs, "source"), epoch_counts, ROW_KEY
    )
    return selected_rows.select(
        "row", F.explode(F.sequence(F.lit(1), "n_epochs"))
    ).select("row.*")


def assign_mix_order(
    mixed_docs: DataFrame,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> tuple[DataFrame, int]:
    """Order the output of ``select_mixed_documents``; return (``row`` struct, ``shard``, ``rank``) and the shard count.

    DataFrames are unordered, so the order is recomputed from the rows using the mix's settings. Within a source,
    all first copies precede second copies. Each document is assigned to the shard that contains its first word, and
    sorting by rank interleaves the sources within a shard. Rows with no words go at the start of the first shard.
    """
    with corpus_settings(mixed_docs.sparkSession):
        copies = LongSeries(
            materialize(_compute_sizes_and_draws(mixed_docs, seed)),
            ROW_KEY,
            ["row_no"],
            "copy_no",
            "n_copies",
        ).numbered()
        copies, metrics = materialize_and_measure(
            copies, n_epochs=F.coalesce(F.max("n_copies"), F.lit(1))
        )
        doc_sizes = copies.withColumn(
            "draw", (F.col("copy_no") - 1 + F.col("draw")) / metrics["n_epochs"]
        )
        sources = _build_weighted_sources(doc_sizes, F.col("source_size")).withColumn(
            "target", F.col("weight")
        )
        _, streams, spans = _allocate_quotas_and_spans(
            doc_sizes, sources, 1, block_words, shard_words
        )
        rank = F.when(
            F.col("size") > 0,
            (F.col("start") + F.col("size") / 2) / F.col("source_size"),
        ).alias("rank")
        start_shards = spans.filter("first_word = 0").select("row_no", "shard")
        positions = (
            shuffle_join(streams, start_shards, "row_no", "left")
            .select(*ROW_KEY, "shard", rank)
            .fillna(0)
        )
        positions, metrics = materialize_and_measure(
            positions, last_shard=F.coalesce(F.max("shard"), F.lit(0))
        )
    ranked_rows = shuffle_join(
        select_distinct_keyed_rows(mixed_docs, "source"), positions, ROW_KEY
    )
    return ranked_rows.select("row", "shard", "rank"), metrics["last_shard"] + 1


def apportion(
    sources: DataFrame, n_sources: int, n_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate blocks to sources (``source_no``, ``share``), returning ``first_block`` and ``n_blocks`` per ``shard``.

    This avoids enumerating all blocks. With H blocks and S sources, the cutoff quotient lies between the quotients
    that give a source its rounded share of H - S/2 and of H + S/2 blocks. Blocks up to the lower bound are
    guaranteed, so only the blocks between the bounds (at most 2S) need ranking.
    """
    n_shards = math.ceil(n_blocks / blocks_per_shard)
    cumulative_blocks = F.least(
        (F.col("shard") + 1).cast("bigint") * blocks_per_shard, F.lit(n_blocks)
    )
    margin = (n_sources + 1) / 2
    min_blocks, max_blocks = (
        F.greatest(
            F.floor(F.col("share") * (cumulative_blocks + delta) + 0.5), F.lit(0)
        )
        for delta in (-margin, margin)
    )
    shards = F.sequence(F.lit(0), F.lit(max(n_shards - 1, 0)))
    source_shards = sources.filter("share > 0").withColumn("shard", F.explode(shards))
    source_shards = source_shards.withColumns(
        {
            "safe": min_blocks,
            "n_open": cumulative_blocks
            - F.sum(min_blocks).over(Window.partitionBy("shard")),
        }
    )

    candidates = source_shards.withColumn(
        "seat", F.explode(F.sequence(F.col("safe") + 1, max_blocks + 1))
    )
    quotient = F.col("share") / (2 * F.col("seat") - 1)
    rank = F.row_number().over(
        Window.partitionBy("shard").orderBy(quotient.desc(), "source_no")
    )
    ranked = candidates.withColumn(
        "seats", F.when(rank <= F.col("n_open"), F.col("seat")).otherwise(F.col("safe"))
    )
    cumulative_quotas = ranked.groupBy("shard", *sources.columns).agg(
        F.max("seats").alias("seats")
    )
    previous_total = F.lag("seats", 1, 0).over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    quotas = cumulative_quotas.withColumns(
        {"first_block": previous_total, "n_blocks": F.col("seats") - previous_total}
    )
    return quotas.filter("n_blocks > 0").drop("seats")


def _compute_sizes_and_draws(docs: DataFrame, seed: int) -> DataFrame:
    row_no = F.monotonically_increasing_id().alias("row_no")
    size = count_matches("text").alias("size")
    return docs.select(row_no, "doc_id", *row_key("source"), "source", size).withColumn(
        "draw", uniform(seed, *ROW_KEY)
    )


def _allocate_quotas_and_spans(
    doc_sizes: DataFrame,
    sources: DataFrame,
    max_epochs: int,
    block_words: int,
    shard_words: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the quotas that meet the source targets, the document streams, and the spans where they overlap."""
    n_blocks = F.ceil(_target_words() / block_words)
    aggregations = {
        "n_blocks": F.sum(n_blocks),
        "n_sources": F.count("*"),
        "n_docs": F.sum("n_docs"),
    }
    sources, metrics = materialize_and_measure(sources, **aggregations)
    total_blocks = metrics["n_blocks"] or 0
    blocks_per_shard = max(1, shard_words // block_words)
    source_shares = sources.withColumn(
        "share", F.try_divide(n_blocks, F.lit(total_blocks))
    )
    quotas = materialize(
        apportion(source_shares, metrics["n_sources"], total_blocks, blocks_per_shard)
    )
    streams = materialize(
        _build_seeded_streams(doc_sizes, sources, metrics["n_docs"] or 1)
    )
    return (
        quotas,
        streams,
        materialize(
            _fill_quotas(
                quotas,
                streams,
                block_words,
                max_epochs,
                max(1, total_blocks // blocks_per_shard),
            )
        ),
    )


def _target_words() -> Column:
    return F.round("target").cast("bigint")


def _build_weighted_sources(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    numbered_sources = sort_with_position(materialize(totals), ["source"], "source_no")
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    return materialize(numbered_sources.withColumn("weight", clamped_weight))


def _compute_capped_targets(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = (cap <= weight * scale) & (weight > 0)
        remaining_words = F.sum("source_size") * float(fraction) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(
            F.when(~is_capped, weight.cast("decimal(38, 18)"))
        ).cast("double")
        next_scale = sources.agg(
            F.try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * scale)
            )
        scale = next_scale


def _build_seeded_streams(
    doc_sizes: DataFrame, sources: DataFrame, n_docs: int
) -> DataFrame:
    """Add ``start``, each document's word offset within its source when ordered by ``draw``.

    The cumulative sum is computed in slices of that order, with more slices for sources with more rows, so that
    no single task sorts an entire source.
    """
    slices_per_doc = (
        _SLICES_PER_PARTITION * get_shuffle_partitions(doc_sizes.sparkSession) / n_docs
    )
    docs = join_lookup(doc_sizes, sources, ["source"], match_nulls=True)
    docs = docs.withColumn(
        "slice", F.floor(F.col("draw") * F.ceil(F.col("n_docs") * slices_per_doc))
    )
    slice_sizes = docs.groupBy("source_no", "slice").agg(F.sum("size").alias("size"))

    def count_preceding_words(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    offset = count_preceding_words(
        Window.partitionBy("source_no").orderBy("slice")
    ).alias("offset")
    with_offsets = shuffle_join(
        docs, slice_sizes.select("source_no", "slice", offset), ["source_no", "slice"]
    )
    slice_window = Window.partitionBy("source_no", "slice").orderBy(
        "draw", *ROW_KEY, "row_no"
    )
    return with_offsets.withColumn(
        "start", F.col("offset") + count_preceding_words(slice_window)
    ).drop("draw", "slice", "offset")


def _fill_quotas(
    quotas: DataFrame,
    streams: DataFrame,
    block_words: int,
    max_epochs: int,
    n_shards: int,
) -> DataFrame:
    """Intersect quota and document word ranges using a binned range join, with bins about the size of one quota."""
    bin_size = F.greatest(F.ceil(F.col("target") / n_shards), F.lit(block_words))

    def get_bin(position: Column) -> Column:
        return F.call_function("div", position, bin_size)

    def explode_bins(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins = F.sequence(get_bin(F.col(start_col)), get_bin(F.col(end_col) - 1))
        return ranges.filter(F.col(start_col) < F.col(end_col)).withColumn(
            "bin", F.explode(bins)
        )

    start_block = F.col("first_block")
    end_block = F.col("first_block") + F.col("n_blocks")
    word_bounds = {
        "low": start_block * block_words,
        "high": F.least(end_block * block_words, _target_words()),
    }
    quota_ranges = explode_bins(quotas.withColumns(word_bounds), "low", "high")
    doc_epochs = streams.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    begin = F.col("epoch") * F.col("source_size") + F.col("start")
    doc_ranges = explode_bins(
        doc_epochs.withColumns({"begin": begin, "end": begin + F.col("size")}),
        "begin",
        "end",
    )

    joined = shuffle_join(
        doc_ranges,
        quota_ranges.select("source_no", "bin", "shard", "low", "high"),
        ["source_no", "bin"],
    )
    span_start = F.greatest("low", "begin")
    span_end = F.least("high", "end")
    span_cols = {
        "first_word": span_start - F.col("begin"),
        "n_words": span_end - span_start,
    }
    overlaps = joined.filter(
        (span_start < span_end) & (get_bin(span_start) == F.col("bin"))
    ).withColumns(span_cols)
    return overlaps.select("row_no", "shard", "source", "doc_id", "epoch", *span_cols)
