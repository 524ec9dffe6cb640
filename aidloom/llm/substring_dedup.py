"""Deduplicate passages across documents using matching statistics on per-shard FM-indexes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.llm.kernels.batches import WordSequences
from aidloom.llm.kernels.fm_index import FMIndex
from aidloom.llm.repeats import RepeatSearch, Shard, remove_repeats


def remove_seen_passages(
    docs: DataFrame, min_words: int = 13, shard_words: int = 1_000_000
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs in a document with a smaller id.

    Occurrences in the earliest document are kept, and matches are computed on the original input. Words are
    split on ASCII whitespace and compared exactly. Returns one row per input row, with ``doc_id``, ``n_words``,
    ``n_removed``, ``spans`` (the removed word ranges) and ``text`` (the remaining words joined by single spaces).

    Null text is treated as empty. Rows with the same id, including duplicate rows, are never deduplicated
    against each other, and null ids sort last. Long texts are split across shards. Building a shard's index
    takes about ``100 * shard_words`` bytes of memory.
    """
    anchor_lengths = (max(1, min_words * 2 // 5), max(1, min_words * 3 // 4), min_words)
    search = RepeatSearch(
        WordSequences,
        min_words,
        anchor_lengths,
        shard_words,
        _find_repeated_windows,
        spares_earliest=True,
    )
    deduplicated = remove_repeats(docs, search).withColumnsRenamed(
        {"n_units": "n_words", "kept": "text"}
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _find_repeated_windows(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Find windows that occur in an earlier document by querying the shard's FM-index with its excerpts.

    Consecutive positions whose match covers a full window form one maximal interval to remove. Duplicate
    excerpts are indexed only once, and their later copies match in full.
    """
    # Permute the word ids: first-occurrence order creates long ascending runs, the slow case for induced sorting.
    symbols = (
        np.random.default_rng(0)
        .permutation(len(shard.units.vocabulary))
        .astype(np.int32)[shard.units.symbols]
    )
    excerpts = (
        symbols,
        shard.units.offsets,
        np.unique(shard.doc, return_inverse=True)[1],
    )
    is_seen = (
        FMIndex(*excerpts).matching_statistics(*excerpts).take(shard.starts)
        >= shard.window
    )
    return (
        is_seen | (shard.n_copies > 1).take(shard.excerpt),
        shard.doc.take(shard.excerpt) - is_seen,
    )
