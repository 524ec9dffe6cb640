"""Remove all occurrences of long duplicate byte strings using suffix arrays built by induced sorting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.llm.kernels.batches import ByteSequences
from aidloom.llm.kernels.induced_sorting import compute_permuted_lcp, build_suffix_array
from aidloom.llm.repeats import RepeatSearch, Shard, remove_repeats

# Never occurs in valid UTF-8. It only keeps comparisons short; results are correct for arbitrary bytes.
_SEPARATOR = 0xFF


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1_500_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries and are computed on the original input. Returns one row per input row, with ``doc_id``,
    ``n_bytes``, ``n_removed``, ``spans`` (the removed byte ranges), ``kept`` (the remaining bytes) and ``text``
    (``kept`` decoded as UTF-8, with partial characters replaced by U+FFFD).

    Null text is treated as empty. Each row is a separate document regardless of id, so repeated rows count as
    duplicates. Long texts are split across shards, each of which uses about ``70 * shard_bytes`` bytes of memory.
    """
    anchor_lengths = (max(1, min_bytes // 8), max(1, min_bytes * 7 // 8), min_bytes)
    search = RepeatSearch(
        ByteSequences,
        min_bytes,
        anchor_lengths,
        shard_bytes,
        _find_repeated_windows,
        spares_earliest=False,
    )
    deduplicated = remove_repeats(docs, search).withColumnRenamed("n_units", "n_bytes")
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _find_repeated_windows(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows by grouping adjacent suffix array entries whose LCP is at least the window length."""
    data = np.insert(shard.units.symbols, shard.units.offsets[1:], _SEPARATOR)
    suffix_array = build_suffix_array(data)
    is_group_start = compute_permuted_lcp(data, suffix_array) < shard.window
    group_ids = np.empty(len(data), np.int32)
    group_ids[suffix_array] = np.cumsum(
        is_group_start.take(suffix_array), dtype=np.int32
    )
    group_ids = group_ids.take(shard.starts + shard.excerpt)
    first_docs = np.full(group_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_docs, group_ids, shard.doc.take(shard.excerpt))
    return (np.bincount(group_ids, shard.n_copies.take(shard.excerpt)) > 1).take(
        group_ids
    ), first_docs.take(group_ids)
