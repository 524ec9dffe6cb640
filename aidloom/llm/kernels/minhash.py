"""Shingling, MinHash signatures and candidate pair generation from sorted LSH Forest labels."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from aidloom.llm.kernels.batches import WordSequences, find_run_starts
from aidloom.llm.kernels.minimizers import hash_ngrams

_SHINGLES_PER_BATCH = 512


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of ``size`` words. Shorter non-empty texts yield one shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def hash_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's ``shingle_set``."""
    words = WordSequences(pc.ascii_lower(texts))
    codes = words.codes(0, len(words.symbols))
    hashes = hash_ngrams(codes, size)
    for start, end in pairwise(words.offsets.tolist()):
        length = end - start
        shingles = (
            np.sort(hashes[start : end - size + 1])
            if length >= size
            else hash_ngrams(codes[start:end], length)
        )
        yield shingles[find_run_starts(shingles)]


def signature(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature with one 16-bit digit per permutation, each defined by an odd multiplier."""
    shingles = hashes.astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        permuted = np.multiply.outer(
            shingles[start : start + _SHINGLES_PER_BATCH], multipliers
        )
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes * np.uint32(0x9E3779B1) >> 16).astype("<u2")


def find_candidate_pairs(
    lcp: np.ndarray, min_depth: int, leaf_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find candidate pairs among sorted labels from each one's common prefix length with the next (-1 for the last).

    A label's depth is the length of its shortest prefix, at least ``min_depth``, shared by at most ``leaf_size``
    labels. It is paired with those labels and with the next label, which has the longest common prefix of any later
    label. Returns the pairs' left and right indices and a mask of the labels whose depth exceeds ``min_depth``.
    """
    overflow_depth = sliding_window_view(
        np.pad(lcp, leaf_size, constant_values=-1), leaf_size
    ).min(axis=1)
    depth = np.maximum(
        sliding_window_view(overflow_depth, leaf_size + 1).max(axis=1)[: len(lcp)] + 1,
        min_depth,
    )
    left_indices = [np.flatnonzero(lcp >= min_depth)]
    pair_lcp = lcp
    for gap in range(2, leaf_size):
        pair_lcp = np.minimum(pair_lcp[:-1], lcp[gap - 1 :])
        left_indices.append(np.flatnonzero(pair_lcp >= depth[: len(pair_lcp)]))
    right_indices = [indices + gap for gap, indices in enumerate(left_indices, start=1)]
    return (
        np.concatenate(left_indices),
        np.concatenate(right_indices),
        depth > min_depth,
    )
