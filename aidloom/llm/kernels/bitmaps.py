"""Parity bitmap filter that prunes most dissimilar set pairs with no false negatives.

A bit is set if an odd number of a set's members hash to it. Shared members cancel out, so the Hamming distance
between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
"Bitmap Filter", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aidloom.llm.kernels.batches import ByteSequences, expand_ranges

_BITS_PER_MEMBER = 2
_WORDS_PER_BATCH = 1 << 20


def bitmap(hashes: np.ndarray) -> bytes:
    """Build a parity bitmap from distinct hashes: a power-of-two number of 64-bit words, at least two bits per hash."""
    n_bits = max(64, 1 << (_BITS_PER_MEMBER * len(hashes)).bit_length())
    return np.packbits(
        np.bincount((hashes % np.uint64(n_bits)).astype(np.intp), minlength=n_bits) & 1
    ).tobytes()


class Bitmaps(NamedTuple):
    """A batch of sets, each represented by its cardinality ``size`` and its bitmap ``words[start:start + width]``."""

    size: np.ndarray
    words: np.ndarray
    start: np.ndarray
    width: np.ndarray

    @classmethod
    def of(cls, sizes: pa.Array, bitmaps: pa.Array) -> Bitmaps:
        """Build a batch from a column of set sizes and a column of ``bitmap`` values."""
        raw = ByteSequences(bitmaps)
        return cls(
            sizes.to_numpy(),
            raw.symbols.view(np.uint64),
            raw.offsets[:-1] // 8,
            np.diff(raw.offsets) // 8,
        )

    def folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold the bitmaps of equal-width ``rows`` to ``width`` words, equivalent to building them at that width."""
        words = self.words[expand_ranges(self.start[rows], self.width[rows])]
        return np.bitwise_xor.reduce(words.reshape(len(rows), -1, width), axis=1)


def may_match_rowwise(
    left: Bitmaps, right: Bitmaps, threshold: tuple[int, int]
) -> np.ndarray:
    """Check whether each row-aligned pair of sets could reach the Jaccard ``threshold`` (numerator, denominator)."""
    distance = np.zeros(len(left.size), np.int64)
    for left_width, right_width in set(zip(left.width.tolist(), right.width.tolist())):
        rows = np.flatnonzero((left.width == left_width) & (right.width == right_width))
        min_width = min(left_width, right_width)
        distance[rows] = _hamming_distance(
            left.folded(rows, min_width), right.folded(rows, min_width)
        )
    return _may_reach_threshold(left.size, right.size, distance, threshold)


def find_cross_block_candidates(
    left: Bitmaps, right: Bitmaps, threshold: tuple[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of pairs across two blocks that could reach the Jaccard ``threshold``."""
    for left_width, right_width in product(
        np.unique(left.width), np.unique(right.width)
    ):
        min_width, max_width = sorted((left_width, right_width))
        if max_width * threshold[0] > 2 * min_width * threshold[1]:
            continue
        left_rows = np.flatnonzero(left.width == left_width)
        right_rows = np.flatnonzero(right.width == right_width)
        right_words = right.folded(right_rows, min_width)
        batch_size = max(1, _WORDS_PER_BATCH // (len(right_rows) * min_width))
        for left_batch in np.split(
            left_rows, range(batch_size, len(left_rows), batch_size)
        ):
            distance = _hamming_distance(
                left.folded(left_batch, min_width)[:, None], right_words
            )
            left_idx, right_idx = np.nonzero(
                _may_reach_threshold(
                    left.size[left_batch, None],
                    right.size[right_rows],
                    distance,
                    threshold,
                )
            )
            yield left_batch[left_idx], right_rows[right_idx]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def _may_reach_threshold(
    size: np.ndarray,
    other_size: np.ndarray,
    distance: np.ndarray,
    threshold: tuple[int, int],
) -> np.ndarray:
    numerator, denominator = threshold
    return np.maximum(distance, abs(size - other_size)) * (denominator + numerator) <= (
        size + other_size
    ) * (denominator - numerator)
