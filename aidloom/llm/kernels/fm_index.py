"""Compressed full-text index (FM-index) over integer sequences, with streaming matching statistics.

See Ferragina and Manzini, "Indexing Compressed Text", 2005, and Ohlebusch, Gog and Kügel, "Computing Matching
Statistics and Maximal Exact Matches on Compressed Full-Text Indexes", 2010.
"""

from __future__ import annotations

import numpy as np

from aidloom.llm.kernels.batches import find_run_starts
from aidloom.llm.kernels.induced_sorting import build_suffix_array

_STREAMS_PER_BATCH = 1 << 15
_SEPARATOR = 1


class FMIndex:
    """Burrows-Wheeler transform of a text collection, stored as a levelwise wavelet tree (wavelet matrix).

    Uses two bits per symbol per level: one for the bit vector and one for the counts that support constant-time
    rank queries. The texts and their suffix array are not retained. A substring maps to a suffix array interval.
    For each interval, the index stores the minimum owner ID of the matching texts and the parent interval.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray):
        """Build the index from sequences of non-negative integers delimited by ``offsets``."""
        text = np.append(
            np.insert(symbols + _SEPARATOR + 1, offsets[1:], _SEPARATOR), 0
        ).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self.size = len(text)
        self._levels = _build_wavelet_levels(text.take(suffix_array - 1))
        suffix_owners = (
            np.append(np.repeat(owner_ids, np.diff(offsets) + 1), 0)
            .astype(np.int32)
            .take(suffix_array)
        )
        self._nest_intervals(text, suffix_array, suffix_owners)

    def extend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning the suffix array intervals after prepending ``symbols``.

        ``intervals`` has one row of starts and one row of ends. Levels are ordered from the least to the most
        significant bit, so the position after the last level is already the suffix array index.
        """
        symbols = (symbols + _SEPARATOR + 1).astype(np.uint32)
        for bit, (words, rank_samples, n_zeros) in enumerate(self._levels):
            word_idx = (intervals >> 5).astype(np.intp)
            low_mask = (np.uint32(1) << (intervals & 31)) - 1
            rank1 = rank_samples.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & low_mask
            )
            rank0 = intervals - rank1
            intervals = rank0 + (symbols >> bit & 1) * (n_zeros + rank1 - rank0)
        return intervals * (symbols >> len(self._levels) == 0)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length at each query position against indexed texts with a lower owner ID.

        Each query is scanned once from right to left, reusing the match from the previous position. If a match
        cannot be extended, the search retries from its parent interval, so a query takes at most two steps per
        symbol. Queries are processed in vectorized batches.
        """
        match_lengths = np.zeros(len(symbols), np.int32)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        for rows in np.split(
            non_empty_rows,
            range(_STREAMS_PER_BATCH, len(non_empty_rows), _STREAMS_PER_BATCH),
        ):
            pos, length = offsets[rows + 1] - 1, np.zeros(len(rows), np.int32)
            match = np.repeat(
                np.array([[0], [self.size]], np.uint32), len(rows), axis=1
            )
            while len(rows):
                extended = self.extend(match, symbols.take(pos))
                is_found = (extended[0] < extended[1]) & (
                    self._lowest_owner(extended) < owner_ids.take(rows)
                )
                match_lengths[pos] = (length + 1) * is_found
                pos = pos - (is_found | (length == 0))
                parent, parent_length = self._widen(match)
                match, length = np.where(is_found, extended, parent), np.where(
                    is_found, length + 1, parent_length
                )
                is_active = pos >= offsets.take(rows)
                rows, pos, length, match = (
                    state.compress(is_active, axis=-1)
                    for state in (rows, pos, length, match)
                )
        return match_lengths

    def _nest_intervals(
        self, text: np.ndarray, suffix_array: np.ndarray, owner_ids: np.ndarray
    ) -> None:
        """Compute the longest common prefix (LCP) length and LCP interval for each pair of adjacent suffixes."""
        self._shared, self._owner = np.zeros(self.size + 1, np.int32), owner_ids
        self._around = np.repeat(
            np.array([[0], [self.size]], np.uint32), self.size + 1, axis=1
        )
        intervals = []
        active = np.arange(1, self.size, dtype=np.int32)
        depth = 0
        while len(active):
            symbols = text.take(suffix_array.take(active) + depth)
            is_split = (symbols != text.take(suffix_array.take(active - 1) + depth)) | (
                symbols == _SEPARATOR
            )
            run_starts = find_run_starts(
                active - np.arange(len(active), dtype=np.int32)
            )
            starts = active.take(run_starts) - 1
            ends = active.take(np.append(run_starts[1:], 0) - 1) + 1
            min_owners = np.minimum(
                np.minimum.reduceat(owner_ids.take(active), run_starts),
                owner_ids.take(starts),
            )
            splits = active.compress(is_split)
            run = np.searchsorted(run_starts, np.flatnonzero(is_split), "right") - 1
            self._shared[splits], self._around[:, splits] = depth, (
                starts.take(run),
                ends.take(run),
            )
            intervals.append(
                np.stack((starts, ends, min_owners)).take(
                    run[find_run_starts(run)], axis=1
                )
            )
            active = active.compress(~is_split)
            depth = depth + 1
        self._lowest = np.zeros(self.size + 1, np.int32)
        for starts, ends, min_owners in intervals[1:]:
            self._lowest[self._slot(starts, ends)] = min_owners

    def _slot(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Map each non-singleton interval to a unique slot: its last index, or its first if its parent ends there."""
        return np.where(
            self._shared.take(start) <= self._shared.take(end), end - 1, start
        )

    def _lowest_owner(self, intervals: np.ndarray) -> np.ndarray:
        start, end = intervals.astype(np.intp)
        min_owners = self._lowest.take(self._slot(start, end))
        return np.where(
            end - start > 1, min_owners, self._owner.take(start, mode="clip")
        )

    def _widen(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, end = intervals.astype(np.intp)
        boundary = np.where(
            self._shared.take(start) <= self._shared.take(end), end, start
        )
        return self._around.take(boundary, axis=1), self._shared.take(boundary)


def _build_wavelet_levels(bwt: np.ndarray) -> list[tuple]:
    levels = []
    for bit in range(int(bwt.max()).bit_length()):
        is_set = (bwt >> bit & 1).astype(bool)
        words = np.packbits(
            np.pad(is_set, (0, 32 - len(is_set) % 32)), bitorder="little"
        ).view("<u4")
        popcounts = np.bitwise_count(words)
        rank_samples = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        levels.append(
            (words, rank_samples, np.uint32(len(is_set) - np.count_nonzero(is_set)))
        )
        bwt = np.concatenate((bwt.compress(~is_set), bwt.compress(is_set)))
    return levels
