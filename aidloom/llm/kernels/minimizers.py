"""Minimizer selection: each window gets a short content-defined anchor, so identical windows share an anchor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from aidloom.llm.kernels.batches import (
    ByteSequences,
    WordSequences,
    find_run_starts,
    mix64,
)

_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_HASH_BASE = 0xD6E8FEB86659FD93


def find_anchor_runs(
    tokens: ByteSequences | WordSequences, window: int, anchor_length: int
) -> dict[str, np.ndarray]:
    """Group each row's sliding windows into consecutive runs that share an anchor.

    Each window belongs to exactly one run. Returns each run's ``row``, the ``start`` and ``end`` offsets of its
    windows in that row, the ``anchor`` hash and ``n_places``, which exceeds 1 if the anchor repeats within the run.
    """
    batches = list(_find_minimizers(tokens, window, anchor_length)) or [
        (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    run_starts, anchors = map(np.concatenate, zip(*batches))

    # Rows were scanned as one sequence. Split runs at each row's first and last window, and drop cross-row windows.
    rows = np.flatnonzero(np.diff(tokens.offsets) >= window)
    row_starts = tokens.offsets[rows]
    row_stops = tokens.offsets[rows + 1] - window + 1
    bounds = np.sort(np.concatenate((run_starts, row_starts, row_stops)))
    bounds = bounds[find_run_starts(bounds)]
    row_idx = np.searchsorted(row_starts, bounds[:-1], "right") - 1
    valid_idx = np.flatnonzero(
        (row_idx >= 0) & (bounds[:-1] < np.append(row_stops, 0)[row_idx])
    )
    row_idx = row_idx[valid_idx]
    anchors = anchors[np.searchsorted(run_starts, bounds[valid_idx], "right") - 1]
    starts = bounds[valid_idx] - row_starts[row_idx]
    ends = bounds[valid_idx + 1] - row_starts[row_idx] + window - 1

    # Periodic text produces consecutive runs with the same anchor. Merge them, up to a few window lengths.
    group_starts = find_run_starts(row_idx, anchors, starts // (2 * window))
    n_occurrences = np.diff(group_starts, append=len(starts))
    return {
        "row": rows[row_idx[group_starts]],
        "start": starts[group_starts].astype(np.int32),
        "end": ends[group_starts + n_occurrences - 1].astype(np.int32),
        "anchor": anchors[group_starts].view(np.int64),
        "n_places": n_occurrences,
    }


def hash_ngrams(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` codes in about log2(length) passes."""
    hashes, span = codes.copy(), 1
    for bit in bin(length)[3:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64)) + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + codes[span:]
            span += 1
    return mix64(hashes)


def _find_minimizers(
    tokens: ByteSequences | WordSequences, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of window offsets where the minimizer position changes, along with the minimizer hashes."""
    n_candidates = window - anchor_length + 1
    prev_position = -1
    for start in range(0, len(tokens.symbols) - window + 1, _WINDOWS_PER_BATCH):
        hashes = hash_ngrams(
            tokens.codes(start, start + _WINDOWS_PER_BATCH + window - 1), anchor_length
        )
        minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        run_starts = find_run_starts(minima)
        positions = (minima[run_starts] & _POSITION_MASK).astype(np.int64)
        skip = int(start + positions[0] == prev_position)
        prev_position = start + positions[-1]
        yield start + run_starts[skip:], hashes[positions[skip:]]
