"""Find maximal repetitions (runs) in a batch of sequences using a dictionary of basic factors.

A basic factor is a substring whose length is a power of two. At each level, factors are assigned ids based on
the ids of their two halves, so equal factors share an id (Karp, Miller and Rosenberg, 1972). Occurrences of a
factor within a span of twice its length form an arithmetic progression, and the gap between consecutive
occurrences is the smallest period of the substring they cover.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from aidloom.llm.kernels.batches import find_run_starts

# A run with at least this many repeats contains two occurrences of a basic factor at least as long as its period.
MIN_EXPONENT = 3


class Runs(NamedTuple):
    """Maximal repetitions: substrings with smallest period ``period`` that cannot be extended in either direction."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int, min_exponent: int
) -> Runs:
    """Find the runs within each row delimited by ``offsets``, sorted by start (an index into ``symbols``) and period."""
    row_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    positions = np.arange(len(symbols))
    factor_keys = row_ids * (int(symbols.max(initial=0)) + 1) + symbols
    runs_by_level = [np.zeros((3, 0), np.int64)]
    size = 1
    while len(positions):
        factor_ids, n_occurrences, gaps = _name_factors(factor_keys, positions)
        # Smaller gaps were already handled by shorter factors, so each run is found at exactly one level.
        is_candidate = (size // 2 < gaps) & (gaps <= size)
        runs = _merge_run_candidates(positions[is_candidate], gaps[is_candidate], size)
        runs_by_level.append(
            np.stack(runs)[
                :, runs.length >= np.maximum(min_length, min_exponent * runs.period)
            ]
        )
        # Prune rare factors: in a run with a longer period, every factor of this size recurs once per period.
        is_frequent = n_occurrences >= min_exponent - 1
        positions, factor_keys = _pair_halves(
            positions[is_frequent], factor_ids[is_frequent], row_ids, size
        )
        size *= 2
    start, length, period = np.concatenate(runs_by_level, axis=1)
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def mark_repeated_symbols(runs: Runs, n_symbols: int) -> np.ndarray:
    """Return a boolean mask of the symbols that fall within any run after its first period."""
    start_counts = np.bincount(runs.start + runs.period, minlength=n_symbols + 1)
    end_counts = np.bincount(runs.start + runs.length, minlength=n_symbols + 1)
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _name_factors(
    factor_keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each occurrence's factor id, factor frequency and gap to the next occurrence (0 for the last)."""
    order = np.argsort(factor_keys, kind="stable")
    bounds = np.append(find_run_starts(factor_keys[order]), len(order))
    counts = np.diff(bounds)
    factor_ids = np.empty_like(order)
    gaps = np.empty_like(order)
    factor_ids[order] = np.repeat(np.arange(len(counts)), counts)
    gaps[order[:-1]] = np.diff(positions[order])
    gaps[order[bounds[1:] - 1]] = 0
    return factor_ids, counts[factor_ids], gaps


def _merge_run_candidates(
    positions: np.ndarray, periods: np.ndarray, size: int
) -> Runs:
    """Merge candidates with the same period at consecutive positions into the single run they span."""
    group_starts = find_run_starts(positions - np.arange(len(positions)), periods)
    n_candidates = np.diff(group_starts, append=len(positions))
    return Runs(
        positions[group_starts],
        n_candidates - 1 + periods[group_starts] + size,
        periods[group_starts],
    )


def _pair_halves(
    positions: np.ndarray, factor_ids: np.ndarray, row_ids: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the start positions of factors of length ``2 * size`` and keys encoding the ids of their two halves."""
    right_idx = np.searchsorted(positions, positions + size).clip(
        max=len(positions) - 1
    )
    has_pair = (positions[right_idx] == positions + size) & (
        row_ids[positions[right_idx]] == row_ids[positions]
    )
    return (
        positions[has_pair],
        factor_ids[has_pair] * (factor_ids.max(initial=0) + 1)
        + factor_ids[right_idx[has_pair]],
    )
