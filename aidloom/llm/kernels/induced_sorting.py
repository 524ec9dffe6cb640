"""Suffix array construction by induced sorting (SA-IS) and permuted longest-common-prefix (PLCP) arrays.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", 2009, and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009.
"""

from __future__ import annotations

import numpy as np

_PENDING = -1
_MIN_REACH, _MAX_REACH = 1 << 11, 1 << 16
_SCALAR_SCAN_SLOTS = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a non-negative integer sequence in lexicographic order."""
    if not len(symbols):
        return np.zeros(0, np.int32)
    text = np.zeros(len(symbols) + 1, np.int16 if symbols.itemsize == 1 else np.int32)
    np.add(symbols, 1, out=text[:-1], dtype=text.dtype, casting="unsafe")
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its lexicographic predecessor, in text order.

    Bytes are compared only at irreducible positions. Every other value is the previous value minus one.
    """
    n = len(data)
    predecessor = np.empty(n, np.int32)
    predecessor[suffix_array] = np.concatenate(([n], suffix_array[:-1]), dtype=np.int32)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    is_reducible = (predecessor[1:] == predecessor[:-1] + 1) & (
        data[:-1] == padded.take(predecessor[:-1])
    )
    active = np.concatenate(([0], np.flatnonzero(~is_reducible) + 1))

    words64 = np.ndarray(n + 1, "<u8", padded, strides=(1,)).copy()
    match_end = np.zeros(n, np.int32)
    pos = active
    predecessor_pos = predecessor[active]
    while len(active):
        diff_bits = words64.take(pos) ^ words64.take(predecessor_pos)
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        n_equal = np.minimum(trailing_zeros >> 3, n - np.maximum(pos, predecessor_pos))
        match_end[active] = pos + n_equal
        unresolved = np.flatnonzero(n_equal == 8)
        active = active[unresolved]
        pos = pos[unresolved] + 8
        predecessor_pos = predecessor_pos[unresolved] + 8
    return np.maximum.accumulate(match_end) - np.arange(n, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    induced_sort = _make_induced_sorter(text, is_s_type)

    substring_order = induced_sort(lms_positions)
    sorted_lms = substring_order.compress(is_lms.take(substring_order))
    ranks = _name_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions.take(_sort_suffixes(ranks))
    return induced_sort(sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last suffix's type."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=len(text) + 1) != 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _make_induced_sorter(text: np.ndarray, is_s_type: np.ndarray):
    """Return a function that induces the order of all suffixes from an ordering of the leftmost S-type (LMS) ones."""
    n = len(text)
    counts = np.bincount(text * 2 + is_s_type, minlength=2 * int(text.max()) + 2)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    heads, tails = bounds[:-1:2], bounds[2::2]
    l_type_slots = np.repeat(
        np.tile(np.array([_PENDING, 0], np.int32), len(heads)), counts
    )
    # For each suffix, the preceding suffix's bucket if it has the type being induced, otherwise 0.
    prev_l_buckets = np.roll(text * ~is_s_type, 1)
    prev_s_buckets = np.roll(text * is_s_type, 1)

    def induced_sort(lms_positions: np.ndarray) -> np.ndarray:
        slots = l_type_slots.copy()
        _place(slots, bounds[1::2].copy(), lms_positions, text.take(lms_positions))
        _run_induction_pass(slots, heads.copy(), prev_l_buckets)
        slots = (slots | ~l_type_slots)[::-1].copy()
        slots[-1] = n - 1
        _run_induction_pass(slots, n - tails, prev_s_buckets)
        return slots[::-1].copy()

    return induced_sort


def _run_induction_pass(
    slots: np.ndarray, next_free: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan the slots once, inducing each preceding suffix. Slots up to the next pending one form a batch."""
    pos, lookahead = 0, _MIN_REACH
    while pos < len(slots):
        batch = slots[pos : pos + lookahead]
        if batch[min_idx := batch.argmin()] == _PENDING:
            batch = batch[:min_idx]
        if len(batch) < _SCALAR_SCAN_SLOTS:
            pos = _induce_sequentially(slots, next_free, prev_buckets, pos)
            continue
        pos = pos + len(batch)
        lookahead = min(_MIN_REACH + 2 * len(batch), _MAX_REACH)
        buckets = prev_buckets.take(batch)
        (inducing_idx,) = (buckets > 0).nonzero()
        if len(inducing_idx):
            _place(
                slots,
                next_free,
                batch.take(inducing_idx) - 1,
                buckets.take(inducing_idx),
            )


def _induce_sequentially(
    slots: np.ndarray, next_free: np.ndarray, prev_buckets: np.ndarray, start: int
) -> int:
    """Process a few slots in a scalar loop. Faster when each depends on the last, as in a run of equal symbols."""
    end = min(start + 2 * _SCALAR_SCAN_SLOTS, len(slots))
    slots, next_free, prev_buckets = map(memoryview, (slots, next_free, prev_buckets))
    for suffix in slots[start:end]:
        if bucket := prev_buckets[suffix]:
            slots[next_free[bucket]] = suffix - 1
            next_free[bucket] += 1
    return end


def _place(
    slots: np.ndarray, next_free: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    """Append suffixes to their buckets in input order and advance the ``next_free`` pointers."""
    indices = np.arange(len(buckets))
    if buckets.itemsize <= 2:
        order = buckets.argsort(kind="stable")
    else:
        order = (buckets.astype(np.int64) << 32) | indices
        order.sort()
        order &= 0xFFFFFFFF
    buckets = buckets.take(order)
    (boundaries,) = np.concatenate(
        ([True], buckets[1:] != buckets[:-1], [True])
    ).nonzero()
    run_starts = boundaries[:-1]
    bucket_ids = buckets.take(boundaries[:-1]).astype(np.intp)
    sizes = boundaries[1:] - run_starts
    write_offsets = next_free.take(bucket_ids)
    slots[(write_offsets - run_starts).repeat(sizes) + indices] = suffixes.take(order)
    next_free[bucket_ids] = write_offsets + sizes


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    lms_index = np.empty(len(text), np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions), dtype=np.int32)
    order = lms_index.take(sorted_lms)
    lengths = np.diff(lms_positions, append=lms_positions[-1]).take(order)
    differs = lengths[1:] != lengths[:-1]
    pairs, offset = np.flatnonzero(~differs), 0
    while len(pairs):
        mismatch = text.take(sorted_lms.take(pairs) + offset) != text.take(
            sorted_lms[1:].take(pairs) + offset
        )
        differs[pairs] = mismatch
        pairs = pairs.compress(~mismatch & (lengths.take(pairs) > offset))
        offset = offset + 1
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[order] = np.concatenate(([0], np.cumsum(differs, dtype=np.int32)))
    return ranks
