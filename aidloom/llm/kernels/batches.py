"""Utilities for representing Arrow text batches as flat byte or word arrays with row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about 2 MB of ``column`` data each, plus at most one large value."""
    for batch in batches:
        row_starts = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*find_run_starts(row_starts // _SLICE_BYTES), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into a single concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values in place, so that each output bit depends on all input bits."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat byte array and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class ByteSequences:
    """Non-null texts flattened into ``symbols``, one per byte. Row i is ``symbols[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(
            offsets, np.int32, len(texts) + 1, 4 * texts.offset
        ).astype(np.int64)
        self.symbols = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.offsets = bounds - bounds[0]

    def codes(self, start: int, end: int) -> np.ndarray:
        """Return 64-bit codes for a range of symbols. The codes are stable across batches."""
        return self.symbols[start:end].astype(np.uint64)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each range of symbols."""
        data = self.symbols.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def rows(self, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Rebuild texts from the selected symbols, splitting them into rows at ``offsets``."""
        return to_binary_array(self.symbols[selection], offsets)


class WordSequences:
    """Like ``ByteSequences``, but each symbol is a word's index in ``vocabulary``. Whitespace collapses to one space."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
        self.vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        empty_idx = np.flatnonzero(symbols == self.vocabulary.index(b"").as_py())
        self.symbols = np.delete(symbols, empty_idx)
        self.offsets = offsets - np.searchsorted(empty_idx, offsets)
        self._hashes = None

    def codes(self, start: int, end: int) -> np.ndarray:
        if self._hashes is None:
            self._hashes = pd.util.hash_array(
                self.vocabulary.to_numpy(zero_copy_only=False), categorize=False
            )
        return self._hashes[self.symbols[start:end]]

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return self.rows(
            expand_ranges(starts, ends - starts), lengths_to_offsets(ends - starts)
        )

    def rows(self, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.symbols[selection]), offsets), b" "
        )
