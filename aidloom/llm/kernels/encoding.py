"""Encode text with the ``tokenizers`` library, caching token ids per distinct word to avoid re-encoding."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aidloom.llm.kernels.batches import (
    ByteSequences,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
)

_MAX_REMEMBERED_BYTES = 64 << 20
_TEXTS_PER_BATCH = 50
_WORDS_PER_TEXT = 200
_WORD_DELIMITERS = " \n.,"


class Encoder:
    """Caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, definition: str):
        # Import lazily so that the other operators work without this optional dependency.
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(
            json.loads(definition), tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        self._token_bytes = np.zeros(
            max(self._tokenizer.get_vocab().values()) + 1, np.int64
        )
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            self._token_bytes[token_id] = len(token)
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._ask(texts)
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        raw = ByteSequences(texts)
        is_boundary = _is_word_end(raw.symbols)
        is_boundary[raw.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(raw.symbols, boundaries).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        return to_list_array(
            ids_per_word.values,
            ids_per_word.offsets.to_numpy()[np.searchsorted(boundaries, raw.offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller side (this batch's words) and probe it with the larger cache.
        batch_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[hits]] = hits
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._ask_together(ByteSequences(words.take(misses)))]
            )
        return self._ids.take(cache_idx)

    def _ask_together(self, words: ByteSequences) -> pa.ListArray:
        """Concatenate words where their boundaries are preserved, encode them, and split the ids by token byte length."""
        is_text_boundary = ~_is_word_end(words.symbols)[words.offsets]
        is_text_boundary[::_WORDS_PER_TEXT] = True
        ids = self._ask(
            to_binary_array(words.symbols, words.offsets[is_text_boundary]).view(
                pa.string()
            )
        ).values
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids.to_numpy()]), words.offsets
            ),
        )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.zeros(0, np.int32)], []
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts[start : start + _TEXTS_PER_BATCH].to_pylist()
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
            lengths += map(len, batch_ids)
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )


def _respects_word_boundaries(definition: dict, byte_alphabet: list[str]) -> bool:
    """Check for a byte-level tokenizer with standard pre-tokenization, where whitespace only appears at token starts."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel"
    has_standard_split = (
        is_byte_level
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = definition["added_tokens"]
    is_context_sensitive = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    spans_boundaries = any(
        set(_WORD_DELIMITERS) & set(token["content"]) for token in added_tokens
    )
    model = definition["model"]
    has_unsupported_options = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    covers_all_bytes = "merges" in model and set(byte_alphabet) <= model["vocab"].keys()
    return (
        has_standard_split
        and covers_all_bytes
        and not (
            is_context_sensitive
            or spans_boundaries
            or has_unsupported_options
            or definition["normalizer"]
        )
    )


def _is_word_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking the byte offsets that are guaranteed word boundaries.

    A boundary precedes a space or line feed that follows non-whitespace, and a period or comma that follows a-z.
    """
    delimiter_idx = np.flatnonzero(
        np.logical_or.reduce([data == byte for byte in _WORD_DELIMITERS.encode()])
    )
    delimiter, prev1, prev2, prev3 = (
        data.take(delimiter_idx - lag, mode="clip") for lag in range(4)
    )
    # In UTF-8, non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    follows_non_whitespace = (
        (prev1 > 32) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_end = np.zeros(len(data) + 1, bool)
    is_end[delimiter_idx] = np.where(
        delimiter <= 32,
        follows_non_whitespace,
        (prev1 >= ord("a")) & (prev1 <= ord("z")),
    )
    return is_end
