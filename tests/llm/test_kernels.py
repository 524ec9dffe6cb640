"""Tests for the array kernels against reference implementations, using generated input."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aidloom.llm.kernels.batches import ByteSequences, WordSequences, split_batches
from aidloom.llm.kernels.encoding import Encoder
from aidloom.llm.kernels.fm_index import FMIndex
from aidloom.llm.kernels.induced_sorting import compute_permuted_lcp, build_suffix_array
from aidloom.llm.kernels.minhash import (
    hash_shingle_sets,
    find_candidate_pairs,
    shingle_set,
    signature,
)
from aidloom.llm.kernels.minimizers import find_anchor_runs
from aidloom.llm.kernels.patched_blocks import pack, unpack
from aidloom.llm.queries import TOKENIZER
from tests.llm.corpus import random_text, words

hypothesis_settings = settings(
    max_examples=120, deadline=None, database=None, derandomize=True
)
# Repeating a few distinct substrings produces ties and periodic input, the hard cases for suffix sorting.
PIECES = st.sampled_from([b"\0", b"a", b"b", b"ab", b"aab", b"\xff"])
REPEATED_PIECES = st.lists(st.tuples(PIECES, st.integers(1, 12)), min_size=1)
VALUES = st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9), min_size=1)
TEXTS = st.lists(
    st.text("aAbé \n\t\x0b\x1c\x85\0", max_size=30), min_size=1, max_size=6
)


def texts_with_owners(*symbols):
    texts = st.lists(
        st.sampled_from([chr(symbol) for symbol in symbols]), max_size=30
    ).map("".join)
    return st.lists(st.tuples(st.integers(0, 4), texts), min_size=1, max_size=8)


@hypothesis_settings
@given(REPEATED_PIECES)
def test_suffix_array_and_lcp_match_reference(pieces):
    data = b"".join(piece * n_repeats for piece, n_repeats in pieces) * 2
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[left:], data[right:]]))
        for left, right in zip(expected, expected[1:])
    ]
    assert compute_permuted_lcp(np.frombuffer(data, np.uint8), suffix_array)[
        suffix_array
    ].tolist() == [0, *expected_lcp]


@hypothesis_settings
@given(texts_with_owners(0, 1, 1, 1, 3, 700), texts_with_owners(0, 1, 1, 1, 700, 1025))
def test_matching_statistics(indexed_texts, query_texts):
    def to_arrays(texts):
        owners, strings = zip(*texts)
        symbols = np.array([ord(char) for char in "".join(strings)], int)
        return symbols, np.cumsum([0, *map(len, strings)]), np.array(owners)

    def longest_match_length(suffix, owner):
        earlier_texts = [
            text for indexed_owner, text in indexed_texts if indexed_owner < owner
        ]
        return max(
            size
            for size in range(len(suffix) + 1)
            if not size or any(suffix[:size] in text for text in earlier_texts)
        )

    actual = FMIndex(*to_arrays(indexed_texts)).matching_statistics(
        *to_arrays(indexed_texts + query_texts)
    )
    assert actual.tolist() == [
        longest_match_length(text[i:], owner)
        for owner, text in indexed_texts + query_texts
        for i in range(len(text))
    ]


def test_long_match_is_extended_incrementally():
    word_ids = np.random.default_rng(0).integers(4, size=2000)
    index = FMIndex(word_ids, np.array([0, 2000]), np.array([0]))
    extend_calls = []
    index.extend = lambda intervals, symbols, extend=index.extend: extend_calls.append(
        1
    ) or extend(intervals, symbols)
    match_lengths = index.matching_statistics(
        np.roll(word_ids, 500), np.array([0, 2000]), np.array([1])
    )
    assert (match_lengths[0], match_lengths[500]) == (500, 1500) and len(
        extend_calls
    ) < 2100


def test_runs_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        random_text(0, 14_000).encode(),
        b"",
        b"z" * 500,
        b"short",
        random_text(0, 14_000).encode()[77:],
    ]
    runs = find_anchor_runs(ByteSequences(pa.array(texts)), 40, 7)
    anchors = {}
    seen = []
    for row, start, end, anchor in zip(
        runs["row"], runs["start"], runs["end"], runs["anchor"]
    ):
        for offset in range(start, end - 39):
            seen.append((row, offset))
            assert (
                anchors.setdefault(texts[row][offset : offset + 40], anchor) == anchor
            )
    assert seen == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 39)
    ]


@hypothesis_settings
@given(TEXTS)
def test_word_splitting_and_shingle_counts(texts):
    sequences = WordSequences(pa.array(["sliced off", *texts])[1:])
    joined = sequences.pieces(sequences.offsets[:-1], sequences.offsets[1:]).to_pylist()
    assert joined == [" ".join(words(text)).encode() for text in texts]
    assert list(map(len, hash_shingle_sets(pa.array(texts), 3))) == [
        len(shingle_set(text.encode(), 3)) for text in texts
    ]


def test_minhash_collision_rate_approximates_jaccard_similarity():
    rng = np.random.default_rng(0)
    multipliers = rng.integers(2**32, size=400, dtype=np.uint32) | 1
    hash_sets = rng.integers(2**63, size=(100, 50), dtype=np.uint64)
    collisions = np.array(
        [
            signature(union[:45], multipliers) == signature(union[5:], multipliers)
            for union in hash_sets
        ]
    )
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions.reshape(-1, 4).all(axis=1).mean() == pytest.approx(
        0.8**4, abs=0.02
    )


def test_only_oversized_buckets_use_longer_prefixes():
    left, right, is_oversized = find_candidate_pairs(
        np.array([2, 2, 0, 5, 5, 2, 4, 1, -1]), min_depth=2, leaf_size=3
    )
    assert sorted(zip(left, right)) == [
        (0, 1),
        (0, 2),
        (1, 2),
        (3, 4),
        (3, 5),
        (4, 5),
        (5, 6),
        (6, 7),
    ]
    assert np.flatnonzero(is_oversized).tolist() == [3, 4, 5, 6, 7]


@hypothesis_settings
@given(VALUES, st.integers(1, 40), st.floats(0, 1), st.data())
def test_packed_blocks_round_trip_from_any_offset(values, n_repeats, percentile, data):
    values = values * n_repeats
    start = data.draw(st.integers(0, len(values) - 1))
    count = data.draw(st.integers(1, len(values) - start))
    assert (
        unpack(*pack(np.array(values), percentile), start, count).tolist()
        == values[start : start + count]
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = np.array([1000, 1001] * 64 + [7] * 5)
    values[2] = 1000 + 2 * 300
    data, block_offsets = pack(values, 0.9)
    first_block = (
        (1000).to_bytes(4, "little")
        + b"\1\1"
        + b"\xaa" * 16
        + b"\2"
        + (300).to_bytes(4, "little")
    )
    assert (
        data.tobytes() == first_block + b"\7\0\0\0\0\0"
        and block_offsets.tolist() == [0, len(first_block)]
    )


def test_per_word_encoding_matches_tokenizer_ids(monkeypatch):
    monkeypatch.setattr("aidloom.llm.kernels.encoding._MAX_REMEMBERED_BYTES", 5000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pieces = [
        *" \n\t\r\x1c\x85\xa0    　​",
        "  ",
        "the",
        "'s",
        "'",
        "é",
        "…",
        "中",
        "😀",
        "42",
        ".",
    ]

    @settings(hypothesis_settings, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from([*pieces, ",", "<|endoftext|>"])).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_ids_match()


def test_split_batches_preserves_all_rows():
    texts = ["a" * 5_000_000, "", *["b" * 900_000] * 4]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})])
    ]
    assert len(batches) == 3 and sum(batches, []) == texts
