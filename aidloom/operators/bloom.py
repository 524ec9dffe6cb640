"""A size-bounded Bloom filter that prunes non-matching rows before a shuffle join.

All bits of a key lie in one 64-bit word (Putze, Sanders and Singler, 2007), so building the filter is a
``bit_or`` per word and a membership test is one lookup. Words are stored in pages, one per row of a broadcast
table, so each executor holds a single copy at about eight bytes per word.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from aidloom.functions.common import as_column
from aidloom.storage.scratch import materialize

MAX_BYTES = 64 << 20
# At two bits per key, the false positive rate is about 40% and the filter saves little more than it costs.
MAX_USEFUL_KEYS = 8 * MAX_BYTES // 2

_PAGE_WORDS = 64
_KEYS_PER_TASK = 500_000
# When the size limit allows this many bits per key, the false positive rate is about 0.5%.
_BITS_PER_KEY, _MOST_BITS_SET = 16, 6
# Types for which values that are equal in a join always have the same hash.
_HASH_COMPATIBLE_TYPES = (
    "bigint",
    "string",
    "binary",
    "boolean",
    "date",
    "timestamp",
    "timestamp_ntz",
)


class BloomFilter:
    """A null-safe Bloom filter over the rows of ``keys``, limited to ``max_bytes`` with a minimum of one page.

    Too many keys for that size increase false positives but never cause false negatives. Scans ``keys`` twice.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = MAX_BYTES):
        n_keys = max(keys.count(), 1)
        page_bits = 64 * _PAGE_WORDS
        self.n_pages = max(
            1,
            min(
                math.ceil(n_keys * _BITS_PER_KEY / page_bits),
                8 * max_bytes // page_bits,
            ),
        )
        self._n_bits_set = max(
            1, min(round(0.5 * self.n_pages * page_bits / n_keys), _MOST_BITS_SET)
        )
        self._types = _get_hash_types(keys, keys.columns)

        page, offset, mask = self._address(keys.columns)
        coalesced_keys = keys.coalesce(math.ceil(n_keys / _KEYS_PER_TASK))
        words = coalesced_keys.groupBy(page.alias("_page"), offset.alias("slot")).agg(
            F.bit_or(mask).alias("bits")
        )
        sparse = words.groupBy("_page").agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("set")
        )
        dense = F.transform(
            F.sequence(F.lit(0), F.lit(_PAGE_WORDS - 1)),
            lambda i: F.nvl(F.col("set")[i], F.lit(0)),
        )
        self._pages = materialize(sparse.select("_page", dense.alias("_words")))

    def possible(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows whose ``on`` columns match a key, plus any false positives, without a shuffle."""
        return self._tested(df, on, "left_semi")

    def impossible(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows the filter rejects, the complement of ``possible``."""
        return self._tested(df, on, "left_anti")

    def _tested(self, df: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        if _get_hash_types(df, on) != self._types:
            raise TypeError(f"the filter holds keys of {', '.join(self._types)}")
        page, offset, mask = self._address(on)
        all_bits_set = F.get("_words", offset).bitwiseAND(mask) == mask
        return df.join(
            F.broadcast(self._pages), [F.col("_page") == page, all_bits_set], how
        )

    def _address(self, columns: Sequence[str]) -> tuple[Column, Column, Column]:
        key_hash = F.xxhash64(
            *(as_column(name).cast(dtype) for name, dtype in zip(columns, self._types))
        )
        word_index = F.pmod(key_hash, F.lit(self.n_pages * _PAGE_WORDS))
        bit_hash = F.xxhash64(key_hash)
        positions = (
            F.shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
            for index in range(self._n_bits_set)
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, positions))
        return (
            F.call_function("div", word_index, F.lit(_PAGE_WORDS)),
            (word_index % _PAGE_WORDS).cast("int"),
            mask,
        )


def can_filter(df: DataFrame, on: Sequence[str], keys: DataFrame) -> bool:
    """Return whether the join key types match and are hash-compatible. Unlike the filter, a join casts other types."""
    types = _get_hash_types(df, on)
    return types == _get_hash_types(keys, keys.columns) and all(
        dtype in _HASH_COMPATIBLE_TYPES for dtype in types
    )


def _get_hash_types(df: DataFrame, columns: Sequence[str]) -> list[str]:
    types = (field.dataType for field in df.select(*map(as_column, columns)).schema)
    return [
        "bigint" if isinstance(dtype, IntegralType) else dtype.simpleString()
        for dtype in types
    ]


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
