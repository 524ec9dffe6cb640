"""Detect and collapse periodic runs in text: consecutive repeats of a word, phrase or paragraph.

Scraped and generated text often contains repetition loops, and models trained on it learn to reproduce them.
Detection is exact for every period, including nested and overlapping runs.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike
from aidloom.llm.documents import null_to_empty
from aidloom.llm.kernels.basic_factors import (
    MIN_EXPONENT,
    find_runs,
    mark_repeated_symbols,
)
from aidloom.llm.kernels.batches import (
    ByteSequences,
    WordSequences,
    to_list_array,
    lengths_to_offsets,
    split_batches,
)

_RUNS_RESULT_SCHEMA = "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, kept binary"


def find_periodic_runs(
    text: ColumnLike,
    min_words: int = 6,
    min_exponent: int = 4,
    keep_layout: bool = False,
) -> Column:
    """Return a struct of ``n_words``, ``runs``, ``n_dropped`` (words removed) and ``kept`` (collapsed text as bytes).

    A run is a maximal periodic span of at least ``min_words`` words and at least ``min_exponent`` times its smallest
    ``period``. Its ``start`` is a zero-based word index. Runs are sorted by start, then period.
    Remaining words are joined by single spaces, or by their original preceding whitespace if ``keep_layout`` is set.
    """
    if min_exponent < MIN_EXPONENT:
        raise ValueError(f"a run must repeat at least {MIN_EXPONENT} times")

    @partial(F.arrow_udf, returnType=_RUNS_RESULT_SCHEMA)
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [
                    _find_runs_in_batch(
                        chunk["text"], min_words, min_exponent, keep_layout
                    )
                    for chunk in chunks
                ]
            )

    return find_runs_udf(null_to_empty(text).cast("binary"))


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and the collapsed ``text`` for each row.

    Words after the first period of a run (see ``find_periodic_runs``) are dropped, and the rest are joined by single
    spaces. There is no shuffle, so null and duplicate ids pass through. Each row is processed independently and in
    full, using memory proportional to its length. Null or blank text has no words and yields an empty string.
    """
    runs_df = docs.select(
        "doc_id", find_periodic_runs("text", min_words, min_exponent).alias("found")
    )
    stat_cols = (f"found.{name}" for name in ("n_words", "n_dropped", "runs"))
    return runs_df.select(
        "doc_id", *stat_cols, F.col("found.kept").cast("string").alias("text")
    )


def remove_periodic_repeats(
    docs: DataFrame, min_words: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Remove the same words from ``text`` as ``collapse_runs``, preserving all rows and columns.

    Line breaks and indentation are preserved because line-based filters need them. Text without a run, including
    null or blank text, is returned unchanged.
    """
    collapsed_text = find_periodic_runs(
        "text", min_words, min_exponent, keep_layout=True
    )["kept"]
    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), collapsed_text.cast("string"))
    )


def _find_runs_in_batch(
    texts: pa.Array, min_words: int, min_exponent: int, keep_layout: bool
) -> pa.Array:
    words = WordSequences(texts)
    runs = find_runs(words.symbols, words.offsets, min_words, min_exponent)
    run_offsets = np.searchsorted(runs.start, words.offsets)
    relative_runs = runs._replace(
        start=runs.start - np.repeat(words.offsets[:-1], np.diff(run_offsets))
    )
    keep_mask = ~mark_repeated_symbols(runs, len(words.symbols))
    output_offsets = lengths_to_offsets(keep_mask)[words.offsets]
    columns = {
        "n_words": np.diff(words.offsets),
        "n_dropped": np.diff(words.offsets - output_offsets),
        "runs": to_list_array(
            pa.record_batch(relative_runs._asdict()).to_struct_array(), run_offsets
        ),
        "kept": (
            _remove_words(ByteSequences(texts), np.flatnonzero(~keep_mask))
            if keep_layout
            else words.rows(keep_mask, output_offsets)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _remove_words(texts: ByteSequences, word_indices: np.ndarray) -> pa.Array:
    """Remove the given words and their preceding whitespace. Indices must not include the first word of a text."""
    is_whitespace = np.isin(texts.symbols, list(string.whitespace.encode()))
    is_boundary = np.append(is_whitespace, True)
    is_boundary[texts.offsets] = True
    word_ends = np.flatnonzero(~is_whitespace & is_boundary[1:]) + 1
    toggles = np.zeros(len(is_boundary), bool)
    toggles[word_ends[word_indices - 1]] = True
    toggles[word_ends[word_indices]] ^= True
    keep_mask = ~np.logical_xor.accumulate(toggles[:-1])
    return texts.rows(keep_mask, lengths_to_offsets(keep_mask)[texts.offsets])
