"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each sliding window of a benchmark item is represented as a set of (shingle, offset) pairs. A document span
of the same length matches the window if enough of those shingles appear at the same offsets. Any match must
include one of the window's rarest shingles (its prefix), so only those are joined (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Candidates are generated from hashes and
then verified against the actual words.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.llm.documents import (
    ROW_KEY,
    bind,
    count_matches,
    select_keyed_rows,
    select_keyed_texts,
    extract_words,
)
from aidloom.llm.steps import shuffle_join, bloom_filtered_join, stored_step
from aidloom.storage.scratch import materialize

# Any character other than ASCII control characters, whitespace and punctuation is a word character.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    ``containment`` is the fraction of a window's shingles that must match at the same offsets; 1 requires
    an exact word match. The benchmark's shingle hashes (8 bytes each) are broadcast if there are at most
    ``max_broadcast_shingles``; otherwise the corpus hashes are shuffled. Both strategies give the same result.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment: float = 1.0
    max_broadcast_shingles: int = 4_000_000

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "windows and shingles need at least one word, and containment must be in (0, 1]"
            )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a contamination report with one row per row of ``docs``.

    The output columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.
    ``spans`` holds the word ranges of the matches, and ``n_hit`` is the number of words they cover.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores ASCII case and punctuation.
    An item shorter than the window size is treated as a single window; null texts and texts without words
    never match. Items with a null id still match but are omitted from ``item_ids``. Duplicate items count
    once. Rows with a null or duplicate ``doc_id`` are each evaluated on their own text, regardless of length.
    """
    word_counts = select_keyed_texts(docs).select(
        "doc_id", *ROW_KEY, count_matches("text", _WORD_PATTERN).alias("n_words")
    )
    return shuffle_join(
        word_counts, _find_matches(docs, benchmark, matching), ROW_KEY, "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``detect_contamination`` would flag, preserving all columns."""
    return bloom_filtered_join(
        select_keyed_rows(docs),
        _find_matches(docs, benchmark, matching),
        ROW_KEY,
        "left_anti",
    ).select("row.*")


@stored_step
def _find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    texts = select_keyed_texts(docs)
    windows = materialize(_build_benchmark_windows(benchmark, matching))
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [1]
    shingle_hashes = F.coalesce(
        *(
            F.when(F.col("width") == width, _hash_shingles("window", width))
            for width in widths
        )
    )
    window_shingles = windows.select(
        "*", F.posexplode_outer(shingle_hashes).alias("offset", "shingle")
    )
    window_shingles = materialize(
        window_shingles.select(
            "window_no", "length", "n_shingles", "n_needed", "offset", "shingle"
        )
    )

    occurrences = materialize(
        _find_shingle_occurrences(texts, window_shingles, widths, matching)
    )
    matches = _verify_candidates(
        materialize(
            _generate_candidates(
                occurrences, _select_prefix_shingles(window_shingles, occurrences)
            )
        ),
        texts,
        windows,
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    item_matches = matches.select(
        *ROW_KEY, span.alias("span"), F.explode_outer("item_ids").alias("item_id")
    )
    doc_matches = item_matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_set("span")).alias("spans"),
    )
    covered_positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    return doc_matches.withColumn(
        "n_hit", F.size(F.array_distinct(covered_positions)).cast("bigint")
    )


def _build_benchmark_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each distinct window with its item ids and the number of shingles required for a match."""

    def build_sliding_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(matching.window_words))
        starts = F.when(length > 0, F.sequence(F.lit(0), F.size(words) - length))
        return F.transform(starts, lambda start: _slice_words(words, start, length))

    windows = benchmark.select(
        "item_id",
        F.explode(bind(_extract_normalized_words(), build_sliding_windows)).alias(
            "window"
        ),
    )
    length = F.size("window")
    width = F.least(length, F.lit(matching.shingle_words))
    n_shingles = length - width + 1
    return (
        windows.groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(
            "*",
            F.monotonically_increasing_id().alias("window_no"),
            length.alias("length"),
            width.alias("width"),
            n_shingles.alias("n_shingles"),
            F.ceil(n_shingles * F.lit(Decimal(str(matching.containment))))
            .cast("int")
            .alias("n_needed"),
        )
    )


def _find_shingle_occurrences(
    texts: DataFrame,
    window_shingles: DataFrame,
    widths: list[int],
    matching: MatchConfig,
) -> DataFrame:
    """Find every occurrence of a benchmark shingle in the corpus."""
    tokenized = texts.select(*ROW_KEY, _extract_normalized_words().alias("words"))
    hashes_by_width = F.array(*(_hash_shingles("words", width) for width in widths))
    doc_shingles = tokenized.select(
        *ROW_KEY, F.size("words").alias("n_words"), hashes_by_width.alias("by_width")
    )
    # Outer explodes prevent the optimizer from adding a filter that would tokenize every text a second time.
    doc_shingles = doc_shingles.select(
        *ROW_KEY, "n_words", F.explode_outer("by_width").alias("shingles")
    )
    doc_shingles = doc_shingles.select(
        *ROW_KEY, "n_words", F.posexplode_outer("shingles").alias("position", "shingle")
    )
    benchmark_shingles = materialize(window_shingles.select("shingle").distinct())
    if benchmark_shingles.count() <= matching.max_broadcast_shingles:
        return doc_shingles.join(
            F.broadcast(benchmark_shingles), "shingle", "left_semi"
        )
    return shuffle_join(doc_shingles, benchmark_shingles, "shingle", "left_semi")


def _select_prefix_shingles(
    window_shingles: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, taking one more than the allowed mismatches."""
    with_counts = shuffle_join(
        window_shingles,
        occurrences.groupBy("shingle").agg(F.count("*").alias("n_seen")),
        "shingle",
        "left",
    )
    by_frequency = Window.partitionBy("window_no").orderBy(
        F.col("n_seen").asc_nulls_first(), "offset"
    )
    ranked = with_counts.withColumn("rank", F.row_number().over(by_frequency))
    return ranked.filter("rank <= n_shingles - n_needed + 1").select(
        "shingle", "window_no", "length", "offset"
    )


def _generate_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each document's candidate start positions, keeping those where the window fits within the text."""
    aligned = shuffle_join(occurrences, prefixes, "shingle").withColumn(
        "start", F.col("position") - F.col("offset")
    )
    in_bounds = aligned.filter(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )
    return in_bounds.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("window_no", "start", "length")).alias("tries")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, windows: DataFrame
) -> DataFrame:
    """Keep the candidates that meet the containment threshold when comparing words instead of hashes."""

    def attach_span_words(words: Column) -> Column:
        return F.transform(
            "tries",
            lambda span: span.withField(
                "stretch", _slice_words(words, span["start"], span["length"])
            ),
        )

    def shingle_matches_at(offset: Column) -> Column:
        return F.slice("stretch", offset, "width") == F.slice("window", offset, "width")

    candidate_spans = bloom_filtered_join(texts, candidates, ROW_KEY).select(
        *ROW_KEY, F.inline(bind(_extract_normalized_words(), attach_span_words))
    )
    n_matched = F.size(F.filter(F.sequence(F.lit(1), "n_shingles"), shingle_matches_at))
    return shuffle_join(candidate_spans, windows.drop("length"), "window_no").filter(
        n_matched >= F.col("n_needed")
    )


def _extract_normalized_words() -> Column:
    return extract_words(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        _WORD_PATTERN,
    )


def _hash_shingles(words_col: str, width: int) -> Column:
    """Hash every shingle of ``width`` words, in order. Return null if there are fewer than ``width`` words."""
    starts = F.when(
        F.size(words_col) >= width, F.sequence(F.lit(0), F.size(words_col) - width)
    )
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.col(words_col)[start + offset] for offset in range(width))
        ),
    )


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    """Slice ``words`` by indexing, since ``slice`` inside a lambda would copy the whole array on every call."""
    return F.transform(
        F.sequence(start, start + length - 1), lambda index: words[index]
    )
