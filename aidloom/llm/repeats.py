"""Find and remove every repeated window in a corpus using per-shard text indexes.

Sharding by document would miss repeats across shards, so text is partitioned by content instead. Each
window has an anchor (its minimizer), and consecutive windows with the same anchor are sent to that anchor's
shard as one excerpt. Identical windows are therefore always co-located. Three optimizations reduce cost and
skew without missing any repeats:

- An anchor that occurs only once has no repeated windows, so its excerpt is never extracted.
- Identical excerpts are deduplicated before indexing, retaining their count and earliest document.
- A hot anchor too large for one shard is salted across several. Each resolves its local repeats and forwards
  only the earliest copy of each window, to be repartitioned by a longer anchor and finally by the whole window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.llm.documents import ROW_KEY, select_keyed_texts
from aidloom.llm.kernels.batches import (
    ByteSequences,
    WordSequences,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
    split_batches,
)
from aidloom.llm.kernels.minimizers import find_anchor_runs
from aidloom.llm.steps import shuffle_join, bloom_filtered_join, stored_step
from aidloom.operators.joins import join_lookup
from aidloom.operators.sizing import get_shuffle_partitions
from aidloom.storage.scratch import materialize, materialize_and_measure

_EXCERPT_KEY = ("anchor", "excerpt_key")
_SPAN_COLUMNS = (*_EXCERPT_KEY, "start", "end", "earliest")
_MIN_SHARD_UNITS = 10_000
_SALTS_PER_SHARD = 3


@dataclass(frozen=True)
class Shard:
    """The distinct excerpts in one shard, each with its ``n_copies`` and earliest ``doc``.

    For each window, ``starts`` holds its offset in the flattened units and ``excerpt`` holds its excerpt index.
    """

    units: ByteSequences | WordSequences
    window: int
    starts: np.ndarray
    excerpt: np.ndarray
    n_copies: np.ndarray
    doc: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for finding repeats of ``window`` units (bytes or words).

    ``judge_windows`` returns whether each window in a shard is repeated, and its ``earliest`` document: a key smaller
    than the excerpt's own if such a document contains the window, otherwise the excerpt's own. ``anchor_lengths``
    increase up to ``window``. ``shard_units`` is the approximate shard size, which bounds task memory. If
    ``spares_earliest`` is set, windows are retained in the earliest document that contains them.
    """

    units: type[ByteSequences] | type[WordSequences]
    window: int
    anchor_lengths: tuple[int, ...]
    shard_units: int
    judge_windows: Callable[[Shard], tuple[np.ndarray, np.ndarray]]
    spares_earliest: bool

    def __post_init__(self):
        if not 1 <= self.window <= self.shard_units:
            raise ValueError("a window must not be empty or larger than a shard")


def remove_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Remove repeated windows from each document.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the maximal removed ``spans`` and the remaining bytes (``kept``)
    for each row.
    """
    texts = select_keyed_texts(docs).withColumns(
        {"text": F.col("text").cast("binary"), "n_copies": F.lit(1).cast("bigint")}
    )
    texts_with_spans = bloom_filtered_join(
        texts, _collect_spans_per_text(texts, search), ROW_KEY, "left"
    ).select("doc_id", "text", "spans")
    schema = "doc_id long, n_units long, n_removed long, spans array<struct<start: int, end: int>>, kept binary"
    return texts_with_spans.mapInArrow(partial(_remove_spans, search=search), schema)


@stored_step
def _collect_spans_per_text(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    spans = _find_repeated_spans(texts, search)
    if search.spares_earliest:
        spans = spans.filter("earliest < doc_key")
    return spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _find_repeated_spans(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the row key, ``start``, ``end`` and ``earliest`` document for each span of repeated windows."""
    excerpts = _extract_excerpts(texts, search)
    spans = shuffle_join(
        excerpts.select(*ROW_KEY, *_EXCERPT_KEY, "offset"),
        _search_excerpts(excerpts, search),
        _EXCERPT_KEY,
    )
    return _shift_spans(spans).select(*ROW_KEY, "start", "end", "earliest")


@stored_step
def _extract_excerpts(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    candidates = bloom_filtered_join(
        texts.select(*ROW_KEY, "n_copies", "text"),
        _find_shared_runs(texts, search),
        ROW_KEY,
    )
    schema = "doc_key long, text_key long, n_copies long, anchor long, offset int, n_units int, text binary"
    return candidates.mapInArrow(
        partial(_extract_runs, search=search), schema
    ).withColumn("excerpt_key", F.xxhash64("text"))


@stored_step
def _find_shared_runs(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each text's ``runs`` whose anchor occurs more than once in the corpus, without shuffling any text."""
    schema = (
        "doc_key long, text_key long, start int, end int, anchor long, n_places long"
    )
    runs = texts.select(*ROW_KEY, "n_copies", "text").mapInArrow(
        partial(_find_runs, search=search), schema
    )
    runs = materialize(runs)
    anchor_counts = runs.groupBy("anchor").agg(F.sum("n_places").alias("n_places"))
    shared_runs = bloom_filtered_join(
        runs,
        materialize(anchor_counts.filter("n_places > 1").select("anchor")),
        ["anchor"],
        "left_semi",
    )
    return shared_runs.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end", "anchor")).alias("runs")
    )


@stored_step
def _search_excerpts(excerpts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Find the repeated spans in each distinct excerpt."""
    distinct_excerpts = excerpts.groupBy(*_EXCERPT_KEY, "n_units", "text").agg(
        F.sum("n_copies").alias("n_copies"), F.min("doc_key").alias("doc_key")
    )
    distinct_excerpts, metrics = materialize_and_measure(
        distinct_excerpts, n_units=F.coalesce(F.sum("n_units"), F.lit(0))
    )
    n_salts = F.ceil(F.sum("n_units") / search.shard_units * _SALTS_PER_SHARD)
    salt_counts = distinct_excerpts.groupBy("anchor").agg(n_salts.alias("n_salts"))
    hot_anchors = materialize(
        salt_counts.filter(
            (F.col("n_salts") > 1) & F.lit(search.anchor_lengths[0] < search.window)
        )
    )
    if hot_anchors.isEmpty():
        return _search_shards(
            distinct_excerpts.withColumn("n_salts", F.lit(1)),
            metrics["n_units"],
            search,
        ).select(*_SPAN_COLUMNS)

    salted = join_lookup(distinct_excerpts, hot_anchors, ["anchor"]).fillna(
        1, ["n_salts"]
    )
    shard_spans = materialize(_search_shards(salted, metrics["n_units"], search))
    row_key_cols = {"doc_key": F.col("earliest"), "text_key": F.xxhash64("text")}
    forwarded_spans = shard_spans.filter("text IS NOT NULL").withColumns(row_key_cols)
    next_pass_spans = _find_repeated_spans(
        forwarded_spans, replace(search, anchor_lengths=search.anchor_lengths[1:])
    ).distinct()
    source_offsets = forwarded_spans.select(
        *ROW_KEY, *_EXCERPT_KEY, F.col("start").alias("offset")
    )
    cross_salt_spans = _shift_spans(
        shuffle_join(source_offsets, next_pass_spans, ROW_KEY)
    )
    return (
        shard_spans.filter("text IS NULL")
        .select(*_SPAN_COLUMNS)
        .union(cross_salt_spans.select(*_SPAN_COLUMNS))
    )


def _search_shards(
    distinct_excerpts: DataFrame, n_units: int, search: RepeatSearch
) -> DataFrame:
    """Return repeated spans (null ``text``) and spans to forward to the next pass (non-null ``text``)."""
    min_parallelism = min(
        get_shuffle_partitions(distinct_excerpts.sparkSession),
        n_units // _MIN_SHARD_UNITS,
    )
    n_shards = max(math.ceil(n_units / search.shard_units), min_parallelism, 1)
    shard_id = F.pmod(
        F.hash("anchor") + F.pmod("excerpt_key", "n_salts"), F.lit(n_shards)
    )
    schema = "anchor long, excerpt_key long, start int, end int, earliest long, n_copies long, text binary"
    shards = distinct_excerpts.withColumn("shard", shard_id).groupBy("shard")
    return shards.applyInArrow(lambda table: _search_shard(table, search), schema)


def _search_shard(table: pa.Table, search: RepeatSearch) -> pa.Table:
    units = search.units(table["text"].combine_chunks())
    n_windows = np.diff(units.offsets) - search.window + 1
    starts = expand_ranges(units.offsets[:-1], n_windows)
    excerpt_ids = np.repeat(np.arange(len(table)), n_windows)
    shard = Shard(
        units,
        search.window,
        starts,
        excerpt_ids,
        table["n_copies"].to_numpy(),
        table["doc_key"].to_numpy(),
    )
    is_repeated, earliest = search.judge_windows(shard)

    def build_spans(windows: np.ndarray, with_text: bool) -> pa.Table:
        run_starts = find_run_starts(
            excerpt_ids[windows], earliest[windows], windows - np.arange(len(windows))
        )
        first_windows = windows[run_starts]
        lengths = np.diff(run_starts, append=len(windows)) + search.window - 1
        relative_starts = (
            starts[first_windows] - units.offsets[excerpt_ids[first_windows]]
        )
        text = pa.nulls(len(first_windows), pa.binary())
        if with_text:
            text = units.pieces(starts[first_windows], starts[first_windows] + lengths)
        bounds = {
            "start": relative_starts.astype(np.int32),
            "end": (relative_starts + lengths).astype(np.int32),
        }
        excerpt_cols = {
            name: table[name].take(excerpt_ids[first_windows])
            for name in (*_EXCERPT_KEY, "n_copies")
        }
        return pa.table(
            excerpt_cols | bounds | {"earliest": earliest[first_windows], "text": text}
        )

    windows_to_forward = np.flatnonzero(
        (table["n_salts"].to_numpy() > 1).take(excerpt_ids)
        & (shard.doc.take(excerpt_ids) == earliest)
    )
    return pa.concat_tables(
        [
            build_spans(np.flatnonzero(is_repeated), False),
            build_spans(windows_to_forward, True),
        ]
    )


def _shift_spans(spans: DataFrame) -> DataFrame:
    return spans.withColumns(
        {name: F.col(name) + F.col("offset") for name in ("start", "end")}
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], search: RepeatSearch
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        runs = find_anchor_runs(
            search.units(batch["text"]), search.window, search.anchor_lengths[0]
        )
        rows = runs.pop("row")
        runs["n_places"] *= batch["n_copies"].to_numpy()[rows]
        yield pa.record_batch({name: batch[name].take(rows) for name in ROW_KEY} | runs)


def _extract_runs(
    batches: Iterator[pa.RecordBatch], search: RepeatSearch
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        units, rows = (
            search.units(batch["text"]),
            batch["runs"].value_parent_indices().to_numpy(),
        )
        starts, ends, anchors = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        text = units.pieces(units.offsets[rows] + starts, units.offsets[rows] + ends)
        source_cols = {name: batch[name].take(rows) for name in (*ROW_KEY, "n_copies")}
        yield pa.record_batch(
            source_cols
            | {
                "anchor": anchors,
                "offset": starts,
                "n_units": ends - starts,
                "text": text,
            }
        )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], search: RepeatSearch
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        units, rows = (
            search.units(batch["text"]),
            batch["spans"].value_parent_indices().to_numpy(),
        )
        starts, ends = (
            units.offsets[rows] + field.to_numpy()
            for field in batch["spans"].flatten().flatten()
        )
        order = np.argsort(starts)
        starts, running_max_end = starts[order], np.maximum.accumulate(ends[order])
        group_starts = find_run_starts(
            rows, np.cumsum(starts > np.roll(running_max_end, 1))
        )
        rows, starts, ends = (
            rows[group_starts],
            starts[group_starts],
            running_max_end[np.roll(group_starts, -1) - 1],
        )

        boundaries = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(units.symbols)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        n_units = np.diff(units.offsets)
        span_offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        n_removed = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
        relative_bounds = [
            (positions - units.offsets[rows]).astype(np.int32)
            for positions in (starts, ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_units": n_units,
                "n_removed": n_removed,
                "spans": to_list_array(
                    pa.StructArray.from_arrays(relative_bounds, ["start", "end"]),
                    span_offsets,
                ),
                "kept": units.rows(keep_mask, lengths_to_offsets(n_units - n_removed)),
            }
        )
