"""Read and write a corpus as a single stream of token ids, stored in patched frame-of-reference blocks.

``FOLDER/segments`` has one file per shard, range-partitioned by ``doc_id`` by default. Each row is a segment of whole
documents: their ids and lengths, the packed ``blocks`` (see ``kernels.patched_blocks``) and the index
``block_starts``. ``FOLDER/shards`` is a manifest of each shard's offset in the stream, and is written last.

Uncompressed Parquet is used only as a container format. It provides Spark's commit protocol, so retried
tasks leave no partial output, on any file system that Spark supports.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.functions.common import as_column
from aidloom.functions.draws import uniform
from aidloom.llm.documents import ROW_KEY, select_keyed_texts
from aidloom.llm.kernels.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    split_batches,
)
from aidloom.llm.kernels.encoding import Encoder
from aidloom.llm.kernels.patched_blocks import pack, unpack
from aidloom.llm.steps import corpus_settings
from aidloom.operators.grouping import overall
from aidloom.operators.joins import join_lookup
from aidloom.operators.ordering import sort_with_position
from aidloom.sources.tables import inline_table
from aidloom.storage.files import literal_path
from aidloom.storage.scratch import materialize, materialize_and_measure, scratch_scope

# Segments are large, so the writer must check the row group size after every row.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SEGMENTS_PER_LOOKUP = 6
_SAMPLES_PER_SHARD = 256
_SEGMENT_SCHEMA = "offset long, n_tokens long, doc_ids array<long>, lengths array<int>, block_starts array<int>, blocks binary"


class Placement(NamedTuple):
    """Custom partitioning: the columns holding each row's zero-based ``shard`` and its ``rank`` within that shard."""

    shard: str
    rank: str
    n_shards: int


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 0.97,
    shard_bytes: int = 160_000_000,
    place: Placement | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``tokenizer_file`` is a local JSON file in the ``tokenizers`` format. Each block's bit width fits the given
    ``percentile`` of its values. Each shard holds about ``shard_bytes`` of text, or less if needed to give every
    core a shard. ``place`` overrides the default partitioning and order. Existing files are never overwritten.

    Null or empty text is encoded as ``end_id`` alone. No row is dropped or truncated: null ids sort last, and
    rows with the same id are ordered by a hash of their text.
    """
    if not 0 <= percentile <= 1 or not 0 <= end_id < 2**31:
        raise ValueError(
            "the percentile must be from 0 to 1, and the end id a non-negative 32-bit integer"
        )
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    with corpus_settings(spark), scratch_scope(spark):
        texts, n_shards = (
            _apply_placement(docs, place)
            if place
            else _shard_by_id_range(select_keyed_texts(docs), shard_bytes)
        )
        sorted_texts = texts.repartitionById(n_shards, "shard").sortWithinPartitions(
            "rank", *ROW_KEY
        )
        sorted_texts = sorted_texts.select(
            "doc_id", F.make_valid_utf8("text").alias("text")
        )
        encode = partial(
            _encode_segments,
            definition=definition,
            end_id=end_id,
            percentile=percentile,
        )
        segments = sorted_texts.mapInArrow(encode, _SEGMENT_SCHEMA)
        segments.withColumn("shard", F.spark_partition_id()).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(f"{folder}/segments")
        shard_sizes = sorted(
            _read_table(spark, folder, "segments")
            .groupBy("shard")
            .agg(F.sum("n_tokens"))
            .collect()
        )
    shard_starts = lengths_to_offsets(
        np.array([size for _, size in shard_sizes], np.int64)
    ).tolist()
    manifest_rows = [
        (shard, start, size) for (shard, size), start in zip(shard_sizes, shard_starts)
    ]
    manifest = inline_table(
        spark, manifest_rows, "shard int, shard_start long, shard_tokens long"
    )
    manifest.coalesce(1).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``start`` (its stream offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers; decode it with ``numpy.frombuffer(ids, "<u4")``.
    """
    return _read_segments(spark, folder).mapInArrow(
        _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the tokens in ``[start, end)`` as (``start``, ``ids``) chunks, unpacking only the blocks needed."""
    overlap_start = F.greatest("start", F.lit(start))
    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
    slice_columns = {
        "first": overlap_start - F.col("start"),
        "count": overlap_end - overlap_start,
    }
    overlapping = (
        _read_segments(spark, folder)
        .filter(overlap_start < overlap_end)
        .withColumns(slice_columns)
    )
    return overlapping.mapInArrow(_decode_segment_ranges, "start long, ids binary")


def _apply_placement(docs: DataFrame, place: Placement) -> tuple[DataFrame, int]:
    shard = F.least(
        F.greatest(as_column(place.shard).cast("int"), F.lit(0)),
        F.lit(place.n_shards - 1),
    )
    return (
        select_keyed_texts(
            docs, shard.alias("shard"), as_column(place.rank).alias("rank")
        ),
        place.n_shards,
    )


def _shard_by_id_range(texts: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Assign each text a ``shard``, balanced by bytes rather than row count. Return the texts and the shard count.

    Row keys are sampled in proportion to text size. Only the samples are sorted, and every 256th is a shard boundary,
    so shard sizes deviate from the mean by about 1/16, plus the size of their last document.
    """
    # Including the input partition id allows a boundary to fall within a long run of identical rows.
    key = F.struct(*ROW_KEY, F.spark_partition_id().alias("origin"))
    sizes = texts.select(key.alias("key"), (F.octet_length("text") + 1).alias("size"))
    sizes, metrics = materialize_and_measure(
        sizes, total=F.coalesce(F.sum("size"), F.lit(1))
    )
    n_shards = max(
        math.ceil(metrics["total"] / shard_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    expected_samples = F.col("size") * (
        n_shards * _SAMPLES_PER_SHARD / metrics["total"]
    )
    sample_counts = sizes.withColumn(
        "n_marks",
        F.floor(expected_samples + uniform(0, F.monotonically_increasing_id())).cast(
            "int"
        ),
    )
    samples = materialize(
        sample_counts.select(F.explode(F.array_repeat("key", "n_marks")).alias("key"))
    )
    boundary_samples = sort_with_position(samples, ["key"], "mark_no").filter(
        F.col("mark_no") % _SAMPLES_PER_SHARD == 0
    )
    boundaries = overall(boundary_samples, F.sort_array(F.collect_list("key")))
    sharded = texts.withColumns({"key": key, "ends": boundaries, "shard": F.lit(0)})
    shard = F.col("shard")
    # Binary search for the number of boundaries below the row's key.
    for step in (1 << power for power in reversed(range(n_shards.bit_length()))):
        is_past_boundary = (shard + step < n_shards) & (
            F.get("ends", shard + (step - 1)) < F.col("key")
        )
        sharded = sharded.withColumn(
            "shard", F.when(is_past_boundary, shard + step).otherwise(shard)
        )
    return sharded.drop("key", "ends").withColumn("rank", F.col("doc_key")), n_shards


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}"))


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    segments = join_lookup(
        _read_table(spark, folder, "segments"),
        _read_table(spark, folder, "shards"),
        ["shard"],
        "inner",
    )
    return segments.withColumn("start", F.col("shard_start") + F.col("offset"))


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core, so the tokenizer must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokens_written = 0
    for batch, encoded in _tokenize_batches(
        split_batches(batches), Encoder(definition.value)
    ):
        offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
        token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
        doc_offsets = offsets + np.arange(len(offsets))
        blocks, block_starts = pack(token_ids, percentile)
        yield pa.record_batch(
            {
                "offset": [tokens_written],
                "n_tokens": [len(token_ids)],
                "doc_ids": _to_single_list_array(batch["doc_id"]),
                "lengths": _to_single_list_array(np.diff(doc_offsets).astype(np.int32)),
                "block_starts": _to_single_list_array(block_starts.astype(np.int32)),
                "blocks": [blocks.tobytes()],
            }
        )
        tokens_written += len(token_ids)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Tokenize several batches per encoder call, since each call scans all of the encoder's known words."""
    while group := list(islice(batches, _SEGMENTS_PER_LOOKUP)):
        encoded = encoder.encode(pa.concat_arrays([batch["text"] for batch in group]))
        for batch in group:
            yield batch, encoded[: len(batch)]
            encoded = encoded[len(batch) :]


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        doc_offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment["start"].as_py() + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": to_binary_array(
                    _ids(segment, 0, doc_offsets[-1]), 4 * doc_offsets
                ),
            }
        )


def _decode_segment_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        start, offset, count = (
            segment[name].as_py() for name in ("start", "first", "count")
        )
        yield pa.record_batch(
            {"start": [start + offset], "ids": [_ids(segment, offset, count).tobytes()]}
        )


def _ids(segment: pa.StructScalar, offset: int, count: int) -> np.ndarray:
    blocks = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
    return unpack(blocks, segment["block_starts"].values.to_numpy(), offset, count)


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(values, np.array([0, len(values)]))
