"""Compute digests of lists that may be too large to fit in a single row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_id_list_digests(members: DataFrame, chunk_bits: int = 14) -> DataFrame:
    """Compute the ``sha256`` digest of each key's ids, sorted in ascending order and joined by commas.

    ``members`` must have a binary ``key`` column and an integer ``id`` column. The ids are sorted and serialized
    in parallel, in chunks of up to ``2 ** chunk_bits``. Partial SHA-256 digests cannot be merged, so each key's
    chunks are then streamed through a single hasher without loading them all into memory.
    """
    serialized_ids = F.concat_ws(
        ",", F.sort_array(F.collect_list("id")).cast("array<string>")
    ).cast("binary")
    chunks = members.groupBy("key", F.shiftright("id", chunk_bits).alias("chunk")).agg(
        serialized_ids.alias("ids")
    )
    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "chunk")
    return sorted_chunks.mapInArrow(_hash_chunks, "key binary, sha256 string")


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_key, hasher = None, hashlib.sha256()
    for batch in batches:
        digests = {}
        for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if key == current_key:
                hasher.update(b"," + ids)
                continue
            if current_key is not None:
                digests[current_key] = hasher.hexdigest()
            current_key, hasher = key, hashlib.sha256(ids)
        if digests:
            yield pa.record_batch(
                {"key": list(digests), "sha256": list(digests.values())}
            )
    if current_key is not None:
        yield pa.record_batch({"key": [current_key], "sha256": [hasher.hexdigest()]})
