"""Distributed listing and reading of directories with very many files.

Spark's built-in readers collect every file status on the driver and launch a task per few dozen files. Here the
listing is a regular DataFrame. This requires a file system that PyArrow can open, such as a shared mount.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.sources.tables import inline_table
from aidloom.storage.scratch import materialize

ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 16 << 20

_ENTRY_SCHEMA = "path string, is_folder boolean, length bigint, modified_ms bigint"
# Names that Spark's readers ignore.
_HIDDEN_NAME_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")
# Up to this depth, discovered directories are repartitioned across tasks before being listed.
_REPARTITIONED_LEVELS = 2


def can_list(uri: str) -> bool:
    """Return whether the URI points to a directory on a file system that PyArrow can open."""
    try:
        file_system, root = FileSystem.from_uri(uri)
        return file_system.get_file_info(root).type == FileType.Directory
    except (OSError, ImportError, ValueError, pa.ArrowException):
        return False


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List non-hidden files recursively, as a snapshot of their relative ``path``, ``length`` and ``modified_at``."""
    n_partitions = spark.sparkContext.defaultParallelism
    entries = inline_table(spark, [("", True, 0, 0)], _ENTRY_SCHEMA)
    for level in range(_REPARTITIONED_LEVELS + 1):
        expanded = entries.mapInArrow(
            partial(_expand_folders, uri=uri, recursive=level == _REPARTITIONED_LEVELS),
            _ENTRY_SCHEMA,
        )
        entries = expanded.repartition(n_partitions, "path")
    return materialize(
        entries.select(
            "path", "length", F.timestamp_millis("modified_ms").alias("modified_at")
        )
    )


def read_file_content(uri: str, path: str) -> Column:
    """Read the binary content of each ``path`` from ``list_files``. Filters on other columns prune files."""

    @partial(F.arrow_udf, returnType="binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            contents, n_bytes = [], 0
            for file_no, relative_path in enumerate(batch.to_pylist(), 1):
                with file_system.open_input_file(f"{root}/{relative_path}") as file:
                    contents.append(file.read())
                n_bytes += len(contents[-1])
                if n_bytes >= BYTES_PER_BATCH or file_no == len(batch):
                    yield pa.array(contents, pa.binary())
                    contents, n_bytes = [], 0

    return read(path)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry with its contents, passing file entries through unchanged."""
    file_system, root = FileSystem.from_uri(uri)

    def list_entries(folder: str) -> Iterator[dict]:
        for info in file_system.get_file_info(
            FileSelector(f"{root}/{folder}", allow_not_found=True)
        ):
            if _HIDDEN_NAME_PATTERN.search(info.base_name):
                continue
            path = folder + info.base_name
            if info.type == FileType.Directory:
                yield from (
                    list_entries(f"{path}/")
                    if recursive
                    else [{"path": f"{path}/", "is_folder": True}]
                )
            elif info.is_file:
                yield {
                    "path": path,
                    "is_folder": False,
                    "length": info.size,
                    "modified_ms": info.mtime_ns // 10**6,
                }

    for batch in batches:
        expanded = (
            entry
            for row in batch.to_pylist()
            for entry in (list_entries(row["path"]) if row["is_folder"] else [row])
        )
        while entries := list(islice(expanded, ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entries, batch.schema)
