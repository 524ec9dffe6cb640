"""Ingestion of downloaded files into the ``stored_files`` table, and deduplication of repeated downloads.

Spark ignores files whose names start with a dot or an underscore. Percent-encode such names, as
``storage.files.encode_path_segment`` does; they are decoded on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidloom.operators.joins import anti_join, join_lookup
from aidloom.sources.file_trees import can_list, read_file_content, list_files
from aidloom.sources.schemas import get_schema_ddl
from aidloom.storage.files import Folder, literal_path, read_table
from aidloom.storage.scratch import materialize

# Timestamp format of download folder names, e.g. 20250131T235959.000000.
TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"


def get_latest_downloads(files: DataFrame) -> DataFrame:
    """Return the latest download per path, even if its body is null, breaking ties by highest ``file_id``.

    Only metadata columns are aggregated, so superseded bodies are never sorted or compared.
    """
    latest_file_id = F.max(F.struct("fetched_at", "file_id"))["file_id"]
    latest_ids_df = (
        files.groupBy("file_path")
        .agg(latest_file_id.alias("file_id"))
        .select("file_id")
    )
    return join_lookup(files, latest_ids_df, ["file_id"], "left_semi")


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as ``stored_files`` rows, using the modification time as ``fetched_at``."""
    files = _read_files(spark, folder)
    fetched_at = F.coalesce(F.col("modified_at"), F.timestamp_seconds(F.lit(0))).cast(
        "timestamp_ntz"
    )
    return _to_stored_files(files, F.col("name"), fetched_at)


def ingest_downloads(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Append new files from ``folder/TIMESTAMP/PATH`` to a ``stored_files`` Parquet table and return the table.

    Only folders within the timestamp range of the new files are read, and nothing is written if there are none.
    Content is preserved byte for byte. A file outside a folder named in ``TIMESTAMP_FORMAT`` raises an error.
    """
    schema = StructType.fromDDL(get_schema_ddl("stored_files"))
    Folder(spark, table).create()
    path = F.regexp_replace("name", r"\A[^/]*/", "")
    folder_ts = F.substring_index("name", "/", 1)
    fetched_at = F.to_timestamp_ntz(folder_ts, F.lit(TIMESTAMP_FORMAT))
    files = _read_files(spark, folder).withColumns(
        {"file_path": path, "fetched_at": fetched_at}
    )
    ingested = read_table(spark, schema, table).select("file_path", "fetched_at")
    min_ts, max_ts = (
        anti_join(files, ingested, ingested.columns)
        .agg(F.min(folder_ts), F.max(folder_ts))
        .first()
    )
    if min_ts:
        new_files = anti_join(
            files.filter(folder_ts.between(min_ts, max_ts)), ingested, ingested.columns
        )
        _to_stored_files(new_files, path, fetched_at).hint("rebalance").write.mode(
            "append"
        ).parquet(table)
    return read_table(spark, schema, table)


def build_download_history(files: DataFrame) -> DataFrame:
    """Return each download's size and SHA-256, flagging content changes and the latest download per path."""
    path_window = Window.partitionBy("file_path").orderBy("fetched_at", "file_id")
    body_stats = {
        "n_bytes": F.octet_length("body").cast("bigint"),
        "digest": F.sha2("body", 256),
    }
    changed = (
        ~F.lag(F.struct("digest")).over(path_window).eqNullSafe(F.struct("digest"))
    )
    is_latest = F.lead("fetched_at").over(path_window).isNull()
    with_stats = files.withColumns(body_stats)
    return with_stats.select(
        "file_path",
        "fetched_at",
        *body_stats,
        changed.alias("changed"),
        is_latest.alias("is_latest"),
    )


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's relative path (``name``), ``modified_at`` and ``body``. Filters on ``name`` prune files."""
    uri = Folder(spark, folder).uri()
    if not can_list(uri):
        return _read_files_with_spark(spark, folder)
    return list_files(spark, uri).select(
        _percent_decode(F.col("path")).alias("name"),
        # A Spark scan gives no modification time for empty files, and results must match across file systems.
        F.when(F.col("length") > 0, F.col("modified_at")).alias("modified_at"),
        read_file_content(uri, "path").cast("string").alias("body"),
    )


def _read_files_with_spark(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback for ``_read_files`` using Spark's reader, which supports any file system but holds the listing on the driver."""
    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal_path(str(folder)))
    )
    root_pattern = rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{Folder(spark, folder).depth()}}}/"

    def to_relative_path(uri_col: str) -> Column:
        return _percent_decode(
            _percent_decode(F.regexp_replace(uri_col, root_pattern, ""))
        ).alias("name")

    body = F.col("content").cast("string").alias("body")
    scanned_files = binary_files.select(
        to_relative_path("_metadata.file_path"),
        F.col("modificationTime").alias("modified_at"),
        body,
    )
    # Spark lists empty files but omits them from scans. Materialize their names to keep them out of the query plan.
    uris = binary_files.inputFiles()
    if len(uris) == binary_files.count():
        return scanned_files
    listed_files = spark.createDataFrame(zip(uris), "uri string").select(
        to_relative_path("uri")
    )
    empty_files = materialize(
        join_lookup(listed_files, scanned_files.select("name"), ["name"], "left_anti")
    ).withColumn("body", F.lit(""))
    return scanned_files.unionByName(empty_files, allowMissingColumns=True)


def _to_stored_files(files: DataFrame, path: Column, fetched_at: Column) -> DataFrame:
    return files.select(F.xxhash64("name"), path, fetched_at, "body").toDF(
        "file_id", "file_path", "fetched_at", "body"
    )


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
