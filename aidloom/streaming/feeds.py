"""Helpers for reading streaming file sources and writing streams to stored tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from aidloom.errors import DataCheckError
from aidloom.session import temporary_settings
from aidloom.sources.absences import fail_on_missing_columns, with_sentinel_defaults
from aidloom.sources.schemas import SCHEMAS, get_schema_ddl
from aidloom.sources.tables import conform_to_schema
from aidloom.storage.files import Folder, read_table
from aidloom.storage.scratch import scratch_scope
from aidloom.storage.tables import KeyedTable

# State is never evicted, so keep it on disk in RocksDB unless the session configures its own state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains a table and resumes from a checkpoint stored alongside it.

    ``state_partitions`` applies only to the first run, because Spark cannot repartition checkpointed state.
    It defaults to the session's number of shuffle partitions.

    A table is tied to the query that created it. Startup fails if the checkpoint is lost or replaced,
    because batch IDs would reset and new batches would be skipped as already committed.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, interval: str = "1 minute", state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._start(state_partitions, processingTime=interval)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self._start(state_partitions, availableNow=True).awaitTermination()
        return self.read()

    def _start(self, state_partitions: int | None, **trigger) -> StreamingQuery:
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        settings_folder, checkpoint_folder = (
            Folder(self.spark, f"{self.folder}/{name}")
            for name in ("settings", "progress")
        )
        if "query" in settings_folder.names():
            query_id = (
                json.loads(checkpoint_folder.read_text("metadata"))["id"]
                if "metadata" in checkpoint_folder.names()
                else "a new one"
            )
            pin_stream_setting(self.spark, self.folder, "query", query_id)
        # A streaming query copies the session configuration at startup.
        with temporary_settings(self.spark, settings):
            query = (
                self.writer.option("checkpointLocation", checkpoint_folder.path)
                .trigger(**trigger)
                .start()
            )
        pin_stream_setting(self.spark, self.folder, "query", query.id)
        return query


def pin_stream_setting(
    spark: SparkSession, folder: str, name: str, value: Any, default: Any = None
) -> Any:
    """Persist a setting that checkpointed state depends on, and require later runs to use the same value.

    If ``value`` is None, use the stored value, or ``default`` on the first run.
    """
    settings_folder = Folder(spark, f"{folder}/settings")
    if name not in settings_folder.names():
        settings_folder.add_text(name, json.dumps(default if value is None else value))
    stored_value = json.loads(settings_folder.read_text(name))
    if value not in (None, stored_value):
        raise DataCheckError(
            f"{folder} was begun with {name} {stored_value} and cannot go on with {value}; use a new folder"
        )
    return stored_value


def read_source_stream(
    spark: SparkSession, folder: str, source: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the source's declared schema.

    A file with a missing column fails the query instead of producing nulls. ``files_per_batch`` also
    bounds the input to a single task when there is a hot key.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    raw_df = reader.schema(
        with_sentinel_defaults(StructType.fromDDL(get_schema_ddl(source)))
    ).parquet(str(folder))
    return conform_to_schema(fail_on_missing_columns(raw_df), SCHEMAS[source])


def create_append_job(stream_df: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends a stream to a table. Spark's file sink is exactly-once, even across retries."""
    table_path = f"{folder}/table"
    writer = stream_df.writeStream.format("parquet").option("path", table_path)
    return StreamJob(
        stream_df.sparkSession,
        folder,
        writer,
        lambda: read_table(stream_df.sparkSession, stream_df.schema, table_path),
    )


def create_upsert_job(
    agg_df: DataFrame, folder: str, keys: Sequence[str], partition_expr: Column
) -> StreamJob:
    """Create a job that upserts a streaming aggregate into a table, writing only each batch's changed groups."""
    table = KeyedTable(
        agg_df.sparkSession, f"{folder}/table", keys, parts=partition_expr
    ).create(agg_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # This batch was committed before a restart, but must still be consumed to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(agg_df.sparkSession, folder, writer, table.read)


def create_foreach_batch_job(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Create a job that passes each micro-batch and its ID to ``process_batch``, which must be idempotent."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    return StreamJob(
        stream_df.sparkSession,
        folder,
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup),
        read,
    )
