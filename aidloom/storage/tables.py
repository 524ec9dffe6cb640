"""Versioned tables that support partition replacement by period or upserts by key."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aidloom.functions.categories import is_in
from aidloom.functions.common import ColumnLike, as_column
from aidloom.operators.checks import require_empty
from aidloom.operators.grouping import last_per_key
from aidloom.operators.joins import semi_join
from aidloom.storage.files import Folder, read_table, write_table
from aidloom.storage.versions import (
    VersionLog,
    new_version_folder_name,
    next_version_number,
)

_VERSION, _PART = "_version", "part"
MAX_PARTITIONS = 4096


class PeriodTable:
    """A table partitioned by an integer period, in which individual partitions can be replaced."""

    def __init__(self, spark: SparkSession, folder: str, period: str = "year"):
        self.spark = spark
        self.period = period
        self._versions = VersionLog(spark, folder)

    def write(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``, including rows with a null period."""
        previous_manifest = self._versions.latest()
        base_subfolder = new_version_folder_name(previous_manifest)
        write_table(df, f"{self._versions.folder}/{base_subfolder}", self.period)
        self._versions.publish(
            previous_manifest,
            schema=df.schema.jsonValue(),
            base=base_subfolder,
            replaced={},
        )

    def replace(self, periods: Collection[int], replacement_df: DataFrame) -> None:
        """Replace the given periods with ``replacement_df``. Periods with no replacement rows become empty.

        The files of other periods are neither read nor written.
        """
        previous_manifest = self._versions.required()
        subfolder = new_version_folder_name(previous_manifest)
        fields = StructType.fromJson(previous_manifest["schema"]).fields
        aligned_df = replacement_df.select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )
        stored_df = write_table(
            aligned_df, f"{self._versions.folder}/{subfolder}", self.period
        )
        unexpected_periods_df = stored_df.select(self.period).filter(
            ~is_in(self.period, periods)
        )
        require_empty(
            unexpected_periods_df,
            "the delivery has rows outside the periods it replaces",
        )
        replaced = previous_manifest["replaced"] | {
            str(period): subfolder for period in periods
        }
        self._versions.publish(
            previous_manifest,
            schema=previous_manifest["schema"],
            base=previous_manifest["base"],
            replaced=replaced,
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Partition pruning skips the superseded files of replaced periods."""
        manifest = self._versions.required()
        schema = StructType.fromJson(manifest["schema"])
        subfolder_by_period = {
            int(period): subfolder for period, subfolder in manifest["replaced"].items()
        }
        partition_filters = {manifest["base"]: ~is_in(self.period, subfolder_by_period)}
        for subfolder in sorted(set(subfolder_by_period.values())):
            partition_filters[subfolder] = is_in(
                self.period,
                (p for p, name in subfolder_by_period.items() if name == subfolder),
            )
        dfs = (
            read_table(
                self.spark, schema, f"{self._versions.folder}/{subfolder}"
            ).filter(predicate)
            for subfolder, predicate in partition_filters.items()
        )
        return reduce(DataFrame.unionByName, dfs)


def partition_by_key_range(key: ColumnLike, width: int) -> Column:
    """Return a ``KeyedTable`` partition ID for each range of ``width`` integers. Distant ranges may share an ID."""
    return F.coalesce(
        F.pmod(
            F.call_function("div", as_column(key), F.lit(width)), F.lit(MAX_PARTITIONS)
        ),
        F.lit(0),
    )


class KeyedTable:
    """A merge-on-read table with one row per key, updated in batches. Key comparison is null-safe.

    An upsert writes only the changed rows, and a read returns the latest row per key. Rows that fail the
    ``keep`` predicate are treated as deleted. ``parts`` is a partition expression from ``partition_by_key_range``
    and must not change between runs. A batch reads only the partitions that contain its keys, and a
    partition is compacted only when its own update count exceeds ``max_updates``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        keep: Column | None = None,
        max_updates: int = 32,
        parts: Column | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._keep = F.lit(True) if keep is None else keep
        self._max_updates = max_updates
        self._parts = F.lit(0) if parts is None else parts
        self._versions = VersionLog(spark, folder)
        self._note = self._versions.latest()

    def create(self, schema: StructType) -> KeyedTable:
        """Publish an empty table if the table does not exist."""
        if not self._note:
            self._note = self._versions.publish(
                {}, schema=schema.jsonValue(), updates={}, batch_id=None
            )
        return self

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch is already committed, as can happen when Spark replays it."""
        last_batch_id = self._note.get("batch_id")
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def read(
        self, keys_of: DataFrame | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``keys_of``.

        ``columns`` limits the columns read and shuffled. It must include the keys and any columns used by ``keep``.
        """
        manifest = self._note or self._versions.required()
        schema = StructType.fromJson(manifest["schema"])
        updates = manifest["updates"]
        if keys_of is not None and len(updates) > 1:
            requested_partitions = {
                str(partition)
                for (partition,) in keys_of.select(self._parts).distinct().collect()
            }
            updates = {
                partition: updates[partition]
                for partition in requested_partitions & updates.keys()
            }
        return self._newest(
            StructType([schema[name] for name in columns or schema.names]),
            updates,
            keys_of,
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows, which must have unique keys. Already committed batches are skipped."""
        if self.has_batch(batch_id):
            return
        self.create(df.schema)
        schema = StructType.fromJson(self._note["schema"])
        existing_updates = self._note["updates"]
        new_updates = self._write(df.select(schema.names))
        updates = existing_updates | {
            partition: existing_updates.get(partition, []) + names
            for partition, names in new_updates.items()
        }
        if to_compact := {
            partition: names
            for partition, names in updates.items()
            if len(names) > self._max_updates
        }:
            uncompacted = {
                partition: names
                for partition, names in updates.items()
                if partition not in to_compact
            }
            updates = uncompacted | self._write(self._newest(schema, to_compact))
        batch_id = self._note["batch_id"] if batch_id is None else batch_id
        self._note = self._versions.publish(
            self._note, schema=self._note["schema"], updates=updates, batch_id=batch_id
        )

    def merge(
        self,
        incoming_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Apply ``combine`` to the union of incoming rows and stored rows with matching keys, and upsert the result."""
        self.create(incoming_df.schema)
        self.upsert(combine(self.read(incoming_df).unionByName(incoming_df)), batch_id)

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        """Write rows to a new subfolder and return ``{partition: [subfolder]}`` for each partition written."""
        subfolder = new_version_folder_name(self._note)
        folder = f"{self._versions.folder}/{subfolder}"
        versioned_df = df.withColumns(
            {_VERSION: F.lit(next_version_number(self._note)), _PART: self._parts}
        )
        versioned_df.hint("rebalance", _PART).write.partitionBy(_PART).parquet(folder)
        return {
            name.removeprefix(f"{_PART}="): [subfolder]
            for name in Folder(self.spark, folder).names()
        }

    def _newest(
        self,
        schema: StructType,
        updates: dict[str, list[str]],
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        root = self._versions.folder
        folders = (
            f"{root}/{name}/{_PART}={partition}"
            for partition, names in updates.items()
            for name in names
        )
        df = read_table(
            self.spark,
            StructType(list(schema.fields)).add(_VERSION, "integer"),
            *folders,
        )
        if keys_of is not None and updates:
            keys_df = keys_of.select(
                *(key for key in self.keys if key in keys_of.columns)
            )
            df = semi_join(df, keys_df, keys_df.columns)
        if any(len(names) > 1 for names in updates.values()):
            df = last_per_key(df, self.keys, [_VERSION])
        return df.filter(self._keep).select(schema.names)
