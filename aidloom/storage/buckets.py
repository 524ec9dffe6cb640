"""Tables bucketed and sorted by their join keys, enabling shuffle-free joins."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aidloom.functions.common import as_column, quoted
from aidloom.storage.files import Folder
from aidloom.storage.versions import VersionLog, new_version_folder_name


def write_bucketed(
    df: DataFrame, folder: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Publish a new table version with one sorted file per bucket and return the stored table.

    Shuffle-free joins require both tables to have the same bucket count, key types and key order.
    """
    version_log = VersionLog(df.sparkSession, folder)
    previous_manifest = version_log.latest()
    layout = {
        "subfolder": new_version_folder_name(previous_manifest),
        "columns": df.dtypes,
        "keys": list(keys),
        "n_buckets": n_buckets,
    }
    table_name = _register_table(df.sparkSession, folder, layout)
    df.repartition(n_buckets, *map(as_column, keys)).write.insertInto(table_name)
    version_log.publish(previous_manifest, **layout)
    return df.sparkSession.table(table_name)


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of a bucketed table.

    Spark reads bucketing metadata only from its catalog, and the default catalog does not outlive the session.
    The layout is therefore stored in the version manifest and registered in the current catalog if missing.
    """
    return spark.table(
        _register_table(spark, folder, VersionLog(spark, folder).required())
    )


def _register_table(spark: SparkSession, folder: str, layout: dict) -> str:
    path = f"{folder}/{layout['subfolder']}"
    table_name = f"aidloom_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    columns_ddl = ", ".join(
        f"{quoted(column)} {dtype}" for column, dtype in layout["columns"]
    )
    bucket_keys = ", ".join(map(quoted, layout["keys"]))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet "
        f"CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {layout['n_buckets']} BUCKETS LOCATION :path",
        args={"path": Folder(spark, path).absolute()},
    )
    return table_name
