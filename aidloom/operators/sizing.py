"""Table size estimates and checks for choosing join and partitioning strategies."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

from aidloom.storage.files import estimate_decoded_bytes
from aidloom.storage.scratch import materialize

_BYTE_UNITS = "bkmgtp"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, usually an overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate goes by compressed size, which can be thousands of times too low. So the files behind
    the table must also fit once decoded, and one that comes from a checkpoint, which hides them, never fits.
    """
    spark = df.sparkSession
    remaining_bytes = _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    if (
        estimated_bytes(df) > remaining_bytes
        or "LogicalRDD"
        in df._jdf.queryExecution().analyzed().collectLeaves().mkString()
    ):
        return False
    for file in df.inputFiles():
        remaining_bytes -= (
            estimate_decoded_bytes(spark, file)
            if file.endswith(".parquet")
            else math.inf
        )
        if remaining_bytes < 0:
            return False
    return True


def prepare_for_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table and whether it can be broadcast, materializing and rechecking it if the first check fails."""
    if fits_broadcast(df):
        return df, True
    materialized_df = materialize(df)
    return materialized_df, fits_broadcast(materialized_df)


def is_skew_join_forced(spark: SparkSession) -> bool:
    """Return whether AQE skew join optimization is forced. By default it is skipped if it adds a shuffle."""
    settings = ("enabled", "skewJoin.enabled", "forceOptimizeSkewedJoin")
    return all(
        spark.conf.get(f"spark.sql.adaptive.{name}").lower() == "true"
        for name in settings
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive per-row work.

    An input with at least one file split per core is already parallel and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = _get_conf_bytes(df.sparkSession, "spark.sql.files.maxPartitionBytes")
    return (
        df
        if estimated_bytes(df) >= parallelism * split_bytes
        else df.repartition(parallelism, *keys)
    )


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    amount, unit = re.match(
        r"\s*(-?\d+)\s*([a-z]?)", spark.conf.get(conf_key).lower()
    ).groups()
    return int(amount) * 1024 ** _BYTE_UNITS.index(unit or "b")
