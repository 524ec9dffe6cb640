"""Run an operator as a series of materialized steps, each freeing its temporary disk space before the next starts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from aidloom.operators.bloom import BloomFilter
from aidloom.session import temporary_settings
from aidloom.storage.scratch import keeping_only_result

_CORPUS_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def corpus_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that enables AQE skew join handling, small batches and eager shuffle file cleanup."""
    return temporary_settings(spark, _CORPUS_SPARK_CONF)


def stored_step(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result in shared storage and delete its intermediate tables.

    After an executor loss, only tasks of the current step are recomputed, never those of earlier steps.
    """

    @wraps(build)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with corpus_settings(df.sparkSession):
            return keeping_only_result(build)(df, *args, **kwargs)

    return wrapper


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that grow with the corpus and therefore must not be broadcast.

    Under ``corpus_settings``, skewed keys are split across tasks unless one side comes directly from an
    aggregation on the join keys. In that case, materialize that side first.
    """
    return left.join(right.hint("merge"), on if isinstance(on, str) else list(on), how)


def bloom_filtered_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``shuffle_join`` optimized for when few ``left`` rows match ``right``, which must be materialized.

    ``left`` is prefiltered with a Bloom filter of the keys in ``right`` to avoid shuffling unmatched rows, which
    often contain full texts.
    """
    bloom = BloomFilter(right.select(*on))
    joined = shuffle_join(bloom.possible(left, on), right, on, how)
    keeps_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(bloom.impossible(left, on), allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )
