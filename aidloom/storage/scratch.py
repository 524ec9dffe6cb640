"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession

from aidloom.storage.files import TemporaryFolder, write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_application_roots: dict[tuple[str, str], TemporaryFolder] = {}
_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="aidloom-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique results path under the shared folder."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_shared_folder(spark)}/aidloom-results-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is cleaned up when the scratch scope or application exits."""
    root = _current_scope.get() or _get_application_root(spark)
    return f"{root.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created inside the ``with`` block."""
    root = TemporaryFolder(spark, get_shared_folder(spark))
    token = _current_scope.set(root)
    try:
        yield
    finally:
        _current_scope.reset(token)
        root.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to avoid recomputation.

    Like a checkpoint, this truncates the lineage. The stored copy also provides accurate size statistics
    for join planning and supports column pruning.
    """
    return write_table(df, new_scratch_path(df.sparkSession))


def keeping_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return write_table(build(df, *args, **kwargs), path)

    return wrapper


def materialize_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute named aggregates over the stored copy."""
    materialized_df = materialize(df)
    return (
        materialized_df,
        materialized_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike ``materialize``, this preserves partitions and their row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _get_application_root(spark: SparkSession) -> TemporaryFolder:
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    with _setup_lock:
        if cache_key not in _application_roots:
            _application_roots[cache_key] = TemporaryFolder(spark, cache_key[1])
        return _application_roots[cache_key]
