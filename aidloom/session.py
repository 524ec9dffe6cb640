"""Helpers for creating a Spark session and running independent Spark actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

MAX_CONCURRENT_ACTIONS = 16
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000

# These settings only affect performance and housekeeping, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_override_lock = threading.Lock()
_active_conf_overrides: dict[tuple[SparkSession, str], tuple[int, ExitStack]] = {}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. Without ``master``, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName("aidloom").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shared_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a setting across threads that all request the same value.

    The override is reference-counted: the last thread to exit restores the original value.
    """
    with _conf_override_lock:
        ref_count, exit_stack = _active_conf_overrides.get(
            (spark, name), (0, ExitStack())
        )
        if not ref_count:
            exit_stack.enter_context(temporary_settings(spark, {name: value}))
        _active_conf_overrides[spark, name] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _conf_override_lock:
            ref_count, exit_stack = _active_conf_overrides.pop((spark, name))
            if ref_count > 1:
                _active_conf_overrides[spark, name] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, skip whole-stage codegen where a wide table yields a method too large to JIT-compile."""
    return shared_setting(
        spark, "spark.sql.codegen.hugeMethodLimit", str(MAX_COMPILED_METHOD_BYTES)
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Apply ``action`` to each item in a thread pool, so that the resulting Spark jobs share the cluster.

    The threads inherit the caller's job group and tags; cancelling the caller's jobs cancels theirs.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(min(len(items), MAX_CONCURRENT_ACTIONS)) as pool:
        # Each wrapper takes its own copy of the local properties, which Spark mutates while a query runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
