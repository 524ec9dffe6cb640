"""Fixtures shared by all tests."""

from __future__ import annotations

from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from aidloom.session import get_session, temporary_settings

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to catch timestamp conversions through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_settings(spark, {name: value})
        )


@pytest.fixture
def split_bytes(configure):
    """Set the maximum input split size in bytes."""
    return lambda size: configure("spark.sql.files.maxPartitionBytes", str(size))


@pytest.fixture(params=["broadcast", "adaptive", "salted"])
def join_strategy(request, configure):
    """Run a test once per join strategy. Adaptive and salted joins are for lookup tables too large to broadcast."""
    if request.param != "broadcast":
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure(
            "spark.sql.adaptive.forceOptimizeSkewedJoin", request.param == "adaptive"
        )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during a test as a string."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
