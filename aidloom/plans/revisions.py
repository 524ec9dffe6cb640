"""Tables that merge batches of revised data idempotently, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.numeric import MILLION
from aidloom.operators.grouping import last_per_key
from aidloom.plans.indicators import SERIES
from aidloom.storage.tables import KeyedTable, partition_by_key_range

_OBSERVATION_KEY = (*SERIES, "year")
# Activity IDs are assigned in order of first report, so a batch touches only a few ID ranges.
ACTIVITIES_PER_PARTITION = 4_000_000
YEARS_PER_PARTITION = 4


def open_activity_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open a table with one row per aid activity, range-partitioned by ``activity_id``."""
    return KeyedTable(
        spark,
        folder,
        ["activity_id"],
        parts=partition_by_key_range("activity_id", ACTIVITIES_PER_PARTITION),
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each aid activity, keeping the entire row including nulls."""
    return last_per_key(reports, ["activity_id"], ["reported_at"])


def get_new_or_updated_reports(
    reports: DataFrame, table: KeyedTable, *stored_columns: str
) -> DataFrame:
    """Return the latest report for each activity that is missing from ``table`` or has an older row there.

    Adds a ``stored`` struct with ``reported_at`` and the ``stored_columns`` of the superseded row, if any.
    """
    compared_columns = ["reported_at", *stored_columns]
    existing_df = table.read(reports, ["activity_id", *compared_columns])
    existing_df = existing_df.select(
        "activity_id", F.struct(*compared_columns).alias("stored")
    )
    is_newer = F.col("stored").isNull() | (
        F.col("reported_at") > F.col("stored.reported_at")
    )
    return (
        get_latest_reports(reports)
        .join(existing_df, "activity_id", "left")
        .filter(is_newer)
    )


def compute_yearly_control_totals(reports: DataFrame) -> DataFrame:
    """Compute yearly control totals for reconciling a table of aid reports."""
    return reports.groupBy("year").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("activity_id").alias("n_activities"),
        (sum_known("usd_commitment_defl") * MILLION).alias("commitment"),
        F.coalesce(F.sum(F.length("long_description")), F.lit(0)).alias(
            "description_chars"
        ),
    )


class LatestReportsTable:
    """A persisted table with the latest report for each aid activity."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = open_activity_table(spark, folder)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, writing only new activities and reports newer than the stored ones."""
        self._table.upsert(
            get_new_or_updated_reports(batch_df, self._table.create(batch_df.schema))
        )

    def read(self, *columns: str) -> DataFrame:
        """Read the latest report per activity. Pass ``columns`` to scan only those and ``activity_id``."""
        return self._table.read(columns=["activity_id", *columns] if columns else None)


class IndicatorHistory:
    """An SCD Type 2 history of indicator values, used to reproduce past analyses.

    Downloads with unchanged values are also stored but excluded from reads. They are needed when a
    late-arriving batch falls between two of them and splits a version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark,
            folder,
            [*_OBSERVATION_KEY, "valid_from"],
            parts=partition_by_key_range("year", YEARS_PER_PARTITION),
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert downloads and close the versions they supersede. Only keys in the batch are rewritten."""
        incoming_df = batch_df.select(
            *_OBSERVATION_KEY, "obs_value", F.col("fetched_at").alias("valid_from")
        )
        self._table.create(_flag_value_changes(incoming_df).schema)
        existing_df = self._table.read(
            keys_of=incoming_df.select(*_OBSERVATION_KEY), columns=incoming_df.columns
        )
        self._table.upsert(
            _flag_value_changes(existing_df.union(incoming_df).distinct())
        )

    def read(self) -> DataFrame:
        """Return one row per version, valid from its first download until the next version starts."""
        versions_df = self._table.read().filter("starts_version").drop("starts_version")
        return versions_df.withColumn("is_current", F.col("valid_to").isNull())

    def as_of(self, timestamp: str) -> DataFrame:
        """Return a point-in-time snapshot of the values at ``timestamp``, such as ``"2025-06-01"``."""
        as_of_ts = F.lit(timestamp).cast("timestamp_ntz")
        is_effective = (F.col("valid_from") <= as_of_ts) & (
            F.col("is_current") | (as_of_ts < F.col("valid_to"))
        )
        return self.read().filter(is_effective).select(*_OBSERVATION_KEY, "obs_value")


def _flag_value_changes(downloads: DataFrame) -> DataFrame:
    """Flag value changes and set ``valid_to``. A window partition has one row per download of one observation."""
    key_window = Window.partitionBy(*_OBSERVATION_KEY)
    previous_value = F.lag(F.struct("obs_value")).over(key_window.orderBy("valid_from"))
    flagged_df = downloads.withColumn(
        "starts_version", ~previous_value.eqNullSafe(F.struct("obs_value"))
    )
    version_start = F.when(F.col("starts_version"), F.col("valid_from"))
    lookahead_window = key_window.orderBy(F.desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return flagged_df.withColumn(
        "valid_to", F.min(version_start).over(lookahead_window)
    )
