"""Streaming jobs over aid reports. Each job takes the report stream and a working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.numeric import is_finite
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import summarize
from aidloom.plans.aid import REVISION, commitment, counts_as_flow, flows
from aidloom.plans.revisions import (
    YEARS_PER_PARTITION,
    open_activity_table,
    get_new_or_updated_reports,
)
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.storage.files import read_table
from aidloom.storage.scratch import materialize
from aidloom.storage.tables import KeyedTable, partition_by_key_range
from aidloom.streaming.feeds import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
    create_upsert_job,
)

REPORT_KEY = ["activity_id", "reported_at"]
FACT_COLUMNS = (
    "year",
    "donor_iso3",
    "recipient_iso3",
    "commitment",
    "contentious",
    "sector_grouping",
    "cso_flow",
    "cso_channels",
)

_RECIPIENT_YEAR_KEY = ("recipient_iso3", "year")
_BALANCE_KEY = (*_RECIPIENT_YEAR_KEY, "unit")
# Amounts below this limit are stored in dollars. A trillion such amounts can be summed without decimal overflow.
_MAX_DOLLARS = 1e20


def fact_table(reports: DataFrame, folder: str) -> StreamJob:
    """Classify and deduplicate the reports that qualify as aid flows, and append them to the fact table."""
    return create_append_job(
        flows(reports).select(*REPORT_KEY, *FACT_COLUMNS).dropDuplicates(REPORT_KEY),
        folder,
    )


def running_totals(reports: DataFrame, places: Dictionary, folder: str) -> StreamJob:
    """Maintain aid totals per state and year, keyed by recipient code, including duplicates and revisions.

    No state store is needed: each micro-batch is aggregated and added to the totals already in the table.
    """
    spark = reports.sparkSession
    measures = {
        "n_rows": F.count("*"),
        "total_oda": sum_known("commitment"),
        "contentious_oda": sum_known("commitment", F.col("contentious") == "high"),
        "cso_oda": sum_known("commitment", F.col("cso_flow")),
    }

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        recipient_totals_df = (
            flows(batch_df)
            .groupBy(*_RECIPIENT_YEAR_KEY)
            .agg(*(m.alias(name) for name, m in measures.items()))
        )
        state_totals_df = places.by_code(
            recipient_totals_df, "recipient_iso3", "iso3c", {"gwn": "gwcode"}
        )
        return state_totals_df.select(*STATE_YEAR_KEY, *measures)

    table = KeyedTable(
        spark,
        f"{folder}/table",
        STATE_YEAR_KEY,
        parts=partition_by_key_range("year", YEARS_PER_PARTITION),
    )
    table.create(aggregate_batch(read_table(spark, reports.schema)).schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = materialize(aggregate_batch(batch_df))
        table.merge(
            batch_totals_df,
            lambda df: summarize(df, STATE_YEAR_KEY, measures, F.sum),
            batch_id,
        )

    return create_foreach_batch_job(reports, folder, merge_batch, table.read)


def revised_totals(reports: DataFrame, folder: str) -> StreamJob:
    """Maintain aid totals per recipient and year, using only the latest report for each activity.

    A second table tracks each activity's current contribution. A newer report retracts that contribution
    and adds its own, so a micro-batch updates only the affected activities and their totals.
    """
    spark = reports.sparkSession
    entry = F.struct(
        F.col("de_recipientcode").alias("recipient_iso3"),
        "year",
        commitment().alias("amount"),
    )
    entries_df = reports.select(
        *REPORT_KEY, F.when(counts_as_flow(), entry).alias("entry")
    )
    activity_table = open_activity_table(spark, f"{folder}/activities").create(
        entries_df.schema
    )
    year_partition = partition_by_key_range("year", YEARS_PER_PARTITION)
    totals_table = KeyedTable(
        spark,
        f"{folder}/table",
        _BALANCE_KEY,
        keep=F.col("n_activities") > 0,
        parts=year_partition,
    )
    totals_table.create(_sum_deltas(_to_signed_deltas(entries_df, "entry", 1)).schema)

    def apply_revisions(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(
            get_new_or_updated_reports(batch_df, activity_table, "entry")
        )
        deltas_df = _to_signed_deltas(changes_df, "entry", 1).union(
            _to_signed_deltas(changes_df, "stored.entry", -1)
        )
        # Commit totals first: if the job fails between the two writes, the replayed batch detects the same changes.
        totals_table.merge(deltas_df, _sum_deltas, batch_id)
        activity_table.upsert(changes_df, batch_id)

    def read_totals() -> DataFrame:
        total_oda = F.sum(F.col("n_units").cast("double") * F.col("unit")).alias(
            "total_oda"
        )
        return (
            totals_table.read()
            .groupBy(*_RECIPIENT_YEAR_KEY)
            .agg(F.sum("n_activities").alias("n_activities"), total_oda)
        )

    return create_foreach_batch_job(entries_df, folder, apply_revisions, read_totals)


def weekly_reporting(reports: DataFrame, folder: str) -> StreamJob:
    """Count reports, revisions and overdue reports per donor in seven-day tumbling windows on ``reported_at``."""
    is_overdue = F.year("reported_at") - 1 > F.col("year")
    weekly_df = reports.groupBy("de_donorcode", F.window("reported_at", "7 days")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("initial_report") == REVISION).alias("n_revisions"),
        F.count_if(is_overdue).alias("n_overdue"),
    )
    weekly_df = weekly_df.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
    year_partition = partition_by_key_range(F.year("window_start"), YEARS_PER_PARTITION)
    return create_upsert_job(
        weekly_df, folder, ["de_donorcode", "window_start"], year_partition
    )


def _to_signed_deltas(changes_df: DataFrame, entry_col: str, sign: int) -> DataFrame:
    """Convert entries to signed decimal multiples of ``unit``, so that retractions leave no rounding error.

    The unit is one dollar by default, a power of two for very large amounts, or the amount itself if non-finite.
    """
    amount = F.coalesce("amount", F.lit(0.0))
    power_of_two = F.pow(2.0, F.floor(F.log2(F.abs(amount))) - 54)
    unit = (
        F.when(F.abs(amount) < _MAX_DOLLARS, 1.0)
        .when(is_finite(amount), power_of_two)
        .otherwise(amount)
    )
    n_units = F.nanvl(amount / F.col("unit"), F.lit(1.0)) * sign
    entries_df = (
        changes_df.filter(F.col(entry_col).isNotNull())
        .select(f"{entry_col}.*")
        .withColumn("unit", unit)
    )
    return entries_df.select(
        *_BALANCE_KEY,
        F.lit(sign).cast("bigint").alias("n_activities"),
        n_units.cast("decimal(38, 6)").alias("n_units"),
    )


def _sum_deltas(bookings: DataFrame) -> DataFrame:
    return summarize(bookings, _BALANCE_KEY, ["n_activities", "n_units"], F.sum)
