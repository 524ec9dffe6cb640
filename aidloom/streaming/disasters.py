"""Streaming jobs over disaster records."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.categories import bucketize
from aidloom.operators.sizing import get_shuffle_partitions
from aidloom.plans.aid import SECTOR_BANDS, commitment
from aidloom.plans.revisions import YEARS_PER_PARTITION
from aidloom.plans.shocks import (
    HIGH_DISASTER_THRESHOLD,
    RECENT_YEARS,
    filter_natural_disasters,
)
from aidloom.storage.tables import partition_by_key_range
from aidloom.streaming.aid import REPORT_KEY
from aidloom.streaming.feeds import (
    StreamJob,
    create_append_job,
    pin_stream_setting,
    create_upsert_job,
)

RELIEF_DAYS = 365
# Shuffle partitions per salt grid cell. This keeps task skew low even if one country has a third of the rows.
_PARTITIONS_PER_CELL = 3


def frequency_alerts(
    disasters: DataFrame,
    folder: str,
    years: int = RECENT_YEARS,
    threshold: int = HIGH_DISASTER_THRESHOLD,
) -> StreamJob:
    """Alert on each country and window of ``years`` calendar years with at least ``threshold`` natural disasters."""
    events_df = filter_natural_disasters(disasters).dropna(subset=["iso", "year"])
    events_df = events_df.select(
        "dis_no", "iso", "year", "total_deaths"
    ).dropDuplicates(["dis_no"])
    windowed_df = events_df.withColumn(
        "end_year", F.explode(F.sequence("year", F.col("year") + years - 1))
    )
    counts_df = windowed_df.groupBy("iso", "end_year").agg(
        F.count("*").alias("n_disasters"), sum_known("total_deaths").alias("deaths")
    )
    # Counts only increase, so alerts never need to be retracted.
    alerts_df = counts_df.filter(F.col("n_disasters") >= threshold)
    return create_upsert_job(
        alerts_df,
        folder,
        ["iso", "end_year"],
        partition_by_key_range("end_year", YEARS_PER_PARTITION),
    )


def relief_matches(
    disasters: DataFrame,
    reports: DataFrame,
    folder: str,
    days: int = RELIEF_DAYS,
    salts: int | None = None,
) -> StreamJob:
    """Join each natural disaster to the humanitarian aid reported for its country in the following ``days`` days.

    Joining on country alone would compare all of a country's disasters with all of its aid in one task. The join key
    therefore includes a time bucket of ``days`` days, with each report probing two buckets, and a cell in a
    ``salts`` by ``salts`` grid. Disasters are replicated across one row and reports across one column, so each pair
    matches once. Like the state store, the grid is sized from the session's shuffle partitions by default. ``salts``
    and ``days`` are pinned on the first run; resuming with different values fails because it would lose matches.
    """
    spark = reports.sparkSession
    pin_stream_setting(spark, folder, "days", days)
    default_salts = (
        math.isqrt(get_shuffle_partitions(spark) // _PARTITIONS_PER_CELL) + 1
    )
    salts = pin_stream_setting(spark, folder, "salts", salts, default_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))

    def to_time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_date(F.col(timestamp_col).cast("date")) / days)

    events_df = (
        filter_natural_disasters(disasters)
        .select("dis_no", "iso", "entered_at")
        .dropna()
    )
    salted_events_df = events_df.dropDuplicates(["dis_no"]).withColumns(
        {
            "period": to_time_bucket("entered_at"),
            "row": F.pmod(F.hash("dis_no"), F.lit(salts)),
            "column": exploded_salts,
        }
    )
    humanitarian_df = reports.filter(
        bucketize("sector_code", SECTOR_BANDS) == "humanitarian"
    )
    salted_relief_df = (
        humanitarian_df.select(
            *REPORT_KEY,
            F.col("de_recipientcode").alias("iso"),
            commitment().alias("commitment"),
        )
        .dropna(subset=["iso"])
        .dropDuplicates(REPORT_KEY)
        .withColumn(
            "period",
            F.explode(
                F.array(
                    to_time_bucket("reported_at") - 1, to_time_bucket("reported_at")
                )
            ),
        )
        .withColumns(
            {"row": exploded_salts, "column": F.pmod(F.hash(*REPORT_KEY), F.lit(salts))}
        )
    )
    entered_at = F.col("entered_at")
    reported_at = F.col("reported_at")
    matches_df = salted_events_df.join(
        salted_relief_df, ["iso", "period", "row", "column"]
    )
    matches_df = matches_df.filter(
        reported_at.between(entered_at, entered_at + F.make_dt_interval(F.lit(days)))
    )
    days_after = F.extract(F.lit("DAY"), reported_at - entered_at).alias("days_after")
    return create_append_job(
        matches_df.select("dis_no", *REPORT_KEY, "iso", days_after, "commitment"),
        folder,
    )
