"""Donor reporting behaviour: activity audit trails and rolling donor statistics from the raw reports."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.numeric import MILLION, finite_or_null
from aidloom.operators.joins import join_lookup, semi_join
from aidloom.operators.long_series import PIECE_ROWS, LongSeries
from aidloom.plans.aid import PROVISIONAL, commitment, counts_as_flow, flow_rules
from aidloom.storage.scratch import materialize

_REPORT_KEY = ("activity_id", "reported_at")


def build_provisional_audit_trail(reports: DataFrame) -> DataFrame:
    """Return the deduplicated reports, with ``n_copies``, of every activity that was ever provisional.

    ``counted`` flags reports that qualify as flows. An activity is ``lost`` if none of its reports qualifies
    and at least one fails only because it is provisional. Provisional activities are few but grow with the data,
    so when their IDs cannot be broadcast, a Bloom filter drops other activities' reports before the shuffle.
    """
    is_provisional = F.col("initial_report") == PROVISIONAL
    passes_other_rules = reduce(
        operator.and_,
        (rule for name, rule in flow_rules().items() if name != "not_settled"),
    )
    flagged = reports.select(
        *_REPORT_KEY,
        "year",
        "de_donorcode",
        "de_recipientcode",
        "initial_report",
        commitment().alias("commitment"),
        counts_as_flow().eqNullSafe(True).alias("counted"),
        (is_provisional & passes_other_rules).eqNullSafe(True).alias("is_pending"),
    )
    histories = semi_join(
        flagged, reports.filter(is_provisional), ["activity_id"], match_nulls=False
    )
    deduped = materialize(
        histories.groupBy(*flagged.columns).agg(F.count("*").alias("n_copies"))
    )
    activity_status = deduped.groupBy("activity_id").agg(
        (F.bool_or("is_pending") & ~F.bool_or("counted")).alias("lost")
    )
    detail_cols = flagged.drop(*_REPORT_KEY, "is_pending").columns
    return join_lookup(deduped, activity_status, ["activity_id"]).select(
        *_REPORT_KEY, "n_copies", *detail_cols, "lost"
    )


def compute_rolling_report_stats(
    reports: DataFrame,
    frame_reports: int = 100,
    many: int = 5,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Number each donor's distinct reports (``report_no``) and compute statistics over the last ``frame_reports``.

    The statistics are the sum of finite amounts in dollars, whether any is negative, and whether at least ``many``
    amounts are missing. There are only a few dozen donors at any data volume, so each series is split across tasks.
    """
    amount = F.col("amount")
    amounts_df = reports.select(
        *_REPORT_KEY,
        "de_donorcode",
        finite_or_null("usd_commitment_defl").alias("amount"),
    )
    order_by = ["reported_at", "activity_id"]
    series = LongSeries(
        materialize(amounts_df.distinct()),
        ["de_donorcode"],
        order_by,
        "report_no",
        piece_rows=piece_rows,
    )
    aggregations = {
        "total": F.sum(amount),
        "lowest": F.min(amount),
        "n_unstated": F.count_if(amount.isNull()),
    }
    return (
        series.rolling(frame_reports, aggregations)
        .fillna(0.0, ["total", "lowest"])
        .select(
            *_REPORT_KEY,
            "de_donorcode",
            "report_no",
            (F.col("total") * MILLION).alias("frame_commitment"),
            (F.col("lowest") < 0).alias("any_negative"),
            (F.col("n_unstated") >= many).alias("many_unstated"),
        )
    )
