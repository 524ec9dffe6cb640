"""Aid totals excluding conflict years, disaster years and years in which the state did not exist."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.operators.columns import stack
from aidloom.operators.intervals import mark_covered
from aidloom.plans.shocks import RECENT_YEARS
from aidloom.storage.scratch import materialize

MAJOR_DISASTER_DEATHS = 1000


def build_exclusion_periods(
    conflict_flags: DataFrame, disaster_totals: DataFrame, states: DataFrame
) -> DataFrame:
    """Build possibly overlapping (``gwcode``, ``from_year``, ``to_year``) intervals; a null bound is unbounded.

    A conflict excludes its year and the next four, and a major-disaster year excludes itself and the next.
    All years before a state's first period of existence and after its last are also excluded.
    """
    year = F.col("year").cast("bigint")
    is_major = F.col("natural_dis_deaths").between(MAJOR_DISASTER_DEATHS, math.inf)
    state_bounds = states.groupBy("gwcode").agg(
        F.year(F.min("start_date")).alias("founded"),
        F.when(F.every(F.isnotnull("end_date")), F.year(F.max("end_date"))).alias(
            "ended"
        ),
    )

    def build_intervals(df: DataFrame, **bounds: Column) -> DataFrame:
        return df.withColumns(bounds).select("gwcode", *bounds)

    return stack(
        build_intervals(
            conflict_flags, from_year=year, to_year=year + (RECENT_YEARS - 1)
        ),
        build_intervals(
            disaster_totals.filter(is_major), from_year=year, to_year=year + 1
        ),
        build_intervals(state_bounds, to_year=F.col("founded") - 1),
        build_intervals(state_bounds.dropna(), from_year=F.col("ended") + 1),
    )


def summarize_aid_outside_periods(
    donor_summary: DataFrame, periods: DataFrame
) -> DataFrame:
    """Sum kept and excluded flow counts and dollars per donor and recipient state. ``periods`` can be any size.

    Flows with a null state or year are kept.
    """
    flows = materialize(
        donor_summary.select("donor_iso3", "gwcode", "year", "n_rows", "total_oda")
    )
    flagged = mark_covered(
        flows, periods, ["gwcode"], "year", "from_year", "to_year", "is_excluded"
    )
    conditions = {"kept": ~F.col("is_excluded"), "excluded": F.col("is_excluded")}
    return flagged.groupBy("donor_iso3", F.col("gwcode").alias("recipient_gwcode")).agg(
        *(
            F.sum(F.when(cond, F.col("n_rows")).otherwise(0)).alias(f"n_{label}")
            for label, cond in conditions.items()
        ),
        *(
            sum_known("total_oda", cond).alias(f"{label}_commitment")
            for label, cond in conditions.items()
        ),
    )
