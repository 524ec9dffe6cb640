"""Panel coverage: attrition of raw aid records and gaps in the source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.categories import first_match
from aidloom.functions.numeric import is_finite
from aidloom.operators.grouping import summarize
from aidloom.operators.joins import join_all, join_lookup
from aidloom.operators.periods import find_consecutive_runs
from aidloom.plans import aid
from aidloom.plans.panel import ANALYSIS_YEARS
from aidloom.plans.spine import STATE_YEAR_KEY


def summarize_aid_attrition(
    reports: DataFrame, recipients: DataFrame, panel: DataFrame
) -> DataFrame:
    """Aggregate report counts and dollars by year and ``outcome`` (``in_panel`` or the first failed rule)."""
    first_failed_rule = first_match(
        (~predicate.eqNullSafe(True), rule)
        for rule, predicate in aid.flow_rules().items()
    )
    totals = reports.groupBy(
        first_failed_rule.alias("outcome"), "de_recipientcode", "year"
    ).agg(F.count("*").alias("n_rows"), sum_known(aid.commitment()).alias("commitment"))
    measures = ["n_rows", "commitment"]
    with_gwcode = join_lookup(
        totals, recipients.select("de_recipientcode", "gwcode"), ["de_recipientcode"]
    )
    by_state = summarize(with_gwcode, [*STATE_YEAR_KEY, "outcome"], measures, F.sum)
    flagged = join_all(
        by_state,
        [panel.select(*STATE_YEAR_KEY, F.lit(True).alias("in_panel"))],
        STATE_YEAR_KEY,
    )
    post_join_rules = [
        (F.col("gwcode").isNull(), "state_unresolved"),
        (F.col("in_panel"), "in_panel"),
        (F.col("year").between(*ANALYSIS_YEARS), "state_not_studied"),
    ]
    outcome = F.coalesce("outcome", first_match(post_join_rules, "year_not_studied"))
    return summarize(
        flagged.withColumn("outcome", outcome), ["year", "outcome"], measures, F.sum
    )


def find_coverage_gaps(panel: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return runs of consecutive panel years with null or non-finite values, per state and variable."""
    missing_variables = F.array_compact(
        F.array(*(F.when(~is_finite(name), name) for name in variables))
    )
    missing_df = panel.select(
        *STATE_YEAR_KEY, F.explode(missing_variables).alias("variable")
    )
    runs = find_consecutive_runs(missing_df, ["gwcode", "variable"], "year").drop(
        "gap_before"
    )
    return runs.toDF("gwcode", "variable", "first_year", "last_year", "n_years")
