"""Manually maintained corrections that drop rows or replace values, optionally within a year range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.categories import within_bounds
from aidloom.functions.text import to_type
from aidloom.operators.joins import join_lookup


class Corrections:
    """Applies corrections from a table of ``correction_id, rule_name, match_value, from_year, to_year, new_value``.

    Matching is exact. If several corrections match a row, the lowest ``correction_id`` takes precedence, so
    overlapping entries never duplicate rows.
    """

    def __init__(self, corrections_df: DataFrame):
        self.rows = corrections_df

    def of_rule(self, *rules: str) -> DataFrame:
        """Return the corrections for the given rules."""
        return self.rows.filter(F.col("rule_name").isin(*rules))

    def drop(
        self, df: DataFrame, rule: str, column: str, period: str | None = None
    ) -> DataFrame:
        """Drop rows whose ``column`` matches the rule. With ``period``, match only within each correction's years."""
        lookup_df = self.of_rule(rule).select(
            "match_value", F.struct("from_year", "to_year").alias("_years")
        )
        in_effect = _is_in_effect(F.col("_years"), period) if period else None
        return join_lookup(
            df, lookup_df, {column: "match_value"}, "left_anti", where=in_effect
        )

    def replace(
        self,
        df: DataFrame,
        rule: str,
        column: str,
        target: str | None = None,
        period: str | None = None,
    ) -> DataFrame:
        """Overwrite ``target`` (``column`` by default) in rows that match the rule.

        The new value is converted to the target's type. A null ``new_value`` sets the target to null.
        """
        target = target or column
        new_value = to_type("new_value", df.schema[target].dataType).alias("new_value")
        entries = F.sort_array(
            F.collect_list(F.struct("correction_id", "from_year", "to_year", new_value))
        )
        # Manual corrections do not grow with the data, so group them in one partition to avoid a shuffle.
        lookup_df = (
            self.of_rule(rule)
            .coalesce(1)
            .groupBy("match_value")
            .agg(entries.alias("_fixes"))
        )
        correction = F.get(
            (
                F.filter("_fixes", lambda entry: _is_in_effect(entry, period))
                if period
                else "_fixes"
            ),
            0,
        )
        joined_df = join_lookup(df, lookup_df, {column: "match_value"}).withColumn(
            "_fix", correction
        )
        corrected_value = F.when(
            F.col("_fix").isNotNull(), F.col("_fix.new_value")
        ).otherwise(F.col(target))
        return joined_df.withColumn(target, corrected_value).drop("_fixes", "_fix")


def _is_in_effect(correction: Column, period: str) -> Column:
    return within_bounds(period, correction["from_year"], correction["to_year"])
