"""Point-in-time versions of the study, and diffs between table versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from aidloom.functions.common import quoted
from aidloom.functions.numeric import is_finite
from aidloom.operators.joins import join_all
from aidloom.plans.study import Study

# The arrival timestamp column of each source that supports as-of filtering.
AS_OF_COLUMNS = {
    "aid_activities": "reported_at",
    "disasters": "entered_at",
    "indicators_long": "fetched_at",
    "stored_files": "fetched_at",
}


class Vintage(Study):
    """A study limited to rows that arrived before a per-source cutoff date: ``{"disasters": "2025-01-01"}``.

    The current downloads and the code-to-state mappings are resolved from those rows only. Tables that do not
    depend on a filtered source are shared with the ``current`` study.
    """

    def __init__(self, current: Study, cutoff_dates: Mapping[str, str]):
        if unsupported_sources := cutoff_dates.keys() - AS_OF_COLUMNS.keys():
            raise KeyError(
                f"no time of arrival in: {', '.join(sorted(unsupported_sources))}"
            )
        super().__init__(current.spark, "", current.paths, current.options)
        self._current = current
        self._known_before = dict(cutoff_dates)

    def _make(self, name: str):
        if name in self._known_before:
            cutoff = F.lit(self._known_before[name]).cast("timestamp_ntz")
            return self._current[name].filter(F.col(AS_OF_COLUMNS[name]) < cutoff)
        is_affected = self._known_before.keys() & self._upstream_of(name)
        return super()._make(name) if is_affected else self._current._output(name)


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Return one row per key and numeric or boolean column that differs between two versions of a table.

    True is treated as 1 and NaN as null. Finite values differ if their absolute difference exceeds
    ``tolerance * max(1, abs(old_value), abs(new_value))``. ``change_kind`` is ``filled``, ``withdrawn`` or
    ``revised``.
    """
    numeric_cols = (
        field.name
        for field in new_df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    )
    value_cols = [name for name in numeric_cols if name not in keys]
    values = F.expr(
        f"array({', '.join(f'nanvl(double({quoted(name)}), NULL)' for name in value_cols)})"
    )
    old_df, new_df = old_df.select(*keys, values.alias("old_value")), new_df.select(
        *keys, values.alias("new_value")
    )
    joined_df = join_all(old_df, [new_df], keys, "full")
    value_arrays = (
        F.coalesce(name, F.array()).alias(name) for name in ("old_value", "new_value")
    )
    long_df = joined_df.select(
        *keys,
        F.inline(F.arrays_zip(F.lit(value_cols).alias("column_name"), *value_arrays)),
    )

    old, new = F.col("old_value"), F.col("new_value")
    exceeds_tolerance = F.abs(new - old) > tolerance * F.greatest(
        F.lit(1.0), F.abs(old), F.abs(new)
    )
    is_changed = F.when(is_finite(old) & is_finite(new), exceeds_tolerance).otherwise(
        ~old.eqNullSafe(new)
    )
    change_kind = (
        F.when(old.isNull(), "filled")
        .when(new.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return long_df.filter(is_changed).withColumn("change_kind", change_kind)
