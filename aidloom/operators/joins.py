"""Joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.functions.common import as_column
from aidloom.operators.bloom import MAX_USEFUL_KEYS, BloomFilter, can_filter
from aidloom.operators.columns import stack
from aidloom.operators.grouping import count_by, overall
from aidloom.operators.sizing import (
    fits_broadcast,
    get_shuffle_partitions,
    prepare_for_broadcast,
    is_skew_join_forced,
)
from aidloom.storage.scratch import materialize

# Join key names shared by both sides, or a mapping from left to right column names.
Keys = Sequence[str] | Mapping[str, str]

# A hot key is split into salt buckets this many times smaller than an average partition.
_SALTS_PER_SHARE = 8
_TRIES_PER_SALT = 4
_EXACT_TYPES = ("int", "bigint", "string")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "left",
    match_nulls: bool = False,
    where: Column | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table to a fact table whose join keys may be skewed.

    The lookup is broadcast if its decoded size is within the session's broadcast threshold, which avoids
    shuffling the facts. If the estimate from its inputs is inconclusive, the lookup is materialized and
    measured. If it is too large, both sides are shuffled and hot keys are split: by adaptive query execution
    if the session forces skew join handling, otherwise by salting. Detecting hot keys takes an extra pass
    over the facts unless ``key_counts`` (the keys and ``n_rows``) is provided.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``where`` is an additional join
    condition. The lookup's key columns are dropped from the result.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    keys = normalise_join_keys(on)
    lookup, can_broadcast = prepare_for_broadcast(lookup)
    if can_broadcast:
        return _join(facts, F.broadcast(lookup), keys, how, match_nulls, where)
    # The merge hints stop Spark from broadcasting a lookup that only looks small because it compresses well.
    if is_skew_join_forced(facts.sparkSession):
        return _join(facts, lookup.hint("merge"), keys, how, match_nulls, where)
    counts = count_by(facts, *keys) if key_counts is None else key_counts
    salted, replicated = _salt_hot_keys(facts, lookup, keys, counts)
    return _join(
        salted,
        replicated.hint("merge"),
        keys | {"_salt": "_salt"},
        how,
        match_nulls,
        where,
    ).drop("_salt")


def semi_join(
    df: DataFrame, other: DataFrame, on: Keys, match_nulls: bool = True
) -> DataFrame:
    """Keep the rows whose key exists in ``other``. Keys are compared with null-safe equality by default.

    If there are too many keys to broadcast, a Bloom filter removes most unmatched rows before the shuffle.
    Above ``MAX_USEFUL_KEYS`` the filter would pass most rows, so it is skipped, here and in ``anti_join``.
    """
    keys, bloom = _prepare_membership_keys(df, other, normalise_join_keys(on))
    return join_lookup(
        bloom.possible(df, list(on)) if bloom else df,
        keys,
        on,
        "left_semi",
        match_nulls,
    )


def anti_join(
    df: DataFrame, other: DataFrame, on: Keys, match_nulls: bool = True
) -> DataFrame:
    """Drop the rows whose key exists in ``other``. Unlike ``NOT IN``, a null there does not drop non-null keys.

    If there are too many keys to broadcast, ``df`` is read twice, and Bloom filter negatives bypass the shuffle.
    """
    keys, bloom = _prepare_membership_keys(df, other, normalise_join_keys(on))
    unmatched = join_lookup(
        bloom.possible(df, list(on)) if bloom else df,
        keys,
        on,
        "left_anti",
        match_nulls,
    )
    return unmatched.union(bloom.impossible(df, list(on))) if bloom else unmatched


def normalise_join_keys(on: Keys) -> dict[str, str]:
    """Return the join keys as a mapping from left to right column names."""
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def join_all(
    spine: DataFrame, tables: Iterable[DataFrame], on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join tables with at most one row per key to ``spine``. All joins share one partitioning and sort order.

    Forces sort-merge joins: these tables grow with the spine, and they compress so well that Spark would
    underestimate their size and broadcast them.
    """
    for table in tables:
        spine = spine.join(table.hint("merge"), list(on), how)
    return spine


def asof_join(
    df: DataFrame,
    history: DataFrame,
    by: Keys,
    time_col: str,
    valid_from_col: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key with ``valid_from_col`` at or before ``time_col``.

    Unmatched rows get nulls. ``history`` must be unique per key and ``valid_from_col``. Each history row is
    valid until the next, so only the history is sorted by time and each input row matches at most once.
    """
    keys = normalise_join_keys(by)
    window = Window.partitionBy(*keys.values()).orderBy(valid_from_col)
    spans = history.filter(F.col(valid_from_col).isNotNull()).withColumn(
        "_until", F.lead(valid_from_col).over(window)
    )
    event_time = F.col(time_col)
    valid_from = F.col(valid_from_col)
    valid_to = F.col("_until")
    if strictly_before:
        in_span = (valid_from < event_time) & (
            valid_to.isNull() | (event_time <= valid_to)
        )
    else:
        in_span = (valid_from <= event_time) & (
            valid_to.isNull() | (event_time < valid_to)
        )
    return _join(df, spans.hint("merge"), keys, "left", False, in_span).drop("_until")


def floor_join(
    df: DataFrame,
    bounds: DataFrame,
    value_col: str,
    bound_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the ``bounds`` row with the greatest ``bound_col`` less than or equal to its ``value_col``.

    Unmatched rows get nulls. ``bounds`` must be unique per ``by`` and ``bound_col``, and may be of any
    size: the distinct values and bounds are range-partitioned and sorted together, and each partition carries
    forward the last bound from the preceding partitions. Reads both tables twice.
    """
    points = stack(
        df.select(*by, value_col),
        bounds.select(*by, F.col(bound_col).alias(value_col), bound_col),
    ).dropna(subset=[value_col])
    points = (
        points.groupBy(*by, value_col)
        .agg(F.max(bound_col).alias(bound_col))
        .repartitionByRange(*by, value_col)
    )
    points = materialize(points.withColumn("_range", F.spark_partition_id()))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_bounds = points.groupBy(*by, "_range").agg(
        F.max(F.max(bound_col)).over(preceding_window).alias("_carried")
    )
    floor_bound = F.greatest(
        "_carried",
        F.max(bound_col).over(Window.partitionBy(*by, "_range").orderBy(value_col)),
    )
    floors = join_lookup(points, preceding_bounds, [*by, "_range"]).select(
        *by, value_col, floor_bound.alias(bound_col)
    )
    return join_lookup(
        df, join_lookup(floors, bounds, [*by, bound_col]), [*by, value_col]
    )


def _salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: dict[str, str], key_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides to split keys that have more fact rows than an average partition."""
    hot_keys = F.broadcast(materialize(_assign_hot_key_salts(key_counts, list(keys))))
    # Salts must be deterministic across task retries, which rules out random numbers and floating-point sums.
    # Including the partition ID spreads even identical rows across salts.
    hash_cols = [
        as_column(name)
        for name, dtype in facts.dtypes
        if name not in keys and dtype in _EXACT_TYPES
    ][:1]
    salt_index = F.pmod(
        F.spark_partition_id() + F.hash(F.lit(0), *hash_cols).cast("bigint"),
        F.array_size("_salts"),
    )
    salted = _join(facts, hot_keys, normalise_join_keys(list(keys)), "left", True)
    salted = salted.withColumn(
        "_salt", F.coalesce(F.get("_salts", salt_index.cast("int")), F.lit(0))
    ).drop("_salts")
    replicas = _join(
        lookup, hot_keys, {right: left for left, right in keys.items()}, "inner", True
    )
    replicas = replicas.withColumn(
        "_salt", F.explode(F.array_remove("_salts", 0))
    ).drop("_salts")
    return salted, lookup.withColumn("_salt", F.lit(0)).unionByName(replicas)


def _assign_hot_key_salts(key_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each hot key ``_salts`` in proportion to its row count, each hashing to a different partition.

    The total across all keys is under ten salts per partition, which bounds the size of the result.
    """
    n_partitions = get_shuffle_partitions(key_counts.sparkSession)
    skew_ratio = (
        F.try_divide(F.col("n_rows"), overall(key_counts, F.sum("n_rows")))
        * n_partitions
    )
    hot_keys = key_counts.select(
        *keys, F.ceil(skew_ratio * _SALTS_PER_SHARE).cast("int").alias("_wanted")
    )
    hot_keys = hot_keys.filter(F.col("_wanted") > _SALTS_PER_SHARE)
    candidates = hot_keys.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), _TRIES_PER_SALT * F.col("_wanted")))
    )
    partition_id = F.pmod(F.hash(*keys, "_salt"), F.lit(n_partitions))
    salt_per_partition = candidates.groupBy(*keys, "_wanted", partition_id).agg(
        F.min("_salt").alias("_salt")
    )
    salts = F.slice(F.sort_array(F.collect_list("_salt")), 1, F.max("_wanted"))
    return salt_per_partition.groupBy(*keys).agg(salts.alias("_salts"))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: dict[str, str],
    how: str,
    match_nulls: bool,
    where: Column | None = None,
) -> DataFrame:
    right_aliases = {
        name: f"_right_key_{index}" for index, name in enumerate(keys.values())
    }
    key_pairs = [
        (as_column(left_key), F.col(right_aliases[right_key]))
        for left_key, right_key in keys.items()
    ]
    conditions = [
        lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs for lhs, rhs in key_pairs
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _prepare_membership_keys(
    df: DataFrame, other: DataFrame, on: dict[str, str]
) -> tuple[DataFrame, BloomFilter | None]:
    """Return the join keys of ``other`` and an optional Bloom filter over them.

    Duplicates do not affect membership tests, so keys are deduplicated only when that may enable a broadcast.
    """
    keys = other.select(*on.values())
    if fits_broadcast(keys):
        return keys, None
    keys = materialize(keys.distinct())
    use_bloom = (
        not fits_broadcast(keys)
        and can_filter(df, list(on), keys)
        and keys.count() <= MAX_USEFUL_KEYS
    )
    return keys, BloomFilter(keys) if use_bloom else None
