"""State lineage, conflict clusters and rating changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.operators.columns import stack
from aidloom.operators.graphs import connected_components, follow_chains
from aidloom.operators.grouping import last_per_key
from aidloom.operators.joins import join_lookup
from aidloom.operators.series import Series
from aidloom.plans.ratings import get_latest_valid_ratings
from aidloom.plans.shocks import explode_conflict_parties
from aidloom.storage.scratch import materialize


def resolve_state_lineage(states: DataFrame) -> DataFrame:
    """Resolve each state to its final successor, flagging successor chains that contain a cycle."""
    latest_periods = last_per_key(
        states.select("gwcode", "start_date", "continued_as"),
        ["gwcode"],
        ["start_date"],
    )
    return follow_chains(latest_periods, "gwcode", "continued_as").select(
        "gwcode",
        F.col("chain_end").alias("final_gwcode"),
        F.col("n_steps").cast("int"),
        F.col("chain_end").isNull().alias("circular"),
    )


def find_conflict_clusters(conflicts: DataFrame) -> DataFrame:
    """Assign each state to its connected component in the conflict graph, with state and conflict counts."""
    parties = materialize(
        explode_conflict_parties(conflicts)
        .select("conflict_id", "gwcode")
        .dropna()
        .distinct()
    )
    members = connected_components(parties, "conflict_id", "gwcode").withColumnRenamed(
        "component", "cluster_id"
    )
    # All parties to a conflict share a cluster, so count each conflict once, under its lowest gwcode.
    representatives = parties.groupBy("conflict_id").agg(
        F.min("gwcode").alias("gwcode")
    )
    members = materialize(
        stack(members, representatives)
        .groupBy("gwcode")
        .agg(
            F.max("cluster_id").alias("cluster_id"),
            F.count("conflict_id").alias("stands_for"),
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), F.sum("stands_for").alias("n_conflicts")
    )
    return join_lookup(members.drop("stands_for"), cluster_sizes, ["cluster_id"])


def detect_rating_changes(ratings: DataFrame) -> DataFrame:
    """Return country-years whose latest valid rating differs from that of the previous rated year."""
    rating_history = ratings.select(
        "iso3", "fetched_at", "file_id", "row_no", "rating", "rating_rank"
    )
    yearly = get_latest_valid_ratings(
        rating_history.withColumn("year", F.year("fetched_at")), ["iso3", "year"]
    )
    country_series = Series(["iso3"])
    with_previous = yearly.select(
        "iso3",
        "year",
        country_series.previous("year").alias("previous_year"),
        country_series.previous("rating").alias("old_rating"),
        F.col("rating").alias("new_rating"),
        (F.col("rating_rank") - country_series.previous("rating_rank")).alias(
            "rank_change"
        ),
    )
    return with_previous.filter(F.col("rank_change") != 0)
