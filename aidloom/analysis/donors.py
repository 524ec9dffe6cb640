"""Donor-recipient aid analyses. Flows are pre-aggregated before they are ranked or joined to another source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.functions.aggregates import sum_known
from aidloom.functions.categories import is_in
from aidloom.functions.numeric import is_positive
from aidloom.operators.columns import stack
from aidloom.operators.graphs import bipartite_pagerank
from aidloom.operators.joins import asof_join, join_lookup
from aidloom.plans.laws import BARRIERS
from aidloom.plans.panel import filter_analysis_years
from aidloom.plans.shocks import filter_natural_disasters
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.sources.tables import inline_table

# Offsets of the aid year from the disaster year.
YEARS_BEFORE, YEARS_AFTER = (-2, -1), (0, 1)


def donor_recipient_panel(donor_summary: DataFrame, panel: DataFrame) -> DataFrame:
    """Expand a donor-level ``flow_digest`` to one row per observed donor-recipient pair and panel year.

    Years without aid are zero-filled.
    """
    measures = {
        "n_rows": "n_rows",
        "commitment": "total_oda",
        "contentious_commitment": "oda_contentious_high",
        "cso_commitment": "oda_through_csos",
    }
    aid = F.struct(
        *(F.sum(source_col).alias(name) for name, source_col in measures.items())
    ).alias("aid")
    yearly = (
        filter_analysis_years(donor_summary)
        .dropna(subset=["donor_iso3", "gwcode"])
        .groupBy("donor_iso3", *STATE_YEAR_KEY)
        .agg(aid)
    )
    # Collect aid into a map (at most one entry per year) so a single join both expands the pairs and fills in their aid.
    by_year = F.map_from_entries(F.collect_list(F.struct("year", "aid"))).alias(
        "by_year"
    )
    pairs = yearly.groupBy("donor_iso3", "gwcode").agg(by_year)
    pair_years = pairs.join(
        panel.select(*STATE_YEAR_KEY, "barriers_total").hint("merge"), "gwcode"
    )
    pair_years = pair_years.withColumn("aid", F.try_element_at("by_year", "year"))
    filled_cols = (
        F.coalesce(F.col("aid")[name], F.lit(0)).alias(name) for name in measures
    )
    return pair_years.select(
        "donor_iso3", *STATE_YEAR_KEY, *filled_cols, "barriers_total"
    )


def cso_channel_shares(flows: DataFrame) -> DataFrame:
    """Compute each NGO channel type's share of aid per donor and year. Shares are null when net aid is zero."""
    share_conditions = {
        "share_cso": F.col("cso_flow"),
        "share_domestic": F.col("cso_channels") == "cso_developing",
        "share_foreign": is_in("cso_channels", ("cso_international", "cso_donor")),
        "share_unspecified": F.col("cso_channels") == "cso_unspecified",
    }
    total = sum_known("commitment")
    shares = (
        F.try_divide(sum_known("commitment", cond), total).alias(name)
        for name, cond in share_conditions.items()
    )
    return flows.groupBy("donor_iso3", "year").agg(total.alias("total_oda"), *shares)


def compute_donor_concentration(flows: DataFrame) -> DataFrame:
    """Compute the Herfindahl index and top donor per recipient and year, over donors with positive aid."""
    amount = F.col("amount")
    total = F.sum(amount)
    return (
        _aggregate_yearly_amounts(flows)
        .filter(is_positive(amount))
        .groupBy("recipient_iso3", "year")
        .agg(
            F.count("*").alias("n_donors"),
            total.alias("total_amount"),
            (F.sum(amount * amount) / total / total).alias("concentration"),
            F.min(F.struct(-amount, "donor_iso3"))["donor_iso3"].alias("top_donor"),
            (F.max(amount) / total).alias("top_share"),
        )
    )


def top_recipients(flows: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` recipients per donor and year. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("donor_iso3", "year").orderBy(
        F.desc("amount"), "recipient_iso3"
    )
    ranked = _aggregate_yearly_amounts(flows).withColumn(
        "recipient_rank", F.row_number().over(rank_window)
    )
    top_ranked = ranked.filter(F.col("recipient_rank") <= count)
    return top_ranked.select(
        "donor_iso3", "year", "recipient_rank", "recipient_iso3", "amount"
    )


def roll_up_aid(flows: DataFrame) -> DataFrame:
    """Roll up aid by year, sector group and donor. ``depth`` is the number of grouping columns in each row."""
    group_cols = ("year", "sector_grouping", "donor_iso3")
    # Pre-aggregate because rollup replicates its input once per grouping set.
    totals = flows.groupBy(*group_cols, "recipient_iso3").agg(
        F.count("*").alias("n_rows"), F.sum("commitment").alias("commitment")
    )
    # A placeholder row guarantees a grand total even for empty input.
    placeholder = inline_table(flows.sparkSession, [(0,)], "n_rows bigint")
    rollup_df = (
        stack(totals, placeholder)
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("recipient_iso3").alias("n_recipients"),
            sum_known("commitment").alias("commitment"),
        )
    )
    rollup_df = rollup_df.filter((F.col("n_rows") > 0) | (F.col("depth") == 0))
    return rollup_df.select(
        "depth", *group_cols, "n_rows", "n_recipients", "commitment"
    )


def aid_with_prior_laws(
    donor_summary: DataFrame, barrier_index: DataFrame
) -> DataFrame:
    """As-of join yearly aid from a donor-level ``flow_digest`` to each state's latest barriers before that year."""
    yearly = (
        donor_summary.dropna(subset=list(STATE_YEAR_KEY))
        .groupBy("donor_iso3", F.col("gwcode").alias("recipient_gwcode"), "year")
        .agg(F.sum("total_oda").alias("commitment"))
    )
    laws = barrier_index.filter(F.col("barriers_total").isNotNull())
    laws = laws.select(
        "gwcode", F.col("year").alias("law_year"), "barriers_total", *BARRIERS
    )
    return asof_join(
        yearly,
        laws,
        {"recipient_gwcode": "gwcode"},
        "year",
        "law_year",
        strictly_before=True,
    )


def aggregate_aid_by_rating(flows: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate aid by donor and recipient civic space rating, using the lowest rank if a country has several."""
    totals = flows.groupBy("donor_iso3", "recipient_iso3").agg(
        sum_known("commitment").alias("commitment"),
        sum_known("commitment", F.col("cso_flow")).alias("cso_commitment"),
    )
    ranks = ratings.groupBy(F.col("iso3").alias("recipient_iso3")).agg(
        F.min("rating_rank").alias("rating_rank")
    )
    return (
        totals.join(ranks.hint("merge"), "recipient_iso3", "left")
        .groupBy("donor_iso3", "rating_rank")
        .agg(
            F.count("*").alias("n_recipients"),
            F.sum("commitment").alias("commitment"),
            F.sum("cso_commitment").alias("cso_commitment"),
        )
    )


def aggregate_relief_around_disasters(
    flows: DataFrame, disasters: DataFrame
) -> DataFrame:
    """Sum humanitarian aid to the affected country in the years before and after each natural disaster.

    Aid is exploded to every disaster year it could apply to and then aggregated. This replaces a range join
    between two skewed tables with an equi-join on country and year.
    """
    relief = flows.filter(F.col("sector_grouping") == "humanitarian")
    yearly = relief.groupBy("recipient_iso3", "year", "donor_iso3").agg(
        F.sum("commitment").alias("amount")
    )
    exploded = yearly.withColumn(
        "offset", F.explode(F.lit([*YEARS_BEFORE, *YEARS_AFTER]))
    )
    is_after = is_in("offset", YEARS_AFTER)
    disaster_year = (F.col("year").cast("bigint") - F.col("offset")).alias(
        "disaster_year"
    )
    window_totals = exploded.groupBy("recipient_iso3", disaster_year).agg(
        sum_known("amount", ~is_after).alias("aid_before"),
        sum_known("amount", is_after).alias("aid_after"),
        F.count_distinct(F.when(is_after, F.col("donor_iso3"))).alias("donors_after"),
    )
    events = (
        filter_natural_disasters(disasters)
        .select("dis_no", "iso", "year")
        .dropna()
        .distinct()
    )
    joined = join_lookup(
        events, window_totals, {"iso": "recipient_iso3", "year": "disaster_year"}
    )
    return joined.withColumns(
        {
            name: _zero_if_null(name)
            for name in ("aid_before", "aid_after", "donors_after")
        }
    )


def compute_pagerank_scores(flows: DataFrame) -> DataFrame:
    """Compute PageRank for donors and recipients, with edges weighted by positive net aid over all years."""
    pairs = flows.dropna(subset=["donor_iso3"]).groupBy(
        F.col("donor_iso3").alias("donor"), F.col("recipient_iso3").alias("recipient")
    )
    edges = pairs.agg(F.sum("commitment").alias("amount")).filter(is_positive("amount"))
    return bipartite_pagerank(edges, ("donor", "recipient"), "amount").toDF(
        "node_role", "code", "score"
    )


def _aggregate_yearly_amounts(flows: DataFrame) -> DataFrame:
    """Sum aid per donor, year and recipient, rounded to whole dollars so ties do not depend on summation order."""
    valid_flows = flows.dropna(subset=["donor_iso3", "year", "commitment"])
    return valid_flows.groupBy("donor_iso3", "year", "recipient_iso3").agg(
        F.rint(F.sum("commitment")).alias("amount")
    )


def _zero_if_null(name: str) -> Column:
    return F.coalesce(name, F.lit(0))
