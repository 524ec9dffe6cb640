"""Feature engineering and descriptive statistics for panel variables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.numeric import finite_or_null, is_positive
from aidloom.operators.joins import join_lookup
from aidloom.operators.ordering import exact_medians
from aidloom.operators.reshape import to_long
from aidloom.operators.series import Series
from aidloom.operators.sizing import spread
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.sources.tables import inline_table
from aidloom.storage.scratch import materialize

# Output column -> (source column, offset in years).
SHIFTS = {
    "barriers_lag1": ("barriers_total", -1),
    "barriers_lag2": ("barriers_total", -2),
    "total_oda_lag1": ("total_oda", -1),
    "total_oda_lead1": ("total_oda", 1),
    "prop_contentious_lead1": ("prop_contentious", 1),
}
PREDICTORS = (
    "barriers_total",
    "advocacy",
    "entry",
    "funding",
    "v2xcs_ccsi",
    "v2x_polyarchy",
)
MAIN_VARIABLES = (
    "total_oda",
    "oda_per_capita",
    "prop_contentious",
    "barriers_total",
    "v2x_polyarchy",
    "v2x_corr",
    "gdpcap_log",
    "un_trade_pct_gdp",
    "population",
    "natural_dis_count",
)


def compute_lags_and_leads(panel: DataFrame) -> DataFrame:
    """Compute calendar-year lags and leads of barriers and aid. A missing year yields null."""
    series = Series(["gwcode"])
    shifted_cols = (
        series.shifted(column, offset).alias(name)
        for name, (column, offset) in SHIFTS.items()
    )
    shifted_df = panel.select(
        *STATE_YEAR_KEY, "barriers_total", "total_oda", *shifted_cols
    )
    return shifted_df.withColumn(
        "barriers_change", F.col("barriers_total") - F.col("barriers_lag1")
    )


def decompose_within_between(
    panel: DataFrame, variables: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Decompose each variable into its state mean (between) and the yearly deviation from it (within)."""
    series = Series(["gwcode"])
    # Compute the means before unpivoting so that only one row per state-year is shuffled.
    struct_cols = {
        name: F.struct(
            F.col(name).alias("observed"),
            series.overall(F.avg(name)).alias("between_state"),
        )
        for name in variables
    }
    long_df = to_long(
        panel.withColumns(struct_cols), STATE_YEAR_KEY, variables, "variable", "pair"
    )
    long_df = long_df.select(*STATE_YEAR_KEY, "variable", "pair.*")
    return long_df.withColumn(
        "within_state", F.col("observed") - F.col("between_state")
    )


def describe(
    panel: DataFrame, group_col: str, variables: Sequence[str] = MAIN_VARIABLES
) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact median of finite values per group and variable."""
    finite_cols = (
        finite_or_null(F.col(name).cast("double")).alias(name) for name in variables
    )
    long_df = to_long(
        materialize(panel.select(group_col, *finite_cols)),
        [group_col],
        variables,
        "variable",
        "value",
    )
    keys = [group_col, "variable"]
    stats = long_df.groupBy(*keys).agg(
        F.count("value").alias("n_finite"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("sd_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    summary = join_lookup(
        stats,
        exact_medians(long_df, keys, "value", "median_value"),
        keys,
        match_nulls=True,
    )
    return summary.select(*stats.columns[:-1], "median_value", "max_value")


def compute_pairwise_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, using the rows where both values are finite."""
    names = sorted(measures)
    pairs = [(a, b, names[a], names[b]) for a, b in combinations(range(len(names)), 2)]
    pair_indices = F.expr(
        f"array({', '.join(f'struct({a} AS a, {b} AS b)' for a, b, _, _ in pairs)})"
    )
    value_arrays = spread(
        df.select(F.array(*map(finite_or_null, names)).alias("values"))
    )
    value_pairs = value_arrays.select("values", F.inline(pair_indices))
    value_pairs = value_pairs.select(
        "a", "b", F.get("values", "a").alias("x"), F.get("values", "b").alias("y")
    )
    # Floating-point error can give a constant column a nonzero variance, so compare min and max instead.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    pair_stats = (
        value_pairs.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )
    labels = inline_table(
        df.sparkSession, pairs, "a int, b int, measure_a string, measure_b string"
    )
    return (
        labels.join(pair_stats, ["a", "b"], "left")
        .fillna(0, ["n_pairs"])
        .drop("a", "b")
    )


def aggregate_aid_by_regime(panel: DataFrame, regimes: DataFrame) -> DataFrame:
    """Aggregate aid and barriers by year for autocracies, non-autocracies and states without a regime score."""
    total_oda = F.sum("total_oda")
    return (
        panel.join(regimes.select("gwcode", "autocracy"), "gwcode", "left")
        .groupBy("year", "autocracy")
        .agg(
            F.count("*").alias("n_states"),
            F.count_if(is_positive("total_oda")).alias("n_aided"),
            total_oda.alias("total_oda"),
            F.try_divide(F.sum("oda_contentious_high"), total_oda).alias(
                "contentious_share"
            ),
            F.avg("barriers_total").alias("mean_barriers"),
        )
    )
