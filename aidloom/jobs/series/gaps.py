"""Jobs that fill gaps in time series and rebase them for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidloom.functions.numeric import ratio
from aidloom.operators.periods import count_days_per_year
from aidloom.operators.series import Series
from aidloom.operators.trends import fill_with_group_mean
from aidloom.plans.gdp import PRICE_YEAR
from aidloom.plans.indicators import SERIES, get_latest_values
from aidloom.plans.spine import SPINE_YEARS
from aidloom.sources.schemas import MEASURE_COLUMNS
from aidloom.sources.tables import read_source


def statehood_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per state and year from 1980 to 2024, with the number of days the state existed."""
    states = read_source(spark, data_dir, "states")
    return count_days_per_year(
        states, ["gwcode"], "start_date", "end_date", *SPINE_YEARS
    )


def indexed_indicators(
    spark: SparkSession, data_dir: str, base_year: int = PRICE_YEAR
) -> DataFrame:
    """Rebase each indicator series to 100 in ``base_year`` so that series are comparable."""
    values = get_latest_values(read_source(spark, data_dir, "indicators_long"))
    with_base_df = values.withColumn(
        "base_value", Series(SERIES).at_period("obs_value", base_year)
    )
    return with_base_df.withColumn(
        "index_value", 100 * ratio("obs_value", "base_value")
    )


def filled_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each indicator series across all panel years, recording each value's source year."""
    values = get_latest_values(read_source(spark, data_dir, "indicators_long"))
    values = values.withColumnRenamed("obs_value", "filled_value")
    return Series(SERIES).completed(values, "filled_value", "source_year", *SPINE_YEARS)


def mean_filled_governance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing governance ratings with the country mean and count the imputed values."""
    ratings = read_source(spark, data_dir, "governance").select(
        "country_id", "year", *MEASURE_COLUMNS
    )
    return fill_with_group_mean(
        ratings, ["country_id"], MEASURE_COLUMNS, count_as="n_imputed"
    )
