"""Clustering, PCA and fixed-effects jobs for the governance ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidloom.analysis import patterns
from aidloom.functions.numeric import is_finite
from aidloom.models.linear import remove_two_way_effects
from aidloom.operators.series import Series
from aidloom.plans.governance import FIRST_YEAR
from aidloom.sources.tables import read_source
from aidloom.storage.results import store_result


def governance_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster countries into four regime types by mean governance profile, and store the centroids."""
    result = patterns.cluster_regimes(read_source(spark, data_dir, "governance"))
    return store_result(result, "governance_clusters", out_dir)


def governance_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reduce the 17 governance measures to two principal components, and store the model for scoring new rows."""
    result = patterns.compute_governance_pca_scores(
        read_source(spark, data_dir, "governance")
    )
    return store_result(result, "governance_components", out_dir)


def two_way_demeaning(
    spark: SparkSession, data_dir: str, measure: str = "v2xcs_ccsi"
) -> DataFrame:
    """Remove country and year fixed effects from a governance measure, by default the civil society index."""
    governance = read_source(spark, data_dir, "governance").filter(
        (F.col("year") >= FIRST_YEAR) & is_finite(measure)
    )
    observations = governance.select(
        "country_id", "year", F.col(measure).alias("observed")
    )
    demeaned = remove_two_way_effects(observations, "observed", Series(["country_id"]))
    return demeaned.select(*observations.columns, "fitted", "residual")
