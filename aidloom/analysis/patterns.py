"""Single-source models: regime clustering, governance PCA and text classification of aid reports."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.numeric import all_finite, finite_or_null
from aidloom.models import kmeans
from aidloom.models.components import fit_components
from aidloom.models.text import (
    LABEL,
    evaluate_classifier,
    score_reports,
    train_classifier,
)
from aidloom.operators.grouping import summarize
from aidloom.plans.aid import CONTENTIOUS_SECTORS
from aidloom.plans.governance import FIRST_YEAR
from aidloom.plans.revisions import get_latest_reports
from aidloom.sources.schemas import MEASURE_COLUMNS
from aidloom.sources.tables import inline_table
from aidloom.storage.results import Result
from aidloom.storage.scratch import materialize

# Clustering features for each country. Clusters are numbered in order of the first feature.
PROFILE_FEATURES = ("v2x_polyarchy", "v2xcs_ccsi", "v2x_civlib", "v2x_rule", "v2x_corr")
# These features load positively on the first and second principal components, respectively.
COMPONENT_ANCHORS = ("v2x_polyarchy", "v2pehealth")
FIRST_TEST_YEAR = 2020


def cluster_regimes(governance: DataFrame, n_clusters: int = 4) -> Result:
    """Cluster countries by mean governance profile, numbering clusters from least to most democratic."""
    sample = governance.filter(F.col("year") >= FIRST_YEAR)
    profiles = summarize(
        sample,
        ["country_id"],
        PROFILE_FEATURES,
        lambda column: F.avg(finite_or_null(column)),
    )
    profiles = materialize(profiles.dropna())
    fitted_centres = kmeans.fit_centres(
        profiles, "country_id", PROFILE_FEATURES, n_clusters
    )
    centres = kmeans.compute_cluster_means(profiles, PROFILE_FEATURES, fitted_centres)
    order = np.lexsort(centres.T[::-1])
    assignments = kmeans.assign(
        profiles, PROFILE_FEATURES, fitted_centres[order]
    ).select(
        *profiles.columns,
        (F.col("nearest") + 1).alias("cluster_no"),
        F.get(
            kmeans.distances_to_centres(PROFILE_FEATURES, centres[order]), "nearest"
        ).alias("centre_distance"),
    )
    centre_rows = [
        (cluster_no, *centre)
        for cluster_no, centre in enumerate(centres[order].tolist(), 1)
    ]
    schema = ", ".join(
        ["cluster_no int", *(f"{name} double" for name in PROFILE_FEATURES)]
    )
    return Result(
        assignments,
        {"centres": inline_table(governance.sparkSession, centre_rows, schema)},
    )


def compute_governance_pca_scores(governance: DataFrame) -> Result:
    """Compute the first two principal component scores for each country-year with no missing measures."""
    sample = governance.filter(
        (F.col("year") >= FIRST_YEAR) & all_finite(*MEASURE_COLUMNS)
    )
    sample = sample.select("country_id", "year", *MEASURE_COLUMNS)
    model = fit_components(sample, MEASURE_COLUMNS, COMPONENT_ANCHORS)
    if model is None:
        return Result(
            sample.drop(*MEASURE_COLUMNS).withColumns(
                dict.fromkeys(("pc1", "pc2"), F.lit(None).cast("double"))
            )
        )
    return Result(
        model.score(sample), {"components": model.to_table(governance.sparkSession)}
    )


def predict_contentious_from_text(
    reports: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> Result:
    """Predict the probability that each activity is contentious, training on labelled activities from earlier years.

    Labelled activities from ``first_test_year`` onwards are held out for evaluation.
    """
    input_cols = (
        "activity_id",
        "reported_at",
        "year",
        "sector_code",
        "project_title",
        "long_description",
    )
    split = F.when(F.col("sector_code").isNull(), "uncoded").when(
        F.col("year") >= first_test_year, "test"
    )
    activities = materialize(
        get_latest_reports(reports.select(*input_cols)).select(
            "activity_id",
            split.otherwise("train").alias("subset"),
            F.col("sector_code").isin(*CONTENTIOUS_SECTORS).alias(LABEL),
            "project_title",
            "long_description",
        )
    )
    model = train_classifier(activities.filter(F.col("subset") == "train"))
    predictions = score_reports(model, activities).drop(
        "project_title", "long_description"
    )
    is_test = F.col("subset") == "test"
    return Result(
        predictions,
        {"quality": lambda df: evaluate_classifier(df.filter(is_test), "subset")},
        model=model,
    )
