"""Classify aid reports as contentious or non-contentious from their title and description."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidloom.sources.tables import inline_table
from aidloom.storage.scratch import new_scratch_path

LABEL = "is_contentious"
# Feature hashing avoids building a vocabulary and sending it to the executors.
NUM_FEATURES = 2**16
PROBABILITY_BINS = 10_000


def train_classifier(
    reports: DataFrame, reg_param: float = 1e-3, max_iterations: int = 25
) -> PipelineModel:
    """Fit a bag-of-words logistic regression to reports labelled with ``is_contentious``."""
    examples = _with_text(reports).select(
        "text", F.col(LABEL).cast("double").alias("label")
    )
    # One empty-text example per class keeps the odds finite even if the reports contain a single class.
    smoothing = inline_table(
        reports.sparkSession, [("", 0.0), ("", 1.0)], "text string, label double"
    )
    featurizers = [
        RegexTokenizer(
            inputCol="text",
            outputCol="words",
            pattern=r"\p{L}+",
            gaps=False,
            toLowercase=True,
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
    ]
    # Persist the features: fitting scans its input twice, and tokenization dominates the cost.
    features = (
        PipelineModel(featurizers)
        .transform(examples.union(smoothing))
        .select("features", "label")
        .persist()
    )
    try:
        model = LogisticRegression(
            regParam=reg_param, maxIter=max_iterations, tol=1e-4, family="binomial"
        ).fit(features)
    finally:
        features.unpersist()
    # The training summary references the SparkSession, which cannot always be serialized for scoring tasks.
    # Saving and reloading the model drops the summary.
    model_path = new_scratch_path(reports.sparkSession)
    model.save(model_path)
    return PipelineModel([*featurizers, LogisticRegressionModel.load(model_path)])


def score_reports(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """Add each report's ``probability`` of being contentious."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(_with_text(reports)).select(*reports.columns, probability)


def evaluate_classifier(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute ROC AUC and mean squared error for each group of labelled reports.

    The ROC curve uses a fixed number of probability bins to avoid sorting all reports in one task.
    """
    label = F.col(LABEL).cast("double")
    probability = F.col("probability")
    bins = (
        scored_df.filter(label.isNotNull())
        .groupBy(group_col, F.floor(probability * PROBABILITY_BINS).alias("bin"))
        .agg(
            F.sum(label).alias("yes"),
            F.sum(1 - label).alias("no"),
            F.sum(F.pow(probability - label, 2)).alias("squared_error"),
        )
    )
    negatives_below = (
        F.sum("no").over(Window.partitionBy(group_col).orderBy("bin")) - F.col("no") / 2
    )
    n_positive, n_negative = F.sum("yes"), F.sum("no")
    return (
        bins.withColumn("outranked", negatives_below)
        .groupBy(group_col)
        .agg(
            (n_positive + n_negative).cast("bigint").alias("n_rows"),
            (n_positive / (n_positive + n_negative)).alias("contentious_share"),
            F.try_divide(
                F.sum(F.col("yes") * F.col("outranked")), n_positive * n_negative
            ).alias("area_under_roc"),
            (F.sum("squared_error") / (n_positive + n_negative)).alias(
                "mean_squared_error"
            ),
        )
    )


def _with_text(reports: DataFrame) -> DataFrame:
    return reports.withColumn(
        "text", F.concat_ws(" ", "project_title", "long_description")
    )
