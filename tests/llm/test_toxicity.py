"""Tests for the toxicity model: held-out accuracy and sentence-level detection from document-level labels."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aidloom.llm import queries
from aidloom.llm.kernels.noisy_or import (
    SentenceModel,
    Sentences,
    make_likelihood_gradient,
)
from aidloom.llm.toxicity import drop_toxic, score_toxicity, toxicity, train_toxicity
from aidloom.sources.tables import source_path
from tests.llm.corpus import make_edge_case_rows, random_text, sample, table
from tests.support import assert_rows, data_dir, physical_plan

LABELS_SCHEMA = "doc_id long, toxic int"


def make_essay(seed, insult=None):
    """Generate eight non-toxic sentences, optionally prefixing the fourth with a synthetic insult ("zorg...")."""
    sentences = [random_text(8 * seed + index, 9) + "." for index in range(8)]
    sentences[3] = f"{insult} {sentences[3]}" if insult else sentences[3]
    return " ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            make_essay(
                doc_id, f"zorg{random_text(doc_id, 1)}" if doc_id % 4 == 0 else None
            ),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (900, 0), (903, 0)]
    return train_toxicity(
        table(spark, rows + make_edge_case_rows()),
        table(spark, labels, LABELS_SCHEMA),
        max_docs_per_class=150,
    )


def test_locates_unseen_inflections_in_short_and_long_texts(spark, model):
    long_text = " ".join(make_essay(seed) for seed in range(1000, 1300))
    rows = [
        (1, make_essay(500, "“ZORGish”,")),
        (2, make_essay(500)),
        (3, f"{long_text}\nYou zorgs!"),
        (4, long_text),
    ]
    scored_df = score_toxicity(table(spark, rows), model)
    actual = [
        (row.doc_id, row.score > 0.5, [hit.sentence_no for hit in row.offending])
        for row in scored_df.collect()
    ]
    assert_rows(
        actual, [(1, True, [3]), (2, False, []), (3, True, [2400]), (4, False, [])]
    )
    assert scored_df.filter("doc_id = 3").first().offending[0].text == "You zorgs!"
    assert "Exchange" not in physical_plan(scored_df)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    result = (
        table(spark, [(1, make_essay(501))])
        .select(toxicity("text", model, min_sentence_score=0))
        .first()[0]
    )
    assert len(result.offending) == 8
    assert result.score == pytest.approx(
        1 - math.prod(1 - sentence.score for sentence in result.offending)
    )


# Texts with synthetic insults, and the word and prefix features of a hand-built model.
TEXTS = [
    "Zorgs, zorg! Fine.So blat\nblatter zo?  ok",
    "Nothing here. Or here.",
    "BLAT blat zorgblat",
    "zor. g",
]
WEIGHTED_FEATURES = [("blat", None), ("zor", 3), ("zorg", 4), ("blatt", 5)]


def reference_score(text, parameters):
    """Return 1 - P(all sentences are non-toxic), given a bias and the weights of ``WEIGHTED_FEATURES``."""
    non_toxic_prob = 1.0
    for sentence in re.split(r"(?=\n)|(?<=[.!?])(?= )", text):
        words = re.findall("[a-z0-9]+", sentence.lower())
        counts = [
            sum(word[:length] == feature for word in words)
            for feature, length in WEIGHTED_FEATURES
        ]
        non_toxic_prob /= 1 + math.exp(parameters[0] + np.dot(counts, parameters[1:]))
    return 1 - non_toxic_prob


def feature_hashes():
    extracted = (
        list(Sentences(pa.array([feature])).features())
        for feature, _ in WEIGHTED_FEATURES
    )
    return np.array(
        [
            by_kind[length - 2 if length else 0][1][0]
            for by_kind, (_, length) in zip(extracted, WEIGHTED_FEATURES)
        ]
    )


def test_scores_match_reference_implementation(spark):
    parameters = np.array([-4.0, 1.5, 0.25, 2.0, 3.0])
    scored_df = score_toxicity(
        table(spark, list(enumerate(TEXTS))),
        SentenceModel(-4.0, feature_hashes(), parameters[1:]),
    )
    assert_rows(
        scored_df.select("doc_id", "score"),
        enumerate(reference_score(text, parameters) for text in TEXTS),
    )


def test_likelihood_gradient_matches_finite_differences():
    is_toxic = np.array([True, False, False, True])
    sample_weights = np.array([1.0, 2.0, 3.0, 0.5])

    def log_likelihood(parameters):
        scores = np.array([reference_score(text, parameters) for text in TEXTS])
        return (
            sample_weights @ np.log(np.where(is_toxic, scores, 1 - scores))
            - 0.1 * parameters[1:].sum()
        )

    point = np.array([-3.0, 0.5, 1.0, 0.2, 2.0])
    expected = [
        (log_likelihood(point + step) - log_likelihood(point - step)) / 2e-6
        for step in 1e-6 * np.eye(len(point))
    ]
    gradient = make_likelihood_gradient(
        Sentences(pa.array(TEXTS)),
        feature_hashes(),
        is_toxic,
        sample_weights,
        penalty=0.1,
    )
    assert gradient(point) == pytest.approx(expected, abs=1e-6)


def test_preserves_edge_case_rows_and_input_columns(spark, model):
    docs = table(spark, [*make_edge_case_rows(), (None, "zorgon")])
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), make_edge_case_rows())
    assert_rows(
        score_toxicity(docs.filter("doc_id IN (900, 901)"), model),
        [(900, 0.0, []), (901, 0.0, [])],
    )


@pytest.mark.parametrize("labels", [[], [(903, 0)], [(900, 1)]])
def test_model_without_usable_training_data_drops_no_rows(spark, labels):
    docs = table(spark, make_edge_case_rows())
    empty_model = train_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(docs, empty_model).count() == len(make_edge_case_rows())
    assert score_toxicity(table(spark, []), empty_model).collect() == []


def test_query_is_accurate_on_held_out_labels(spark):
    labels = dict(sample("labels", "doc_id", "toxic", scale="sf0.1"))
    rows = queries.toxicity_scores(spark, data_dir("sf0.1")).collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[0, 1]) > 0


def test_query_ignores_held_out_labels(spark, tmp_path):
    folder = data_dir("sf0.001")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = queries.read_corpus_table(spark, folder, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(source_path(tmp_path, "labels"))
    (tmp_path / "documents.parquet").symlink_to(source_path(folder, "documents"))
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, folder).collect(),
    )
