"""Tests for the line quality CRF: inference against brute-force enumeration, gradients and held-out accuracy."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aidloom.llm import queries
from aidloom.llm.kernels.chain_crf import (
    UNKNOWN_LABEL,
    ChainModel,
    Chains,
    make_objective,
)
from aidloom.llm.kernels.line_features import FEATURES, Lines
from aidloom.llm.line_quality import (
    remove_low_quality_lines,
    drop_low_quality_docs,
    score_quality,
    train_line_quality,
)
from aidloom.sources.tables import source_path
from tests.llm.corpus import make_edge_case_rows, random_text, sample, table
from tests.support import assert_rows, data_dir, physical_plan

LABELS_SCHEMA = "doc_id long, quality int"
CHAIN_IDS = np.repeat([0, 2, 3, 7], [1, 9, 2, 5])


def enumerate_labellings(model, features):
    """Yield every label sequence for one chain with its unnormalized probability."""
    padded = np.pad(features, ((1, 1), (0, 0)))
    for labels in product((0, 1), repeat=len(features)):
        emission_score = sum(
            (model.weights * padded[i : i + 3]).sum()
            for i, label in enumerate(labels)
            if label
        )
        yield np.array(labels), np.exp(
            emission_score + sum(model.transitions[pair] for pair in pairwise(labels))
        )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(len(CHAIN_IDS), 2))
    model = ChainModel.of(rng.normal(size=10))
    expected = []
    for chain_id in np.unique(CHAIN_IDS):
        labels, potentials = zip(
            *enumerate_labellings(model, features[CHAIN_IDS == chain_id])
        )
        expected += list(np.average(labels, axis=0, weights=potentials))
    assert model.marginals(features, Chains(CHAIN_IDS)) == pytest.approx(expected)


def test_objective_matches_marginal_likelihood_and_numerical_gradient():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(len(CHAIN_IDS), 2))
    parameters = rng.normal(size=10)
    observed_labels = rng.choice([0, 1, UNKNOWN_LABEL], len(CHAIN_IDS))
    objective = make_objective(
        features, Chains(CHAIN_IDS), observed_labels, CHAIN_IDS + 1.0, penalty=0.5
    )
    expected = 0.25 * parameters @ parameters
    for chain_id in np.unique(CHAIN_IDS):
        labels, potentials = map(
            np.array,
            zip(
                *enumerate_labellings(
                    ChainModel.of(parameters), features[CHAIN_IDS == chain_id]
                )
            ),
        )
        is_consistent = (labels != 1 - observed_labels[CHAIN_IDS == chain_id]).all(
            axis=1
        )
        expected -= (chain_id + 1) * np.log(
            potentials[is_consistent].sum() / potentials.sum()
        )
    loss, gradient = objective(parameters)
    numerical_gradient = [
        (objective(parameters + step)[0] - objective(parameters - step)[0]) / 2e-5
        for step in 1e-5 * np.eye(10)
    ]
    assert loss == pytest.approx(expected) and gradient == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "The 12 cats, the cats!\n\n  go go go go go \ngo go go go go",
        "",
        "go go go go",
        "## é\r\n",
    ]
    batch = Lines(pa.array(texts))
    assert (batch.row.tolist(), batch.number.tolist()) == (
        [0, 0, 0, 2, 3],
        [0, 2, 3, 0, 0],
    )
    assert np.array_equal(
        batch.features(),
        np.concatenate([Lines(pa.array([text])).features() for text in texts]),
    )
    first_line, second_line, _, single_line, _ = (
        dict(zip(FEATURES, line)) for line in batch.features()
    )
    assert [
        first_line[name]
        for name in ("digits", "stop_words", "ends_sentence", "is_first")
    ] == [2 / 22, 0.4, 1, 1]
    assert [
        second_line[name]
        for name in ("doubled_words", "repeated_phrases", "is_repeated")
    ] == [0.8, 0.4, 1]
    assert single_line["repeated_phrases"] == single_line["is_repeated"] == 0


def make_sentence(seed, n_words=30):
    return f"The {random_text(seed, n_words).replace(' ', ' of the ', 5)}."


def make_spam_line(seed, n_words=60):
    """Generate a synthetic line of keyword spam."""
    return random_text(seed, n_words).upper().replace(" ", " | ")


@pytest.fixture(scope="module")
def model(spark):
    # Low-quality documents have good first and last lines, which the model must not learn to penalize.
    body_factories = {
        0: lambda seed: f"{make_spam_line(seed)}\n{make_spam_line(seed + 200)}",
        1: lambda seed: make_sentence(seed, 60),
    }
    rows = [
        (
            i,
            f"{make_sentence(i + 500, 6)}\n{body_factories[i % 2](i)}\n{make_sentence(i + 900, 6)}",
        )
        for i in range(200)
    ]
    labels = [(i, i % 2) for i in range(200)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (900, 0),
        (901, 1),
    ]
    return train_line_quality(
        table(spark, rows + make_edge_case_rows()),
        table(spark, labels, LABELS_SCHEMA),
        max_docs_per_class=80,
    )


def test_classifies_lines_and_weights_score_by_length(spark, model):
    lines = [
        make_sentence(1, 6),
        make_spam_line(2, 200),
        make_spam_line(3, 200),
        "",
        make_sentence(4, 6),
    ]
    scored_docs = score_quality(table(spark, [(1, "\n".join(lines))]), model)
    (row,) = scored_docs.collect()
    assert [(line.line_no, line.p_good > 0.5) for line in row.lines] == [
        (0, True),
        (1, False),
        (2, False),
        (4, True),
    ]
    expected = np.average(
        [line.p_good for line in row.lines],
        weights=[len(line) for line in lines if line],
    )
    assert row.score == pytest.approx(expected) and row.score < 0.2
    assert "Exchange" not in physical_plan(scored_docs)


def test_removes_low_quality_lines_and_preserves_others(spark, model):
    lines = [
        f"  {make_sentence(1, 6)}\r",
        make_spam_line(2, 200),
        make_spam_line(3, 200),
        "",
        make_sentence(4, 6),
        "",
    ]
    unchanged_rows = [(None, make_sentence(5, 60)), (3, None), (4, ""), (4, " \n")]
    docs = table(
        spark,
        [
            (1, "\n".join(lines)),
            (2, f"{make_spam_line(6)}\n{make_spam_line(7)}"),
            *unchanged_rows,
        ],
    )
    clean_docs = remove_low_quality_lines(docs, model)
    assert (
        clean_docs.columns == docs.columns
        and physical_plan(clean_docs).count("judge(") == 1
    )
    assert_rows(
        clean_docs.select("doc_id", "text"),
        [(1, "\n".join(lines[:1] + lines[3:])), (2, ""), *unchanged_rows],
    )


def test_long_text_is_scored_without_truncation(spark, model):
    text = "\n".join(
        [
            *(make_sentence(seed, 60) for seed in range(3000)),
            *(make_spam_line(seed) for seed in range(9000)),
        ]
    )
    (row,) = score_quality(table(spark, [(1, text)]), model).collect()
    assert len(row.lines) == 12_000 and 0.15 < row.score < 0.3


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    rows = [
        *make_edge_case_rows(),
        (None, make_spam_line(1)),
        (7, make_sentence(7, 60)),
        (7, make_sentence(7, 60)),
    ]
    docs = table(spark, rows)
    scores = score_quality(docs, model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert [
        (row.score, row.lines) for row in scores if row.doc_id in (900, 901, 902)
    ] == [(0, [])] * 3
    filtered_docs = drop_low_quality_docs(docs, model)
    assert (
        filtered_docs.columns == docs.columns
        and filtered_docs.filter("doc_id = 7").count() == 2
    )
    assert filtered_docs.filter(F.col("text").contains("|")).isEmpty()


@pytest.mark.parametrize("labels", [[], [(900, 1)]])
def test_no_usable_training_data_yields_neutral_model(spark, labels):
    neutral_model = train_line_quality(
        table(spark, make_edge_case_rows()), table(spark, labels, LABELS_SCHEMA)
    )
    assert (
        score_quality(table(spark, [(1, "One line.\nTwo")]), neutral_model)
        .first()
        .score
        == 0.5
    )
    assert score_quality(table(spark, []), neutral_model).collect() == []


def test_query_is_accurate_on_held_out_labels(spark):
    labels = dict(sample("labels", "doc_id", "quality", scale="sf0.1"))
    rows = queries.quality_scores(spark, data_dir("sf0.1")).collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[0, 0] > 30 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0], 1
    )


def test_query_ignores_held_out_labels(spark, tmp_path):
    sf_dir = data_dir("sf0.001")
    flipped_quality = F.when(queries.is_held_out(3, 1), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = spark.read.parquet(source_path(sf_dir, "labels")).withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(source_path(tmp_path, "labels"))
    (tmp_path / "documents.parquet").symlink_to(source_path(sf_dir, "documents"))
    assert_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, sf_dir).collect(),
    )
