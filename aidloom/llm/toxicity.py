"""Toxicity classification by multiple-instance learning: sentence scores are learned from document-level labels.

A document is toxic if any of its sentences is, so sentence probabilities are combined with a noisy-OR,
1 - (1 - p1)(1 - p2)..., which is fitted to the labels. A single toxic sentence therefore counts as much
in a long text as in a short one, and the sentence probabilities identify it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.llm.documents import null_to_empty
from aidloom.llm.kernels.batches import to_list_array, split_batches
from aidloom.llm.kernels.noisy_or import SentenceModel, Sentences, fit
from aidloom.llm.samples import sample_labelled_docs

_TOXICITY_RESULT_SCHEMA = "struct<score: double, offending: array<struct<sentence_no: int, score: double, text: string>>>"


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 20_000,
    max_bytes_per_class: int = 8_000_000,
    penalty: float = 0.1,
) -> SentenceModel:
    """Train the sentence model on ``labels`` (``doc_id``, ``toxic``), using text features only.

    Training uses a seeded sample of whole labelled documents, capped by both per-class limits and reweighted
    to the original class sizes. Null labels and ids are ignored, ids with conflicting labels are treated as toxic,
    and duplicate texts count once. Without toxic examples, the model scores everything as non-toxic.
    """
    return fit(
        *sample_labelled_docs(
            docs, labels, "toxic", max_docs_per_class, max_bytes_per_class
        ),
        penalty,
    )


def toxicity(
    text: Column | str, model: SentenceModel, min_sentence_score: float = 0.25
) -> Column:
    """Return a struct of the text's ``score`` (0 to 1) and its ``offending`` sentences (index, score and text).

    Texts are never truncated. Null or empty text has no sentences and scores 0.
    """

    @partial(F.arrow_udf, returnType=_TOXICITY_RESULT_SCHEMA)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [
                    _score_texts(chunk["text"], model, min_sentence_score)
                    for chunk in chunks
                ]
            )

    return score_batches(F.make_valid_utf8(null_to_empty(text)))


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``offending`` per row, including null and duplicate ids, without a shuffle."""
    return docs.select("doc_id", toxicity("text", model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: SentenceModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows with a toxicity score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity("text", model)["score"] < threshold)


def _score_texts(
    texts: pa.Array, model: SentenceModel, min_sentence_score: float
) -> pa.Array:
    sentences = Sentences(texts)
    sentence_scores, text_scores = model.scores(sentences)
    flagged = np.flatnonzero(sentence_scores >= min_sentence_score)
    row_indices = sentences.row[flagged]
    details = {
        "sentence_no": (flagged - np.searchsorted(sentences.row, row_indices)).astype(
            np.int32
        ),
        "score": sentence_scores[flagged],
        "text": pc.ascii_trim_whitespace(sentences.texts.take(flagged)),
    }
    offending = to_list_array(
        pa.record_batch(details).to_struct_array(),
        np.searchsorted(row_indices, np.arange(len(texts) + 1)),
    )
    return pa.record_batch(
        {"score": text_scores, "offending": offending}
    ).to_struct_array()
