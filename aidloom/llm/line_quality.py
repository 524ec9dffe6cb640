"""A learned quality filter that scores each line using its neighbouring lines as context.

Menus, keyword lists and spam span consecutive lines, and a short line carries little signal on its own. A
linear-chain conditional random field (CRF) therefore labels lines as good or bad, using the features of each line
and its neighbours. A document's quality score is the expected fraction of its characters that are in good lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.common import ColumnLike
from aidloom.llm.documents import bind, null_to_empty
from aidloom.llm.kernels.batches import to_list_array, lengths_to_offsets, split_batches
from aidloom.llm.kernels.chain_crf import UNKNOWN_LABEL, ChainModel, Chains, fit
from aidloom.llm.kernels.line_features import FEATURES, Lines
from aidloom.llm.samples import sample_labelled_docs

_QUALITY_SCHEMA = (
    "score double, lines array<struct<line_no: long, n_chars: long, p_good: double>>"
)


def train_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 20_000,
    max_bytes_per_class: int = 4_000_000,
    labelled_fraction: float = 0.8,
    penalty: float = 0.3,
) -> ChainModel:
    """Train the line quality model on ``labels`` (``doc_id``, ``quality``), using only text features.

    Labels are document-level, and even a low-quality document may have a good heading. Only a document's longest
    lines, enough to cover ``labelled_fraction`` of it, inherit its label. The rest are treated as unlabelled.

    Training uses a seeded sample of whole labelled documents, capped by both per-class limits and reweighted to the
    true class sizes. Null labels and ids are ignored, an id with conflicting labels counts as good, and duplicate
    texts count once. If there are no labelled lines, the model predicts 0.5 for every line.
    """
    sample = sample_labelled_docs(
        docs, labels, "quality", max_docs_per_class, max_bytes_per_class
    )
    lines = Lines(sample.texts)
    feature_chunks = (
        Lines(chunk["text"]).features()
        for chunk in split_batches([pa.record_batch({"text": sample.texts})])
    )
    features = np.concatenate([np.zeros((0, len(FEATURES))), *feature_chunks])
    line_labels = np.where(
        _is_among_longest(lines, labelled_fraction),
        sample.positive[lines.row],
        UNKNOWN_LABEL,
    )
    return fit(
        features, Chains(lines.row), line_labels, sample.importance[lines.row], penalty
    )


def predict_line_quality(text: ColumnLike, model: ChainModel) -> Column:
    """Return a struct of the text's ``score`` (0 to 1) and ``lines`` (0-based ``line_no``, ``n_chars``, ``p_good``).

    Texts are never truncated. Blank lines are skipped, so a null or blank text has no lines and scores 0.
    """

    @partial(F.arrow_udf, returnType=_QUALITY_SCHEMA)
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [_score_lines(Lines(chunk["text"]), model) for chunk in chunks]
            )

    return score_texts(F.make_valid_utf8(null_to_empty(text)))


def score_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``lines`` per row, including null and duplicate ids. Does not shuffle."""
    return docs.select(
        "doc_id", predict_line_quality("text", model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality_docs(
    docs: DataFrame, model: ChainModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(predict_line_quality("text", model)["score"] >= threshold)


def remove_low_quality_lines(
    docs: DataFrame, model: ChainModel, threshold: float = 0.5
) -> DataFrame:
    """Remove lines with ``p_good`` below ``threshold`` from ``text``, preserving all rows and columns.

    This recovers the article from an otherwise low-quality page. Other lines, including blank ones, are unchanged.
    A null text stays null, and a text with only bad lines becomes empty.
    """

    def join_kept_lines(doc: Column) -> Column:
        kept_line_nos = F.array_except(
            F.transform(doc["lines"], lambda _, line_no: line_no), doc["bad"]
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: doc["lines"][line_no]), "\n"
        )

    bad_line_nos = F.filter(
        predict_line_quality("text", model)["lines"],
        lambda line: line["p_good"] < threshold,
    )["line_no"]
    annotated_doc = F.struct(
        F.split("text", "\n").alias("lines"),
        bad_line_nos.cast("array<int>").alias("bad"),
    )
    return docs.withColumn("text", bind(annotated_doc, join_kept_lines))


def _is_among_longest(lines: Lines, fraction: float) -> np.ndarray:
    order = np.lexsort((-lines.length, lines.row))
    doc_lengths = np.bincount(lines.row, lines.length, lines.n_rows)
    chars_in_longer_lines = np.empty(len(order))
    chars_in_longer_lines[order] = (
        lengths_to_offsets(lines.length[order])[:-1]
        - lengths_to_offsets(doc_lengths)[lines.row]
    )
    return chars_in_longer_lines < fraction * doc_lengths[lines.row]


def _score_lines(lines: Lines, model: ChainModel) -> pa.Array:
    p_good = model.marginals(lines.features(), Chains(lines.row))
    n_good_chars, n_chars = (
        np.bincount(lines.row, weights, lines.n_rows)
        for weights in (p_good * lines.length, lines.length)
    )
    line_scores = pa.record_batch(
        {"line_no": lines.number, "n_chars": lines.length, "p_good": p_good}
    ).to_struct_array()
    lines_by_doc = to_list_array(
        line_scores, np.searchsorted(lines.row, np.arange(lines.n_rows + 1))
    )
    return pa.record_batch(
        {"score": n_good_chars / np.maximum(n_chars, 1), "lines": lines_by_doc}
    ).to_struct_array()
