"""Size-limited stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidloom.functions.draws import uniform
from aidloom.llm.documents import ROW_KEY, select_keyed_texts
from aidloom.llm.steps import corpus_settings, shuffle_join
from aidloom.sources.tables import inline_table
from aidloom.storage.scratch import materialize, scratch_scope


class Sample(NamedTuple):
    """Untruncated texts, their binary labels, and importance weights that restore the true class proportions."""

    texts: pa.Array
    positive: np.ndarray
    importance: np.ndarray


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int, max_bytes: int
) -> Sample:
    """Draw a seeded stratified sample of at most ``max_docs`` documents and ``max_bytes`` bytes per class.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Null labels and ids are ignored, an id
    with conflicting labels is treated as positive, and identical texts are deduplicated.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    valid_labels = labels.filter(F.col(label_col).isNotNull()).select(
        "doc_id", (F.col(label_col).cast("int") > 0).alias("positive")
    )
    sizes = texts.select("doc_id", *ROW_KEY, F.octet_length("text").alias("n_bytes"))
    with corpus_settings(spark), scratch_scope(spark):
        labelled_df = shuffle_join(
            sizes.filter(F.col("n_bytes") <= max_bytes),
            valid_labels.distinct(),
            "doc_id",
        )
        grouped_by_text = labelled_df.groupBy("text_key", "n_bytes")
        deduped_df = grouped_by_text.agg(
            F.min("doc_key").alias("doc_key"), F.max("positive").alias("positive")
        )
        examples, sampled_keys = materialize(deduped_df), []
        for is_positive, n_examples in examples.groupBy("positive").count().collect():
            candidates = (
                examples.filter(F.col("positive") == is_positive)
                .orderBy(uniform(0, "text_key"))
                .take(max_docs)
            )
            n_sampled = sum(
                total_bytes <= max_bytes
                for total_bytes in accumulate(row.n_bytes for row in candidates)
            )
            sampled_keys += [
                (row.doc_key, row.text_key, is_positive, n_examples / n_sampled)
                for row in candidates[:n_sampled]
            ]
        keys_df = inline_table(
            spark,
            sampled_keys,
            "doc_key long, text_key long, positive boolean, importance double",
        )
        sample_df = texts.join(F.broadcast(keys_df), list(ROW_KEY)).withColumn(
            "text", F.make_valid_utf8("text")
        )
        sample_table = sample_df.distinct().toArrow().sort_by("text_key")
    weights = sample_table["importance"].to_numpy()
    relative_weights = weights / weights.min(initial=np.inf)
    return Sample(
        sample_table["text"].combine_chunks(),
        sample_table["positive"].to_numpy(),
        relative_weights,
    )
