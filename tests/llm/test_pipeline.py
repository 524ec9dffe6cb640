"""Tests for the corpus pipeline, both end to end and per stage against brute-force references."""

from collections import Counter
from itertools import pairwise

import corpus_pipeline
from aidloom.sources.tables import source_path
from aidloom.storage.scratch import materialize
from tests.llm.corpus import make_edge_case_rows, sample, table, words
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_near_dedup import reference_clusters
from tests.llm.test_token_files import reference_digests
from tests.support import assert_rows, data_dir


def run_stages_separately(spark, docs, input_dir):
    """Return the ``(doc_id, text)`` rows after each intermediate stage, followed by the final stage's output."""
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    columns, stage_outputs = docs.columns, []
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, input_dir))
        assert docs.columns == columns
        stage_outputs.append(
            [tuple(row) for row in docs.select("doc_id", "text").collect()]
        )
    return *stage_outputs, final_stage(spark, docs, input_dir).collect()


def test_each_stage_processes_previous_stage_output(spark):
    input_dir = data_dir("sf0.01")
    docs = spark.read.parquet(source_path(input_dir, "documents"))
    non_toxic, deduped, decontaminated, mixed, token_digests = run_stages_separately(
        spark, docs, input_dir
    )

    labels = dict(sample("labels", "doc_id", "toxic"))
    counts_before = Counter(labels.values())
    counts_after = Counter(labels.get(doc_id) for doc_id, _ in non_toxic)
    assert (
        counts_after[0] >= 0.98 * counts_before[0]
        and counts_after[1] <= 0.2 * counts_before[1]
    )
    assert_rows(
        deduped,
        [
            row
            for row, ref in zip(non_toxic, reference_clusters(non_toxic, 5))
            if ref[-1]
        ],
    )
    overlaps = reference_overlap(deduped, sample("benchmark", "item_id", "text"))
    assert_rows(
        decontaminated,
        [row for row, overlap in zip(deduped, overlaps) if not overlap[-1]],
    )
    assert len(non_toxic) > len(deduped) > len(decontaminated) > len(
        set(mixed)
    ) and set(mixed) < set(decontaminated)
    assert 1 < max(Counter(mixed).values()) <= 3
    n_clean_words, n_mixed_words = (
        sum(len(words(text)) for _, text in rows) for rows in (decontaminated, mixed)
    )
    assert 0.99 * n_clean_words < n_mixed_words < 1.1 * n_clean_words
    text_by_doc = dict(mixed)
    written = [
        (row.doc_id, text_by_doc[row.doc_id])
        for row in sorted(token_digests, key=lambda row: row.start)
    ]
    assert_rows(written, mixed)
    assert_rows(token_digests, reference_digests(written))
    assert all(previous != current for previous, current in pairwise(written))
    assert_rows(corpus_pipeline.run(spark, input_dir), token_digests)


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = table(
        spark, [(*row, None, None, None) for row in make_edge_case_rows()], schema
    )
    *_, mixed, token_digests = run_stages_separately(spark, docs, data_dir("sf0.001"))
    assert set(mixed) == {
        row for row in make_edge_case_rows() if words(row[1])
    } and len(token_digests) == len(mixed)
    assert run_stages_separately(spark, docs.limit(0), data_dir("sf0.001")) == ([],) * 5
