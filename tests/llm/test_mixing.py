"""Tests for source mixing against sequential apportionment and hand-computed targets."""

import random
from collections import Counter

import pytest

from aidloom.functions.draws import uniform
from aidloom.llm import queries
from aidloom.llm.mixing import (
    apportion,
    assign_mix_order,
    select_mixed_documents,
    weight_by_source_name,
    plan_mix,
    weight_round_robin,
)
from aidloom.sources.tables import inline_table
from tests.llm.corpus import (
    make_edge_case_rows,
    random_text,
    has_no_python_udfs,
    sample,
    table,
    words,
)
from tests.support import assert_rows, data_dir

DOCS_SCHEMA = "doc_id long, text string, source string"


def sum_by_key(rows, key_field, value_field):
    totals = Counter()
    for row in rows:
        totals[row[key_field]] += row[value_field]
    return totals


@pytest.mark.parametrize(
    "votes",
    [
        [1, 1, 1],
        [53, 24, 23, 0],
        [random.Random(seed).random() ** 4 for seed in range(30)],
    ],
)
def test_quotas_match_sequential_apportionment(spark, votes):
    shares = [vote / sum(votes) for vote in votes]
    allocated = [0] * len(votes)
    expected = Counter()
    for block in range(100):
        next_source = max(
            range(len(votes)),
            key=lambda source: shares[source] / (2 * allocated[source] + 1),
        )
        allocated[next_source] += 1
        expected[block // 7, next_source] += 1
    sources = inline_table(
        spark, list(enumerate(shares)), "source_no long, share double"
    )
    quotas = apportion(sources, len(votes), 100, 7).select(
        "shard", "source_no", "n_blocks"
    )
    assert_rows(quotas, [(*key, n_blocks) for key, n_blocks in expected.items()])


def test_capped_source_excess_is_redistributed_and_spans_fill_quotas(spark):
    doc_counts = {"B": 300, "a": 100, "é": 10, None: 90}
    sources = [source for source, n_docs in doc_counts.items() for _ in range(n_docs)]
    docs = table(
        spark,
        [
            (doc_id, random_text(doc_id, 20), source)
            for doc_id, source in enumerate(sources)
        ],
        DOCS_SCHEMA,
    )
    mix = plan_mix(docs, weight_round_robin([1, 2, 3]), block_words=50, shard_words=900)
    rows = mix.documents.collect()
    spans = mix.spans.collect()
    # Of 10,000 words, the third source is capped at 600; the others split the remaining 9,400 in a 1:2:1 ratio.
    targets = {"B": 2350, "a": 4700, "é": 600, None: 2350}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sum_by_key(rows, "source", "taken") == targets
    assert max(row.taken for row in rows) == 60
    assert sum_by_key(spans, "doc_id", "n_words") == +sum_by_key(
        rows, "doc_id", "taken"
    )
    blocks_per_shard = sum_by_key(mix.quotas.collect(), "shard", "n_blocks")
    assert [blocks_per_shard[shard] for shard in range(12)] == [18] * 11 + [2]
    assert sum_by_key(spans, "shard", "n_words") == {
        shard: n * 50 for shard, n in blocks_per_shard.items()
    }
    assert has_no_python_udfs(mix.documents)

    repartitioned_mix = plan_mix(
        docs.repartition(5),
        weight_round_robin([1, 2, 3]),
        block_words=50,
        shard_words=900,
    )
    assert_rows(repartitioned_mix.documents, rows)
    reseeded_rows = plan_mix(
        docs, weight_round_robin([1, 2, 3]), seed=1
    ).documents.collect()
    assert sum_by_key(reseeded_rows, "doc_id", "taken") != sum_by_key(
        rows, "doc_id", "taken"
    )


def reference_block_packing(mix, block_words, blocks_per_shard):
    """Return word counts per ``(shard, doc_id, epoch)`` by allocating and filling blocks sequentially."""
    ordered_rows = mix.documents.orderBy(uniform(0, "doc_key", "text_key")).collect()
    blocks = {}
    for source, target in sorted({(row.source, row.target) for row in ordered_rows}):
        source_rows = [row for row in ordered_rows if row.source == source]
        stream = [
            (row.doc_id, epoch)
            for epoch in range(3)
            for row in source_rows
            for _ in range(row.size)
        ][: round(target)]
        blocks[source] = [
            stream[start : start + block_words]
            for start in range(0, len(stream), block_words)
        ]
    allocated = Counter()
    word_counts = Counter()
    total_blocks = sum(map(len, blocks.values()))
    for block_index in range(total_blocks):
        source = max(
            blocks,
            key=lambda name: len(blocks[name])
            / total_blocks
            / (2 * allocated[name] + 1),
        )
        word_counts.update(
            (block_index // blocks_per_shard, *doc_epoch)
            for doc_epoch in blocks[source][allocated[source]]
        )
        allocated[source] += 1
    return word_counts


@pytest.fixture(scope="module")
def uneven(spark):
    """Return documents from four skewed sources (one tiny) and their mix, with 64-word blocks and 10-block shards."""
    rng = random.Random(3)
    rows = [
        (doc_id, random_text(doc_id, rng.randint(1, 30)), rng.choice("aaaaaabbc"))
        for doc_id in range(400)
    ]
    docs = table(spark, [*rows, (400, "just three words", "tiny")], DOCS_SCHEMA)
    return docs, plan_mix(
        docs, weight_round_robin([1, 2, 3]), block_words=64, shard_words=640
    )


def test_packing_preserves_block_size_and_seeded_order_with_tiny_source(uneven):
    _, mix = uneven
    expected_spans = [
        (*key, n_words) for key, n_words in reference_block_packing(mix, 64, 10).items()
    ]
    assert_rows(mix.spans.select("shard", "doc_id", "epoch", "n_words"), expected_spans)
    rows = mix.documents.collect()
    assert +sum_by_key(rows, "doc_id", "taken") == sum_by_key(expected_spans, 1, 3)
    assert sum_by_key(rows, "source", "taken") == pytest.approx(
        {row.source: row.target for row in rows}, abs=0.5
    )


def test_document_order_matches_mix_plan(uneven):
    docs, mix = uneven
    ranked_df, n_shards = assign_mix_order(select_mixed_documents(docs, mix), 64, 640)
    ordered_rows = ranked_df.orderBy("shard", "rank").collect()
    assert ordered_rows[-1].shard == n_shards - 1 > 5
    planned_words, actual_words = Counter(), Counter()
    for span in mix.spans.collect():
        planned_words[span.shard, span.source] += span.n_words
    for row, shard, _ in ordered_rows:
        actual_words[shard, row.source] += len(words(row.text))
    assert all(
        abs(planned_words[key] - actual_words[key]) < 30
        for key in planned_words | actual_words
    )
    upsampled_ids = [row.doc_id for row, *_ in ordered_rows if row.source == "c"]
    assert upsampled_ids == 3 * upsampled_ids[: len(set(upsampled_ids))]


def test_edge_case_rows_are_upsampled_without_truncation(spark):
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (1, random_text(1, 200_000), "unwanted"),
        (2, None, "empty"),
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    mix = plan_mix(docs, weight_by_source_name({None: 1, "empty": 5}), max_epochs=2)
    sizes = [(doc_id, len(words(text)), source) for doc_id, text, source in rows]
    expected = [
        (doc_id, size, 0 if source else 2 * size) for doc_id, size, source in sizes
    ]
    assert_rows(mix.documents.select("doc_id", "size", "taken"), expected)
    mixed_df = select_mixed_documents(docs, mix)
    assert mixed_df.columns == docs.columns
    assert_rows(
        mixed_df.select("doc_id", "text"),
        2 * [row for row in make_edge_case_rows() if words(row[1])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_has_zero_targets(spark, rows):
    mix = plan_mix(table(spark, rows, DOCS_SCHEMA), weight_round_robin([1, 2, 3]))
    assert_rows(
        mix.documents.select("doc_id", "target", "taken"),
        [(row[0], 0.0, 0) for row in rows],
    )


def test_query_meets_targets_on_sample_data(spark):
    source_by_doc = dict(sample("documents", "doc_id", "source"))
    actual = queries.source_mix(spark, data_dir("sf0.01")).collect()
    rows = [row.asDict() | {"source": source_by_doc[row.doc_id]} for row in actual]
    weights = {
        source: 1 + index % 3
        for index, source in enumerate(sorted(set(source_by_doc.values())))
    }
    words_per_weight = sum(
        len(words(text)) for (text,) in sample("documents", "text")
    ) / sum(weights.values())
    targets = {source: weight * words_per_weight for source, weight in weights.items()}
    assert len(rows) == len(source_by_doc)
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert sum_by_key(rows, "source", "taken") == pytest.approx(targets, abs=0.5)
