"""Tests that token files round-trip the exact IDs produced by the tokenizer."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from aidloom.llm import queries
from aidloom.llm.token_files import (
    Placement,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import make_edge_case_rows, random_text, sample, table
from tests.support import assert_rows, data_dir


def tokenizer_file(tokenizer_name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)


def tokenize_rows(rows, tokenizer_name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]


def reference_digests(rows):
    """Yield the expected ``(doc_id, start, n_tokens, ids_crc32)`` for rows written in the given order."""
    start = 0
    for doc_id, token_ids in tokenize_rows(rows):
        yield doc_id, start, len(token_ids), zlib.crc32(
            np.array(token_ids, "<u4").tobytes()
        )
        start += len(token_ids)


def bytes_to_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip(spark, tmp_path, name):
    rows = (
        make_edge_case_rows()
        + [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(60, 0, -1)]
        + [(0, "a <|endoftext|> b")]
    )
    write_token_files(table(spark, rows), str(tmp_path), tokenizer_file(name), end_id=2)
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert_rows(
        [(row.doc_id, bytes_to_token_ids(row.ids)) for row in actual],
        tokenize_rows(rows, name),
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]

    stream = bytes_to_token_ids(b"".join(row.ids for row in actual))
    chunks = (
        read_token_range(spark, str(tmp_path), 131, len(stream) - 99)
        .orderBy("start")
        .collect()
    )
    assert (
        len(chunks) > 1
        and bytes_to_token_ids(b"".join(chunk.ids for chunk in chunks))
        == stream[131:-99]
    )


def test_multi_segment_shards_preserve_offsets(spark, tmp_path):
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "repeat(' the end.', int(300000 + id)) AS text"
    )
    write_token_files(docs, str(tmp_path), tokenizer_file(), end_id=2)
    actual = read_token_files(spark, str(tmp_path)).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids)"
    )
    ((_, phrase_ids),), start, expected = tokenize_rows([(0, " the end.")]), 0, []
    for doc_id in range(40):
        token_ids = np.append(np.tile(phrase_ids[:-1], 300_000 + doc_id), 2).astype(
            "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_rows(actual, expected)


def read_shard_token_ids(spark, output_dir):
    """Return the document IDs in each shard, in write order."""
    doc_ids_by_shard = defaultdict(list)
    for segment in (
        spark.read.parquet(f"{output_dir}/segments")
        .orderBy("shard", "offset")
        .drop("blocks")
        .collect()
    ):
        doc_ids_by_shard[segment.shard] += segment.doc_ids
    return doc_ids_by_shard


def test_shards_are_balanced_by_bytes_when_long_documents_are_adjacent(spark, tmp_path):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat(' the', IF(id BETWEEN 500 AND 599, 2500, 3)) AS text"
    )
    write_token_files(
        docs, str(tmp_path), tokenizer_file(), end_id=2, shard_bytes=50_000
    )
    shards = read_shard_token_ids(spark, tmp_path).values()
    assert sum(shards, []) == list(range(4000))
    assert (
        max(
            sum(10_000 if 500 <= doc_id < 600 else 12 for doc_id in shard)
            for shard in shards
        )
        < 62_000 + 10_000
    )


def test_explicit_placement_controls_shard_and_order(spark, tmp_path):
    rows = [
        (1, "a", 3, 0.5),
        (2, "b", 3, 0.25),
        (3, "c", 0, 9.0),
        (1, "a", 0, 1.0),
        (4, None, None, None),
    ]
    docs = table(spark, rows, "doc_id long, text string, part int, turn double")
    write_token_files(
        docs,
        str(tmp_path),
        tokenizer_file(),
        end_id=2,
        place=Placement("part", "turn", 5),
    )
    assert read_shard_token_ids(spark, tmp_path) == {0: [4, 1, 3], 3: [2, 1]}
    assert [
        row.doc_id
        for row in read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    ] == [4, 1, 3, 2, 1]


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), tokenizer_file(), end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            table(spark, [(1, "a")]), str(tmp_path), tokenizer_file(), end_id=2
        )


def test_query_matches_reference_on_sample_data(spark):
    expected = reference_digests(
        sorted(sample("documents", "doc_id", "text", scale="sf0.001"))
    )
    assert_rows(queries.token_stream(spark, data_dir("sf0.001")), expected)
