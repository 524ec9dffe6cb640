"""Tests for CSV input splits, union by column name and type inference. Data is synthetic, some malformed."""

import csv
import gzip
import io
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from aidloom.operators.guessing import infer_types
from aidloom.sources.csv_dialect import DEFAULT_DIALECT, Dialect
from aidloom.sources.csv_files import (
    read_csv_records,
    malformed_records,
    read_csv,
    select_valid_records,
)
from aidloom.sources.csv_splits import (
    _read_lines_with_counts,
    split_records,
    find_size_mismatches,
)
from aidloom.sources.tables import inline_table
from tests.support import assert_rows, physical_plan, write_files

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def reference_records(text):
    """Yield ``(record_no, line_no, byte_offset, n_bytes, text, fault)`` from a sequential scan of the bytes."""
    data, boundaries = text.encode(), [0]
    boundaries += [
        offset + 1
        for offset, byte in enumerate(data)
        if byte == 10 and data.count(b'"', 0, offset) % 2 == 0
    ]
    for record_no, (start, end) in enumerate(
        zip(boundaries, [*boundaries[1:], len(data)])
    ):
        if record := data[start:end].decode().removeprefix(BOM):
            fault = "unclosed" if record.count('"') % 2 else None
            yield record_no, data.count(
                b"\n", 0, start
            ) + 1, start, end - start, record.removesuffix("\n"), fault


@pytest.mark.parametrize("size", [199, 1 << 20])
def test_records_match_sequential_scan_regardless_of_split_boundaries(
    spark, tmp_path, split_bytes, size
):
    split_bytes(size)
    rng = random.Random(size)
    random_texts = [
        "".join(rng.choices('aé😀,\r\n"', [8, 2, 1, 2, 1, 5, quote_weight], k=600))
        for quote_weight in (0.1, 1, 1, 6)
    ]
    edge_cases = [
        f"{BOM}a\nb",
        f'{BOM}"a\n"\n',
        "\n\n",
        "",
        BOM,
        f'a\n"{"x" * 200}\n{"y" * 200}"\nb',
        '"',
    ]
    files = {f"{i}.csv": text for i, text in enumerate(random_texts + edge_cases)}
    records = split_records(spark, write_files(tmp_path, files))
    expected = [
        (name, *record)
        for name, text in files.items()
        for record in reference_records(text)
    ]
    assert_rows(
        records.withColumn("file", F.substring_index("file", "/", -1)).drop("is_first"),
        expected,
    )
    assert find_size_mismatches(records, str(tmp_path)).isEmpty()


def test_single_file_with_multiline_records_is_read_in_parallel(
    spark, tmp_path, split_bytes
):
    split_bytes(2000)
    rng, buffer = random.Random(0), io.StringIO()
    rows = [
        (i, "<" + "".join(rng.choices('ab\n\r",\\\x0c', k=rng.randrange(40))) + ">")
        for i in range(1500)
    ]
    csv.writer(buffer).writerows([("no", "text"), *rows])
    folder = write_files(tmp_path, {"one.csv": buffer.getvalue()})
    assert (
        _read_lines_with_counts(spark, folder, DEFAULT_DIALECT)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 20
    )
    assert_rows(read_csv(spark, folder), rows)


def test_oversized_records_are_returned_in_chunks(spark, tmp_path, split_bytes):
    split_bytes(700)
    filler = "".join(f"line {i}\n" for i in range(400))
    texts = {"oversized": f'"{filler}"', "unclosed": f'"{filler}end'}
    folder = write_files(
        tmp_path, {"a.csv": 'a\n{oversized}\n"small\none"\n{unclosed}'.format(**texts)}
    )
    records = split_records(spark, folder, max_record_bytes=300)
    rows = records.orderBy("line_no").collect()
    assert (
        max(row.n_bytes for row in rows) < 320
        and find_size_mismatches(records, folder).isEmpty()
    )
    for i, (fault, text) in enumerate(
        [(None, "a"), ("oversized", None), (None, '"small\none"'), ("unclosed", None)]
    ):
        chunks = [row for row in rows if row.record_no == i]
        assert (
            {row.fault for row in chunks},
            "\n".join(row.text for row in chunks),
        ) == ({fault}, text or texts[fault])


def test_malformed_quoting_and_headers_are_reported(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": 'x,y\n1,5" pipe\n2,ok\n3,"cut\n4,ok\n', "b.csv": 'x,"y\n5,lost\n'},
    )
    misquoted = [("a", 2, "misquoted"), ("a", 4, "misquoted"), ("b", 1, "misquoted")]
    for multiline, valid_values, expected_errors in [
        (False, ["2", "4"], [*misquoted, ("b", 2, "headless")]),
        (True, ["4"], [("a", 2, "misquoted"), ("b", 1, "unclosed")]),
    ]:
        records = read_csv_records(spark, folder, dialect=Dialect(multiline=multiline))
        assert_rows(select_valid_records(records).select("x"), zip(valid_values))
        assert_rows(
            [
                (Path(row.file).stem, *row[1:3])
                for row in malformed_records(records).collect()
            ],
            expected_errors,
        )


def test_header_filter_is_pushed_down_and_single_line_records_are_not_shuffled(
    spark, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", "5000")
    write_files(tmp_path, {"plain.csv": 'a\n"1"\n', "multiline.csv": 'a\n"1\n2"\n'})
    header_plan = physical_plan(
        split_records(spark, f"{tmp_path}/multiline.csv").filter("is_first")
    )
    assert "EqualTo(split_start,0)" in header_plan
    assert "hashpartitioning" not in header_plan + physical_plan(
        split_records(spark, f"{tmp_path}/plain.csv")
    )


def test_infers_first_type_matching_all_column_values(spark):
    cases = {
        "boolean": [("TRUE", "fAlse"), (None, None)],
        "bigint": [("+007", str(-(2**63))), ("1", "0")],
        "double": [("1", str(2**63)), ("1.0", None), ("1e3", "-2E-2")],
        "date": [("2024-02-29", "0001-01-01")],
        "string": [
            ("true", "1"),
            ("2023-02-29", None),
            ("2020-1-1", None),
            ("2020", "2020-01-01"),
            ("t", "f"),
        ],
    }
    cases["string"] += [
        (text, "1")
        for text in ("NaN", "Infinity", ".5", "5.", "1d", "0x1", "١", "1 000")
    ]
    columns = [
        (dtype, values) for dtype, examples in cases.items() for values in examples
    ]
    schema = ", ".join(f"`c.{i}` string" for i in range(len(columns)))
    df = inline_table(spark, list(zip(*(values for _, values in columns))), schema)
    assert list(infer_types(df, df.columns).values()) == [dtype for dtype, _ in columns]
