"""Tests for separators, encodings and bare quotes against Python's csv module. Data is synthetic, some malformed."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aidloom import cli
from aidloom.sources.csv_dialect import Dialect
from aidloom.sources.csv_files import (
    read_csv_records,
    malformed_records,
    read_csv,
    select_valid_records,
)
from aidloom.sources.csv_splits import split_records, find_size_mismatches
from aidloom.storage.results import read_result
from tests.support import assert_rows, write_files


def stdlib_csv_records(text, separator):
    """Yield ``(record_no, line_no, text)`` for each record, using ``csv.reader`` to find record boundaries."""
    lines = text.splitlines(keepends=True)
    reader = csv.reader(lines, delimiter=separator, skipinitialspace=True)
    start = 0
    for record_no, _ in enumerate(reader):
        yield record_no, start + 1, "".join(
            lines[start : reader.line_num]
        ).removesuffix("\n")
        start = reader.line_num


@pytest.mark.parametrize(
    ("separator", "size", "batch_rows"), [(",", 97, 10_000), ("\t", 1 << 20, 7)]
)
def test_records_with_bare_quotes_match_stdlib_reader(
    spark, tmp_path, configure, split_bytes, separator, size, batch_rows
):
    split_bytes(size)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(size)
    weight_sets = [
        [8, 1, 1, 3, 5, quote_weight] for quote_weight in (0.2, 0.5, 1, 3, 9)
    ]
    texts = [
        "".join(rng.choices(f'aé {separator}\n"', weights, k=700))
        for weights in weight_sets
    ]
    # A line with a lone quote toggles the quoting state, so parsing these splits depends on the preceding ones.
    texts.append("".join(rng.choices(['"\n', "filler\n"], [1, 12], k=150)))
    files = {f"{i}.csv": text for i, text in enumerate(texts)}
    records = split_records(
        spark, write_files(tmp_path, files), Dialect(separator, bare_quotes=True)
    )
    expected = [
        (name, *record)
        for name, text in files.items()
        for record in stdlib_csv_records(text, separator)
    ]
    assert_rows(
        records.select(
            F.substring_index("file", "/", -1), "record_no", "line_no", "text"
        ),
        expected,
    )
    assert find_size_mismatches(records, str(tmp_path)).isEmpty()


def test_bare_quotes_are_literal_and_malformed_field_invalidates_only_its_record(
    spark, tmp_path
):
    lines = [
        "no,item",
        '1,5" pipe',
        '2,"two\nlines"',
        '3,say ""a""',
        '4,"shut"early',
        '5, "a ""b"""',
        '6,"cut',
        "7,x",
    ]
    folder = write_files(tmp_path, {"a.csv": "\n".join(lines)})
    records = read_csv_records(spark, folder, dialect=Dialect(bare_quotes=True))
    assert_rows(
        select_valid_records(records),
        [("1", '5" pipe'), ("2", "two\nlines"), ("3", 'say ""a""'), ("5", 'a "b"')],
    )
    assert_rows(
        malformed_records(records).select("line_no", "reason"),
        [(6, "misquoted"), (8, "unclosed")],
    )


@pytest.mark.parametrize(
    ("separator", "encoding"), [(";", "cp1252"), ("\t", "utf-8"), ("|", "iso8859-15")]
)
def test_stdlib_writer_output_round_trips(
    spark, tmp_path, split_bytes, separator, encoding
):
    split_bytes(1500)
    rng, buffer = random.Random(0), io.StringIO()
    rows = [
        (i, "<" + "".join(rng.choices('aé€š\n",;|\t', k=rng.randrange(9))) + ">", None)
        for i in range(400)
    ]
    rows.append((None, None, None))
    csv.writer(buffer, delimiter=separator).writerows([("no", "coût", "empty"), *rows])
    Path(tmp_path, "a.csv").write_bytes(buffer.getvalue().encode(encoding))
    df = read_csv(spark, str(tmp_path), dialect=Dialect(separator, encoding))
    assert df.columns == ["no", "coût", "empty"]
    assert_rows(df, rows)


def test_cli_accepts_dialect_options(spark, tmp_path):
    Path(tmp_path, "a.tsv").write_bytes(
        'item\tprice\n5" Röhre\t1.5\nNA\t..\n'.encode("cp1252")
    )
    options = [
        "--separator",
        "tab",
        "--encoding",
        "cp1252",
        "--bare-quotes",
        "--missing",
        "..",
    ]
    cli.main(
        ["stack", "items", f"{tmp_path}/a.tsv", "--out", f"{tmp_path}/out", *options]
    )
    assert_rows(
        select_valid_records(read_result(spark, tmp_path / "out", "items")),
        [('5" Röhre', 1.5), ("NA", None)],
    )


@pytest.mark.parametrize(
    "options",
    [{"separator": text} for text in ("", ";;", '"', "§")]
    + [{"encoding": "utf-16"}, {"encoding": "gbk"}],
)
def test_dialects_that_are_not_byte_splittable_are_rejected(options):
    with pytest.raises(ValueError):
        Dialect(**options)
