"""Line-by-line parsing of CSV documents stored in a column, using each document's own header.

Spark's CSV reader expects a common header across files, reports no line numbers and silently repairs
malformed quoting. Downloads require per-file headers, line numbers and detection of malformed quoting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.text import trim
from aidloom.operators.sizing import spread
from aidloom.sources.csv_dialect import DEFAULT_DIALECT
from aidloom.sources.headers import cell_at, header_positions

LINES_PER_BLOCK = 2000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_csv_lines(
    files: DataFrame, column_headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the documents in ``files`` (``file_path``, ``body``) into one row per non-blank data line.

    The output columns are ``file_path``, ``line_no`` (the header is line 1), ``line``, ``header`` (parsed values),
    ``fields`` (raw; see ``Dialect.value``) and ``well_formed``, which is false if the quoting is malformed
    or the field count differs from the header's. ``column_headers`` maps additional output columns to
    header names; each column takes its value from the leftmost matching field.
    """
    header_line = F.col("header_line")
    blocks = _split_into_line_blocks(files).withColumn(
        "header", DEFAULT_DIALECT.split(header_line)
    )
    blocks = blocks.withColumn(
        "header",
        F.when(
            DEFAULT_DIALECT.covers("header", header_line),
            DEFAULT_DIALECT.values("header"),
        ),
    )
    if column_headers:
        blocks = blocks.withColumn(
            "positions", header_positions("header", column_headers)
        )
    lines = (
        blocks.select("*", F.posexplode("block").alias("offset", "line"))
        .withColumn(
            "line_no",
            F.col("block_no").cast("bigint") * LINES_PER_BLOCK + F.col("offset") + 1,
        )
        .filter((F.col("line_no") > 1) & (trim("line") != ""))
        # Use a generator so the split is evaluated once; a projection would be re-evaluated in downstream filters.
        .withColumn("fields", F.explode(F.array(DEFAULT_DIALECT.split(F.col("line")))))
    )
    field_count_matches = F.col("header").isNotNull() & (
        F.size("fields") == F.size("header")
    )
    values = [
        DEFAULT_DIALECT.value(cell_at("fields", F.col("positions")[name])).alias(name)
        for name in column_headers or ()
    ]
    well_formed = (
        field_count_matches & DEFAULT_DIALECT.covers("fields", F.col("line"))
    ).alias("well_formed")
    return lines.select(
        "file_path", "line_no", "line", "header", "fields", well_formed, *values
    )


def parse_csv_headers(files: DataFrame) -> DataFrame:
    """Parse the ``header`` of each document with a non-null body, including those with no data lines."""
    header = DEFAULT_DIALECT.values(DEFAULT_DIALECT.split(_header_line()))
    return files.filter(F.col("body").isNotNull()).select(
        "file_path", header.alias("header")
    )


def unpivot_csv_lines(lines: DataFrame) -> DataFrame:
    """Unpivot well-formed rows from ``parse_csv_lines`` into ``file_path``, ``line_no``, ``title`` and ``text``.

    Duplicate header names resolve to the leftmost column. Columns with blank header names are dropped.
    """
    exploded = lines.filter("well_formed").select(
        "*", F.posexplode("header").alias("position", "title")
    )
    deduplicated = exploded.filter(
        F.array_position("header", F.col("title")) == F.col("position") + 1
    )
    return deduplicated.select(
        "file_path",
        "line_no",
        "title",
        DEFAULT_DIALECT.value(F.get("fields", "position")).alias("text"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the path, line number and text of malformed lines to quarantine."""
    text = F.regexp_replace("line", r"\r\z", "").alias("line")
    return lines.filter(~F.col("well_formed")).select("file_path", "line_no", text)


def count_data_lines(files: DataFrame) -> int:
    """Count non-blank lines after the headers without parsing them, to reconcile ingested row counts."""
    line_count = F.regexp_count("body", F.lit(r"\n[ \t\r]*+[^\n]"))
    return files.agg(F.sum(line_count)).first()[0] or 0


def _split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Split documents into blocks of lines so that large documents can be processed in parallel."""
    file_lines = files.select(
        "file_path",
        _header_line().alias("header_line"),
        F.split("body", "\n").alias("lines"),
    )
    starts = F.sequence(F.lit(1), F.array_size("lines"), F.lit(LINES_PER_BLOCK))
    blocks = F.transform(starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK))
    numbered_blocks = file_lines.select(
        "file_path", "header_line", F.posexplode(blocks).alias("block_no", "block")
    )
    return spread(numbered_blocks, "file_path", "block_no")


def _header_line() -> Column:
    return F.regexp_replace(
        F.substring_index("body", "\n", 1), rf"\A{_BYTE_ORDER_MARK}", ""
    )
