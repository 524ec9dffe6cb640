"""Parallel record splitting for CSV files with multiline quoted fields.

A line feed ends a record unless it is inside a quoted field. A task that starts in the middle of a file does not
know the quote state, which is why Spark's built-in reader uses a single task for such a file. Here each task
scans its split for both possible initial states. The split's final quote state is then a function of its initial
state, and a prefix scan that composes these transition functions resolves the actual initial state of each split.
This determines the position and record number of every line. Only lines of multiline records are shuffled.

There are only four transition functions: a line or split preserves the state, toggles it, or resets it to true or
false. The state after any sequence of them is therefore the last reset value with all subsequent toggles applied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidloom.operators.joins import join_lookup
from aidloom.sources.csv_dialect import DEFAULT_DIALECT, Dialect
from aidloom.storage.scratch import materialize, materialize_and_measure

Paths = str | Sequence[str]

UNCLOSED, OVERSIZED = "unclosed", "oversized"
MAX_RECORD_BYTES = 64 << 20

_BYTE_ORDER_MARK_BYTES = 3
# File extensions that Spark decompresses on read.
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)\z"
# A split starts outside or inside quotes. For each case, track whether a line starts a record and whether it ends one.
_QUOTE_CASES = ("if_outside", "if_inside")
_QUOTE_STATE_TYPE = "struct<opens: boolean, closes: boolean, n_ended: long>"
_SCAN_STATE_SCHEMA = f"n_lines long, n_bytes long, if_outside {_QUOTE_STATE_TYPE}, if_inside {_QUOTE_STATE_TYPE}"


def split_records(
    spark: SparkSession,
    paths: Paths,
    dialect: Dialect = DEFAULT_DIALECT,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Split CSV files, or all files under the given directories, into records. Files are read once, eagerly.

    The output columns are ``file``, ``record_no`` (0-based), the record's starting ``line_no`` (1-based) and
    ``byte_offset``, ``n_bytes``, ``text`` (without the trailing line feed), ``is_first`` and ``fault``. The records
    cover each file with no gaps or overlaps; a byte order mark counts towards the first record. For compressed
    files, offsets refer to the decompressed content. The text is not yet decoded. Filtering on ``is_first``
    returns the headers without reading the other records.

    ``fault`` is ``unclosed`` from a record with an unterminated quote to the end of its file, ``oversized`` for any
    other multiline record larger than ``max_record_bytes``, and null otherwise. Records over that limit are not
    fully assembled. They are returned as several rows sharing a ``record_no``, each with its own position and text.
    """
    lines = materialize(_read_lines_with_counts(spark, paths, dialect))
    flag_aggs = {name: F.bool_or(name) for name in ("has_open_line", "has_open_header")}
    splits, metrics = materialize_and_measure(
        _compute_split_offsets(lines), **flag_aggs
    )
    positioned_lines = _assign_line_positions(
        join_lookup(lines, splits.drop(*flag_aggs), ["split"], "inner")
    )
    is_single_line = F.col("opens") & F.col("closes")
    single_line_df = (
        positioned_lines.filter(is_single_line)
        .drop("opens", "closes")
        .withColumn("fault", F.lit(None).cast("string"))
    )
    if not metrics["has_open_line"]:
        return single_line_df
    is_first = (F.col("record_no") == 0) & F.lit(metrics["has_open_header"])
    return single_line_df.unionByName(
        _assemble_records(
            positioned_lines.filter(~is_single_line), max_record_bytes
        ).withColumn("is_first", is_first)
    )


def find_size_mismatches(records: DataFrame, paths: Paths) -> DataFrame:
    """Return files whose ``records`` (``file``, ``byte_offset``, ``n_bytes``) do not sum to their listed ``length``.

    The file listing is independent of the record reader. It does not report decompressed sizes, so compressed
    files are only checked for gaps before the last record.
    """
    listing = records.sparkSession.read.format("binaryFile").load(
        _as_list(paths), recursiveFileLookup=True
    )
    file_lengths = listing.select(F.col("_metadata.file_path").alias("file"), "length")
    combined = records.select("file", "byte_offset", "n_bytes").unionByName(
        file_lengths, allowMissingColumns=True
    )
    sizes = combined.groupBy("file").agg(
        F.max("length").alias("length"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max(F.col("byte_offset") + F.col("n_bytes")).alias("end"),
    )
    # A file containing only a byte order mark has no lines.
    size_matches = F.coalesce("n_bytes", F.lit(_BYTE_ORDER_MARK_BYTES)).eqNullSafe(
        F.col("length")
    )
    return sizes.filter(
        ~(
            F.equal_null("n_bytes", "end")
            & (size_matches | F.col("file").rlike(_COMPRESSED))
        )
    )


def _read_lines_with_counts(
    spark: SparkSession, paths: Paths, dialect: Dialect
) -> DataFrame:
    lines = spark.read.text(_as_list(paths), lineSep="\n", recursiveFileLookup=True)
    file = F.col("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    text = F.col("value")
    annotated_lines = lines.select(
        file.alias("file"),
        F.when(~file.rlike(_COMPRESSED), F.col("_metadata.file_size")).alias(
            "file_size"
        ),
        split_start.alias("split_start"),
        F.xxhash64(file, split_start).alias("split"),
        text.alias("text"),
        (F.octet_length(text).cast("bigint") + 1).alias("own_bytes"),
        dialect.ends_quoted(text, starts_quoted=False).alias("leaves_open"),
        dialect.ends_quoted(text, starts_quoted=True).alias("keeps_open"),
    )
    scan_state = _running_scan_state("split", "own_bytes", "leaves_open", "keeps_open")
    return annotated_lines.withColumn("so_far", scan_state).drop("keeps_open")


def _running_scan_state(
    split_col: str, n_bytes_col: str, leaves_open_col: str, keeps_open_col: str
) -> Column:
    """Compute inclusive running line and byte counts per split, and each line's state for both ``_QUOTE_CASES``.

    This must directly follow the file scan, where a task receives each of its splits complete and in order. Only
    two numbers and two flags per line are sent to Python, not the text.
    """

    def compute_quote_states(
        from_outside: np.ndarray, from_inside: np.ndarray, starts_quoted: np.ndarray
    ) -> np.ndarray:
        """For each initial state, return whether a quote is open before the first line and after each line."""
        toggled = np.r_[False, np.logical_xor.accumulate(from_outside & ~from_inside)]
        last_reset = np.maximum.accumulate(
            np.arange(len(toggled)) * np.r_[True, from_outside == from_inside]
        )
        base_state = (np.r_[False, from_outside] ^ toggled)[last_reset]
        return np.where(last_reset > 0, base_state, starts_quoted[:, None]) ^ toggled

    @partial(F.arrow_udf, returnType=_SCAN_STATE_SCHEMA)
    def scan(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_split = None
        for batch in batches:
            (splits, sizes, *flags), chunks = (
                column.to_numpy(zero_copy_only=False) for column in batch
            ), []
            for start, end in pairwise(
                [0, *np.flatnonzero(splits[1:] != splits[:-1]) + 1, len(splits)]
            ):
                if splits[start] != current_split:
                    current_split = splits[start]
                    prev_totals = np.zeros((4, 1), np.int64)
                    is_quoted = np.array([False, True])
                quoted = compute_quote_states(
                    *(flag[start:end] for flag in flags), is_quoted
                )
                counts = np.vstack(
                    (np.ones(end - start, np.int64), sizes[start:end], ~quoted[:, 1:])
                )
                totals = prev_totals + counts.cumsum(axis=1)
                case_states = (
                    pa.StructArray.from_arrays(
                        [~in_quotes[:-1], ~in_quotes[1:], n_ended],
                        ["opens", "closes", "n_ended"],
                    )
                    for in_quotes, n_ended in zip(quoted, totals[2:])
                )
                chunks.append(
                    pa.StructArray.from_arrays(
                        [*totals[:2], *case_states],
                        ["n_lines", "n_bytes", *_QUOTE_CASES],
                    )
                )
                prev_totals = totals[:, -1:]
                is_quoted = quoted[:, -1]
            yield pa.concat_arrays(chunks)

    return scan.asNondeterministic()(
        split_col, n_bytes_col, leaves_open_col, keeps_open_col
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's initial state (``starts_quoted``) and line, byte and record offsets in its file (``before``).

    Two flags indicate whether any line in the split, and whether a header line, would leave a quote open.
    """
    total_aggs = [
        F.max(f"so_far.{name}").alias(name) for name in ("n_lines", "n_bytes")
    ]
    for case in _QUOTE_CASES:
        final_state = (
            F.max_by(f"so_far.{case}.{name}", "so_far.n_lines").alias(name)
            for name in ("closes", "n_ended")
        )
        total_aggs.append(F.struct(*final_state).alias(case))
    flags = {
        "has_open_line": F.col("leaves_open"),
        "has_open_header": F.col("leaves_open") & _is_first_line(),
    }
    flag_aggs = (F.bool_or(condition).alias(name) for name, condition in flags.items())
    splits = lines.groupBy("file", "file_size", "split_start", "split").agg(
        *total_aggs, *flag_aggs
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(column: Column | str) -> Column:
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    from_outside, from_inside = (~F.col(case)["closes"] for case in _QUOTE_CASES)
    splits = splits.withColumn(
        "flipped", sum_preceding((from_outside & ~from_inside).cast("int")) % 2 == 1
    )
    base_state = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("flipped")), True
    ).over(preceding_window)
    splits = splits.withColumn(
        "starts_quoted", F.coalesce(base_state, F.lit(False)) != F.col("flipped")
    )
    # Spark silently strips a byte order mark. Every line was counted with a line feed, which the last may lack.
    has_bom = (
        F.col("file_size") - F.sum("n_bytes").over(file_window)
        >= _BYTE_ORDER_MARK_BYTES - 1
    )
    offsets = F.struct(
        sum_preceding("n_lines").alias("n_lines"),
        (
            sum_preceding("n_bytes")
            + F.when(has_bom, _BYTE_ORDER_MARK_BYTES).otherwise(0)
        ).alias("n_bytes"),
        sum_preceding(_select_quote_case("{}.n_ended")).alias("n_records"),
    )
    return splits.select("split", "starts_quoted", offsets.alias("before"), *flags)


def _is_first_line() -> Column:
    return (F.col("split_start") == 0) & (F.col("so_far.n_lines") == 1)


def _select_quote_case(column_template: str) -> Column:
    if_outside, if_inside = (
        F.col(column_template.format(case)) for case in _QUOTE_CASES
    )
    return F.when(F.col("starts_quoted"), if_inside).otherwise(if_outside)


def _assign_line_positions(lines: DataFrame) -> DataFrame:
    offsets = F.col("before")
    scan_state = F.col("so_far")
    starts_record, ends_record, n_ended = (
        _select_quote_case(f"so_far.{{}}.{name}")
        for name in ("opens", "closes", "n_ended")
    )
    line_no = offsets["n_lines"] + scan_state["n_lines"]
    end = offsets["n_bytes"] + scan_state["n_bytes"]
    start = F.when(line_no == 1, 0).otherwise(end - F.col("own_bytes"))
    lacks_line_feed = (end - 1).eqNullSafe(F.col("file_size"))
    return lines.select(
        "file",
        (offsets["n_records"] + n_ended - ends_record.cast("int")).alias("record_no"),
        line_no.alias("line_no"),
        start.alias("byte_offset"),
        (end - lacks_line_feed.cast("int") - start).alias("n_bytes"),
        "text",
        _is_first_line().alias("is_first"),
        starts_record.alias("opens"),
        ends_record.alias("closes"),
    )


def _assemble_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate lines into records, checking sizes first so that no row becomes too large for a task."""
    record_keys = ["file", "record_no"]
    fault = F.when(F.bool_or("closes"), OVERSIZED).otherwise(UNCLOSED)
    sizes = lines.groupBy(*record_keys).agg(
        F.sum("n_bytes").alias("size"), fault.alias("fault")
    )
    oversized_records = materialize(
        sizes.filter(F.col("size") > max_record_bytes).drop("size")
    )
    chunk_id = F.when(
        F.isnotnull("fault"), F.expr(f"byte_offset DIV {max_record_bytes}")
    ).alias("part")
    chunks = (
        join_lookup(lines, oversized_records, record_keys)
        .groupBy(*record_keys, "fault", chunk_id)
        .agg(
            F.min("line_no").alias("line_no"),
            F.min("byte_offset").alias("byte_offset"),
            F.sum("n_bytes").alias("n_bytes"),
            F.concat_ws(
                "\n", F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
            ).alias("text"),
            F.bool_or("closes").alias("closes"),
        )
    )
    return chunks.withColumn(
        "fault", F.coalesce("fault", F.when(~F.col("closes"), UNCLOSED))
    ).drop("part", "closes")


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
