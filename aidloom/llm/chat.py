"""Split conversations into training windows that fit a token budget.

A turn is serialized as ``<|turn|>role<|text|>text<|end|>``. In roles and texts, backslashes are doubled and a
backslash is inserted into every special token, which prevents markup injection and keeps escaping reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidloom.llm.documents import count_matches, null_to_empty
from aidloom.operators.long_series import LongSeries

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# Matches a backslash or the first character of a special token, from this template or from common tokenizers.
_CONTROL_START_PATTERN = r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"
# Approximates a subword token: up to four letters or digits, or any other non-whitespace character.
_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"
_MARKUP_TOKENS = 4
_SECTION_KEY = ("conv_id", "section")


def escape(text: Column) -> Column:
    """Escape backslashes and special tokens in ``text``."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def build_chat_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    n_tokens: Column | None = None,
    section_turns: int = 10_000,
    section_tokens: int = 250_000,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows at turn boundaries.

    A conversation within ``budget`` tokens produces one window. Otherwise, each window after the first starts with
    the initial system turn, if any, and the immediately preceding turns that fit both ``history`` tokens and the
    budget. These ``n_context`` turns are masked from the loss, so each assistant text is a target exactly once.

    The result has ``conv_id``; ``offset``, the token count between the system turn and the window's first new turn;
    ``text``; ``loss_spans`` (zero-based ``start`` and ``length``, in code points); ``n_context``; ``n_tokens``; and
    ``over_budget``. Turns are never truncated or dropped: one that does not fit alongside the system turn gets its
    own window, and only these windows exceed the budget.

    ``n_tokens`` supplies precomputed token counts per turn; by default they are estimated. Null roles and texts
    become empty strings, null turn numbers sort last, and rows with a null ``conv_id`` form one conversation. Rows
    with duplicate turn numbers are all kept, ordered by role and text.

    Prefix sums for conversations over ``section_turns`` rows are computed across multiple tasks, and every
    conversation is rendered in sections of about ``section_tokens`` tokens. Neither setting affects a window, except
    for its ``section`` and ``is_split``, which indicates that the conversation spans multiple sections.
    """
    if not 0 <= history < budget or min(section_turns, section_tokens) < 1:
        raise ValueError(
            "history must be shorter than the budget, and sections must not be empty"
        )
    tokens = (
        count_matches("text", _TOKEN_PATTERN)
        if n_tokens is None
        else F.greatest(n_tokens.cast("bigint"), F.lit(0))
    )
    text_cols = (null_to_empty(name).alias(name) for name in ("role", "text"))
    df = turns.select(
        "conv_id", "turn", *text_cols, (tokens + _MARKUP_TOKENS).alias("n_tokens")
    )
    sections = _assign_sections(
        _with_prefix_sums(df, section_turns), budget, history, section_tokens
    )
    return _render_windows(
        _with_context(_assign_window_spans(sections), history), budget
    )


def reconstruct_sections(windows: DataFrame) -> DataFrame:
    """Reconstruct each section from its windows' texts and loss masks so that they can be validated.

    Returns ``conv_id``, ``section``, ``is_split``, ``turns`` (``role`` and ``text``), ``loss_text``,
    ``formatted_chars`` and ``n_windows``. No shuffle is needed when called directly after ``build_chat_windows``.
    """

    def parse_turn(serialized: Column) -> Column:
        role = F.substring_index(serialized, TEXT, 1)
        text = F.substring_index(F.substring_index(serialized, TEXT, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    new_turns = F.filter(
        F.split("text", rf"\Q{TURN}\E"), lambda _, index: index > F.col("n_context")
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.substring("text", span["start"] + 1, span["length"])),
    )
    parsed_window = F.struct(
        "offset",
        F.transform(new_turns, parse_turn).alias("turns"),
        targets.alias("masked"),
    )
    sections = windows.groupBy(*_SECTION_KEY, "is_split").agg(
        F.sort_array(F.collect_list(parsed_window)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    return sections.select(
        *_SECTION_KEY,
        "is_split",
        F.flatten("parts.turns").alias("turns"),
        F.concat_ws("", F.flatten("parts.masked")).alias("loss_text"),
        "formatted_chars",
        "n_windows",
    )


def _with_prefix_sums(df: DataFrame, section_turns: int) -> DataFrame:
    """Add ``start`` and ``end`` token offsets and the conversation ``total``, excluding the initial system turn."""
    is_system = (F.col("position") == 1) & (F.col("role") == "system")
    turn_tokens = F.when(is_system, 0).otherwise(F.col("n_tokens"))
    series = LongSeries(
        df,
        ["conv_id"],
        ["turn", "role", "text", "n_tokens"],
        "position",
        piece_rows=section_turns,
    )
    sums = {
        "total": F.sum(turn_tokens),
        "system_tokens": F.sum(F.col("n_tokens") - turn_tokens),
    }
    cumulative_df = series.with_overall(sums).running(F.sum, {"end": turn_tokens})
    return cumulative_df.withColumns(
        {"start": F.col("end") - turn_tokens, "is_system": is_system}
    )


def _assign_sections(
    df: DataFrame, budget: int, history: int, section_tokens: int
) -> DataFrame:
    """Assign each turn to a ``stride`` by its start offset, and group whole strides into sections.

    The stride length is the budget minus the system turn and a full history, but at least half of the budget left
    after the system turn. Turns are replicated, with ``is_new`` false, to later sections that may use them as context.
    """
    capacity = budget - F.col("system_tokens")
    start = F.col("start")
    total = F.col("total")
    stride_tokens = F.greatest(
        F.when(total <= capacity, capacity),
        capacity - history,
        F.ceil(capacity / 2),
        F.lit(1),
    )
    length = stride_tokens * F.ceil(section_tokens / stride_tokens)
    section_idx = _div(start, length)
    last_idx = _div(F.greatest(total - 1, F.lit(0)), length)
    last_copy_idx = F.when(F.col("is_system"), last_idx).otherwise(
        F.least(_div(start + history, length), last_idx)
    )
    replicated_df = df.withColumn(
        "section", F.explode(F.sequence(section_idx, last_copy_idx))
    )
    cols = {
        "stride": _div(start, stride_tokens),
        "is_new": F.col("section") == section_idx,
        "is_split": last_idx > 0,
    }
    return replicated_df.withColumns(cols | {"room": capacity})


def _assign_window_spans(df: DataFrame) -> DataFrame:
    """Add each new turn's window ``offset`` and that window's remaining token budget (``spare``).

    Turns in the same stride share a window. Only the last can overflow the budget, and it then gets its own window.
    """
    by_stride = Window.partitionBy(*_SECTION_KEY, "stride")
    with_first_df = df.withColumn(
        "first", F.min(F.when(F.col("is_new"), F.col("start"))).over(by_stride)
    )
    overflows = F.col("end") - F.col("first") > F.col("room")
    offset = F.when(
        F.col("is_new"), F.when(overflows, F.col("start")).otherwise(F.col("first"))
    )
    span_end = F.when(overflows, F.col("end")).otherwise(
        F.max(F.when(~overflows, F.col("end"))).over(by_stride)
    )
    return with_first_df.withColumns(
        {"offset": offset, "spare": F.col("room") - (span_end - offset)}
    )


def _with_context(df: DataFrame, history: int) -> DataFrame:
    """Explode each turn to one row per window that includes it; ``is_context`` is true except in its own window."""
    by_section = Window.partitionBy(*_SECTION_KEY)
    start = F.col("start")
    boundary = F.when(F.col("offset") == start, F.struct("offset", "spare"))
    ahead_df = df.withColumn(
        "ahead",
        F.collect_list(boundary).over(
            by_section.orderBy(start).rangeBetween(1, history)
        ),
    )
    context_offsets = F.filter(
        "ahead", lambda window: window["offset"] - window["spare"] <= start
    )["offset"]
    own_and_context = F.array_compact(F.array_prepend(context_offsets, F.col("offset")))
    window_offsets = F.when(
        F.col("is_system"), F.collect_set("offset").over(by_section)
    ).otherwise(own_and_context)
    exploded_df = ahead_df.withColumn("shown_in", window_offsets).withColumn(
        "shown_in", F.explode("shown_in")
    )
    return exploded_df.withColumns(
        {"is_context": ~F.equal_null("shown_in", "offset"), "offset": F.col("shown_in")}
    )


def _render_windows(df: DataFrame, budget: int) -> DataFrame:
    window_key = (*_SECTION_KEY, "offset")
    turns = df.withColumns(
        {
            "head": F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)),
            "body": escape(F.col("text")),
        }
    )
    body_length = F.length("body")
    running_spec = Window.partitionBy(*window_key).orderBy("position")
    turns = turns.withColumn(
        "end",
        F.sum(F.length("head") + body_length + len(END)).over(running_spec).cast("int"),
    )
    serialized = F.struct("end", F.concat("head", "body", F.lit(END)).alias("text"))
    loss_span = F.struct(
        (F.col("end") - len(END) - body_length).alias("start"),
        body_length.alias("length"),
    )
    is_target = (F.col("role") == "assistant") & ~F.col("is_context")
    return turns.groupBy(*window_key).agg(
        F.concat_ws("", F.sort_array(F.collect_list(serialized))["text"]).alias("text"),
        F.sort_array(F.collect_list(F.when(is_target, loss_span))).alias("loss_spans"),
        F.count_if("is_context").alias("n_context"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_tokens") > budget).alias("over_budget"),
        F.bool_or("is_split").alias("is_split"),
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
