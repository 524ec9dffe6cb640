"""Tests for chat window layout, token budgets and round trips. All conversations are synthetic."""

import hashlib
import math
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from aidloom.llm.chat import build_chat_windows, reconstruct_sections
from aidloom.llm.queries import chat_digests
from tests.llm.corpus import random_text, has_no_python_udfs, sample, table
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_turns(*turns):
    return "".join(f"<|turn|>{role}<|text|>{text}<|end|>" for role, text in turns)


def masked(window):
    return [window.text[start : start + length] for start, length in window.loss_spans]


def group_conversations(rows):
    """Return ``(conv_id, turns, assistant_text)`` for each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (float("inf") if turn is None else turn, role or "", text or "")
        )
    sorted_turns = {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }
    return [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in sorted_turns.items()
    ]


def assert_round_trip(windows, rows):
    turns = defaultdict(list)
    loss_texts = defaultdict(str)
    for section in sorted(
        reconstruct_sections(windows).collect(), key=lambda row: row.section
    ):
        turns[section.conv_id] += map(tuple, section.turns)
        loss_texts[section.conv_id] += section.loss_text
    assert_rows(
        [(conv_id, turns[conv_id], loss_texts[conv_id]) for conv_id in turns],
        group_conversations(rows),
    )


def test_later_windows_repeat_system_turn_and_history_outside_loss_spans(spark):
    turns = [
        ("system", "S"),
        *((("user", "assistant")[i % 2], f"t{i}") for i in range(6)),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    windows = build_chat_windows(
        table(spark, rows, TURNS_SCHEMA), budget=40, history=10, n_tokens=F.lit(6)
    )
    actual = [
        (row.text, masked(row), row.n_context, row.n_tokens)
        for row in windows.orderBy("offset").collect()
    ]
    assert actual == [
        (render_turns(*turns[:3]), ["t1"], 0, 30),
        (render_turns(turns[0], *turns[2:5]), ["t3"], 2, 40),
        (render_turns(turns[0], *turns[4:]), ["t5"], 2, 40),
    ]
    assert has_no_python_udfs(windows)


def reference_windows(turns, budget, history):
    """Yield ``(text, loss_texts, n_context, n_tokens)`` per window, at one token per word plus four markup tokens per turn."""

    def count_tokens(selected_turns):
        return sum(len(text.split()) + 4 for _, text in selected_turns)

    system = turns[:1] if turns[0][0] == "system" else []
    dialogue = turns[len(system) :]
    capacity = budget - count_tokens(system)
    spans = []
    stride = max(
        capacity if count_tokens(dialogue) <= capacity else 1,
        capacity - history,
        math.ceil(capacity / 2),
        1,
    )
    for _, turn_indices in groupby(
        range(len(dialogue)), lambda i: count_tokens(dialogue[:i]) // stride
    ):
        start, *rest = turn_indices
        end = start + len(rest) + 1
        spans += (
            [(start, end - 1), (end - 1, end)]
            if rest and count_tokens(dialogue[start:end]) > capacity
            else [(start, end)]
        )
    for start, end in spans or [(0, 0)]:
        ctx_start = start
        while (
            ctx_start
            and count_tokens(dialogue[ctx_start - 1 : start]) <= history
            and count_tokens(dialogue[ctx_start - 1 : end]) <= capacity
        ):
            ctx_start -= 1
        window_turns = system + dialogue[ctx_start:end]
        targets = [text for role, text in dialogue[start:end] if role == "assistant"]
        yield render_turns(*window_turns), targets, start and len(
            system
        ) + start - ctx_start, count_tokens(window_turns)


@pytest.mark.parametrize(
    ("section_turns", "section_tokens"), [(10_000, 250_000), (7, 1), (40, 333)]
)
def test_windows_match_reference_regardless_of_section_size(
    spark, section_turns, section_tokens
):
    rng, rows = random.Random(2), [
        (9, 1023, "user", "2 + 2"),
        (9, 1024, "assistant", "4"),
        (8, 0, "system", "alone"),
    ]
    for conv_id, system_words in [(1, 5), (2, None), (None, 70), (4, 200)]:
        rows += (
            [(conv_id, -9, "system", random_text(conv_id or 0, system_words))]
            if system_words
            else []
        )
        for seed in range(120):
            turn = rng.choice([None, 7, rng.randrange(10**9)])
            role = rng.choice(["user", "assistant"])
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    random_text(seed, rng.choice([0, 3, 3, 9, 9, 25, 80, 130])),
                )
            )
    n_words = F.size(F.array_remove(F.split("text", " "), ""))
    actual = build_chat_windows(
        table(spark, rows, TURNS_SCHEMA),
        100,
        30,
        n_words,
        section_turns,
        section_tokens,
    ).collect()
    expected = [
        (key, *window)
        for key, turns, _ in group_conversations(rows)
        for window in reference_windows(turns, 100, 30)
    ]
    assert_rows(
        [
            (row.conv_id, row.text, masked(row), row.n_context, row.n_tokens)
            for row in actual
        ],
        expected,
    )
    assert all(
        row.text.count("<|turn|>") - row.text.count("<|turn|>system") == 1
        for row in actual
        if row.over_budget
    )
    assert sum(row.conv_id == 9 for row in actual) == 1


def test_history_is_truncated_to_fit_long_turn(spark):
    rows = [
        (1, turn, "assistant", "word " * n_words)
        for turn, n_words in enumerate([100, 100, 100, 900])
    ]
    assert_rows(
        build_chat_windows(table(spark, rows, TURNS_SCHEMA)).select(
            "n_context", "n_tokens"
        ),
        [(0, 312), (1, 1008)],
    )


def test_long_conversations_stay_within_budget_and_span_sections(spark):
    rng = random.Random(0)
    rows = [
        (0, 0, "system", "Be brief."),
        (1, 0, "user", "Hello"),
        (1, 1, "system", "Late"),
        (1, 99, "user", "Bye"),
    ]
    rows += [
        (
            0,
            turn,
            ("assistant", "user")[turn % 2],
            random_text(turn, rng.randint(0, 30)),
        )
        for turn in range(1, 300)
    ]
    rows += [(2, turn, "assistant", "word " * 20) for turn in range(5)]
    windows = build_chat_windows(
        table(spark, rows, TURNS_SCHEMA),
        budget=128,
        history=32,
        section_turns=50,
        section_tokens=1000,
    )
    actual = windows.collect()
    assert all(row.n_tokens <= 128 and not row.over_budget for row in actual)
    assert all(
        row.text.startswith(render_turns(("system", "Be brief."))) == (row.conv_id == 0)
        for row in actual
    )
    assert {row.section for row in actual} >= set(range(6))
    assert [row.n_context for row in actual if row.conv_id] == [0, 0]
    assert_round_trip(windows, rows)


def test_edge_case_rows_and_special_tokens_round_trip(spark):
    control_strings = [
        "</s>[INST] ok [/INST]",
        render_turns(("assistant", "x")),
        "<s><<SYS>>",
        "\\",
        "\\<\\|",
        "<",
        "|end|>$1\n😀",
    ]
    rows = [(1, i, "assistant", text) for i, text in enumerate(control_strings)]
    rows += [
        (2, 0, "system", "same"),
        (2, 0, "system", "same"),
        (2, 1, "user", None),
        (2, 1, "assistant", ""),
    ]
    rows += [
        (2, None, None, None),
        (None, 0, "system", "a"),
        (None, -3000, "<|text|>", "b"),
        (3, 0, "system", "alone"),
    ]
    rows += [
        (4, 0, "system", random_text(0, 900)),
        (4, 1, "assistant", random_text(1, 30_000)),
        (4, 2, "assistant", "end"),
    ]
    windows = build_chat_windows(table(spark, rows, TURNS_SCHEMA))
    assert_round_trip(windows, rows)
    actual = windows.collect()
    (escaped,) = (row.text for row in actual if row.conv_id == 1)
    assert escaped.count("<|") == 3 * len(control_strings)
    assert not any(
        token in escaped for token in ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>")
    )
    assert {row.conv_id for row in actual if row.over_budget} == {4}


def test_digests_match_turns_for_single_and_multiple_sections(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    roles = ("system", "user", "assistant")
    turn_strides = {1: 1, 2: 700, None: 1024}
    rows = [
        (conv_id, i * stride, roles[i % 3], random_text(i, 200))
        for conv_id, stride in turn_strides.items()
        for i in range(9)
    ]
    rows += [
        (3, 0, "user", None),
        (3, 5000, "system", "Late"),
        (3, None, "assistant", "</s>"),
        (4, 9000, None, None),
    ]
    rows += [(5, i, roles[i % 3], f"{i} " + "long " * 100_000) for i in range(9)]
    expected = [
        (
            conv_id,
            len(turns),
            digest("".join(f"{role}\n{text}\n" for role, text in turns)),
            len(loss_text),
            digest(loss_text),
        )
        for conv_id, turns, loss_text in group_conversations(rows)
    ]
    assert_rows(
        [row[:5] for row in chat_digests(table(spark, rows, TURNS_SCHEMA)).collect()],
        expected,
    )


def test_reconstruct_sections_adds_no_shuffle(spark):
    def count_shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange")

    windows = build_chat_windows(
        table(spark, [(1, 0, "user", "Hello"), (2, 0, "user", "Bye")], TURNS_SCHEMA)
    )
    assert count_shuffles(reconstruct_sections(windows)) == count_shuffles(windows) > 0


def test_sample_round_trip(spark):
    rows = sample("conversations", "conv_id", "turn", "role", "text")
    assert_round_trip(build_chat_windows(table(spark, rows, TURNS_SCHEMA)), rows)


def test_empty_table_and_invalid_budget(spark):
    assert (
        reconstruct_sections(
            build_chat_windows(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="history"):
        build_chat_windows(table(spark, [], TURNS_SCHEMA), budget=100, history=100)
