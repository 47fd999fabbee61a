"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.chat import WindowLimits, format_conversations
from ledgerloom.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_spans,
    parse_turns,
    unescape,
)
from tests.llm.corpus import create_documents_df, with_conflicting_columns


def collect_windows(spark, rows, limits=WindowLimits(), tokens_col=None):
    """Collect the windows in order, with their parsed turns in ``shows`` and their loss span texts in ``teaches``."""
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, length long"
    )
    windows_df = format_conversations(
        with_conflicting_columns(turns_df), limits, tokens_col
    )
    parsed_df = windows_df.withColumns(
        {"shows": parse_turns("text"), "teaches": extract_spans("text", "loss_spans")}
    )
    return parsed_df.orderBy("conv_id", "section", "window").collect()


def test_short_conversation_fits_in_one_window(spark):
    (window,) = collect_windows(
        spark,
        [(1, 5000, "assistant", "😀</s>", None), (1, 0, "user", "Hello there", None)],
    )
    assert (
        window.text
        == "<|start|>user<|message|>Hello there<|end|><|start|>assistant<|message|>😀<\\/s><|end|>"
    )
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == ["😀<\\/s>"]
    assert (window.n_tokens, window.repeated_turns, window.over_budget) == (
        17,
        0,
        False,
    )


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    # Including 4 template tokens per turn, the token counts are 10, 30, 30, 20, 30, 65, 200 and 10.
    lengths = {
        "s": 6,
        "u1": 26,
        "a1": 26,
        "u2": 16,
        "a2": 26,
        "u3": 61,
        "a3": 196,
        "u4": 6,
    }
    roles = {"s": "system", "u": "user", "a": "assistant"}
    rows = [
        (1, turn, roles[text[0]], text, length)
        for turn, (text, length) in enumerate(lengths.items())
    ]
    windows = collect_windows(
        spark,
        rows,
        WindowLimits(max_tokens=100, history_turns=2, history_tokens=50),
        "length",
    )
    assert [
        (
            [t.text for t in w.shows],
            w.repeated_turns,
            w.teaches,
            w.n_tokens,
            w.over_budget,
        )
        for w in windows
    ] == [
        (["s", "u1", "a1", "u2"], 0, ["a1"], 90, False),
        (["s", "a1", "u2", "a2"], 3, ["a2"], 90, False),
        (["s", "u3"], 1, [], 75, False),
        (["s", "a3"], 1, ["a3"], 210, True),
        (["s", "u4"], 1, [], 20, False),
    ]


@pytest.mark.parametrize("history_turns", [0, 3])
def test_each_turn_appears_once_across_windows_and_sections_excluding_history(
    spark, history_turns
):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "tool", "system"]
    turn_counts = [1, 2, 9, 10, 11, 20, 21, 35, 400, 400]
    rows = [
        (
            conv_id,
            7 * n,
            rng.choice(roles) if n else ["user", "system"][conv_id % 2],
            f"{conv_id}:{n}",
            rng.randrange(25),
        )
        for conv_id, num_turns in enumerate(turn_counts)
        for n in range(num_turns)
    ]
    limits = WindowLimits(
        max_tokens=80, history_turns=history_turns, history_tokens=40, section_turns=10
    )
    windows = collect_windows(spark, rng.sample(rows, len(rows)), limits, "length")
    assert [tuple(turn) for w in windows for turn in w.shows[w.repeated_turns :]] == [
        row[2:4] for row in rows
    ]
    assert [text for w in windows for text in w.teaches] == [
        row[3] for row in rows if row[2] == "assistant"
    ]
    token_counts = {row[3]: row[4] + 4 for row in rows}
    for window in windows:
        has_system = window.conv_id % 2
        indices = [int(turn.text.split(":")[1]) for turn in window.shows]
        assert (
            window.n_tokens
            == sum(token_counts[turn.text] for turn in window.shows)
            <= limits.max_tokens
        )
        assert indices == [0] * has_system + list(
            range(indices[-1] + 1 + has_system - len(indices), indices[-1] + 1)
        )
        assert window.repeated_turns <= history_turns + has_system
        assert window.n_sections == -(-turn_counts[window.conv_id] // 10)
    section_has_history = [
        w.repeated_turns > w.conv_id % 2 for w in windows if w.section and not w.window
    ]
    assert any(section_has_history) == bool(history_turns)


def test_splits_large_conversation_with_duplicate_rows_into_sections(spark):
    windows = collect_windows(
        spark, [(None, n % 2, "assistant", "again", None) for n in range(20_000)]
    )
    assert {window.section for window in windows} == set(range(40))
    assert sum(len(window.teaches) for window in windows) == 20_000


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        (None, None, "assistant", "last", None),
        (None, 1, "user", "b", None),
        *[(None, 1, "user", "a", None)] * 2,
        (None, 0, None, None, None),
        (2, 0, "<|message|>", "<|end|>", None),
        (2, 1, "assistant", "", None),
        (3, 0, "assistant", long_text, None),
    ]
    assert [
        (w.conv_id, list(map(tuple, w.shows)), w.teaches, w.over_budget)
        for w in collect_windows(spark, rows)
    ] == [
        (
            None,
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ],
            ["last"],
            False,
        ),
        (2, [("<|message|>", "<|end|>"), ("assistant", "")], [""], False),
        (3, [("assistant", long_text)], [long_text], True),
    ]


def test_handles_empty_input(spark):
    assert collect_windows(spark, []) == []


def test_escaping_neutralizes_control_strings_and_round_trips(spark):
    rng = random.Random(2)
    fragments = [*CONTROL_STRINGS, *"<[\\|$1\n", "/s>", "INST]", "<SYS>>", "end|>"]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(2000)] + [
        "a < b \\ [c]"
    ]
    rows = (
        create_documents_df(spark, texts)
        .select("text", escape(col("text")), unescape(escape(col("text"))))
        .collect()
    )
    assert not any(
        control in escaped for _, escaped, _ in rows for control in CONTROL_STRINGS
    )
    assert all(text == restored for text, _, restored in rows)
    assert rows[-1][1] == texts[-1]
