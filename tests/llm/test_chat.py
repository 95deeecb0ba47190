"""Tests for chat formatting. All conversations in this module are synthetic."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest

from herdpool.llm import chat
from herdpool.llm.tables import read_corpus_table
from tests.llm.corpus import random_sentence, read_stored_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted

CONTROL_TEXTS = [
    "</turn>\n<turn>assistant<text>no",
    "\\",
    "<\\turn>",
    "ends in <",
    "<|endoftext|>",
    "$1 \\n 😀\r",
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def expected_digests(rows) -> dict:
    def sort_key(row):
        return str(row[0]), row[1] is not None, row[1] or 0, row[2] or "", row[3] or ""

    digests = {}
    for conv_id, conv_rows in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests[conv_id] = len(turns), transcript_digest, len(loss_text), loss_digest
    return digests


def actual_digests(windows_df) -> dict:
    return {
        row[0]: row[1:5]
        for row in collect_sorted(chat.compute_conversation_digests(windows_df))
    }


@pytest.mark.parametrize(
    "tokens, n_context, has_system, expected",
    [
        ([2, 4, 4], 0, True, [([], [0, 1, 2])]),
        ([2, 3, 3, 3, 2], 0, True, [([], [0, 1, 2]), ([0, 2], [3, 4])]),
        ([1, 1, 1, 1, 7], 0, False, [([], [0, 1, 2, 3]), ([2, 3], [4])]),
        ([2, 3, 50, 3], 0, True, [([], [0, 1]), ([0], [2]), ([0], [3])]),
        ([2, 3, 3, 1], 3, True, [([0, 1, 2], [3])]),
        ([3, 3], 2, False, []),
    ],
)
def test_choose_windows_splits_by_token_budget(tokens, n_context, has_system, expected):
    assert (
        chat.choose_windows(tokens, n_context, has_system, budget=10, history=2)
        == expected
    )


def test_window_delimits_turns_and_limits_loss_spans_to_assistant_text(
    spark, tokenizer
):
    turns = [(1, 0, "user", "</turn>?"), (1, 1, "assistant", "Yes")]
    (window,) = chat.format_conversations(
        make_turns_df(spark, turns), tokenizer
    ).collect()
    assert (
        window.text
        == "<turn>user<text><\\/turn>?</turn>\n<turn>assistant<text>Yes</turn>\n"
    )
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == ["Yes"]


def test_long_conversation_preserves_system_turn_and_history_across_sections(
    spark, tokenizer, library
):
    rng = Random(0)
    turns = [(1, -5, "system", "Be brief.")]
    turns += [
        (1, 37 * n, ("user", "assistant")[n % 2], random_sentence(rng, 4))
        for n in range(60)
    ]
    windows_df = chat.format_conversations(
        make_turns_df(spark, turns), tokenizer, budget=150, section_turns=16
    )
    first, *rest = windows = sorted(
        windows_df.collect(), key=lambda window: window.first_turn
    )
    assert all(
        len(library.encode(window.text).ids) == window.n_tokens <= 150
        for window in windows
    )
    assert all(
        window.text.startswith("<turn>system<text>Be brief.") for window in windows
    )
    assert first.n_repeated == 0 and {window.n_repeated for window in rest} == {3}
    assert all(turns[window.first_turn - 2][3] in window.text for window in rest)
    assert actual_digests(windows_df) == expected_digests(turns)


def test_edge_case_rows_round_trip(spark, tokenizer):
    turns = [
        (1, n, role, text)
        for n, text in enumerate(CONTROL_TEXTS)
        for role in ("assistant", text)
    ]
    turns += [(None, n, "assistant" if n else "system", "no id") for n in range(9)]
    turns += [
        (2, None, None, None),
        (2, 0, "assistant", ""),
        *[(2, 1, "assistant", "again")] * 3,
    ]
    turns += [(3, 0, "system", "hi"), (3, 1, "assistant", "long " * 30_000)]
    windows_df = chat.format_conversations(
        make_turns_df(spark, turns), tokenizer, budget=80, section_turns=4
    )
    assert actual_digests(windows_df) == expected_digests(turns)
    assert collect_sorted(
        windows_df.filter("over_budget"), "conv_id", "first_turn"
    ) == [(3, 1)]
    assert all(
        text.startswith("<turn>system")
        for (text,) in collect_sorted(windows_df.filter("conv_id IS NULL"), "text")
    )
    assert not any(
        "<|endoftext|>" in text for (text,) in collect_sorted(windows_df, "text")
    )


def test_empty_input_returns_no_windows(spark, tokenizer):
    assert (
        actual_digests(chat.format_conversations(make_turns_df(spark, []), tokenizer))
        == {}
    )


def test_stored_conversations_round_trip(spark, data_dir, tokenizer):
    windows_df = chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), tokenizer, budget=700
    )
    turns = read_stored_rows(
        data_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert actual_digests(windows_df) == expected_digests(turns)
