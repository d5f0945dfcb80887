"""Tests for chat training windows. All conversations are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sunward.llm.chat import WindowBudget, audit_windows, build_training_windows
from sunward.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    parse_turns,
    format_role_line,
)
from sunward.llm.tokenizer import encoder_for, read_tokenizer
from sunward.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"<|\\\nn>", TURN_START, TURN_END, "<\\|"])
).map("".join)


def conversations(spark, rows):
    return with_clashing_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_markup_injection(turns):
    formatted = "".join(
        f"{TURN_START}{format_role_line(role)}{escape(text)}{TURN_END}\n"
        for role, text in turns
    )
    assert parse_turns(formatted) == turns and formatted.count("<|") == 2 * len(turns)


def test_budget_truncates_history_and_isolates_oversized_turn():
    windows = WindowBudget(tokens=10, history_turns=2, history_tokens=5).windows(
        [1, 3, 3, 3, 2, 2, 20, 1, 8], True, 0
    )
    assert [
        (repeated_turns, list(new_turns)) for repeated_turns, new_turns in windows
    ] == [
        ([], [0, 1, 2, 3]),
        ([0, 3], [4, 5]),
        ([0], [6]),
        ([0], [7, 8]),
    ]


@pytest.mark.parametrize("has_system", [True, False])
def test_long_conversation_preserves_system_turn_and_history_across_tasks(
    spark, has_system
):
    roles = ["system"] * has_system + ["user", "assistant"] * 48
    turns = [
        (role, generate_text(index, 1 + index % 5)) for index, role in enumerate(roles)
    ]
    rows = Random(0).sample(
        [(1, 10 * index, *turn) for index, turn in enumerate(turns)], len(turns)
    )
    budget = WindowBudget(
        tokens=100, history_turns=2, history_tokens=60, turns_per_task=16
    )
    windows = build_training_windows(
        conversations(spark, rows), read_tokenizer(), budget
    )
    assert_rows(
        audit_windows(windows).drop("formatted_chars", "n_windows"),
        plain.compute_conversation_digests(rows),
    )

    tokenizer = encoder_for(read_tokenizer()).tokenizer
    for window in windows.collect():
        start, stop = window.first_turn, window.first_turn + window.n_new
        context = (
            turns[:has_system] + turns[max(start - 2, has_system) : start]
            if start
            else []
        )
        assert parse_turns(window.text) == context + turns[start:stop]
        assert len(window.input_ids) <= 100 and not window.over_budget
        targets = tokenizer.decode(
            [
                token
                for token, is_target in zip(window.input_ids, window.loss_mask)
                if is_target
            ]
        )
        assert targets == "".join(
            text for role, text in turns[start:stop] if role == "assistant"
        )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, 0, "system", "alone"),
        (None, 0, "assistant", "no id"),
        (3, None, "assistant", "last"),
    ]
    rows += [
        (3, 0, None, "b"),
        (3, 0, "a\nb", "a"),
        *[(3, 1, "assistant", f"{TURN_END}{TURN_START}user <|endoftext|>")] * 2,
    ]
    windows = build_training_windows(conversations(spark, rows), read_tokenizer())
    assert_rows(
        audit_windows(windows).drop("formatted_chars", "n_windows"),
        plain.compute_conversation_digests(rows),
    )
    for window in windows.collect():
        assert sum(token >= 50256 for token in window.input_ids) == 2 * (
            window.n_repeated + window.n_new
        )
        assert window.over_budget == (len(window.input_ids) > 1024) and (
            window.n_new == 1 or not window.over_budget
        )


def test_audit_ignores_order_and_partitioning_and_detects_missing_or_duplicate_windows(
    spark,
):
    rows = [
        (n % 3, n, ["user", "assistant"][n % 2], generate_text(n, 8)) for n in range(30)
    ]
    windows = materialize(
        build_training_windows(
            conversations(spark, rows), read_tokenizer(), WindowBudget(tokens=100)
        )
    )
    expected = plain.compute_conversation_digests(rows)

    def collect_audit(df):
        return sorted(
            map(tuple, audit_windows(df).drop("formatted_chars", "n_windows").collect())
        )

    reversed_df = windows.coalesce(1).sortWithinPartitions(
        "conv_id", "first_turn", ascending=False
    )
    assert (
        collect_audit(reversed_df)
        == collect_audit(windows.repartition(5, "first_turn"))
        == sorted(expected)
    )
    for corrupted_df in (
        windows.where("first_turn > 0"),
        windows.union(windows),
        windows.union(windows.limit(1)),
    ):
        assert collect_audit(corrupted_df) != sorted(expected)


def test_learn_to_stop_includes_end_marker_in_loss(spark):
    df = conversations(spark, [(1, 0, "assistant", "ok")])
    [window] = build_training_windows(
        df, read_tokenizer(), learn_to_stop=True
    ).collect()
    assert window.text[
        slice(*window.loss_spans[0])
    ] == f"ok{TURN_END}" and window.loss_mask[-3:] == [True, True, False]


def test_empty_input_produces_no_windows(spark):
    assert_rows(
        audit_windows(
            build_training_windows(conversations(spark, []), read_tokenizer())
        ),
        [],
    )
