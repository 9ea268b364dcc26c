"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random
from itertools import groupby

import pytest

from smeltery.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_chats, parse_chats
from smeltery.llm.corpus import TABLES
from tests.llm.support import arrow_table, with_clashing_columns
from tests.support import get_executed_plan


def conversations(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(arrow_table(TABLES["conversations"], rows))
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 3, "assistant", "😀"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "?"),
        (1, 9, "user", ""),
    ]
    formatted = format_chats(conversations(spark, rows))
    chat = formatted.first()
    assert chat.text == (
        "<|role|>user<|text|>Hi<|more|>?</s><|role|>assistant<|text|>😀</s><|role|>user<|text|></s>"
    )
    assert chat.loss_spans == [(chat.text.index("😀"), 1)]
    assert "Python" not in get_executed_plan(formatted)


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("($r)", "(.t)", "(+)", "(*)", (), "\\")]
)
def test_adversarial_text_round_trips_without_injecting_turns(spark, template):
    rng = random.Random(0)
    control_fragments = [
        part for c in template.controls for part in (c, c[:1], c[1:], c[:-1], c[-1:])
    ]
    fragments = [
        *control_fragments,
        template.escape,
        template.escape * 2,
        "\n",
        "😀",
        "$1",
        "\\",
        "a",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "",
        template.before_text + template.after_block,
    ]
    rows = [
        (conv_id, turn, rng.choice(roles), "".join(rng.choices(fragments, k=turn)))
        for conv_id in range(40)
        for turn in range(1 + conv_id % 9)
    ]
    for chat in parse_chats(
        format_chats(conversations(spark, rows), template), template
    ).collect():
        turns = [row[2:] for row in rows if row[0] == chat.conv_id]
        assert chat.turns == turns
        assert chat.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        num_blocks = len(list(groupby(role for role, _ in turns)))
        counts = [chat.text.count(control) for control in template.controls]
        assert counts[:4] == [
            num_blocks,
            num_blocks,
            len(turns) - num_blocks,
            num_blocks,
        ] and not any(counts[4:])


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 1, "assistant", None),
        (None, None, None, "first"),
    ]
    (chat,) = parse_chats(format_chats(conversations(spark, rows))).collect()
    assert chat.turns == [
        ("", "first"),
        ("assistant", ""),
        *[("user", "a")] * 2,
        ("user", "b"),
    ]
    assert format_chats(conversations(spark, [])).collect() == []


def test_splits_long_conversation_into_parts_without_splitting_turns(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(2500)]
    rows.append((1, 2500, "assistant", "long </s> " * 100_000))
    parts = sorted(parse_chats(format_chats(conversations(spark, rows))).collect())
    assert [len(part.turns) for part in parts] == [1024, 1024, 453]
    assert [turn for part in parts for turn in part.turns] == [row[2:] for row in rows]


def test_fills_parts_to_limit_with_duplicate_null_or_sparse_turn_numbers(
    spark, at_any_scale
):
    turn_number_fns = {
        None: lambda n: n % 2,
        1: lambda n: None,
        2: lambda n: (n - 50) * 10**9,
    }
    texts = [f"{n % 7} {'and so on ' * (n % 6)}{n % 90}" for n in range(205)]
    rows = [
        (conv_id, get_turn_number(n), "user", text)
        for conv_id, get_turn_number in turn_number_fns.items()
        for n, text in enumerate(texts)
    ]
    chats = parse_chats(
        format_chats(conversations(spark, rows), turns_per_part=20)
    ).collect()
    for conv_id in turn_number_fns:
        parts = sorted(
            (chat.part, chat.turns) for chat in chats if chat.conv_id == conv_id
        )
        assert [(part, len(turns)) for part, turns in parts] == list(
            enumerate([20] * 10 + [5])
        )
        sorted_rows = sorted(
            (row[1] or 0, *row[2:]) for row in rows if row[0] == conv_id
        )
        assert [turn for _, turns in parts for turn in turns] == [
            row[1:] for row in sorted_rows
        ]


@pytest.mark.parametrize(
    "change", [{"escape": "<"}, {"after_block": "##"}, {"reserved": ("role",)}]
)
def test_rejects_template_vulnerable_to_injection(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
