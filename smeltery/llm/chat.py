"""Chat formatting for supervised training, using only native Spark expressions.

A conversation's turns are collected and sorted, consecutive turns with the same role are merged
into one block, and the blocks are concatenated::

    <|role|>user<|text|>Hello<|more|>Anyone there?</s><|role|>assistant<|text|>Yes.</s>

Control strings inside roles and texts are escaped, so no text can inject a turn, and
:func:`parse_chats` recovers every turn exactly.
"""

import re
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.expressions import let
from smeltery.operators.timeline import Timeline, total

_SLICE_KEY_LENGTH = 32


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    Attributes:
        reserved: additional special tokens of the tokenizer that must also be escaped.
        escape: inserted after the first character of any control string in a text. Literal
            occurrences of the escape character are doubled.
    """

    before_role: str = "<|role|>"
    before_text: str = "<|text|>"
    between_turns: str = "<|more|>"
    after_block: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "␛"

    def __post_init__(self):
        controls = self.controls
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in controls
        ):
            raise ValueError(
                "the escape must be one character, and controls longer and without it"
            )
        has_nested = any(left in right for left, right in permutations(controls, 2))
        has_overlap = any(
            right.startswith(left[start:])
            for left, right in product(controls, repeat=2)
            for start in range(1, len(left))
        )
        if has_nested or has_overlap:
            raise ValueError(
                "control strings must not overlap, or a text could complete one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        markers = (
            self.before_role,
            self.before_text,
            self.between_turns,
            self.after_block,
        )
        return markers + self.reserved

    def escaped(self, text: Column) -> Column:
        pattern = "|".join(map(re.escape, (*self.controls, self.escape)))
        return F.regexp_replace(text, f"(?s)(?={pattern})(.)", f"$1\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        escape = re.escape(self.escape)
        return F.regexp_replace(text, f"{escape}({escape}?)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows with ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Turns are sorted by turn number (nulls first), then role, then text. Duplicate rows are kept.
    Null roles and texts become empty strings, and rows with a null id form one conversation. Text
    is never truncated. Other columns are ignored, and empty input produces empty output.

    Args:
        turns_per_part: maximum turns per part, regardless of how they are numbered. Longer
            conversations are split so that no task has to hold an unbounded one in memory.

    Returns:
        One row per part, with ``conv_id``, ``part``, ``text`` and ``loss_spans``: the 0-based
        ``start`` and the ``length``, in code points, of each ``trained_role`` turn.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    role, text = (
        template.escaped(F.col(name)).alias(name) for name in ("role", "text")
    )
    part = F.expr(f"(place - 1) DIV {int(turns_per_part)}")
    blocks = _merge_adjacent(F.sort_array(F.collect_list("turn")))
    return (
        _number_turns(turns)
        .select(
            "conv_id", part.alias("part"), F.struct("place", role, text).alias("turn")
        )
        .groupBy("conv_id", "part")
        .agg(_build_segments(blocks, template, trained_role).alias("segments"))
        .select(
            "conv_id",
            "part",
            F.array_join("segments.text", "").alias("text"),
            _trained_spans(F.col("segments")).alias("loss_spans"),
        )
    )


def parse_chats(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse :func:`format_chats` output, adding ``turns`` and the loss spans' ``loss_text``."""

    def parse_block(block: Column) -> Column:
        def build_turns(role: Column) -> Column:
            body = F.substring_index(block, template.before_text, -1)
            return F.transform(
                F.split(body, re.escape(template.between_turns)),
                lambda text: F.struct(
                    role.alias("role"), template.unescaped(text).alias("text")
                ),
            )

        return let(
            template.unescaped(F.substring_index(block, template.before_text, 1)),
            build_turns,
        )

    def extract_span(span: Column) -> Column:
        return template.unescaped(
            F.substring("text", span["start"] + 1, span["length"])
        )

    pattern = (
        f"(?s){re.escape(template.before_role)}(.*?){re.escape(template.after_block)}"
    )
    return formatted.withColumns(
        {
            "turns": F.flatten(
                F.transform(F.regexp_extract_all("text", F.lit(pattern)), parse_block)
            ),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span), ""),
        }
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's 1-based position (``place``), splitting large conversations into slices."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    # A prefix short enough to be a slice boundary that preserves the (role, text) sort order.
    slice_key = F.substring(F.concat_ws("\0", "role", "text"), 1, _SLICE_KEY_LENGTH)
    keyed_turns = turns.select("conv_id", "turn", role, text).withColumn(
        "slice_key", slice_key
    )
    timeline = Timeline(
        keyed_turns, ["conv_id"], ["turn", "slice_key"], ties=["role", "text"]
    )
    return timeline.through(keyed_turns, place=total(F.lit(1)))


def _merge_adjacent(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into blocks of ``role`` and ``texts``."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        merged = last_block.withField(
            "texts", F.array_append(last_block["texts"], turn["text"])
        )
        new_block = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        return F.when(
            last_block["role"] == turn["role"],
            F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), merged),
        ).otherwise(F.array_append(blocks, new_block))

    empty_blocks = F.array().cast("array<struct<role string, texts array<string>>>")
    return F.aggregate(turns, empty_blocks, merge_turn)


def _build_segments(
    blocks: Column, template: ChatTemplate, trained_role: str
) -> Column:
    """Render blocks as ordered ``text`` segments, each with a ``trained`` flag for the loss mask."""

    def make_segment(text: Column | str, trained: Column | bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(trained).alias("trained"))

    def render_block(block: Column) -> Column:
        header = F.concat(
            F.lit(template.before_role), block["role"], F.lit(template.before_text)
        )

        def render_turn(text: Column, index: Column) -> Column:
            prefix = F.when(index == 0, header).otherwise(template.between_turns)
            return F.array(
                make_segment(prefix), make_segment(text, block["role"] == trained_role)
            )

        turn_segments = F.flatten(F.transform(block["texts"], render_turn))
        return F.array_append(turn_segments, make_segment(template.after_block))

    return F.flatten(F.transform(blocks, render_block))


def _trained_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.struct(acc["offset"].alias("start"), length.alias("length"))
        spans = F.when(segment["trained"], F.array_append(acc["spans"], span))
        return F.struct(
            (acc["offset"] + length).alias("offset"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start int, length int>>")
    initial = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial, accumulate_spans, lambda acc: acc["spans"])
