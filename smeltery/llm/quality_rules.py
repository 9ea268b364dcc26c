"""Document quality rules: a threshold table compiled into one projection of built-in functions.

There is no shuffle and no Python execution on the executors. The signals follow Rae et al.,
"Scaling language models" (2021), appendix A. Words are delimited by ASCII whitespace, and blank
lines are not counted.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.expressions import WHITESPACE, NON_WHITESPACE, let, ratio
from smeltery.operators.skew import ensure_parallelism

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for on was with as be by this are at from have not
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als
    de la le et les en un du une que est pour dans qui sur au par pas avec
    el y los se del las por con no una para su al es lo
    """.split())

_SYMBOL = "[#*$%&|<>]"
_BULLET = rf"\A{WHITESPACE}*[-*•‣◦]{WHITESPACE}"
_ELLIPSIS = rf"(?:\.\.\.|…){WHITESPACE}*\z"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Threshold:
    """The inclusive range of allowed values for a signal in ``COUNTS`` or ``RATIOS``."""

    signal: str
    at_least: float = 0
    at_most: float = float("inf")

    def __post_init__(self):
        if self.signal not in (*COUNTS, *RATIOS):
            raise ValueError(f"unknown signal {self.signal!r}")


THRESHOLDS = (
    Threshold("n_words", at_least=50),
    Threshold("mean_word_length", at_least=3, at_most=10),
    Threshold("symbol_ratio", at_most=0.1),
    Threshold("stop_word_ratio", at_least=0.02),
    Threshold("repeat_word_ratio", at_most=0.5),
    Threshold("dup_line_ratio", at_most=0.5),
    Threshold("bullet_line_ratio", at_most=0.9),
    Threshold("ellipsis_line_ratio", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts and ratios, ``failed_rules`` and ``kept`` for each row.

    Each row is evaluated independently on its full text, so duplicate rows produce duplicate
    results and null ids pass through. Null or empty text scores 0 on every signal. Thresholds are
    inclusive. Other columns are ignored, and empty input produces empty output.
    """
    result = _evaluate_text(F.col("text"), thresholds, stop_words)
    return ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", F.inline(F.array(result))
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter ``docs`` to the rows that pass :func:`evaluate_quality`."""
    return docs.filter(_evaluate_text(F.col("text"), thresholds, stop_words)["kept"])


def _evaluate_text(
    text: Column, thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    def apply_thresholds(counts: Column) -> Column:
        signals = {name: counts[name] for name in COUNTS} | {
            name: ratio(counts[numer], counts[denom])
            for name, (numer, denom) in RATIOS.items()
        }
        checks = (
            F.when(
                ~signals[rule.signal].between(rule.at_least, rule.at_most), rule.signal
            )
            for rule in thresholds
        )
        failed_rules = F.array_compact(F.array(*checks).cast("array<string>"))
        return F.struct(
            *(signal.alias(name) for name, signal in signals.items()),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    return let(
        _compute_counts(F.coalesce(text, F.lit("")), stop_words), apply_thresholds
    )


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        stop_word_matches = F.filter(
            words, lambda word: F.lower(word).isin(sorted(stop_words))
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_stop_words": F.size(stop_word_matches),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(*(counts[name].cast("bigint").alias(name) for name in COUNTS))

    all_words = F.regexp_extract_all(text, F.lit(f"{NON_WHITESPACE}+"), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(_ELLIPSIS)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    The first pass sorts integers (hash in the high 32 bits, position in the low 32) to find a small
    set of candidates. Only those are sorted again by text, which rules out hash collisions.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def pack_ngram(_word: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return F.sequence(ngram["start"], ngram["start"] + (_REPEAT_WINDOW - 1))

    # Truncated n-grams at the end of the text all differ in length, so they are never duplicates.
    candidates = _find_duplicates(
        F.transform(words, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    )


def _find_duplicates(items: Column, key) -> Column:
    """Return all items with a duplicate key. Items with equal keys must be adjacent when sorted."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), select_duplicates)
