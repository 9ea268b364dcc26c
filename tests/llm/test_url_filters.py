from fnmatch import fnmatchcase

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.url_filters import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    classify_urls,
    site_rule,
)
from tests.llm.support import documents, with_clashing_columns
from tests.support import to_multiset, get_executed_plan


def pages(spark, rows):
    return with_clashing_columns(documents(spark, rows).toDF("page_id", "url"))


@given(
    st.lists(st.text("abé*?", max_size=7), min_size=20, max_size=40),
    st.lists(st.text("abé😀", max_size=8), max_size=12),
)
@settings(deadline=None, database=None)
def test_automaton_returns_first_matching_glob(patterns, texts):
    expected = [
        next(
            (n for n, glob in enumerate(patterns) if fnmatchcase(text, glob)),
            len(patterns),
        )
        for text in texts
    ]
    automaton = GlobAutomaton([pattern.encode() for pattern in patterns])
    assert automaton.first_match(pa.array(texts, pa.string())).tolist() == expected


def test_pattern_can_span_multiple_state_words():
    automaton = GlobAutomaton([b"ab" * 100 + b"*z"])
    texts = pa.array(["ab" * 100 + "..z", "ab" * 99 + "z", "ab" * 100 + "#z"])
    assert automaton.first_match(texts).tolist() == [0, 1, 1]


def test_rule_precedence_is_priority_then_length_then_block(spark):
    rules = [
        site_rule(ALLOW, "example.org/"),
        site_rule(BLOCK, "example.org/tag/"),
        UrlRule("tied", ALLOW, "*.example.org", "/?ag/x*"),
        UrlRule("urgent", BLOCK, "CDN?.*", "*.js", priority=1),
    ]
    expected = {
        "https://www.EXAMPLE.org/about": ("example.org/", ALLOW),
        "https://example.org/tag/x": ("example.org/tag/", BLOCK),
        "https://example.org/bag/x": ("tied", ALLOW),
        "https://cdn1.example.org/bag/x.js?v=2": ("urgent", BLOCK),
        "https://cdn1.example.net/" + "long/" * 20_000 + "x.js": ("urgent", BLOCK),
        "https://badexample.org/": (None, "undecided"),
        "https://example.net/.example.org/": (None, "undecided"),
    }
    classified_df = classify_urls(
        pages(spark, list(expected)), rules, default="undecided"
    )
    assert [row[3:] for row in sorted(classified_df.collect())] == list(
        expected.values()
    )
    assert "Exchange" not in get_executed_plan(classified_df)


def test_null_malformed_and_duplicate_rows_get_default_verdict(spark):
    rows = [(None, None), (1, ""), (2, "no scheme"), (2, "no scheme")]
    expected = [(page_id, "", "", None, ALLOW) for page_id, _ in rows]
    assert to_multiset(classify_urls(pages(spark, rows), [])) == to_multiset(expected)


def test_normalization_prevents_block_rule_bypass(spark):
    blocked = [
        "http://guest:x@Example.org.:8080/private/a",
        "http://example.org/%70riv%41te/../%70rivate/",
        "http://example.org//private/./a/..",
        "http://example.org/" + "a/" * 20_000 + "%2E%2e/" * 20_001 + "private/é",
    ]
    allowed = [
        None,
        "",
        "http://example.org:80@example.net/private/",
        "http://example.org/private%2Fa",
        "http://example.org:80/private/../public",
    ]
    pages_df = pages(spark, blocked + allowed)

    def get_verdicts(normalize: bool) -> list[str]:
        classified_df = classify_urls(
            pages_df, [site_rule(BLOCK, "example.org/private/")], normalize=normalize
        )
        return [row.verdict for row in sorted(classified_df.collect())]

    assert set(get_verdicts(normalize=False)) == {ALLOW}
    assert get_verdicts(normalize=True) == [BLOCK] * len(blocked) + [ALLOW] * len(
        allowed
    )
