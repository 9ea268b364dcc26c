"""Tests for data quality rules, the results table, suite files and rule suggestions."""

import pytest

from smeltery.quality.gate import QUALITY_RESULTS, QualityGate, QualityGateError
from smeltery.quality.rules import Rule, evaluate_rules
from smeltery.quality.suggestions import (
    adopt_suggestions,
    dq_suggest_rules,
    suggest_rules,
)
from smeltery.quality.suite_files import read_suites
from smeltery.sources.schemas import ORDER_FEED_SCHEMA, RULE_SCHEMA
from tests.support import NOT_NULL, UNIQUE, to_multiset, create_df, order, write_suite


@pytest.mark.parametrize(
    ("rule", "values", "unexpected", "success"),
    [
        (Rule("unique", "value"), ["1", "1", None, None, "2"], 2, False),
        (Rule("unique", "value"), ["a", "A", "a ", None, None], 0, True),
        (Rule("unique", "value"), [], 0, True),
        (Rule("not_null", "value"), ["", " ", None], 1, False),
        (Rule("not_null", "value"), [], 0, True),
        (Rule("not_null", "value", tolerance=0.25), ["a", "b", "c", None], 1, True),
        (Rule("max_length", "value", bound=2), ["😀😀", "abc", None], 1, False),
    ],
)
def test_rule_evaluation(spark, rule, values, unexpected, success):
    df = create_df(spark, {"value": "string"}, [(value,) for value in values])
    expected_row = (rule.rule_type, "value", len(values), unexpected, success)
    assert to_multiset(evaluate_rules(df, [rule])) == to_multiset([expected_row])


@pytest.mark.parametrize(
    "stated", [("positive", "a"), ("max_length", "a"), ("unique", "a", 3)]
)
def test_invalid_rule_definition_raises(stated):
    with pytest.raises(ValueError):
        Rule(*stated)


def test_runs_are_validated_separately_and_results_are_appended(spark, warehouse):
    rows = [order("a", 1, run_tag=run_tag) for run_tag in ("r1", "r2", "r2")]
    datasets = {"orders": create_df(spark, ORDER_FEED_SCHEMA, rows)}
    assert QualityGate(warehouse, enforce=False).check(datasets) == {}
    with pytest.raises(QualityGateError, match="r2.*orders"):
        QualityGate(warehouse).require(datasets)
    results_df = warehouse.table(QUALITY_RESULTS).read()
    assert to_multiset(results_df, "run_tag", "success") == to_multiset(
        [("r1", True), ("r2", False)] * 2
    )
    assert len(to_multiset(results_df, "validated_at")) == 2


def test_suite_files_are_parsed_into_rules(spark, tmp_path):
    write_suite(tmp_path, "customer", (NOT_NULL, {"column": "id"}))
    write_suite(tmp_path, "orders", (UNIQUE, {"column": "order_id", "mostly": 0.9}))
    assert read_suites(spark, write_suite(tmp_path, "sales_mart")) == {
        "customer": [Rule("not_null", "id")],
        "orders": [Rule("unique", "order_id", tolerance=0.1)],
        "sales_mart": [],
    }


@pytest.mark.parametrize(
    "expectation", [("expect_good_weather", {"column": "id"}), (UNIQUE, {})]
)
def test_invalid_suite_file_raises(spark, tmp_path, expectation):
    with pytest.raises(ValueError, match="customer"):
        read_suites(spark, write_suite(tmp_path, "customer", expectation))


def test_suggested_rules_tolerate_one_bad_batch_and_reject_the_next(spark, warehouse):
    schema = {"till_id": "bigint", "note": "string", "run_tag": "string"}

    def make_batch(run_tag, null_ids=False):
        return [
            (None if null_ids else n, "abcd" if n % 2 else None, run_tag)
            for n in range(20)
        ]

    history_df = create_df(
        spark,
        schema,
        make_batch("r1") + make_batch("r2", True) + make_batch("r3") + make_batch("r4"),
    )
    suggestions_df = suggest_rules(
        {"tills": history_df}, {"tills": [Rule("unique", "till_id")]}
    )
    assert to_multiset(suggestions_df) == to_multiset(
        [
            ("tills", "not_null", "till_id", None, 0.0, 3, 2, True),
            ("tills", "max_length", "note", 6, 0.0, 3, 3, True),
        ]
    )
    gate = QualityGate(warehouse, suites=adopt_suggestions(suggestions_df, {}))
    incoming_df = create_df(
        spark, schema, make_batch("r5") + make_batch("r6", null_ids=True)
    )
    assert list(gate.check({"tills": incoming_df})) == ["r6"]


def test_suggestions_for_messy_feeds_are_valid_rules(spark, messy_extract):
    suggestions_df = dq_suggest_rules(spark, messy_extract)
    rule_counts = to_multiset(suggestions_df, *RULE_SCHEMA)
    assert set(rule_counts.values()) == {1}
    assert ("orders", "max_length", "item_name") in rule_counts
    assert ("orders", "unique", "customer_id") not in rule_counts
    assert set(adopt_suggestions(suggestions_df, {})) == {"customer", "orders"}
