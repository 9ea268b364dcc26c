"""Test every report and audit against hand-calculated results for a small synthetic shop dataset."""

import pytest

from smeltery.queries import all_queries
from tests.support import (
    OPEN_END,
    to_multiset,
    customer,
    day,
    expected_surrogate_key,
    order,
    version,
    write_extract,
)

A, B = "2024-01-10-00-00", "2024-01-20-00-00"
JANUARY, SECOND, THIRD, FOURTH, NINTH = (day(n).date() for n in (1, 2, 3, 4, 9))
DAY = 86_400
ANN = {"first_name": "Ann", "last_name": "Lee", "datetime_created": day(1)}


def bought(item_id: str, item_name: str, order_day: int) -> dict:
    return {
        "item_id": item_id,
        "item_name": item_name,
        "datetime_order_placed": day(order_day),
    }


def span(
    customer_id: int,
    version_start_day: int,
    span_start_day: int,
    valid_to,
    version_count: int,
) -> tuple:
    keys = expected_surrogate_key(
        customer_id, day(version_start_day)
    ), expected_surrogate_key(customer_id, day(span_start_day))
    return keys[0], customer_id, keys[1], day(span_start_day), valid_to, version_count


SHOP_TABLES = {
    "dim_customer_prior": [
        version(1, day(1), day(3), "NY", **ANN),
        version(1, day(3), None, "CA", **ANN),
        version(2, day(1), None, "NY", **ANN),
        version(2, day(2), None, "NY", **ANN),
        version(4, day(1), day(2), "TX", **ANN),
        version(4, day(2), None, "TX", **ANN),
    ],
    "customer_feed": [
        customer(1, day(5), "WA", A),
        customer(1, day(6), "WA", A),
        customer(3, day(4), None, B),
    ],
    "order_feed": [
        order("a", 1, None, A, **bought("L", "Lamp", 2)),
        order("a", 1, day(4), B, **bought("L", "Lamp", 2)),
        *[order("b", 1, day(4), A, **bought("D", " desk", 2))] * 2,
        order("c", 2, day(4), A, **bought("L", "lamp", 3)),
        order("d", 3, None, A, **bought("L", "Lamp", 9)),
    ],
    "fct_orders_prior": [
        order("x", 1, day(2), customer_surrogate_id=expected_surrogate_key(1, day(1)))
    ],
}

EXPECTED = {
    "dq_not_null": [(3, None, None, None, None, day(4), B, "state_id")],
    "dq_unique": [(A, "b", 2, 1)],
    "dq_references": [(A, "known", 4, 2), (A, "later", 1, 1), (B, "known", 1, 1)],
    "dq_run_drift": [(A, 5, 0.4, None, None), (B, 1, 0.0, 0.2, 0.6)],
    "late_arrivals": [
        ("customer_feed", A, 0, 2),
        ("customer_feed", B, 1, 1),
        ("order_feed", A, 0, 5),
        ("order_feed", B, 1, 1),
    ],
    "dim_history_audit": [(2, 2, 2, 0, 1)],
    "scd2_collapse_unchanged": [
        span(1, 1, 1, day(3), 1),
        span(1, 3, 3, OPEN_END, 1),
        span(2, 1, 1, OPEN_END, 1),
        span(2, 2, 2, OPEN_END, 1),
        span(4, 1, 1, OPEN_END, 2),
        span(4, 2, 1, OPEN_END, 2),
    ],
    "scd2_arrival_classes": [(A, "newer", 2, 1), (B, "new", 1, 1)],
    "merge_conflicts": [(A, expected_surrogate_key(1, day(3)), 1, 2, 2, day(6))],
    "layer_reconciliation": [(A, 5, 6, 1, 1, 4, False), (B, 1, 1, 0, 0, 1, True)],
    "order_corrections": [(A, "first_seen", 4), (B, "delivered", 1)],
    "sales_mart_trend": [
        ("WA", FOURTH, 2, 2, 0, 2, 2 / 3),
        ("NY", FOURTH, 1, 1, 0, 1, 1 / 3),
    ],
    "sales_mart_rollup": [
        ("month_state", JANUARY, "WA", 2, 1),
        ("month_state", JANUARY, "NY", 1, 1),
        ("month_state", None, None, 1, 1),
        ("month", JANUARY, None, 3, 2),
        ("month", None, None, 1, 1),
        ("state", None, "WA", 2, 1),
        ("state", None, "NY", 1, 1),
        ("state", None, None, 1, 1),
        ("total", None, None, 4, 3),
    ],
    "sales_mart_restatement": [(SECOND, "NY", 1, 0, -1), (SECOND, "CA", 0, 1, 1)],
    "delivery_lead_times": [("WA", 2, *[2 * DAY] * 5), ("NY", 1, *[DAY] * 5)],
    "open_order_backlog": [
        ("WA", SECOND, 2, 0, 2),
        ("WA", FOURTH, 0, 2, 0),
        ("NY", THIRD, 1, 0, 1),
        ("NY", FOURTH, 0, 1, 0),
        (None, NINTH, 1, 0, 1),
    ],
    "top_items_by_state": [
        ("WA", JANUARY, 1, "D", 1),
        ("WA", JANUARY, 2, "L", 1),
        ("NY", JANUARY, 1, "L", 1),
        (None, JANUARY, 1, "L", 1),
    ],
    "item_pairs": [("desk", "lamp", 1, 1.0)],
    "customer_recency_frequency": [
        (1, 2, day(2), day(2), 7, 4, 1),
        (2, 1, day(3), day(3), 6, 1, 2),
        (3, 1, day(9), day(9), 0, 1, 4),
    ],
    "signup_cohort_retention": [(JANUARY, JANUARY, 3, 2, 2 / 3)],
    "state_moves": [("NY", "CA", 1, 1, day(3)), ("CA", "WA", 1, 1, day(5))],
    "dim_month_end_counts": [
        (JANUARY, "CA", 1),
        (JANUARY, "NY", 1),
        (JANUARY, "TX", 1),
    ],
    "duplicate_account_groups": [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)],
}


@pytest.fixture(scope="module")
def extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("tiny"), SHOP_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, extract, name):
    assert to_multiset(all_queries()[name](spark, extract)) == to_multiset(
        EXPECTED[name]
    )
