"""Tests for the SCD Type 2 dimension."""

from datetime import datetime

import pytest

from smeltery.operators.type2 import StalePolicy, Type2
from smeltery.plans import dimension
from smeltery.plans.entities import CUSTOMERS
from smeltery.quality.gate import QualityGate, QualityGateError
from smeltery.quality.rules import Rule
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import (
    CUSTOMER_FEED_SCHEMA,
    CUSTOMER_VERSION_SCHEMA,
    VALIDITY_SCHEMA,
)
from smeltery.storage.scratch import materialize
from smeltery.storage.warehouse import DIM_CUSTOMER
from tests.messy_shop import RUNS
from tests.support import (
    OPEN_END,
    to_multiset,
    customer,
    day,
    create_df,
    expected_surrogate_key,
    get_executed_plan,
    settings,
    version,
    write_extract,
)

HISTORY = [version(1, day(2), ended=day(5)), version(1, day(5))]
ENDED_ON_THE_NINTH = [("newer", day(9), OPEN_END), ("closed", day(5), day(9))]


@pytest.mark.parametrize(
    ("incoming", "stale", "expected"),
    [
        ([customer(2, day(1))], "drop", [("new", day(1), OPEN_END)]),
        ([customer(1, day(9))], "drop", ENDED_ON_THE_NINTH),
        ([customer(1, day(7)), customer(1, day(9))], "drop", ENDED_ON_THE_NINTH),
        ([customer(1, day(5), "CA")], "drop", [("same", day(5), OPEN_END)]),
        ([customer(1, day(3))], "drop", []),
        ([customer(1, day(2))], "drop", []),
        ([customer(1, day(3))], "keep", [("stale", day(3), OPEN_END)]),
        ([customer(1, day(2))], "keep", [("stale", day(2), OPEN_END)]),
        ([customer(None, day(9)), customer(1, None)], "keep", []),
    ],
)
def test_change_set(spark, incoming, stale, expected):
    dim_df = create_df(spark, CUSTOMER_VERSION_SCHEMA, HISTORY)
    changes_df = CUSTOMERS.changes(
        dim_df, create_df(spark, CUSTOMER_FEED_SCHEMA, incoming), StalePolicy(stale)
    )
    assert to_multiset(
        changes_df, "change_type", "valid_from", "valid_to"
    ) == to_multiset(expected)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/New_York"])
def test_surrogate_keys_are_independent_of_session_time_zone(spark, zone):
    timestamps = [
        day(5),
        datetime(2024, 1, 5, 9, 0, 1, 250_000),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        feed_df = create_df(
            spark, CUSTOMER_FEED_SCHEMA, [customer(7, ts) for ts in timestamps]
        )
        keys = to_multiset(feed_df.select(CUSTOMERS.key_of_incoming()))
    assert keys == to_multiset([(expected_surrogate_key(7, ts),) for ts in timestamps])


def test_incremental_merge_matches_bulk_merge_and_is_idempotent(spark, messy_extract):
    extract = Extract(spark, messy_extract)
    feed_df = extract.customer_feed
    bulk, incremental = (dimension.warehouse_with_dimension(extract) for _ in range(2))
    dimension.merge_customer_runs(QualityGate(bulk), feed_df)
    for run_tag in [*RUNS, RUNS[-1]]:
        batch_df = feed_df.filter(feed_df.run_tag == run_tag)
        dimension.merge_customer_batch(
            QualityGate(incremental), batch_df, StalePolicy.DROP
        )
    assert to_multiset(incremental.table(DIM_CUSTOMER).read()) == to_multiset(
        bulk.table(DIM_CUSTOMER).read()
    )


def test_small_batch_prunes_dimension_with_semi_join(spark):
    dim_df = materialize(
        create_df(
            spark, CUSTOMER_VERSION_SCHEMA, [version(n, day(5)) for n in range(2_000)]
        )
    )
    batch_df = materialize(
        create_df(spark, CUSTOMER_FEED_SCHEMA, [customer(1, day(9))]).coalesce(1)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        changes_df = CUSTOMERS.changes(dim_df, batch_df)
        assert "LeftSemi" in get_executed_plan(changes_df)
        assert to_multiset(
            changes_df, "change_type", "valid_from", "valid_to"
        ) == to_multiset(ENDED_ON_THE_NINTH)


def test_large_merge_does_not_shuffle_closed_rows_unless_reopened(spark, at_scale):
    other_history = [version(2, day(2), ended=day(5)), version(2, day(5))]
    dim_df = materialize(
        create_df(spark, CUSTOMER_VERSION_SCHEMA, HISTORY + other_history)
    )
    batch_df = create_df(spark, CUSTOMER_FEED_SCHEMA, [customer(1, day(2), "CA")])
    merged_df = CUSTOMERS.apply(
        dim_df, materialize(CUSTOMERS.changes(dim_df, batch_df, "keep"))
    )
    expected = [
        version(1, day(2), state="CA", run_tag="r1"),
        HISTORY[1],
        *other_history,
    ]
    assert get_executed_plan(merged_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_executed_plan(merged_df)
    assert to_multiset(merged_df) == to_multiset(
        create_df(spark, CUSTOMER_VERSION_SCHEMA, expected)
    )


def test_update_between_two_current_versions_supersedes_older_version(spark, tmp_path):
    tables = {
        "dim_customer_prior": [
            version(n, day(start)) for n in (1, 2) for start in (2, 8)
        ],
        "customer_feed": [
            customer(1, day(5)),
            customer(2, day(1)),
            customer(3, day(1)),
        ],
    }
    extract_dir = write_extract(tmp_path, tables)
    assert to_multiset(
        dimension.scd2_close_existing(spark, extract_dir), "id"
    ) == to_multiset([(1,)])
    assert to_multiset(
        dimension.scd2_insert_existing(spark, extract_dir), "id"
    ) == to_multiset([(1,)])
    assert to_multiset(
        dimension.scd2_insert_new(spark, extract_dir), "id"
    ) == to_multiset([(2,), (3,)])


def test_rejected_change_set_leaves_dimension_unchanged(spark, messy_extract):
    extract = Extract(spark, messy_extract)
    warehouse = dimension.warehouse_with_dimension(extract)
    gate = QualityGate(
        warehouse, suites={"dim_customer": [Rule("not_null", "state_id")]}
    )
    with pytest.raises(QualityGateError, match="dim_customer"):
        dimension.merge_customer_runs(gate, extract.customer_feed)
    assert to_multiset(warehouse.table(DIM_CUSTOMER).read()) == to_multiset(
        extract.dimension
    )


def test_inferred_members_are_inserted_once_without_changing_existing_rows(
    spark, messy_extract
):
    extract = Extract(spark, messy_extract)
    warehouse = dimension.warehouse_with_dimension(extract)
    feeds = extract.order_feed, extract.customer_feed
    assert to_multiset(dimension.infer_members(warehouse, *feeds), "id") == to_multiset(
        [(98,), (99,)]
    )
    assert dimension.infer_members(warehouse, *feeds).isEmpty()
    dim_rows = to_multiset(warehouse.table(DIM_CUSTOMER).read())
    assert (
        dim_rows > to_multiset(extract.dimension)
        and dim_rows.total() == extract.dimension.count() + 2
    )


def test_scd2_supports_custom_entities(spark):
    price_scd = Type2(
        natural_key="sku", surrogate_key="price_key", updated="set_at", batch="upload"
    )
    feed_schema = {
        "sku": "string",
        "cents": "int",
        "set_at": "timestamp_ntz",
        "upload": "int",
    }
    dim_df = create_df(
        spark, {"price_key": "string"} | feed_schema | VALIDITY_SCHEMA, []
    )
    for row in [("lamp", 100, day(1), 1), ("lamp", 120, day(3), 2)]:
        dim_df = price_scd.apply(
            dim_df, price_scd.changes(dim_df, create_df(spark, feed_schema, [row]))
        )
    assert to_multiset(dim_df, "cents", *VALIDITY_SCHEMA) == to_multiset(
        [(100, False, day(1), day(3)), (120, True, day(3), OPEN_END)]
    )
