"""Tests that rolling back a run leaves the tables as if it had never been loaded."""

from datetime import timedelta

import pytest

from smeltery.plans import loads
from smeltery.plans.rollback import LostHistoryError, rollback_run
from smeltery.sources.schemas import (
    CUSTOMER_FEED_SCHEMA,
    CUSTOMER_VERSION_SCHEMA,
    ORDER_FEED_SCHEMA,
)
from smeltery.storage.warehouse import DIM_CUSTOMER, FCT_ORDERS, SALES_MART
from tests.support import (
    Stopped,
    to_multiset,
    customer,
    day,
    create_df,
    expected_surrogate_key,
    order,
    stop_after_publishing,
    version,
)

STORED_VERSIONS = [version(1, day(1)), version(2, day(1))]
# The second run closes one version, overwrites another, and makes the third run's row stale.
CUSTOMERS = [
    customer(1, day(9), "XX", "r2"),
    customer(2, day(1), "XX", "r2"),
    customer(1, day(5), "CA", "r3"),
]
ORDERS = [
    order(f"{run} {n}", n, run_tag=run) for run in ("r1", "r2", "r3") for n in (1, 2)
]


def load_all(spark, warehouse, load) -> None:
    warehouse.table(DIM_CUSTOMER).replace(
        create_df(spark, CUSTOMER_VERSION_SCHEMA, STORED_VERSIONS)
    )
    feeds = {
        "customer_feed": create_df(spark, CUSTOMER_FEED_SCHEMA, CUSTOMERS),
        "order_feed": create_df(spark, ORDER_FEED_SCHEMA, ORDERS),
    }
    assert load.catch_up(warehouse, feeds).loaded == ["r1", "r2", "r3"]


@pytest.mark.parametrize(
    "load", [loads.STRICT, loads.QUARANTINING], ids=["strict", "quarantining"]
)
def test_rollback_reprocesses_only_later_runs_even_after_crash(spark, warehouse, load):
    load_all(spark, warehouse, load)
    with stop_after_publishing("customer"), pytest.raises(Stopped):
        rollback_run(warehouse, load, "r2")
    rollback_run(warehouse, load, "r2")

    updated_versions = [
        version(1, day(1), day(5), "NY", "r3"),
        version(1, day(5), None, "CA", "r3"),
    ]
    expected_df = create_df(
        spark, CUSTOMER_VERSION_SCHEMA, [*updated_versions, STORED_VERSIONS[1]]
    )
    assert to_multiset(warehouse.table(DIM_CUSTOMER).read()) == to_multiset(expected_df)
    facts = warehouse.table(FCT_ORDERS)
    mart = warehouse.table(SALES_MART)
    assert ("r3 1", expected_surrogate_key(1, day(5))) in to_multiset(
        facts.read(), "order_id", "customer_surrogate_id"
    )
    assert to_multiset(mart.read(), "run_tag", "state_id", "num_orders") == to_multiset(
        [("r1", "NY", 2), ("r3", "CA", 1), ("r3", "NY", 1)]
    )
    assert facts.versions()["r1"] == mart.versions()["r1"] == 1
    assert all(
        table.read().filter("run_tag = 'r2'").isEmpty()
        for table in warehouse.layer_tables()
    )

    table_versions = [table.versions() for table in warehouse.layer_tables()]
    assert (
        rollback_run(warehouse, load, "r2")
        == rollback_run(warehouse, load, "never")
        == []
    )
    assert [table.versions() for table in warehouse.layer_tables()] == table_versions
    rollback_run(warehouse, load, "r3")
    assert to_multiset(warehouse.table(DIM_CUSTOMER).read()) == to_multiset(
        create_df(spark, CUSTOMER_VERSION_SCHEMA, STORED_VERSIONS)
    )


def test_rollback_aborts_when_prior_dimension_snapshot_has_expired(spark, warehouse):
    load_all(spark, warehouse, loads.QUARANTINING)
    warehouse.table(DIM_CUSTOMER).expire(timedelta(0))
    with pytest.raises(LostHistoryError):
        rollback_run(warehouse, loads.QUARANTINING, "r2")
    assert warehouse.table(FCT_ORDERS).partitions() == ["r1", "r2", "r3"]
