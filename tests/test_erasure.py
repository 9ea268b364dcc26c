"""Tests for erasing customer names from all stored files. All names are synthetic."""

import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery.plans import loads
from smeltery.plans.erasure import (
    TABLES_WITH_NAMES,
    IncompleteErasureError,
    erase_customers,
)
from smeltery.queries import all_queries
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import (
    CUSTOMER_FEED_SCHEMA,
    CUSTOMER_VERSION_SCHEMA,
    ERASURE_REQUEST_SCHEMA,
    ORDER_FEED_SCHEMA,
)
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import BRONZE_CUSTOMER, DIM_CUSTOMER
from smeltery.streaming.accounts import keep_customer_history
from tests.support import to_multiset, customer, day, create_df, version, write_extract


@pytest.fixture
def requests(spark):
    return create_df(
        spark, ERASURE_REQUEST_SCHEMA, [(1, 1, None), (2, 1, day(1)), (3, None, day(1))]
    )


def names_in_storage(warehouse) -> set[str]:
    tables = map(
        pq.read_table,
        Path(warehouse.folder.uri.removeprefix("file:")).rglob("*.parquet"),
    )
    pii_tables = (table for table in tables if "last_name" in table.column_names)
    return {name for table in pii_tables for name in table["last_name"].to_pylist()} - {
        None
    }


def test_erasure_removes_names_from_all_files_and_is_idempotent(
    spark, warehouse, requests
):
    customers = [
        customer(1, day(1), last_name="Erased"),
        customer(1, None, last_name="Quarantined"),
        customer(None, day(1), last_name="Without id"),
        customer(2, day(1), run_tag="r2", last_name="Other"),
    ]
    feeds = {
        "customer_feed": create_df(spark, CUSTOMER_FEED_SCHEMA, customers),
        "order_feed": create_df(spark, ORDER_FEED_SCHEMA, []),
    }
    loads.QUARANTINING.catch_up(warehouse, feeds)
    rows_before = to_multiset(warehouse.table(DIM_CUSTOMER).read().drop("last_name"))
    for _ in range(2):
        erase_customers(warehouse, requests)
        assert names_in_storage(warehouse) == {"Without id", "Other"}
        assert warehouse.table(BRONZE_CUSTOMER).versions() == {"r1": 2, "r2": 1}
    assert (
        to_multiset(warehouse.table(DIM_CUSTOMER).read().drop("last_name"))
        == rows_before
    )


@pytest.mark.parametrize("way", ["strict", "quarantining", "stream"])
def test_later_loads_do_not_reintroduce_erased_names(
    spark, warehouse, requests, tmp_path, way
):
    erase_customers(warehouse, requests)
    erase_customers(warehouse, create_df(spark, ERASURE_REQUEST_SCHEMA, [(4, 3, None)]))
    customers = [
        customer(1, day(2), last_name="Erased"),
        customer(1, None, last_name="Quarantined"),
        customer(2, day(2), last_name="Other"),
        customer(3, day(2), last_name="Erased next"),
    ]
    extract = Extract(spark, write_extract(tmp_path, {"customer_feed": customers}))
    reopened_warehouse = warehouse.reopened()
    if way == "stream":
        keep_customer_history(
            reopened_warehouse, extract.stream("customer_feed")
        ).catch_up()
    else:
        getattr(loads, way.upper()).catch_up(reopened_warehouse, extract.feeds())
    assert names_in_storage(reopened_warehouse) == {"Other"}
    dim_rows = to_multiset(
        reopened_warehouse.table(DIM_CUSTOMER).read(), "id", "last_name"
    )
    assert dim_rows == to_multiset([(1, None), (2, "Other"), (3, None)])


def test_erasure_reports_undeleted_files_from_another_process(
    spark, warehouse, requests
):
    external_dir = warehouse.folder / DIM_CUSTOMER.name / "v000001"
    dim_df = create_df(
        spark, CUSTOMER_VERSION_SCHEMA, [version(1, day(1), last_name="Erased")]
    )
    dim_df.write.parquet(external_dir.uri)
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase_customers(warehouse, requests)
    assert exc_info.value.folders == [external_dir.uri]
    assert to_multiset(
        warehouse.table(DIM_CUSTOMER).read(), "last_name"
    ) == to_multiset([(None,)])


def test_erasure_covers_all_tables_with_names():
    modules = {sys.modules[query.__module__] for query in all_queries().values()}
    specs = [
        obj
        for module in modules
        for obj in vars(module).values()
        if isinstance(obj, TableSpec)
    ]
    pii_tables = {spec.name for spec in specs if "last_name" in spec.columns}
    assert pii_tables <= {spec.name for spec in TABLES_WITH_NAMES}
