"""Tests for the bronze/silver/gold load: quality gates and recovery from interrupted runs."""

import re
from dataclasses import replace

import pytest

from smeltery.cli import POLICIES
from smeltery.operators.type2 import StalePolicy
from smeltery.plans import (
    backfill,
    bronze,
    facts,
    gold,
    loads,
    quarantine,
    silver,
    upkeep,
)
from smeltery.plans.dimension import (
    infer_members,
    rebuild_history,
    warehouse_with_dimension,
)
from smeltery.plans.layered import Layer, MissingInputError, Step
from smeltery.quality.gate import QUALITY_RESULTS, QualityGate, QualityGateError
from smeltery.session import BackgroundExecutor
from smeltery.sources.extract import TABLES, Extract
from smeltery.sources.schemas import (
    CUSTOMER_FEED_SCHEMA,
    CUSTOMER_VERSION_SCHEMA,
    ORDER_FEED_SCHEMA,
    SURROGATE_KEY_SCHEMA,
    VALIDITY_SCHEMA,
)
from smeltery.storage.warehouse import (
    BRONZE_ORDERS,
    DIM_CUSTOMER,
    FCT_ORDERS,
    SALES_MART,
)
from tests.support import (
    OPEN_END,
    Stopped,
    assert_matches_definition,
    to_multiset,
    customer,
    day,
    create_df,
    expected_surrogate_key,
    order,
    stop_after_publishing,
    version,
    written_plans,
)


@pytest.fixture
def feeds(spark):
    return lambda customers, orders: {
        "customer_feed": create_df(spark, CUSTOMER_FEED_SCHEMA, customers),
        "order_feed": create_df(spark, ORDER_FEED_SCHEMA, orders),
    }


def row_counts(warehouse) -> list[int]:
    return [table.read().count() for table in warehouse.layer_tables()]


def test_scheduled_load_sets_minute_run_tag_and_audit_timestamp(
    spark, warehouse, feeds
):
    sources = feeds(
        [customer(1, day(1))], [order("a", 1, day(2)), order("b", 1, day(2, 23))]
    )
    run_tag = loads.run_scheduled_load(
        spark, sources, warehouse.folder.uri, warehouse.database
    )
    assert re.fullmatch(r"\d{4}(-\d\d){4}", run_tag)
    assert to_multiset(gold.read_mart(warehouse)) == to_multiset(
        [(run_tag, day(2).date(), "NY", 2)]
    )
    assert to_multiset(spark.table("bi.sales_mart")) == to_multiset(
        [("NY", day(2).date(), 2)]
    )
    assert (
        warehouse.table(FCT_ORDERS).read().filter("etl_inserted IS NOT NULL").count()
        == 2
    )
    assert to_multiset(
        warehouse.table(QUALITY_RESULTS).read(), "dataset", "run_tag", "success"
    ) == to_multiset(
        [(table.spec.name, run_tag, True) for table in warehouse.layer_tables()]
    )


@pytest.mark.parametrize(
    ("customer_id", "orders", "failed", "layer", "counts"),
    [
        (
            None,
            [order("a", 1), order("a", 1)],
            "customer,orders",
            None,
            [0, 0, 2, 0, 0],
        ),
        (1, [order("a", 2)], "fct_orders", "bronze", [1, 1, 2, 0, 0]),
        (1, [order("a", 3)], "sales_mart", "silver", [1, 1, 3, 1, 0]),
    ],
)
def test_quality_gate_failure_publishes_only_upstream_layers(
    spark, warehouse, feeds, customer_id, orders, failed, layer, counts
):
    duplicate_current_rows = [version(2, day(1)), version(2, day(2))]
    warehouse.table(DIM_CUSTOMER).replace(
        create_df(spark, CUSTOMER_VERSION_SCHEMA, duplicate_current_rows)
    )
    with pytest.raises(QualityGateError) as exc_info:
        loads.STRICT.run(
            warehouse, feeds([customer(customer_id, day(1))], orders), "r1"
        )
    assert exc_info.value.datasets == failed.split(",")
    assert row_counts(warehouse) == counts
    assert to_multiset(
        upkeep.get_run_status(warehouse).drop("validated_at")
    ) == to_multiset([("r1", layer, failed)])


@pytest.mark.parametrize("layer", [silver.SILVER_LAYER, gold.SALES_BY_CURRENT_STATE])
def test_layer_raises_on_missing_inputs(spark, warehouse, layer):
    with pytest.raises(MissingInputError, match="orders"):
        layer.load(QualityGate(warehouse), {"customer": spark.range(1)})
    assert warehouse.folder.names() == []


def test_resume_raises_if_run_was_never_ingested(warehouse):
    with pytest.raises(MissingInputError):
        loads.STRICT.resume(warehouse, "r1")


def test_load_supports_custom_layer(warehouse, feeds):
    def count_delivered(facts_df, dim_df):
        return gold.count_sales(facts_df.filter("delivered_on IS NOT NULL"), dim_df)

    custom_gold = Layer(
        Step(SALES_MART, count_delivered, ["fct_orders", "dim_customer"])
    )
    sources = feeds([customer(1, day(1))], [order("a", 1, day(2)), order("b", 1)])
    replace(loads.STRICT, gold=custom_gold).run(warehouse, sources, "r1")
    assert to_multiset(gold.read_mart(warehouse)) == to_multiset(
        [("r1", day(2).date(), "NY", 1)]
    )


@pytest.mark.parametrize(
    "table", ["customer", "dim_customer", "fct_orders", "sales_mart"]
)
@pytest.mark.parametrize("policy", ["strict", "reporting", "quarantining"])
def test_interrupted_catch_up_can_be_restarted(warehouse, feeds, policy, table):
    load = POLICIES[policy]
    sources = feeds(
        [customer(1, day(1), "NY", "r1"), customer(1, day(2), "CA", "r2")],
        [order("a", 1, run_tag="r1"), order("b", 1, run_tag="r2")],
    )
    with stop_after_publishing(table), pytest.raises(Stopped):
        load.catch_up(warehouse, sources)
    reopened_warehouse = warehouse.reopened()
    assert load.catch_up(reopened_warehouse, sources).refusals == {}
    assert row_counts(reopened_warehouse) == [2] * 5
    assert to_multiset(gold.read_mart(reopened_warehouse)) == to_multiset(
        [("r1", None, "NY", 1), ("r2", None, "CA", 1)]
    )
    assert to_multiset(
        reopened_warehouse.table(FCT_ORDERS).read(), "order_id", *SURROGATE_KEY_SCHEMA
    ) == to_multiset(
        [
            ("a", expected_surrogate_key(1, day(1))),
            ("b", expected_surrogate_key(1, day(2))),
        ]
    )


@pytest.mark.parametrize("policy", ["strict", "reporting", "quarantining"])
def test_out_of_order_run_is_loaded_exactly_once(warehouse, feeds, policy):
    load = POLICIES[policy]
    customers = [customer(1, day(2), "CA", "r2"), customer(1, day(1), "NY", "r1")]
    orders = [
        order("b", 1, run_tag="r2"),
        order("a", 1, run_tag="r1"),
        order("c", 1, run_tag=""),
    ]
    assert load.catch_up(warehouse, feeds(customers[:1], orders[:1])).loaded == ["r2"]
    report = load.catch_up(warehouse.reopened(), feeds(customers, orders))
    assert report.statuses == {"": "refused", "r1": "loaded", "r2": "finished"}
    assert to_multiset(gold.read_mart(warehouse)) == to_multiset(
        [("r1", None, "CA", 1), ("r2", None, "CA", 1)]
    )

    versions = [table.versions() for table in warehouse.layer_tables()]
    assert load.catch_up(warehouse, feeds(customers, orders)).finished == ["r1", "r2"]
    assert [table.versions() for table in warehouse.layer_tables()] == versions


def test_invalid_run_is_rejected_until_corrected(warehouse, feeds):
    orders = [order("a", 1), order("a", 1), order("b", 1, run_tag="r2")]
    sources = feeds([customer(1, day(1), run_tag="r2")], orders)
    statuses = [loads.STRICT.catch_up(warehouse, sources).statuses for _ in range(2)]
    assert statuses == [
        {"r1": "refused", "r2": "loaded"},
        {"r1": "refused", "r2": "finished"},
    ]
    assert loads.STRICT.catch_up(warehouse, loads.clean_feeds(sources)).loaded == ["r1"]
    warehouse.drop()
    assert to_multiset(warehouse.reopened().read_view()) == to_multiset(
        [("NY", None, 1)]
    )


def test_scheduled_load_can_keep_stale_rows(spark, warehouse, feeds):
    warehouse.table(DIM_CUSTOMER).replace(
        create_df(spark, CUSTOMER_VERSION_SCHEMA, [version(1, day(5))])
    )
    warehouse_args = warehouse.folder.uri, warehouse.database
    sources = feeds([customer(1, day(1), "CA")], [order("a", 1)])
    loads.run_scheduled_load(
        spark, sources, *warehouse_args, "r1", load=loads.REPORTING, stale="keep"
    )
    assert to_multiset(gold.read_mart(warehouse)) == to_multiset(
        [("r1", None, "NY", 1), ("r1", None, "CA", 1)]
    )
    with pytest.raises(ValueError, match="quarantining"):
        loads.with_stale_policy(loads.QUARANTINING, StalePolicy.KEEP)


@pytest.mark.parametrize(
    "load",
    [loads.STRICT, loads.QUARANTINING, loads.with_stale_policy(loads.STRICT, "keep")],
)
def test_customer_record_supersedes_inferred_member_even_if_older(
    warehouse, feeds, load
):
    early_sources = feeds([], [order("a", 1, datetime_order_placed=day(9))])
    infer_members(
        warehouse, early_sources["order_feed"], early_sources["customer_feed"]
    )
    sources = feeds([customer(1, day(2), "CA")], [order("b", 1)])
    load.run(warehouse, sources, "r2")
    assert to_multiset(gold.read_mart(warehouse)) == to_multiset(
        [("r2", None, "CA", 1)]
    )

    expected_history = to_multiset(
        [(None, False, day(9), day(9)), ("CA", True, day(2), OPEN_END)]
    )
    assert (
        to_multiset(warehouse.table(DIM_CUSTOMER).read(), "state_id", *VALIDITY_SCHEMA)
        == expected_history
    )
    rebuild_history(warehouse, sources["customer_feed"])
    assert (
        to_multiset(warehouse.table(DIM_CUSTOMER).read(), "state_id", *VALIDITY_SCHEMA)
        == expected_history
    )


def test_reader_sees_only_complete_runs_during_concurrent_loads(
    spark, warehouse, feeds
):
    run_tags = ["r1", "r2", "r3", "r4"]
    customers = [customer(n, day(1), run_tag=tag) for n, tag in enumerate(run_tags)]
    orders = [
        order(f"{tag}{k}", n, run_tag=tag)
        for n, tag in enumerate(run_tags)
        for k in range(40)
    ]
    sources = feeds([*customers, customer(None, day(1), run_tag="r2")], orders)
    tables = [warehouse.table(spec) for spec in (BRONZE_ORDERS, FCT_ORDERS)]
    observed_counts = set()
    with BackgroundExecutor(spark) as executor:
        future = executor.start(
            backfill.backfill_beside_newest, warehouse, loads.STRICT, sources
        )
        while not future.done():
            observed_counts.update(
                count
                for table in tables
                for count in to_multiset(table.read(), "run_tag").values()
            )
    assert [report.loaded for report in future.result()] == [["r4"], ["r1", "r3"]]
    assert observed_counts == {40} and tables[0].partitions() == ["r1", "r3", "r4"]
    assert to_multiset(warehouse.table(DIM_CUSTOMER).read(), "id") == to_multiset(
        [(0,), (2,), (3,)]
    )


def test_every_order_row_is_loaded_or_quarantined(spark, messy_extract):
    extract = Extract(spark, messy_extract)
    warehouse = warehouse_with_dimension(extract)
    assert loads.QUARANTINING.catch_up(warehouse, extract.feeds()).refusals == {}
    output_specs = [FCT_ORDERS, FCT_ORDERS.quarantine, BRONZE_ORDERS.quarantine]
    output_rows = [
        to_multiset(warehouse.table(spec).read(), *ORDER_FEED_SCHEMA)
        for spec in output_specs
    ]
    assert sum(output_rows, to_multiset([])) == to_multiset(extract.order_feed)
    assert warehouse.table(QUALITY_RESULTS).read().filter("NOT success").isEmpty()
    loads.QUARANTINING.catch_up(warehouse, extract.feeds())
    assert_matches_definition(
        gold.read_mart(warehouse), loads.etl_run_quarantine, messy_extract
    )


def test_interrupted_replay_loads_each_resolved_order_exactly_once(warehouse, feeds):
    second_run_customers = [
        customer(1, day(2), "WA", "r2"),
        customer(2, day(2), "CA", "r2"),
    ]
    sources = feeds(
        [customer(1, day(1), "NY"), *second_run_customers],
        [order("a", 1), order("b", 2), order("c", 3), order("d", 3, run_tag="r2")],
    )
    loads.QUARANTINING.catch_up(warehouse, sources)
    with stop_after_publishing("fct_orders"), pytest.raises(Stopped):
        quarantine.replay_orders(warehouse)
    assert quarantine.replay_orders(warehouse) == ["r1"]
    assert quarantine.replay_orders(warehouse) == []
    assert to_multiset(gold.read_mart(warehouse)) == to_multiset(
        [("r1", None, "NY", 1), ("r1", None, "CA", 1)]
    )
    assert to_multiset(warehouse.table(FCT_ORDERS).read(), "order_id") == to_multiset(
        [("a",), ("b",)]
    )
    assert to_multiset(
        warehouse.table(FCT_ORDERS.quarantine).read(), "order_id"
    ) == to_multiset([("c",), ("d",)])


def test_repair_rewrites_only_changed_partitions(spark, warehouse):
    key = expected_surrogate_key(1, day(1))
    fact_rows = [
        order("a", 1, run_tag="r1", customer_surrogate_id=key, etl_inserted=day(3)),
        order("b", 9, run_tag="r1", etl_inserted=day(3)),
        order("c", 1, run_tag="r2", customer_surrogate_id="gone", etl_inserted=day(4)),
    ]
    table = warehouse.table(FCT_ORDERS)
    before_df = table.replace(create_df(spark, TABLES["fct_orders_prior"], fact_rows))
    dim_df = create_df(spark, CUSTOMER_VERSION_SCHEMA, [version(1, day(1))])
    with written_plans(spark) as plans:
        facts.repair_facts(table, dim_df, create_df(spark, CUSTOMER_FEED_SCHEMA, []))
    (rewrite_plan,) = [plan for plan in plans if "item_name" in plan]
    assert "run_tag=r2" in rewrite_plan and "run_tag=r1" not in rewrite_plan
    assert table.versions() == {"r1": 1, "r2": 2}
    assert to_multiset(table.read(), "order_id", *SURROGATE_KEY_SCHEMA) == to_multiset(
        [("a", key), ("b", None), ("c", key)]
    )
    assert to_multiset(table.read().drop(*SURROGATE_KEY_SCHEMA)) == to_multiset(
        before_df.drop(*SURROGATE_KEY_SCHEMA)
    )


def has_no_null_id(rows) -> bool:
    return all(row.id is not None for row in rows)


def repeats_no_order(rows) -> bool:
    ids = [row.order_id for row in rows if row.order_id is not None]
    return len(ids) == len(set(ids))


@pytest.mark.parametrize(
    ("query", "feed", "passes"),
    [
        (bronze.bronze_customer, "customer_feed", has_no_null_id),
        (bronze.bronze_orders, "order_feed", repeats_no_order),
        (bronze.stamped_orders, "order_feed", bool),
    ],
)
def test_valid_batches_are_ingested_unchanged_with_one_audit_timestamp(
    spark, messy_extract, query, feed, passes
):
    source_df = Extract(spark, messy_extract).read(feed)
    rows = source_df.collect()
    expected = [
        row for row in rows if passes([r for r in rows if r.run_tag == row.run_tag])
    ]
    bronze_df = query(spark, messy_extract)
    assert expected and to_multiset(bronze_df, *source_df.columns) == to_multiset(
        expected
    )
    run_timestamps = list(to_multiset(bronze_df, "run_tag", "etl_inserted"))
    assert (
        len(run_timestamps) == len(dict(run_timestamps))
        and None not in dict(run_timestamps).values()
    )
