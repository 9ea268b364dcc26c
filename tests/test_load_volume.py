"""Tests that shuffles scale with batch size, not dimension size, and that IDs are stored compactly."""

import pytest
from pyspark.sql import functions as F

from smeltery.operators.joins import split_by_bloom_filter
from smeltery.plans.entities import CUSTOMERS
from smeltery.plans.facts import key_orders
from smeltery.plans.gold import count_sales
from smeltery.plans.publishing import add_audit_columns
from smeltery.sources.schemas import CUSTOMER_VERSION_SCHEMA, ORDER_FEED_SCHEMA
from smeltery.storage.scratch import materialize
from smeltery.storage.warehouse import BRONZE_ORDERS
from tests.support import (
    to_multiset,
    day,
    create_df,
    expected_surrogate_key,
    order,
    settings,
    version,
)

VERSIONS = [version(n, day(1)) for n in range(30_000)]
BATCH_SIZE = 1_000
# The threshold is too low to broadcast a batch's join keys, but fits a Bloom filter of them.
SMALL_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": 5_000}


@pytest.fixture(scope="module")
def dimension(spark):
    return materialize(create_df(spark, CUSTOMER_VERSION_SCHEMA, VERSIONS).coalesce(1))


def count_shuffled_rows(df) -> int:
    """Return the total shuffle records written for a DataFrame that has already been collected."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        count = sum(count_in_subtree(children.apply(n)) for n in range(children.size()))
        if node.nodeName() == "Exchange":
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_facts_and_sales_shuffle_only_customers_with_orders(spark, dimension):
    orders = [order(str(n), n) for n in [*range(BATCH_SIZE), -1, None]]
    orders_df = materialize(create_df(spark, ORDER_FEED_SCHEMA, orders).coalesce(1))
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        facts_df = key_orders(orders_df, dimension)
        keys = [
            (row.customer_id, row.customer_surrogate_id) for row in facts_df.collect()
        ]
        sales_df = count_sales(materialize(facts_df), dimension)
        assert to_multiset(sales_df) == to_multiset(
            [("r1", None, "NY", BATCH_SIZE), ("r1", None, None, 2)]
        )
    matched_keys = [(n, expected_surrogate_key(n, day(1))) for n in range(BATCH_SIZE)]
    assert to_multiset(keys) == to_multiset([*matched_keys, (-1, None), (None, None)])
    assert 0 < count_shuffled_rows(facts_df) < 5 * BATCH_SIZE
    assert 0 < count_shuffled_rows(sales_df) < 5 * BATCH_SIZE


def test_merge_shuffle_scales_with_changed_versions(spark, dimension):
    changed_rows = [version(n, day(1), state="CA") for n in range(-5, BATCH_SIZE)]
    changes_df = materialize(
        create_df(spark, CUSTOMER_VERSION_SCHEMA, changed_rows).coalesce(1)
    )
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        merged_df = CUSTOMERS.apply(dimension, changes_df)
        assert to_multiset(merged_df) == to_multiset(
            create_df(
                spark, CUSTOMER_VERSION_SCHEMA, changed_rows + VERSIONS[BATCH_SIZE:]
            )
        )
    assert 0 < count_shuffled_rows(merged_df) < 5 * BATCH_SIZE


def test_bloom_filter_is_skipped_for_too_many_keys_or_mismatched_key_types(spark):
    df = spark.range(100)
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        assert split_by_bloom_filter(df, spark.range(10_000), ["id"]) is None
        assert (
            split_by_bloom_filter(df, df.select(F.col("id").cast("int")), ["id"])
            is None
        )


def test_hex_ids_are_compressed_below_one_byte_per_digit(spark, warehouse):
    orders = [order(row["customer_surrogate_id"], 1) for row in VERSIONS]
    table = warehouse.table(BRONZE_ORDERS)
    table.replace(
        add_audit_columns(create_df(spark, ORDER_FEED_SCHEMA, orders).coalesce(1))
    )
    _, size_bytes = table.file_sizes()["r1"]
    assert size_bytes < 24 * len(orders)
