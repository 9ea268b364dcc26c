"""Tests for synthetic feed generation and masked staging data."""

from uuid import UUID

from smeltery.sources import synthetic
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA
from tests.support import to_multiset, day


def test_generated_feeds_are_deterministic_with_valid_schemas_and_keys(spark):
    feeds = synthetic.generate_feeds(spark, day(1), customers=50, orders=400)
    assert dict(feeds["customer_feed"].dtypes) == CUSTOMER_SCHEMA
    assert dict(feeds["order_feed"].dtypes) == ORDER_SCHEMA
    customers = feeds["customer_feed"].collect()
    orders = feeds["order_feed"].collect()
    assert sorted(row.id for row in customers) == list(range(50))
    assert {row.state_id for row in customers} <= set(synthetic.STATE_CODES)
    assert len({row.order_id for row in orders}) == 400
    assert {UUID(row.order_id).version for row in orders} == {4}
    assert {row.customer_id for row in orders} <= set(range(50))
    assert {row.item_name for row in orders} == set(synthetic.ITEM_NAMES)

    same_day_feeds, next_day_feeds = (
        synthetic.generate_feeds(spark, day(n), 50, 400) for n in (1, 2)
    )
    assert to_multiset(same_day_feeds["order_feed"]) == to_multiset(orders)
    assert not to_multiset(next_day_feeds["order_feed"], "order_id") & to_multiset(
        same_day_feeds["order_feed"], "order_id"
    )


def test_staging_customers_masks_pii_and_preserves_timestamps(spark, messy_extract):
    source_df = Extract(spark, messy_extract).customer_feed
    staging_df = synthetic.staging_customers(spark, messy_extract)
    pii_columns = ["first_name", "last_name", "state_id"]
    assert to_multiset(staging_df.drop(*pii_columns)) == to_multiset(
        source_df.drop(*pii_columns)
    )
    distinct_customers = list(
        to_multiset(staging_df.filter("id IS NOT NULL"), "id", *pii_columns)
    )
    assert len(distinct_customers) == len({row[0] for row in distinct_customers})
    assert {row[2] for row in distinct_customers} <= set(synthetic.LAST_NAMES)


def test_staging_orders_masks_ids_and_preserves_duplicates(spark, messy_extract):
    source_df = Extract(spark, messy_extract).order_feed
    staging_df = synthetic.staging_orders(spark, messy_extract)
    masked_columns = ["order_id", "item_id", "item_name"]
    assert to_multiset(staging_df.drop(*masked_columns)) == to_multiset(
        source_df.drop(*masked_columns)
    )
    source_ids = to_multiset(source_df, "order_id")
    staging_ids = to_multiset(staging_df, "order_id")
    assert sorted(staging_ids.values()) == sorted(source_ids.values())
    assert set(staging_ids) & set(source_ids) == {(None,)}
