"""Tests for incremental updates to the cumulative sales mart."""

from smeltery.plans.entities import current_customer_states
from smeltery.plans.running_mart import (
    RUNNING_SALES,
    SALES_CHANGES,
    apply_order_runs,
    sales_mart_incremental,
)
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import ORDER_FEED_SCHEMA, SALES_SCHEMA
from tests.messy_shop import RUNS
from tests.support import (
    assert_matches_definition,
    to_multiset,
    day,
    query_duckdb,
    create_df,
    order,
)


def test_applying_runs_is_order_independent_and_idempotent(
    spark, warehouse, messy_extract
):
    extract = Extract(spark, messy_extract)
    feed_df = extract.order_feed
    states_df = current_customer_states(extract.dimension)
    for run_tag in (RUNS[1], RUNS[3], RUNS[2], RUNS[3]):
        apply_order_runs(
            warehouse, feed_df.filter(feed_df.run_tag == run_tag), states_df
        )

    count_sql = """SELECT delivered_on::DATE, state_id, count(*)
                   FROM latest_orders LEFT JOIN stored_customers USING (customer_id) GROUP BY ALL"""
    mart_df = warehouse.table(RUNNING_SALES).read().filter("num_orders != 0")
    assert to_multiset(mart_df, *SALES_SCHEMA) == to_multiset(
        query_duckdb(messy_extract, count_sql)
    )
    changelog_df = warehouse.table(SALES_CHANGES).read()
    changes_df = changelog_df.select("run_tag", *changelog_df.columns[:-1])
    assert_matches_definition(changes_df, sales_mart_incremental, messy_extract)


def test_corrected_run_retracts_its_previous_changes(spark, warehouse):
    states_df = create_df(spark, {"customer_id": "bigint", "state_id": "string"}, [])

    def apply_run(*rows):
        apply_order_runs(
            warehouse, create_df(spark, ORDER_FEED_SCHEMA, rows), states_df
        )
        return to_multiset(
            warehouse.table(RUNNING_SALES).read(), "deliver_date", "num_orders"
        )

    assert apply_run(order("a", 1)) == to_multiset([(None, 1)])
    assert apply_run(order("a", 1, day(2), "r2")) == to_multiset(
        [(None, 0), (day(2).date(), 1)]
    )
    assert apply_run(order("b", 1, day(3), "r2")) == to_multiset(
        [(None, 1), (day(3).date(), 1)]
    )
