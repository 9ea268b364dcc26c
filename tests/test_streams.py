"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import random
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from smeltery.queries import all_queries
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import CUSTOMER_FEED_SCHEMA, ORDER_FEED_SCHEMA
from smeltery.storage.folders import Folder
from smeltery.storage.warehouse import DIM_CUSTOMER, Warehouse
from smeltery.streaming import accounts, marts, orders, visits
from smeltery.streaming.named import STREAMS
from tests.messy_shop import generate_messy_tables
from tests.support import (
    Stopped,
    assert_matches_definition,
    to_multiset,
    customer,
    day,
    order,
    stop_after_publishing,
    write_extract,
)

STREAM_QUERIES = [
    query for name, query in all_queries().items() if name.startswith("stream_")
]
STREAMED_TABLES = ("customer_feed", "order_feed", "order_bucket")


def stop_before_commit():
    """Simulate a crash between a micro-batch's writes and its commit, forcing a full replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stopped

        return original_foreach_batch(writer, write_then_fail)

    return patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def stop_after_one_rename():
    original_move_to = Folder.move_to

    def move_then_fail(folder, target):
        original_move_to(folder, target)
        raise Stopped

    return patch.object(Folder, "move_to", move_then_fail)


def split_into_batches(in_run_order: bool) -> list[dict]:
    """Split the messy dataset's streamed tables into three batches; static tables go in the first."""
    tables = generate_messy_tables(seed=2)
    batches = [dict(tables), {}, {}]
    for name in STREAMED_TABLES:
        rows = random.Random(0).sample(tables[name], len(tables[name]))
        if in_run_order and name == "order_feed":
            rows.sort(key=lambda row: row["run_tag"])
        for i, batch in enumerate(batches):
            batch[name] = rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3]
    return batches


@pytest.mark.parametrize("query", STREAM_QUERIES)
def test_output_is_independent_of_batch_boundaries_and_restarts(
    spark, warehouse, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(Warehouse, "temporary", lambda spark: warehouse.reopened())
    batches = split_into_batches(in_run_order=query is marts.stream_mart_late_cutoff)
    for i, inject_failure in enumerate(
        [None, stop_before_commit, stop_after_publishing]
    ):
        extract_path = write_extract(tmp_path, batches[i], i)
        if (
            inject_failure is stop_after_publishing
            and query is orders.stream_fct_orders
        ):
            inject_failure = stop_after_one_rename
        if inject_failure:
            with inject_failure(), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                query(spark, extract_path)
        result_df = query(spark, extract_path)
    assert_matches_definition(result_df, query, extract_path)


@pytest.mark.parametrize("name", ["distinct-orders", "latest-orders", "sales-mart"])
def test_state_does_not_depend_on_processing_time(
    spark, warehouse, messy_extract, name
):
    stream_df = STREAMS[name](warehouse, Extract(spark, messy_extract)).writer._df
    assert (
        "current_timestamp" not in stream_df._jdf.queryExecution().analyzed().toString()
    )


def test_batch_rewrites_only_changed_partitions_and_expires_old_versions(
    spark, warehouse, tmp_path
):
    warehouse.retention = timedelta(0)
    table = warehouse.table(orders.LIVE_ORDERS)
    for part in range(12):
        new_order = order(f"new {part}", 1, run_tag=f"r{part + 10}")
        rows = [
            new_order,
            order("re-sent", 1, run_tag="r01"),
            order("changing", part, run_tag="r02"),
        ]
        extract_path = write_extract(tmp_path, {"order_feed": rows}, part)
    stream_df = Extract(spark, extract_path, batch_bytes=1).stream("order_feed")
    orders.keep_latest_orders(warehouse, stream_df, shelves=1).catch_up()
    versions = table.versions()
    assert versions.pop("r02_0") > 1 and set(versions.values()) == {1}
    assert warehouse.superseded() == [] and table.read().count() == 14

    write_extract(
        tmp_path, {"order_feed": [order("re-sent", 2, run_tag="r00")]}, part=12
    )
    orders.keep_latest_orders(warehouse, stream_df, shelves=1).catch_up()
    resent_df = table.read().filter("order_id = 're-sent'")
    assert to_multiset(resent_df, "customer_id", "run_tag", "shelf") == to_multiset(
        [(1, "r01", "r00_0")]
    )


def test_batch_of_unchanged_customers_does_not_rewrite_dimension(
    spark, warehouse, tmp_path
):
    for part in range(2):
        extract_path = write_extract(
            tmp_path, {"customer_feed": [customer(1, day(1))]}, part
        )
    STREAMS["customer-history"](
        warehouse, Extract(spark, extract_path, batch_bytes=1)
    ).catch_up()
    assert warehouse.table(DIM_CUSTOMER).versions() == {None: 1}


def test_rows_with_null_keys_are_quarantined(spark, warehouse, messy_extract):
    extract = Extract(spark, messy_extract)
    for name in ("latest-orders", "customer-history"):
        STREAMS[name](warehouse, extract).catch_up()
    assert to_multiset(
        warehouse.table(orders.LIVE_ORDERS_QUARANTINE).read(), *ORDER_FEED_SCHEMA
    ) == to_multiset(extract.order_feed.filter("order_id IS NULL"))
    assert to_multiset(
        warehouse.table(accounts.CUSTOMER_QUARANTINE).read(), *CUSTOMER_FEED_SCHEMA
    ) == to_multiset(
        extract.customer_feed.filter("id IS NULL OR datetime_updated IS NULL")
    )


def test_only_rows_beyond_allowed_lateness_go_to_late_orders_table(
    spark, warehouse, tmp_path
):
    write_extract(
        tmp_path, {"order_feed": [order("a", 1, day(20)), order("b", 1, day(1))]}
    )
    second_run = [order("c", 1, day(13), "r2"), order("d", 1, day(12, 23, 59), "r2")]
    extract_path = write_extract(tmp_path, {"order_feed": second_run}, part=1)
    STREAMS["deliveries"](
        warehouse, Extract(spark, extract_path, batch_bytes=1)
    ).catch_up()
    assert len(warehouse.table(marts.DELIVERY_COUNTS).partitions()) == 2
    assert to_multiset(
        warehouse.table(marts.LATE_ORDERS).read(), "order_id"
    ) == to_multiset([("d",)])


def test_late_event_merges_sessions_across_month_boundary(spark, warehouse, tmp_path):
    first_ts = day(31, 23, 20)
    middle_ts = day(31, 23, 50)
    last_ts = middle_ts + visits.SESSION_GAP
    for part, (timestamps, expected_count) in enumerate(
        [([first_ts, last_ts], 2), ([middle_ts], 1)]
    ):
        rows = [order(str(ts), 1, datetime_order_placed=ts) for ts in timestamps]
        extract_path = write_extract(tmp_path, {"order_feed": rows}, part)
        STREAMS["visits"](warehouse, Extract(spark, extract_path)).catch_up()
        assert warehouse.table(visits.VISITS).read().count() == expected_count
    assert to_multiset(
        warehouse.table(visits.VISITS).read().drop("month")
    ) == to_multiset([(1, first_ts, last_ts, 3)])


def test_late_event_does_not_rewrite_later_session_partitions(
    spark, warehouse, tmp_path
):
    for part, placed_at in enumerate([day(1) + timedelta(60), day(1)]):
        rows = [order("a", 1, datetime_order_placed=placed_at)]
        extract_path = write_extract(tmp_path, {"order_feed": rows}, part)
        STREAMS["visits"](warehouse, Extract(spark, extract_path)).catch_up()
    assert warehouse.table(visits.VISITS).versions() == {
        "2024-01-01": 1,
        "2024-03-01": 1,
    }


def test_named_jobs_have_distinct_checkpoints(spark, warehouse, messy_extract):
    jobs = [
        build_job(warehouse, Extract(spark, messy_extract))
        for build_job in STREAMS.values()
    ]
    assert len({job.name for job in jobs}) == len(STREAM_QUERIES)
