"""Aggregates maintained incrementally from the order stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.times import calendar_date
from smeltery.operators.joins import lookup_join
from smeltery.plans.entities import order_ranking, current_customer_states
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import ORDER_FEED_SCHEMA, RUN_TAG_SCHEMA, SALES_SCHEMA
from smeltery.storage.scratch import materialize, materialized
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.jobs import (
    StreamJob,
    append_batch,
    batch_table_spec,
    for_each_batch,
)
from smeltery.streaming.orders import (
    SHARD_SCHEMA,
    SHARDS_PER_RUN,
    get_latest_order_updates,
    upsert_into_shards,
)

ALLOWED_LATENESS = timedelta(hours=168)

COUNTED_ORDERS = TableSpec(
    "live_sales_orders",
    {"order_id": "string", "deliver_date": "date", "state_id": "string"} | SHARD_SCHEMA,
    partition_by="shelf",
    keys=("order_id",),
)
SALES_SUBTOTALS = TableSpec(
    "live_sales_subtotals", SALES_SCHEMA | SHARD_SCHEMA, "shelf"
)
LIVE_SALES = TableSpec("live_sales", SALES_SCHEMA)

_TIMELINESS_SCHEMA = {"on_time_rows": "bigint", "late_rows": "bigint"}
DELIVERY_COUNTS = batch_table_spec(
    "delivery_counts",
    RUN_TAG_SCHEMA
    | {"deliver_date": "date", "last_delivery": "timestamp_ntz"}
    | _TIMELINESS_SCHEMA,
)
LATE_ORDERS = batch_table_spec("late_orders", ORDER_FEED_SCHEMA)


def maintain_sales_mart(
    warehouse: Warehouse,
    orders: DataFrame,
    customer_states: DataFrame,
    num_shards: int = SHARDS_PER_RUN,
) -> StreamJob:
    """Count each order once, grouped by its latest delivery date and its customer's state.

    Each micro-batch recomputes subtotals only for the affected shards, and the mart sums all shard
    subtotals. An order that changes group is removed from the old one; empty groups are dropped.
    """
    spark, customer_states = warehouse.spark, materialize(customer_states)
    latest_orders = get_latest_order_updates(
        orders, order_ranking("customer_id", "delivered_on"), num_shards
    )
    updates = latest_orders.select(
        "order_id",
        "customer_id",
        calendar_date("delivered_on").alias("deliver_date"),
        "shelves",
        *SHARD_SCHEMA,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_table = warehouse.table(COUNTED_ORDERS)
        subtotals_table = warehouse.table(SALES_SUBTOTALS)
        with (
            materialized(spark, batch_df) as changes_df,
            materialized(
                spark, lookup_join(changes_df, customer_states, ["customer_id"])
            ) as enriched_df,
        ):
            shard_versions = orders_table.versions(
                upsert_into_shards(orders_table, enriched_df)
            )
        group_cols = ["deliver_date", "state_id"]
        grouped_orders = orders_table.read_versions(shard_versions).groupBy(
            *group_cols, *SHARD_SCHEMA
        )
        existing_shards = [
            shard for shard, version in shard_versions.items() if version
        ]
        subtotals_table.replace(
            grouped_orders.agg(F.count("*").alias("num_orders")), existing_shards
        )
        totals = (
            subtotals_table.read()
            .groupBy(*group_cols)
            .agg(F.sum("num_orders").alias("num_orders"))
        )
        warehouse.table(LIVE_SALES).replace(totals)

    return for_each_batch(warehouse, LIVE_SALES.name, updates, process_batch)


def count_deliveries(
    warehouse: Warehouse, orders: DataFrame, allowance: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Count on-time and late-arriving rows per delivery date, saving late rows for backfill.

    A row is late if its delivery time is more than ``allowance`` before the latest delivery of all
    earlier runs. A watermark would silently drop such rows, so the cutoff is derived from the counts
    table instead. Runs must arrive in order. The cutoff is computed per run, whether a micro-batch
    contains part of a run or, during catch-up, several runs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_deliveries = (
            warehouse.table(DELIVERY_COUNTS).read().select("run_tag", "last_delivery")
        )
        # An unpartitioned window is safe here because its input has only one row per run.
        earlier_runs = Window.orderBy("run_tag").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoffs = (
            prior_deliveries.union(batch_df.select("run_tag", "delivered_on"))
            .groupBy("run_tag")
            .agg(F.max("last_delivery").alias("reached"))
            .select(
                "run_tag",
                (F.max("reached").over(earlier_runs) - allowance).alias("cutoff"),
            )
        )
        with materialized(warehouse.spark, cutoffs) as run_cutoffs:
            joined_df = lookup_join(batch_df, run_cutoffs, ["run_tag"])
            is_late = F.coalesce(
                joined_df.delivered_on < joined_df.cutoff, F.lit(False)
            )
            counts = joined_df.groupBy(
                "run_tag", calendar_date("delivered_on").alias("deliver_date")
            ).agg(
                F.max("delivered_on").alias("last_delivery"),
                F.count_if(~is_late).alias("on_time_rows"),
                F.count_if(is_late).alias("late_rows"),
            )
            append_batch(warehouse, LATE_ORDERS, joined_df.filter(is_late), batch_id)
            append_batch(warehouse, DELIVERY_COUNTS, counts, batch_id)

    delivered_orders = orders.filter("delivered_on IS NOT NULL")
    return for_each_batch(
        warehouse, DELIVERY_COUNTS.name, delivered_orders, process_batch
    )


def get_daily_timeliness(warehouse: Warehouse) -> DataFrame:
    """Return the on-time and late row counts from :func:`count_deliveries` per delivery date."""
    counts = warehouse.table(DELIVERY_COUNTS).read()
    return counts.groupBy("deliver_date").agg(
        *(F.sum(name).alias(name) for name in _TIMELINESS_SCHEMA)
    )


def stream_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available orders as a stream and return the live sales mart."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    customer_states = current_customer_states(extract.dimension)
    maintain_sales_mart(
        warehouse, extract.stream("order_feed"), customer_states
    ).catch_up()
    return warehouse.table(LIVE_SALES).read()


def stream_mart_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily on-time and late row counts for the order stream, allowing 7 days' lateness."""
    warehouse = Warehouse.temporary(spark)
    count_deliveries(
        warehouse, Extract(spark, data_dir).stream("order_feed")
    ).catch_up()
    return get_daily_timeliness(warehouse)
