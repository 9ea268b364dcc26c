"""Order tables maintained incrementally from the order stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join
from smeltery.operators.merge import upsert_rows
from smeltery.operators.ranking import greatest_per_key
from smeltery.plans.entities import VERSION_RANKING, ORDER_RANKING, latest_per_customer
from smeltery.plans.facts import FACT_COLUMNS
from smeltery.plans.publishing import add_audit_columns
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import ORDER_SCHEMA, ORDER_FEED_SCHEMA
from smeltery.storage.scratch import materialize, materialized
from smeltery.storage.tables import Table, TableSpec
from smeltery.storage.warehouse import FCT_ORDERS, Warehouse
from smeltery.streaming.jobs import (
    StreamJob,
    append_batch,
    append_within_partitions,
    batch_table_spec,
    for_each_batch,
    read_appended,
)

# The shard key combines an order's earliest run with a hash bucket of its id.
SHARD_SCHEMA = {"shelf": "string"}
SHARDS_PER_RUN = 4

DEDUPLICATED_ORDERS = batch_table_spec("distinct_order_rows", ORDER_SCHEMA)
LIVE_ORDERS = TableSpec(
    "live_orders", ORDER_FEED_SCHEMA | SHARD_SCHEMA, "shelf", keys=("order_id",)
)
LIVE_ORDERS_QUARANTINE = batch_table_spec("live_orders_quarantine", ORDER_FEED_SCHEMA)
STREAMED_FACTS = FCT_ORDERS.named("streamed_fct_orders")


def drop_resent_copies(warehouse: Warehouse, orders: DataFrame) -> StreamJob:
    """Deduplicate orders, appending each distinct row in the batch where it first appears.

    Uses an aggregation because ``dropDuplicates`` would shuffle every duplicate of a row to one
    task. A row is new if its running count equals its count in the current batch.
    """
    running_counts = orders.groupBy(*ORDER_SCHEMA).agg(F.count("*").alias("copies"))
    signed_counts = running_counts.union(orders.select(*ORDER_SCHEMA, F.lit(-1)))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_counts = batch_df.groupBy(*ORDER_SCHEMA).agg(
            F.sum("copies").alias("copies")
        )
        append_batch(
            warehouse, DEDUPLICATED_ORDERS, prior_counts.filter("copies = 0"), batch_id
        )

    return for_each_batch(
        warehouse, DEDUPLICATED_ORDERS.name, signed_counts, write_batch
    )


def get_latest_order_updates(
    orders: DataFrame, ranking: Sequence[str], shelves: int
) -> DataFrame:
    """Return the latest record so far, by ``ranking``, for each order in a micro-batch.

    The ``shelf`` column assigns the order to one of ``shelves`` shards of its earliest known run.
    An earlier run can arrive late, so the ``shelves`` column lists one shard for each of the
    order's runs, covering every shard it may previously have been written to.
    """
    keyed_orders = orders.filter("order_id IS NOT NULL").select("order_id", *ranking)
    latest = greatest_per_key(
        keyed_orders, ["order_id"], ranking, runs=F.collect_set("run_tag")
    )
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(shelves))
    shard_keys = F.transform("runs", lambda run_tag: F.concat_ws("_", run_tag, bucket))
    return latest.withColumns(
        {"shelves": shard_keys, "shelf": F.array_min(shard_keys)}
    ).drop("runs")


def upsert_into_shards(table: Table, updates: DataFrame) -> list[str]:
    """Upsert the output of :func:`get_latest_order_updates`, rewriting only changed shards.

    Returns:
        All shards that contain, or may previously have contained, the updated orders.
    """

    def collect_shards(df: DataFrame, shelves: Column) -> list[str]:
        return [
            shard
            for (shard,) in df.select(F.explode(shelves)).dropna().distinct().collect()
        ]

    row_struct = F.struct(*table.spec.columns)
    candidate_shards = collect_shards(updates, F.col("shelves"))
    existing = table.read_versions(table.versions(candidate_shards)).select(
        "order_id", row_struct.alias("old")
    )
    changes = updates.join(existing, "order_id", "left").filter(
        ~row_struct.eqNullSafe(F.col("old"))
    )
    if changed_shards := collect_shards(changes, F.array("shelf", "old.shelf")):
        is_changed = F.col("shelf").isin(changed_shards)
        table.update(
            lambda target: upsert_rows(target, updates, ["order_id"]).filter(
                is_changed
            ),
            changed_shards,
        )
    return candidate_shards


def keep_latest_orders(
    warehouse: Warehouse, orders: DataFrame, shelves: int = SHARDS_PER_RUN
) -> StreamJob:
    """Upsert the latest record for each order and quarantine rows with a null order id.

    Args:
        shelves: Number of shards per run. Must not change for the lifetime of the table.
    """
    updates = get_latest_order_updates(orders, ORDER_RANKING, shelves).unionByName(
        orders.filter("order_id IS NULL"), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(warehouse.spark, batch_df) as df:
            append_batch(
                warehouse,
                LIVE_ORDERS_QUARANTINE,
                df.filter("order_id IS NULL"),
                batch_id,
            )
            upsert_into_shards(
                warehouse.table(LIVE_ORDERS), df.filter("order_id IS NOT NULL")
            )

    return for_each_batch(warehouse, LIVE_ORDERS.name, updates, write_batch)


def assign_streaming_surrogate_keys(
    warehouse: Warehouse, orders: DataFrame, dimension: DataFrame
) -> StreamJob:
    """Append exactly one fact per order row. Skewed customer keys are detected per micro-batch."""
    current_versions = dimension.filter("is_current")
    surrogate_keys = materialize(
        latest_per_customer(current_versions, VERSION_RANKING, "customer_surrogate_id")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts = add_audit_columns(
            lookup_join(batch_df, surrogate_keys, ["customer_id"])
        )
        append_within_partitions(warehouse, STREAMED_FACTS, facts, batch_id)

    return for_each_batch(warehouse, STREAMED_FACTS.name, orders, write_batch)


def stream_orders_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed orders without exact duplicates, keeping rows that differ in any column."""
    warehouse = Warehouse.temporary(spark)
    drop_resent_copies(
        warehouse, Extract(spark, data_dir).stream("order_feed")
    ).catch_up()
    return warehouse.table(DEDUPLICATED_ORDERS).read().select(*ORDER_SCHEMA)


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full order stream and return the latest state of each order."""
    warehouse = Warehouse.temporary(spark)
    keep_latest_orders(
        warehouse, Extract(spark, data_dir).stream("order_feed")
    ).catch_up()
    return warehouse.table(LIVE_ORDERS).read().select(*ORDER_FEED_SCHEMA)


def stream_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order facts by joining the order stream to the stored customer dimension."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    orders = extract.stream("order_feed")
    assign_streaming_surrogate_keys(warehouse, orders, extract.dimension).catch_up()
    return read_appended(warehouse, STREAMED_FACTS).select(*FACT_COLUMNS)
