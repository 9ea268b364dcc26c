"""Per-run data quality metrics, updated incrementally from the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.sources.extract import Extract
from smeltery.sources.schemas import RUN_TAG_SCHEMA
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.jobs import (
    StreamJob,
    append_batch,
    batch_table_spec,
    for_each_batch,
)

_COUNTS_SCHEMA = dict.fromkeys(
    ["element_count", "null_order_ids", "null_customer_ids", "unexpected_count"],
    "bigint",
)

QUALITY_INCREMENTS = batch_table_spec(
    "live_quality_increments", RUN_TAG_SCHEMA | _COUNTS_SCHEMA
)
LIVE_QUALITY = TableSpec(
    "live_quality", RUN_TAG_SCHEMA | _COUNTS_SCHEMA | {"success": "boolean"}
)


def monitor_orders(warehouse: Warehouse, orders: DataFrame) -> StreamJob:
    """Count nulls and duplicate order ids per run. Failures are reported but don't stop the stream.

    Each micro-batch contains its input rows plus, from the streaming state, the running ``total``
    for each of its duplicated ids. This detects duplicates regardless of how far apart they
    arrive, without rescanning earlier rows.
    """
    duplicate_counts = (
        orders.filter("order_id IS NOT NULL")
        .groupBy("run_tag", "order_id")
        .agg(F.count("*").alias("total"))
        .filter("total > 1")
    )
    rows_and_totals = orders.select("run_tag", "order_id", "customer_id").unionByName(
        duplicate_counts, allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            warehouse,
            QUALITY_INCREMENTS,
            _compute_quality_increments(batch_df),
            batch_id,
        )
        increments = warehouse.table(QUALITY_INCREMENTS).read()
        totals = increments.groupBy("run_tag").agg(
            *(F.sum(name).alias(name) for name in _COUNTS_SCHEMA)
        )
        warehouse.table(LIVE_QUALITY).replace(
            totals.withColumn("success", totals.unexpected_count == 0)
        )

    return for_each_batch(warehouse, LIVE_QUALITY.name, rows_and_totals, write_batch)


def _compute_quality_increments(batch_df: DataFrame) -> DataFrame:
    is_input_row = F.col("total").isNull()
    counts_by_id = batch_df.groupBy("run_tag", "order_id").agg(
        F.count_if(is_input_row).alias("arrived"),
        F.count_if(is_input_row & F.col("customer_id").isNull()).alias("anonymous"),
        F.max("total").alias("total"),
    )
    batch_count = counts_by_id.arrived
    total_count = counts_by_id.total
    # An id's first row passed while it was unique; count it as unexpected once a duplicate arrives.
    was_unique = (total_count - batch_count == 1).cast("int")
    return counts_by_id.groupBy("run_tag").agg(
        F.sum(batch_count).alias("element_count"),
        F.sum(F.when(counts_by_id.order_id.isNull(), batch_count).otherwise(0)).alias(
            "null_order_ids"
        ),
        F.sum("anonymous").alias("null_customer_ids"),
        F.zeroifnull(F.sum(F.when(total_count > 1, batch_count + was_unique))).alias(
            "unexpected_count"
        ),
    )


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full order stream and return the data quality metrics for each run."""
    warehouse = Warehouse.temporary(spark)
    monitor_orders(warehouse, Extract(spark, data_dir).stream("order_feed")).catch_up()
    return warehouse.table(LIVE_QUALITY).read()
