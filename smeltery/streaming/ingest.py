"""Streaming ingestion of raw order files, with per-file ingestion statistics (receipts)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.skew import ensure_parallelism
from smeltery.plans.publishing import add_audit_columns
from smeltery.sources.extract import Extract
from smeltery.sources.order_files import parse_order_lines
from smeltery.sources.schemas import AUDIT_SCHEMA, LINE_SCHEMA, ORDER_SCHEMA
from smeltery.storage.scratch import materialized
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.jobs import (
    StreamJob,
    append_batch,
    batch_table_spec,
    for_each_batch,
)

_LINE_COUNTS = {f"{verdict}_lines": verdict for verdict in ("good", "bad", "blank")}

INGESTED_ORDERS = batch_table_spec(
    "ingested_orders", {"file_path": "string"} | ORDER_SCHEMA | AUDIT_SCHEMA
)
REJECTED_LINES = batch_table_spec(
    "ingested_orders_quarantine", LINE_SCHEMA | AUDIT_SCHEMA
)
FILE_RECEIPTS = batch_table_spec(
    "file_receipts",
    {"file_path": "string", "last_placed": "timestamp_ntz"}
    | dict.fromkeys(_LINE_COUNTS, "bigint"),
)


def ingest_order_files(warehouse: Warehouse, lines: DataFrame) -> StreamJob:
    """Parse each line once, load valid orders, quarantine invalid lines and count lines per file."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            warehouse.spark,
            add_audit_columns(parse_order_lines(ensure_parallelism(batch_df))),
        ) as parsed_df:
            file_stats = parsed_df.groupBy("file_path").agg(
                *(
                    F.count_if(parsed_df.verdict == v).alias(name)
                    for name, v in _LINE_COUNTS.items()
                ),
                F.max("datetime_order_placed").alias("last_placed"),
            )
            append_batch(
                warehouse,
                INGESTED_ORDERS,
                parsed_df.filter("verdict = 'good'"),
                batch_id,
            )
            append_batch(
                warehouse, REJECTED_LINES, parsed_df.filter("verdict = 'bad'"), batch_id
            )
            append_batch(warehouse, FILE_RECEIPTS, file_stats, batch_id)

    return for_each_batch(warehouse, INGESTED_ORDERS.name, lines, process_batch)


def file_receipts(warehouse: Warehouse) -> DataFrame:
    """Return ingestion statistics for each file, aggregated across micro-batches."""
    batch_stats = warehouse.table(FILE_RECEIPTS).read()
    return batch_stats.groupBy("file_path").agg(
        *(F.sum(name).alias(name) for name in _LINE_COUNTS),
        F.max("last_placed").alias("last_placed"),
    )


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order bucket as a stream and return per-file ingestion statistics."""
    warehouse = Warehouse.temporary(spark)
    ingest_order_files(
        warehouse, Extract(spark, data_dir).stream("order_bucket")
    ).catch_up()
    return file_receipts(warehouse)
