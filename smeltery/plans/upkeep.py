"""Table maintenance jobs: setup, partition replacement, merges, retention and compaction."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import partial
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null
from smeltery.functions.times import month_start
from smeltery.operators.ranking import greatest_per_key
from smeltery.operators.sets import union_all
from smeltery.plans.entities import CUSTOMERS, ORDER_RANKING
from smeltery.plans.publishing import Dataset, publish
from smeltery.quality.gate import QUALITY_RESULTS
from smeltery.session import run_concurrently
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import CUSTOMER_FEED_SCHEMA, ORDER_FEED_SCHEMA
from smeltery.storage.scratch import materialize, materialized
from smeltery.storage.tables import PartitionedTable, TableSpec, retry_on_conflict
from smeltery.storage.warehouse import (
    BRONZE_CUSTOMER,
    BRONZE_ORDERS,
    DIM_CUSTOMER,
    FCT_ORDERS,
    LAYERS,
    Warehouse,
)

ORDERS_BY_ID = TableSpec("orders_by_id", ORDER_FEED_SCHEMA, keys=("order_id",))
CUSTOMER_VERSIONS = TableSpec(
    "customer_versions",
    CUSTOMER_FEED_SCHEMA | {"month": "string"},
    partition_by="month",
    keys=("id", "datetime_updated"),
)
FCT_ORDERS_ARCHIVE = FCT_ORDERS.named("fct_orders_archive")

LIVE_PARTITIONS = 3
TARGET_FILE_BYTES = 128 << 20


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the layer, row count and run count of each of the five tables."""
    return union_all(
        warehouse.table(spec)
        .read()
        .agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(layer).alias("layer"),
            F.lit(spec.partition_by is not None).alias("is_partitioned"),
            F.count("*").alias("num_rows"),
            F.count_distinct("run_tag").alias("num_tags"),
        )
        for layer, specs in LAYERS.items()
        for spec in specs
    )


def get_run_status(warehouse: Warehouse) -> DataFrame:
    """Return each validated run's last published layer and the datasets failing their latest check.

    Reads only the quality results and partition listings, regardless of table size.
    """
    rule_keys = ["run_tag", "dataset", "rule_type", "column_name"]
    latest_results = greatest_per_key(
        warehouse.table(QUALITY_RESULTS).read(), rule_keys, ["validated_at"]
    )
    last_layer = F.lit(None).cast("string")
    for layer, specs in LAYERS.items():
        partition_versions = [
            warehouse.table(spec).versions() for spec in specs if spec.partition_by
        ]
        last_layer = F.when(
            F.col("run_tag").isin(*set().union(*partition_versions)), layer
        ).otherwise(last_layer)
    failed_datasets = F.sort_array(
        F.collect_set(F.when(~F.col("success"), F.col("dataset")))
    )
    return latest_results.groupBy("run_tag", last_layer.alias("published_layer")).agg(
        F.array_join(failed_datasets, ",").alias("failed_datasets"),
        F.max("validated_at").alias("validated_at"),
    )


def count_rows_per_customer(warehouse: Warehouse) -> DataFrame:
    """Count published rows per customer id, including null, in each bronze and silver table."""
    dimension = warehouse.table(DIM_CUSTOMER).read()
    ids_by_metric = {
        "customer_rows": warehouse.table(BRONZE_CUSTOMER).read().select("id"),
        "order_rows": warehouse.table(BRONZE_ORDERS).read().select("customer_id"),
        "versions": dimension.select("id"),
        "current_versions": dimension.filter("is_current").select("id"),
        "fact_rows": warehouse.table(FCT_ORDERS).read().select("customer_id"),
    }
    all_ids = union_all(
        df.toDF("id").withColumn("origin", F.lit(i))
        for i, df in enumerate(ids_by_metric.values())
    )
    return all_ids.groupBy("id").agg(
        *(
            F.count_if(all_ids.origin == i).alias(name)
            for i, name in enumerate(ids_by_metric)
        )
    )


def deduplicate_for_merge(
    df: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> DataFrame:
    """Keep the top-ranked row per key, plus all rows with a null key column, which cannot match."""
    has_key = all_not_null(keys)
    return greatest_per_key(df.filter(has_key), keys, ranking).union(
        df.filter(~has_key)
    )


def merge_each_run(
    table: PartitionedTable, feed: DataFrame, ranking: Sequence[str]
) -> None:
    """Upsert a feed into a table with unique keys, one run at a time, oldest first.

    A row's key must determine its partition, so that each run only reads and writes the partitions
    of its own rows.
    """
    deduplicated_df = deduplicate_for_merge(
        feed, ["run_tag", *table.spec.keys], ranking
    )
    with materialized(
        table.spark, deduplicated_df, partition_by="run_tag"
    ) as staged_df:
        partitions_by_run = staged_df.groupBy("run_tag").agg(
            F.collect_set(table.spec.partition_by)
        )
        for run_tag, partitions in sorted(partitions_by_run.collect()):
            table.upsert(staged_df.filter(staged_df.run_tag == run_tag), partitions)


def compact(
    table: PartitionedTable, retention: timedelta, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact the partitions that have more files than their size requires, and return them.

    Each partition is committed with a single rename. Superseded versions then expire subject to
    ``retention``. Those written by other processes are kept and listed by :meth:`Table.superseded`.
    """
    sizes = sorted(table.file_sizes().items())
    file_counts = (
        (partition, count, -(-size // target_bytes))
        for partition, (count, size) in sizes
    )
    target_counts = {
        partition: target for partition, count, target in file_counts if count > target
    }

    def repartition_to_target_files(df: DataFrame) -> DataFrame:
        # Hash the file name and row index so task assignment is deterministic after executor loss.
        row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        task_offset = _lookup_by_partition(
            table, zip(target_counts, accumulate(target_counts.values(), initial=0))
        )
        task_id = (
            task_offset
            + F.pmod(row_hash, _lookup_by_partition(table, target_counts.items()))
        ).cast("int")
        return df.withColumn("_task", task_id).repartitionById(
            sum(target_counts.values()), "_task"
        )

    if target_counts:
        table.update(repartition_to_target_files, list(target_counts))
    table.expire(retention)
    return list(target_counts)


def _lookup_by_partition(
    table: PartitionedTable, entries: Iterable[tuple[str, int]]
) -> Column:
    """Return a column that maps each row's partition to its value in ``entries``."""
    lookup_map = F.create_map(*map(F.lit, chain(*entries))).cast("map<string, bigint>")
    return lookup_map[F.col(table.spec.partition_by)]


def archive_partitions(
    live: PartitionedTable, archive: PartitionedTable, keep: int
) -> list[str]:
    """Move all but the ``keep`` highest-valued partitions to ``archive``, and return those moved.

    A partition is removed from ``live`` only after its copy is published, and only if it has not
    been replaced since it was copied. If interrupted, the next call completes the move.
    """
    if keep < 0:
        raise ValueError("the number of partitions to keep cannot be negative")

    def move_expired_partitions() -> list[str]:
        expired = sorted(live.partitions(), reverse=True)[keep:]
        if expired:
            with live.draft() as draft:
                archive.replace(draft.stored(expired), expired)
                draft.publish(expired)
        return sorted(expired)

    return retry_on_conflict(move_expired_partitions)


def ddl_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise idempotent setup: create and load the tables, rerun creation, describe and drop."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark).create()
    run_concurrently(
        spark,
        partial(publish, warehouse, Dataset(BRONZE_CUSTOMER, extract.customer_feed)),
        partial(publish, warehouse, Dataset(BRONZE_ORDERS, extract.order_feed)),
        partial(warehouse.table(DIM_CUSTOMER).replace, extract.dimension),
        partial(warehouse.table(FCT_ORDERS).replace, extract.facts),
    )
    table_stats = materialize(describe_tables(warehouse.create()))
    warehouse.drop()
    return table_stats


def publish_replace_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each feed run's partition, empty the oldest stored one, and return the orders."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    table = warehouse.table(BRONZE_ORDERS)
    target = publish(warehouse, Dataset(BRONZE_ORDERS, extract.facts))
    feed = extract.order_feed
    empty_df = feed.filter(F.lit(False))
    deletions = [
        Dataset(BRONZE_ORDERS, empty_df, oldest) for oldest in table.partitions()[:1]
    ]
    for dataset in [target, Dataset(BRONZE_ORDERS, feed), *deletions]:
        publish(warehouse, dataset)
    return table.read().select(*ORDER_FEED_SCHEMA)


def publish_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's latest feed row by order id, and return the stored orders."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.table(ORDERS_BY_ID).replace(extract.facts)
    source = deduplicate_for_merge(extract.order_feed, ORDERS_BY_ID.keys, ORDER_RANKING)
    return publish(warehouse, Dataset(ORDERS_BY_ID, source)).rows


def publish_merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run on id and update time, and return one row per customer version."""
    table = Warehouse.temporary(spark).table(CUSTOMER_VERSIONS)
    # Rows with a null timestamp never match, so they get a per-run partition that is written once.
    month = F.coalesce(
        month_start("datetime_updated").cast("string"), F.expr("'none in ' || run_tag")
    )
    feed = Extract(spark, data_dir).customer_feed.withColumn("month", month)
    merge_each_run(table, feed, CUSTOMERS.tie_breakers)
    return table.read().drop("month")


def partition_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but the latest runs of the stored facts, and report where each run is stored."""
    warehouse = Warehouse.temporary(spark)
    tables = {
        "live": warehouse.table(FCT_ORDERS),
        "archive": warehouse.table(FCT_ORDERS_ARCHIVE),
    }
    tables["live"].replace(Extract(spark, data_dir).facts)
    archive_partitions(tables["live"], tables["archive"], keep=LIVE_PARTITIONS)
    facts = union_all(
        table.read().withColumn("stored_in", F.lit(tier))
        for tier, table in tables.items()
    )
    return facts.groupBy("run_tag", "stored_in").agg(
        F.count("*").alias("num_rows"), F.count_distinct("order_id").alias("num_orders")
    )


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order feed as small files, compact it, and report row and file stats per run."""
    table = Warehouse.temporary(spark).table(
        TableSpec("order_rows", ORDER_FEED_SCHEMA, "run_tag")
    )
    num_writers = max(8, spark.sparkContext.defaultParallelism)
    table.replace(Extract(spark, data_dir).order_feed.repartition(num_writers))
    sizes_before = table.file_sizes()
    compact(table, retention=timedelta(0))
    metrics = {
        "files_before": {
            run: num_files for run, (num_files, _) in sizes_before.items()
        },
        "bytes_before": {run: size for run, (_, size) in sizes_before.items()},
        "files_after": {run: table.stored_files(run) for run in sizes_before},
    }
    return (
        table.read()
        .groupBy("run_tag")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("order_id").alias("num_orders"),
        )
        .withColumns(
            {
                name: _lookup_by_partition(table, by_run.items())
                for name, by_run in metrics.items()
            }
        )
    )
