"""Erase customer names from every table while preserving rows, keys and row counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join
from smeltery.plans.dimension import warehouse_with_dimension
from smeltery.plans.loads import REPORTING
from smeltery.plans.publishing import Dataset, publish
from smeltery.plans.suppression import (
    NAME_COLUMNS,
    add_to_suppression_list,
    redact_names,
)
from smeltery.plans.upkeep import CUSTOMER_VERSIONS
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import (
    CUSTOMER_FEED_SCHEMA,
    CUSTOMER_VERSION_SCHEMA,
    SURROGATE_KEY_SCHEMA,
)
from smeltery.storage.scratch import materialized
from smeltery.storage.tables import Table, TableSpec, retry_on_conflict
from smeltery.storage.warehouse import (
    BRONZE_CUSTOMER,
    DIM_CUSTOMER,
    FCT_ORDERS,
    Warehouse,
)
from smeltery.streaming.accounts import CUSTOMER_QUARANTINE

TABLES_WITH_NAMES = (
    BRONZE_CUSTOMER,
    BRONZE_CUSTOMER.quarantine,
    DIM_CUSTOMER,
    CUSTOMER_QUARANTINE,
    CUSTOMER_VERSIONS,
)


class IncompleteErasureError(RuntimeError):
    """Names were erased from the live data, but may remain in the superseded versions in ``folders``."""

    def __init__(self, folders: list[str]):
        self.folders = folders
        super().__init__(
            "\n".join(["delete these replaced versions to finish erasing:", *folders])
        )


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> None:
    """Set the name columns to null in all tables for every ``customer_id`` in ``requests``.

    Idempotent: only partitions that still contain a name to erase are rewritten. Superseded table
    versions expire immediately, even if they have active readers. The ids are added to the
    suppression list first, so no load or micro-batch started afterwards can reintroduce a name.

    Raises:
        IncompleteErasureError: if superseded versions written by other processes remain. The error
            lists them, since this process deletes only the versions it wrote.
    """
    existing_tables = warehouse.folder.names()
    tables = [
        warehouse.table(spec)
        for spec in TABLES_WITH_NAMES
        if spec.name in existing_tables
    ]
    with materialized(warehouse.spark, earliest_requests(requests)) as erased_ids:
        add_to_suppression_list(warehouse, erased_ids)
        for table in tables:
            _erase_names(table, erased_ids)
            table.expire(timedelta(0))
    if remaining_folders := [
        folder for table in tables for folder in table.superseded()
    ]:
        raise IncompleteErasureError(remaining_folders)


def earliest_requests(requests: DataFrame) -> DataFrame:
    """Return one row per requested ``id``, with ``is_erased`` and the earliest ``requested_at``."""
    return (
        requests.filter("customer_id IS NOT NULL")
        .groupBy(F.col("customer_id").alias("id"))
        .agg(
            F.lit(True).alias("is_erased"), F.min("requested_at").alias("requested_at")
        )
    )


def _erase_names(table: Table, erased_ids: DataFrame) -> None:
    partition_col = (
        F.col(table.spec.partition_by) if table.spec.partition_by else F.lit(None)
    )

    def count_rows_per_run(df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy("run_tag").count().collect())

    def rewrite_partitions() -> None:
        with_names = table.read_versions(table.versions()).filter(
            F.coalesce(*NAME_COLUMNS).isNotNull()
        )
        partitions = (
            lookup_join(with_names, erased_ids, ["id"], "left_semi")
            .select(partition_col)
            .distinct()
            .collect()
        )
        if not partitions:
            return
        with table.draft() as draft:
            original = draft.stored([value for (value,) in partitions])
            redacted = draft.write(redact_names(original, erased_ids))
            if count_rows_per_run(redacted) != count_rows_per_run(original):
                raise RuntimeError(
                    f"erasing would change the row counts of {table.name}"
                )
            draft.publish()

    retry_on_conflict(rewrite_partitions)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests and return all bronze customer and dimension rows.

    Each row shows whether and when its customer first requested erasure. Dimension rows also
    include their fact count.
    """
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    publish(warehouse, Dataset(BRONZE_CUSTOMER, extract.customer_feed))
    warehouse.table(FCT_ORDERS).replace(extract.facts)
    requests = extract.read("erasure_requests")
    erase_customers(warehouse, requests)

    def read_with_erasure_status(spec: TableSpec) -> DataFrame:
        df = lookup_join(
            warehouse.table(spec).read(), earliest_requests(requests), ["id"]
        )
        return df.fillna({"is_erased": False}).withColumn(
            "table_name", F.lit(spec.name)
        )

    fact_counts = (
        warehouse.table(FCT_ORDERS).read().groupBy(*SURROGATE_KEY_SCHEMA).count()
    )
    versions = read_with_erasure_status(DIM_CUSTOMER).join(
        fact_counts, *SURROGATE_KEY_SCHEMA, "left"
    )
    return (
        versions.withColumn("fact_rows", F.zeroifnull("count"))
        .unionByName(
            read_with_erasure_status(BRONZE_CUSTOMER), allowMissingColumns=True
        )
        .select(
            "table_name",
            *CUSTOMER_VERSION_SCHEMA,
            "is_erased",
            "requested_at",
            "fact_rows",
        )
    )


def erasure_on_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return bronze customers as a new process would after an erasure. Erased names stay null."""
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    erase_customers(warehouse, extract.read("erasure_requests"))
    reopened = warehouse.reopened()
    REPORTING.up_to(BRONZE_CUSTOMER.name).catch_up(reopened, extract.feeds())
    return reopened.table(BRONZE_CUSTOMER).read().select(*CUSTOMER_FEED_SCHEMA)
