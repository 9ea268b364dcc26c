"""The shop's load configurations, each combining three layers with a quality gate policy."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.type2 import StalePolicy
from smeltery.plans import bronze, gold, silver
from smeltery.plans.dimension import warehouse_with_dimension
from smeltery.plans.entities import ORDER_RANKING
from smeltery.plans.facts import FACT_COLUMNS
from smeltery.plans.layered import DataFrames, LayeredLoad
from smeltery.plans.upkeep import deduplicate_for_merge, count_rows_per_customer
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import SALES_SCHEMA
from smeltery.sources.wholesale import read_wholesale
from smeltery.storage.warehouse import DIM_CUSTOMER, FCT_ORDERS, Warehouse

# Aborts a run at the first layer that fails its gate.
STRICT = LayeredLoad(bronze.RAW_FEEDS, silver.SILVER_LAYER, gold.SALES_BY_CURRENT_STATE)
# Publishes everything and records the validation results.
REPORTING = replace(STRICT, enforce_gates=False)
# Rejects invalid batches at bronze; the downstream gates are report-only.
GUARDED = replace(REPORTING, guard_bronze=True)
# Quarantines rows that would fail a gate, so that every run is published.
QUARANTINING = LayeredLoad(
    bronze.SCREENED_FEEDS,
    silver.SILVER_LAYER_WITH_QUARANTINE,
    gold.SALES_AS_OF_RUN,
    runs_together=True,
)
# Loads multiple runs as one, keeping the latest record for each order.
CONSOLIDATING = replace(QUARANTINING, bronze=bronze.SCREENED_BACKLOG)
# Ingests another shop's source tables.
WHOLESALE = replace(REPORTING, bronze=bronze.WHOLESALE_TABLES)

FIRST_LOAD_TAG = "2024-07-02-00-00"


def with_stale_policy(load: LayeredLoad, stale: StalePolicy) -> LayeredLoad:
    """Return ``load`` with the given policy for customer rows older than the current version."""
    if StalePolicy(stale) is StalePolicy.DROP:
        return load
    if load.silver is not silver.SILVER_LAYER:
        raise ValueError(
            "keeping stale rows doubles facts, which a quarantining load rules out"
        )
    return replace(load, silver=silver.build_silver_layer(stale))


def run_scheduled_load(
    spark: SparkSession,
    sources: DataFrames,
    storage_path: str,
    database: str,
    run_tag: str | None = None,
    *,
    load: LayeredLoad = STRICT,
    stale: StalePolicy = StalePolicy.DROP,
    bi_database: str = "bi",
) -> str:
    """Create the BI view, load ``customer_feed`` and ``order_feed`` as one run, and return its tag.

    The tag defaults to the start time, truncated to the minute.

    Raises:
        QualityGateError: listing the datasets that failed their gate.
    """
    warehouse = Warehouse(spark, storage_path, database, bi_database)
    warehouse.create_view()
    return with_stale_policy(load, stale).run(warehouse, sources, run_tag)


def clean_feeds(feeds: DataFrames) -> DataFrames:
    """Drop customers with a null id and deduplicate orders per run, as the bronze gate requires."""
    return {
        "customer_feed": feeds["customer_feed"].filter("id IS NOT NULL"),
        "order_feed": deduplicate_for_merge(
            feeds["order_feed"], ["run_tag", "order_id"], ORDER_RANKING
        ),
    }


def etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds run by run, and return the mart rows of the runs that pass every gate."""
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    STRICT.catch_up(warehouse, extract.feeds())
    return gold.read_mart(warehouse)


def etl_run_keep_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, keeping stale customer rows as current versions, and return the full mart."""
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    with_stale_policy(REPORTING, StalePolicy.KEEP).catch_up(warehouse, extract.feeds())
    return gold.read_mart(warehouse)


def etl_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, clean and backfill the runs rejected at bronze, and return the mart.

    ``caught_up`` flags the backfilled rows, and ``in_view`` the rows visible in the BI view. The
    backfill and the reader each start from an empty catalog to simulate a new process.
    """
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    GUARDED.catch_up(warehouse, extract.feeds())
    backfilled_runs = GUARDED.catch_up(
        _reopen_warehouse(warehouse), clean_feeds(extract.feeds())
    ).loaded

    reader = _reopen_warehouse(warehouse)
    view = reader.read_view().withColumnRenamed("delivery_date", "deliver_date")
    mart = gold.read_mart(reader)
    # The view has no run tag, and an older run may have identical values.
    is_latest_run = F.col("run_tag") == mart.agg(F.max("run_tag")).scalar()
    view_rows = view.select(F.struct(*SALES_SCHEMA).alias("shown"))
    return mart.join(
        view_rows, F.struct(*SALES_SCHEMA) == view_rows.shown, "left"
    ).select(
        *mart.columns,
        F.col("run_tag").isin(backfilled_runs).alias("caught_up"),
        (is_latest_run & view_rows.shown.isNotNull()).alias("in_view"),
    )


def _reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    warehouse.drop()
    return warehouse.reopened()


def etl_run_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run in the feeds, quarantining invalid rows, and return the full mart."""
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    QUARANTINING.catch_up(warehouse, extract.feeds())
    return gold.read_mart(warehouse)


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the facts of all runs, with the surrogate keys current at each run's load time."""
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    REPORTING.up_to(FCT_ORDERS.name).catch_up(warehouse, extract.feeds())
    return warehouse.table(FCT_ORDERS).read().select(*FACT_COLUMNS)


def etl_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, load the feeds' whole backlog as its first run, and read the BI view."""
    warehouse = Warehouse.temporary(spark).create()
    CONSOLIDATING.run(warehouse, Extract(spark, data_dir).feeds(), FIRST_LOAD_TAG)
    return warehouse.read_view()


def etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop a load after the dimension, resume it, and count rows per customer."""
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    run_tag = REPORTING.up_to(DIM_CUSTOMER.name).run(warehouse, extract.feeds())
    restarted = warehouse.reopened()
    REPORTING.resume(restarted, run_tag)
    return count_rows_per_customer(restarted)


def etl_other_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load another shop's tables through the same silver and gold layers, and read the BI view."""
    warehouse = Warehouse.temporary(spark).create()
    WHOLESALE.run(warehouse, read_wholesale(spark, data_dir))
    return warehouse.read_view()
