"""Jobs that maintain the SCD Type 2 customer dimension."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import version_key
from smeltery.functions.times import wall_clock
from smeltery.operators.ranking import greatest_per_key
from smeltery.operators.type2 import OPEN_END, StalePolicy
from smeltery.plans.entities import CUSTOMERS
from smeltery.quality.gate import QualityGate
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import CUSTOMER_VERSION_SCHEMA, VALIDITY_SCHEMA
from smeltery.storage.scratch import materialize, materialized
from smeltery.storage.warehouse import DIM_CUSTOMER, Warehouse

# Default valid_from for an inferred member when none of its orders has an order timestamp.
UNKNOWN_START = "1970-01-01 00:00:00"

HISTORY_COLUMNS = [
    name
    for name in CUSTOMER_VERSION_SCHEMA
    if name not in ("datetime_updated", "run_tag")
]


def warehouse_with_dimension(extract: Extract) -> Warehouse:
    """Create a temporary warehouse seeded with the extract's dimension."""
    warehouse = Warehouse.temporary(extract.spark)
    warehouse.table(DIM_CUSTOMER).replace(extract.dimension)
    return warehouse


def merge_customer_runs(gate: QualityGate, feed: DataFrame) -> None:
    """Merge one run of the feed, or a backlog of runs in order, ignoring stale rows."""
    _apply_changes(gate, lambda target: CUSTOMERS.backlog_changes(target, feed))


def merge_customer_batch(
    gate: QualityGate, batch: DataFrame, stale: StalePolicy
) -> None:
    """Merge the latest row for each customer in ``batch``, regardless of its run."""
    _apply_changes(gate, lambda target: CUSTOMERS.changes(target, batch, stale))


def _apply_changes(
    gate: QualityGate, get_changes: Callable[[DataFrame], DataFrame]
) -> None:
    """Materialize a change set and upsert it into the dimension if it passes the quality gate."""
    with ExitStack() as stack:

        def merge(target: DataFrame) -> DataFrame:
            changes = stack.enter_context(
                materialized(gate.warehouse.spark, get_changes(target))
            )
            gate.require({DIM_CUSTOMER.name: changes})
            return CUSTOMERS.apply(target, changes)

        gate.warehouse.table(DIM_CUSTOMER).update(merge)


def rebuild_history(warehouse: Warehouse, feed: DataFrame) -> None:
    """Rebuild the dimension as a contiguous history of all stored and incoming versions."""
    warehouse.table(DIM_CUSTOMER).update(lambda target: CUSTOMERS.fit(target, feed))


def build_inferred_members(orders: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Build dimension rows for customers in ``orders`` that are missing from ``known_ids``.

    ``waiting_rows`` counts each member's order rows. ``datetime_updated`` is left null so that the
    real customer record is never treated as stale when it arrives.
    """
    order_customers = (
        orders.filter("customer_id IS NOT NULL")
        .groupBy(F.col("customer_id").alias("id"))
        .agg(
            F.coalesce(F.min("datetime_order_placed"), wall_clock(UNKNOWN_START)).alias(
                "since"
            ),
            F.max("run_tag").alias("run_tag"),
            F.count("*").alias("waiting_rows"),
        )
    )
    attribute_cols = (CUSTOMERS.updated, *CUSTOMERS.tie_breakers)
    null_cols = {
        name: F.lit(None).cast(CUSTOMER_VERSION_SCHEMA[name]) for name in attribute_cols
    }
    return order_customers.join(known_ids.distinct(), "id", "left_anti").withColumns(
        {
            **null_cols,
            "customer_surrogate_id": version_key("id", "since"),
            "is_current": F.lit(True),
            "valid_from": F.col("since"),
            "valid_to": wall_clock(OPEN_END),
        }
    )


def infer_members(
    warehouse: Warehouse, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Upsert and return inferred members for customers in neither the dimension nor the feed."""
    dimension = warehouse.table(DIM_CUSTOMER)
    known_ids = dimension.read().select("id").union(customers.select("id"))
    members = materialize(build_inferred_members(orders, known_ids))
    dimension.upsert(members)
    return members


def customer_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of each customer feed row; null if its id or timestamp is null."""
    feed = Extract(spark, data_dir).customer_feed
    return feed.select("id", "datetime_updated", "run_tag", CUSTOMERS.key_of_incoming())


def dim_customer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer across the feed and the current versions."""
    extract = Extract(spark, data_dir)
    incoming = CUSTOMERS.usable(extract.customer_feed)
    current = extract.dimension.filter("is_current").select(*incoming.columns)
    return greatest_per_key(current.union(incoming), ["id"], CUSTOMERS.ranking)


def scd2_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions to insert, overwrite and close if the feed were merged as one batch."""
    return _feed_changes(Extract(spark, data_dir), StalePolicy.DROP)


def scd2_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming versions that supersede nothing: new customers, re-sends and stale rows."""
    return _arrivals(Extract(spark, data_dir), superseding=False)


def scd2_insert_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming versions that supersede at least one of a customer's current versions."""
    return _arrivals(Extract(spark, data_dir), superseding=True)


def scd2_close_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored versions superseded by a later incoming one, with closing values applied."""
    return _feed_changes(Extract(spark, data_dir), StalePolicy.KEEP).filter(
        "change_type = 'closed'"
    )


def _arrivals(extract: Extract, superseding: bool) -> DataFrame:
    new_versions = _feed_changes(extract, StalePolicy.KEEP).filter(
        "change_type != 'closed'"
    )
    current = extract.dimension.filter("is_current")
    oldest_current = current.groupBy("id").agg(
        F.min("datetime_updated").alias("oldest")
    )
    supersedes = F.coalesce(F.col("oldest") < F.col("datetime_updated"), F.lit(False))
    filtered = new_versions.join(oldest_current, "id", "left").filter(
        supersedes == superseding
    )
    return filtered.select(*new_versions.columns)


def _feed_changes(extract: Extract, stale: StalePolicy) -> DataFrame:
    return CUSTOMERS.changes(extract.dimension, extract.customer_feed, stale).drop(
        "run_tag"
    )


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every run of the feed in order, ignoring stale rows, and return the dimension."""
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    merge_customer_runs(QualityGate(warehouse), extract.customer_feed)
    return warehouse.table(DIM_CUSTOMER).read()


def scd2_merge_keep_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed as one batch, keeping stale rows as current, and return the dimension."""
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    merge_customer_batch(
        QualityGate(warehouse), extract.customer_feed, StalePolicy.KEEP
    )
    return warehouse.table(DIM_CUSTOMER).read()


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension rebuilt to include late-arriving versions and repair invalid history."""
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    rebuild_history(warehouse, extract.customer_feed)
    return warehouse.table(DIM_CUSTOMER).read().select(*HISTORY_COLUMNS)


def dim_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return an inferred member for each customer that appears only in orders."""
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    members = infer_members(warehouse, extract.order_feed, extract.customer_feed)
    return members.select(
        "id", "customer_surrogate_id", *VALIDITY_SCHEMA, "waiting_rows"
    )
