"""Change audits: order corrections across runs and row-level diffs between table versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.operators.type2 import StalePolicy
from smeltery.plans.dimension import merge_customer_batch, warehouse_with_dimension
from smeltery.plans.entities import latest_orders
from smeltery.quality.gate import QualityGate
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import ORDER_SCHEMA
from smeltery.storage.warehouse import DIM_CUSTOMER


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row-level changes between two snapshots. Keys must be unique and non-null.

    Returns:
        ``change`` (inserted, updated or deleted), ``changed_columns`` for updates, and the row's
        new values, or its old values if it was deleted.
    """
    old, new = F.col("_old"), F.col("_new")
    row = F.struct(*after.columns)
    joined = before.select(*keys, row.alias("_old")).join(
        after.select(*keys, row.alias("_new")), list(keys), "full"
    )
    change = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_cols = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in after.columns
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        change.alias("change"),
        F.when(change == "updated", F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        *(F.coalesce(new, old)[name].alias(name) for name in after.columns),
    )


def dim_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension's change data feed from merging the customer feed, for replication.

    Unlike the merge's change set, this excludes rows where only ``run_tag`` changed.
    """
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    table = warehouse.table(DIM_CUSTOMER)
    before = table.read_versions(table.versions())
    merge_customer_batch(
        QualityGate(warehouse), extract.customer_feed, StalePolicy.DROP
    )
    changes = diff_rows(before, table.read(), DIM_CUSTOMER.keys)
    return changes.filter(~changes.changed_columns.eqNullSafe("run_tag"))


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's orders by how they changed since the last run that contained them.

    Shows how much of a run restates published figures. Each order gets the first matching
    category: first_seen, unchanged, customer_changed, delivery_withdrawn, delivered or
    details_changed.
    """
    value_cols = [name for name in ORDER_SCHEMA if name != "order_id"]
    orders = latest_orders(
        Extract(spark, data_dir).order_feed, *value_cols, per_run=True
    )
    # An order has one row per run.
    previous = F.lag(F.struct(*value_cols)).over(
        Window.partitionBy("order_id").orderBy("run_tag")
    )
    return (
        orders.select(
            "run_tag", previous.alias("old"), F.struct(*value_cols).alias("new")
        )
        .groupBy(
            "run_tag", _classify_correction(F.col("old"), F.col("new")).alias("change")
        )
        .agg(F.count("*").alias("num_orders"))
    )


def _classify_correction(old: Column, new: Column) -> Column:
    was_delivered = old.delivered_on.isNotNull()
    is_delivered = new.delivered_on.isNotNull()
    return (
        F.when(old.isNull(), "first_seen")
        .when(old == new, "unchanged")
        .when(~old.customer_id.eqNullSafe(new.customer_id), "customer_changed")
        .when(was_delivered & ~is_delivered, "delivery_withdrawn")
        .when(is_delivered & ~was_delivered, "delivered")
        .otherwise("details_changed")
    )
