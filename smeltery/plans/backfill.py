"""Backfill older runs concurrently with the scheduled run.

The two writers share only the dimension. On a write conflict, the losing writer rebuilds its silver
layer on the other's result, so no update is lost. Readers never see a partially written partition.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.sets import union_all
from smeltery.plans.dimension import warehouse_with_dimension
from smeltery.plans.layered import CatchUpResult, DataFrames, LayeredLoad
from smeltery.plans.loads import GUARDED
from smeltery.session import run_concurrently
from smeltery.sources.extract import Extract
from smeltery.storage.warehouse import Warehouse


def backfill_beside_newest(
    warehouse: Warehouse, load: LayeredLoad, sources: DataFrames
) -> list[CatchUpResult]:
    """Load the latest run in ``sources`` while backfilling the older runs concurrently.

    Returns:
        The result of the scheduled load, followed by the result of the backfill.
    """
    run_tags = union_all(df.select("run_tag") for df in sources.values())
    is_latest = F.col("run_tag") == run_tags.agg(F.max("run_tag")).first()[0]
    splits = (
        {name: df.filter(run_filter) for name, df in sources.items()}
        for run_filter in (is_latest, ~is_latest)
    )
    return run_concurrently(
        warehouse.spark, *(partial(load.catch_up, warehouse, s) for s in splits)
    )


def audit_runs(warehouse: Warehouse) -> DataFrame:
    """Return row counts and reconciliation metrics per run, to detect lost or partial publishes.

    For each landed run, ``lost_updates`` counts customers whose current version is older than the
    run's own row, ``unkeyed_orders`` counts order ids missing from the fact table, and
    ``uncounted_facts`` counts fact rows missing from the mart.
    """
    customers, orders, dimension, facts, mart = (
        t.read() for t in warehouse.layer_tables()
    )
    latest = F.max("datetime_updated")
    current = dimension.filter("is_current").groupBy("id").agg(latest.alias("served"))
    landed = customers.groupBy("run_tag", "id").agg(
        F.count("*").alias("rows"), latest.alias("sent")
    )
    joined = landed.join(current, "id", "left")
    is_lost = F.coalesce(F.col("served") < F.col("sent"), F.col("sent").isNotNull())
    order_id_count = F.count_distinct("order_id")
    metric_specs = [
        (joined, {"customer_rows": F.sum("rows"), "lost": F.count_if(is_lost)}),
        (orders, {"order_rows": F.count("*"), "landed_ids": order_id_count}),
        (facts, {"fact_rows": F.count("*"), "keyed_ids": order_id_count}),
        (mart, {"counted": F.sum("num_orders")}),
    ]
    metric_dfs = (
        df.groupBy("run_tag").agg(*(expr.alias(name) for name, expr in metrics.items()))
        for df, metrics in metric_specs
    )
    run_metrics = reduce(
        lambda left, right: left.join(right, "run_tag", "full"), metric_dfs
    )
    return run_metrics.fillna(0).selectExpr(
        "run_tag",
        "customer_rows",
        "order_rows",
        "lost AS lost_updates",
        "landed_ids - keyed_ids AS unkeyed_orders",
        "fact_rows - counted AS uncounted_facts",
    )


def publish_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest run and backfill all earlier runs concurrently, then audit both loads.

    The result does not depend on how the loads interleave. Runs rejected at bronze are excluded.
    """
    extract = Extract(spark, data_dir)
    warehouse = warehouse_with_dimension(extract)
    backfill_beside_newest(warehouse, GUARDED, extract.feeds())
    return audit_runs(warehouse)
