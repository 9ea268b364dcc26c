"""An all-time sales mart, updated incrementally per run without recounting earlier orders.

It uses three tables. ``order_placements`` records the date and state each run assigned to each of
its orders. ``running_sales_changes`` logs each run's net changes to the counts. ``running_sales``
is the mart. The first two are overwritten per run and the mart is upserted with totals rather than
deltas, so reapplying a run is idempotent, even after a partial failure.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.times import calendar_date
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import greatest_per_key
from smeltery.plans.entities import latest_orders, current_customer_states
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import RUN_TAG_SCHEMA, SALES_SCHEMA
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import Warehouse

_GROUP_COLUMNS = {"deliver_date": "date", "state_id": "string"}

ORDER_PLACEMENTS = TableSpec(
    "order_placements",
    {"order_id": "string"} | _GROUP_COLUMNS | RUN_TAG_SCHEMA,
    "run_tag",
)
SALES_CHANGES = TableSpec(
    "running_sales_changes",
    _GROUP_COLUMNS | {"net_change": "bigint", "num_orders": "bigint"} | RUN_TAG_SCHEMA,
    partition_by="run_tag",
)
# run_tag is the run that last changed the count. Groups whose count drops to 0 are kept.
RUNNING_SALES = TableSpec("running_sales", SALES_SCHEMA | RUN_TAG_SCHEMA)


def apply_order_runs(warehouse: Warehouse, feed: DataFrame, states: DataFrame) -> None:
    """Apply one or more runs to the mart in a single pass.

    If a run arrives out of order, the change log is recomputed from that run onwards.
    """
    placements = warehouse.table(ORDER_PLACEMENTS)
    change_log = warehouse.table(SALES_CHANGES)
    with placements.draft() as draft:
        draft.write(_assign_order_groups(feed, states))
        draft.publish()
    if not draft.partitions:
        return
    pending_runs = [
        tag for tag in placements.partitions() if tag >= draft.partitions[0]
    ]
    is_pending = F.col("run_tag") >= pending_runs[0]

    pending_df = placements.read().filter(is_pending)
    prior_df = (
        placements.read().filter(~is_pending).join(pending_df, "order_id", "left_semi")
    )
    changes = _compute_net_changes(pending_df.unionByName(prior_df)).filter(is_pending)
    prior_changes = change_log.read().filter(~is_pending).drop("num_orders")
    running_total = F.sum("net_change").over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy("run_tag")
    )
    change_log.replace(
        changes.unionByName(prior_changes)
        .withColumn("num_orders", running_total)
        .filter(is_pending),
        pending_runs,
    )
    warehouse.table(RUNNING_SALES).update(
        lambda mart: _upsert_counts(mart, change_log.read(), is_pending)
    )


def _upsert_counts(
    mart: DataFrame, change_log: DataFrame, is_pending: Column
) -> DataFrame:
    """Overwrite the groups that the pending runs change, or changed when they were last applied."""
    # Compare as a struct so that the join is null-safe on date and state.
    group_key = F.struct(*_GROUP_COLUMNS)
    counts = change_log.select(*mart.columns)
    changed_groups = (
        mart.union(counts)
        .filter(is_pending)
        .select(group_key.alias("group"))
        .distinct()
    )
    join_condition = group_key == F.col("group")
    latest_counts = greatest_per_key(
        counts.join(changed_groups, join_condition, "left_semi"),
        list(_GROUP_COLUMNS),
        ["run_tag"],
    )
    return mart.join(changed_groups, join_condition, "left_anti").union(latest_counts)


def _assign_order_groups(feed: DataFrame, states: DataFrame) -> DataFrame:
    orders = latest_orders(feed, "customer_id", "delivered_on", per_run=True).select(
        "order_id",
        "run_tag",
        "customer_id",
        calendar_date("delivered_on").alias("deliver_date"),
    )
    return lookup_join(orders, states, ["customer_id"], skewed_like=feed)


def _compute_net_changes(placements: DataFrame) -> DataFrame:
    """Sum deltas per run and group: +1 in a placement's own run, -1 in its order's next run."""
    next_run = F.lead("run_tag").over(Window.partitionBy("order_id").orderBy("run_tag"))
    return (
        placements.withColumn("next_run", next_run)
        .selectExpr(
            *_GROUP_COLUMNS, "stack(2, run_tag, 1, next_run, -1) AS (run_tag, change)"
        )
        .filter("run_tag IS NOT NULL")
        .groupBy("run_tag", *_GROUP_COLUMNS)
        .agg(F.sum("change").alias("net_change"))
        .filter("net_change != 0")
    )


def sales_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to an empty mart and return each run's net changes and running totals."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    apply_order_runs(
        warehouse, extract.order_feed, current_customer_states(extract.dimension)
    )
    changes = warehouse.table(SALES_CHANGES).read()
    return changes.select("run_tag", *_GROUP_COLUMNS, "net_change", "num_orders")
