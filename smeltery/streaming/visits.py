"""Sessionize each customer's orders into shopping visits separated by an inactivity gap.

Spark's session windows either require a watermark or rewrite all sessions in every batch, and they
process all of a customer's rows in one task. This implementation accepts arbitrarily late data.
Each batch recomputes visits only for the customers it contains, starting from the earliest visit
its rows can affect, and rewrites only the month partitions in which a visit changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null
from smeltery.functions.times import month_start, wall_clock
from smeltery.operators.joins import lookup_join
from smeltery.operators.timeline import Timeline, max_fold
from smeltery.sources.extract import Extract
from smeltery.storage.scratch import materialized
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.jobs import (
    StreamJob,
    append_batch,
    batch_table_spec,
    for_each_batch,
)

SESSION_GAP = timedelta(minutes=30)

VISIT_EVENTS = batch_table_spec(
    "visit_events",
    {"customer_id": "bigint", "placed": "timestamp_ntz", "order_id": "string"},
)
VISITS = TableSpec(
    "visits",
    {
        "customer_id": "bigint",
        "first_placed": "timestamp_ntz",
        "last_placed": "timestamp_ntz",
        "num_orders": "bigint",
        "month": "string",
    },
    partition_by="month",
)


def sessionize_events(events: DataFrame, pause: timedelta) -> DataFrame:
    """Group each customer's events into visits, splitting on gaps longer than ``pause``."""
    events = events.select("customer_id", "placed", "order_id")
    timeline = Timeline(events, ["customer_id"], ["placed", "order_id"])
    event_time = F.col("placed")
    is_visit_start = F.coalesce(event_time > F.col("previous") + pause, F.lit(True))
    with_previous = timeline.before(
        timeline.sliced(events.distinct()), previous=max_fold(event_time)
    )
    return (
        timeline.through(
            with_previous, first_placed=max_fold(F.when(is_visit_start, event_time))
        )
        .groupBy("customer_id", "first_placed")
        .agg(
            F.max(event_time).alias("last_placed"),
            F.count_distinct("order_id").alias("num_orders"),
        )
        .withColumn("month", month_start("first_placed").cast("string"))
    )


def keep_visits(
    warehouse: Warehouse, orders: DataFrame, pause: timedelta = SESSION_GAP
) -> StreamJob:
    """Update the visits table incrementally. A late event may extend a visit or merge two."""
    events = orders.selectExpr(
        "customer_id", "datetime_order_placed AS placed", "order_id"
    ).filter(all_not_null(["customer_id", "placed"]))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = append_batch(warehouse, VISIT_EVENTS, batch_df, batch_id)
        (lower_bound,) = new_events.agg(
            (F.min("placed") - pause).cast("string")
        ).first()
        if lower_bound is None:
            return
        # A literal bound enables predicate pushdown, so Parquet can skip files of older visits.
        recent_visits = (
            warehouse.table(VISITS)
            .read()
            .filter(F.col("last_placed") >= wall_clock(lower_bound))
        )
        with materialized(
            warehouse.spark, _get_recompute_start(new_events, recent_visits, pause)
        ) as start_times:
            _recompute_visits(warehouse, start_times, pause)

    return for_each_batch(warehouse, VISITS.name, events, write_batch)


def _get_recompute_start(
    new_events: DataFrame, visits: DataFrame, pause: timedelta
) -> DataFrame:
    """Return the time (``since``) to recompute visits from for each customer in ``new_events``."""
    earliest_times = new_events.groupBy("customer_id").agg(
        F.min("placed").alias("since")
    )
    affected_visits = lookup_join(
        visits, earliest_times, ["customer_id"], "inner"
    ).filter(F.col("last_placed") + pause >= F.col("since"))
    return (
        earliest_times.union(affected_visits.select("customer_id", "first_placed"))
        .groupBy("customer_id")
        .agg(F.min("since").alias("since"))
    )


def _recompute_visits(
    warehouse: Warehouse, start_times: DataFrame, pause: timedelta
) -> None:
    (first_month,) = start_times.agg(month_start(F.min("since")).cast("string")).first()
    events = (
        warehouse.table(VISIT_EVENTS)
        .read()
        .filter(F.col("placed") >= wall_clock(first_month))
    )
    visits = warehouse.table(VISITS)

    def filter_affected(df: DataFrame, time_col: str) -> DataFrame:
        joined = lookup_join(df, start_times, ["customer_id"], "inner")
        return joined.filter(f"{time_col} >= since").select(*df.columns)

    with materialized(
        warehouse.spark, sessionize_events(filter_affected(events, "placed"), pause)
    ) as recomputed:
        previous = filter_affected(
            visits.read().filter(F.col("month") >= first_month), "first_placed"
        )
        changes = (
            previous.unionByName(recomputed)
            .groupBy(*previous.columns)
            .count()
            .filter("count = 1")
        )
        changed_months = [
            month for (month,) in changes.select("month").distinct().collect()
        ]

        def merge_recomputed(existing: DataFrame) -> DataFrame:
            joined = lookup_join(existing, start_times, ["customer_id"])
            unaffected = joined.filter("since IS NULL OR first_placed < since").drop(
                "since"
            )
            return unaffected.unionByName(
                recomputed.filter(F.col("month").isin(changed_months))
            )

        if changed_months:
            visits.update(merge_recomputed, changed_months)


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full order stream and return all shopping visits."""
    warehouse = Warehouse.temporary(spark)
    keep_visits(warehouse, Extract(spark, data_dir).stream("order_feed")).catch_up()
    return warehouse.table(VISITS).read().drop("month")
