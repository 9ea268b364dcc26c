"""Delivery reports: lead times and open order backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.times import calendar_date, whole_seconds
from smeltery.operators.timeline import Timeline, max_fold, total
from smeltery.plans.entities import reported_orders
from smeltery.sources.extract import Extract
from smeltery.storage.scratch import materialize

PERCENTILES = (50, 90, 99)

_TIMESTAMP_COLUMNS = ("datetime_order_placed", "delivered_on")


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, percentiles and maximum of order-to-delivery seconds per state.

    Percentiles come from a cumulative count over the distinct lead times, so no single task has to
    hold all of a state's orders.
    """
    histogram = materialize(
        reported_orders(Extract(spark, data_dir), *_TIMESTAMP_COLUMNS)
        .groupBy("state_id", whole_seconds(*_TIMESTAMP_COLUMNS).alias("seconds"))
        .agg(F.count("*").alias("orders"))
        .filter("seconds IS NOT NULL")
    )
    # Each state's total row has a null lead time, so it sorts first and the total is forward-filled.
    state_totals = histogram.groupBy("state_id").agg(F.sum("orders").alias("everyone"))
    cumulative_histogram = Timeline(histogram, ["state_id"], ["seconds"]).through(
        histogram.unionByName(state_totals, allowMissingColumns=True),
        within=total("orders"),
        everyone=max_fold("everyone"),
    )
    seconds, cumulative_count, total_count = map(
        F.col, ["seconds", "within", "everyone"]
    )
    total_seconds = F.sum(seconds.cast("decimal(18,0)") * F.col("orders")).cast(
        "double"
    )
    return cumulative_histogram.groupBy("state_id").agg(
        F.sum("orders").alias("num_orders"),
        (total_seconds / F.sum("orders")).alias("mean_seconds"),
        *(
            F.min(
                F.when(100 * cumulative_count >= percent * total_count, seconds)
            ).alias(f"p{percent}_seconds")
            for percent in PERCENTILES
        ),
        F.max(seconds).alias("max_seconds"),
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed, delivered and open at end of day, per state and day with activity."""
    placed_at, delivered_at = map(F.col, _TIMESTAMP_COLUMNS)
    events = (
        reported_orders(Extract(spark, data_dir), *_TIMESTAMP_COLUMNS)
        .filter(placed_at <= F.coalesce(delivered_at, placed_at))
        .select(
            "state_id",
            calendar_date(placed_at).alias("placed"),
            calendar_date(delivered_at).alias("delivered"),
        )
        .unpivot("state_id", ["placed", "delivered"], "event", "activity_date")
        .filter("activity_date IS NOT NULL")
    )
    daily = events.groupBy("state_id", "activity_date").agg(
        F.count_if(events.event == "placed").alias("num_placed"),
        F.count_if(events.event == "delivered").alias("num_delivered"),
    )
    # Window partitions stay small: each state has one row per day.
    running_window = Window.partitionBy("state_id").orderBy("activity_date")
    return daily.withColumn(
        "open_orders",
        F.sum(daily.num_placed - daily.num_delivered).over(running_window),
    )
