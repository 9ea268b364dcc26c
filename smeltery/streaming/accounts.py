"""Streaming jobs that consume the customer feed."""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null
from smeltery.functions.times import calendar_date, wall_clock
from smeltery.operators.joins import lookup_join
from smeltery.plans.bronze import screen_customers
from smeltery.plans.dimension import HISTORY_COLUMNS
from smeltery.plans.entities import CUSTOMERS
from smeltery.plans.suppression import redact_suppressed_names
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import CUSTOMER_FEED_SCHEMA, Columns
from smeltery.storage.scratch import materialized
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import DIM_CUSTOMER, Warehouse
from smeltery.streaming.jobs import (
    StreamJob,
    append_batch,
    batch_table_spec,
    read_earlier_batches,
    for_each_batch,
)

FIRST_WEEK = timedelta(hours=168)

_CREATED = "datetime_created"
_PLACED = "datetime_order_placed"
_SIGNUP_SCHEMA = {"customer_id": "bigint", _CREATED: "timestamp_ntz"}
_ORDER_EVENT_SCHEMA = {
    "customer_id": "bigint",
    "order_id": "string",
    _PLACED: "timestamp_ntz",
}
_MATCH_COLUMNS = ["customer_id", "order_id", _CREATED, _PLACED]

CUSTOMER_QUARANTINE = batch_table_spec(
    "dim_customer_quarantine", CUSTOMER_FEED_SCHEMA | {"reason": "string"}
)
SIGNUPS = batch_table_spec("signups", _SIGNUP_SCHEMA)
ORDER_EVENTS = batch_table_spec("order_placings", _ORDER_EVENT_SCHEMA)
FIRST_WEEK_ORDERS = batch_table_spec(
    "first_week_orders", _SIGNUP_SCHEMA | _ORDER_EVENT_SCHEMA
)


def keep_customer_history(warehouse: Warehouse, customers: DataFrame) -> StreamJob:
    """Merge customer versions into the SCD2 dimension and quarantine rows that cannot be keyed.

    History is rebuilt only for the customers in each micro-batch, and only changed rows are
    upserted. A batch with no changes skips the dimension write.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def materialize_for_batch(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(warehouse.spark, df))

        def merge_history(dim_df: DataFrame) -> DataFrame | None:
            customer_ids = CUSTOMERS.usable(incoming_df).select("id").distinct()
            history_df = materialize_for_batch(
                lookup_join(dim_df, customer_ids, ["id"], "left_semi")
            )
            changes_df = materialize_for_batch(
                CUSTOMERS.fit(history_df, incoming_df).subtract(history_df)
            )
            return None if changes_df.isEmpty() else CUSTOMERS.apply(dim_df, changes_df)

        with ExitStack() as stack:
            incoming_df = materialize_for_batch(
                redact_suppressed_names(warehouse, batch_df)
            )
            rejected_df = screen_customers(incoming_df).filter("reason IS NOT NULL")
            append_batch(warehouse, CUSTOMER_QUARANTINE, rejected_df, batch_id)
            warehouse.table(DIM_CUSTOMER).update(merge_history)

    return for_each_batch(warehouse, DIM_CUSTOMER.name, customers, process_batch)


def match_first_week_orders(
    warehouse: Warehouse, customers: DataFrame, orders: DataFrame
) -> StreamJob:
    """Append orders placed within a week of signup, regardless of which event arrives first.

    Either side can be arbitrarily late, so a stream-stream join could never evict state. Both sides
    are persisted in tables instead. Each micro-batch is joined to the relevant time range of those
    tables, and skewed customer keys are split as they occur. Rows are deduplicated within and
    across batches before being stored and joined, so no match is emitted twice.
    """
    signups = customers.selectExpr("id AS customer_id", "datetime_created").dropna()
    events = signups.unionByName(
        orders.select(*_ORDER_EVENT_SCHEMA).dropna(), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def read_prior_events(
            spec: TableSpec, time_col: str, times_df: DataFrame
        ) -> DataFrame:
            return _filter_within_week(
                read_earlier_batches(warehouse, spec, batch_id), time_col, times_df
            )

        def append_new_events(
            spec: TableSpec, columns: Columns, time_col: str
        ) -> DataFrame:
            incoming_df = batch_df.select(*columns).filter(all_not_null(list(columns)))
            existing_df = read_prior_events(
                spec, time_col, times_df=incoming_df.select(time_col)
            ).select(*columns)
            return append_batch(
                warehouse, spec, incoming_df.distinct().subtract(existing_df), batch_id
            )

        new_signups = append_new_events(SIGNUPS, _SIGNUP_SCHEMA, _CREATED)
        new_orders = append_new_events(ORDER_EVENTS, _ORDER_EVENT_SCHEMA, _PLACED)
        prior_signups = read_prior_events(
            SIGNUPS, _CREATED, times_df=new_orders.select(_PLACED)
        )
        prior_orders = read_prior_events(
            ORDER_EVENTS, _PLACED, times_df=new_signups.select(_CREATED)
        )
        matches = _join_first_week_orders(
            new_orders, new_signups.union(prior_signups)
        ).union(_join_first_week_orders(prior_orders, new_signups))
        append_batch(warehouse, FIRST_WEEK_ORDERS, matches, batch_id)

    return for_each_batch(warehouse, FIRST_WEEK_ORDERS.name, events, process_batch)


def _join_first_week_orders(orders: DataFrame, signups: DataFrame) -> DataFrame:
    """Join each signup to the orders placed in its first week.

    That window spans two week buckets, so the range join can add the bucket to its join key.
    """
    created_at = F.col(_CREATED)
    placed_at = F.col(_PLACED)
    week_bucket = F.explode(
        F.sequence(_week_index(created_at), _week_index(created_at + FIRST_WEEK))
    )
    signups_by_week = signups.select(*_SIGNUP_SCHEMA, week_bucket.alias("week"))
    orders_by_week = orders.select(
        *_ORDER_EVENT_SCHEMA, _week_index(placed_at).alias("week")
    )
    return (
        lookup_join(orders_by_week, signups_by_week, ["customer_id", "week"], "inner")
        .filter((created_at <= placed_at) & (placed_at < created_at + FIRST_WEEK))
        .select(*_MATCH_COLUMNS)
    )


def _filter_within_week(df: DataFrame, time_col: str, times_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the time range of ``times_df``, extended by a week on each side.

    The bounds are collected as literals to enable Parquet predicate pushdown.
    """
    (reference_col,) = times_df.columns
    bound_exprs = [F.min(reference_col) - FIRST_WEEK, F.max(reference_col) + FIRST_WEEK]
    bounds = times_df.agg(*(bound.cast("string") for bound in bound_exprs)).first()
    return df.filter(F.col(time_col).between(*map(wall_clock, bounds)))


def _week_index(timestamp: Column) -> Column:
    return F.floor(F.unix_date(calendar_date(timestamp)) / 7)


def stream_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD2 customer dimension using only the customer stream."""
    warehouse = Warehouse.temporary(spark)
    keep_customer_history(
        warehouse, Extract(spark, data_dir).stream("customer_feed")
    ).catch_up()
    return warehouse.table(DIM_CUSTOMER).read().select(*HISTORY_COLUMNS)


def stream_signup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the customer and order streams and return orders placed within a week of signup."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    streams = extract.stream("customer_feed"), extract.stream("order_feed")
    match_first_week_orders(warehouse, *streams).catch_up()
    return warehouse.table(FIRST_WEEK_ORDERS).read().select(*_MATCH_COLUMNS)
