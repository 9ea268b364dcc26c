"""Deduplication rules for customers and orders that have multiple source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import greatest_per_key
from smeltery.operators.type2 import Type2
from smeltery.sources.extract import Extract

CUSTOMERS = Type2(
    natural_key="id",
    surrogate_key="customer_surrogate_id",
    updated="datetime_updated",
    batch="run_tag",
    tie_breakers=("state_id", "last_name", "first_name", "datetime_created"),
)

# An order's latest row is the one that ranks highest by these columns.
ORDER_RANKING = (
    "run_tag",
    "delivered_on",
    "datetime_order_placed",
    "customer_id",
    "item_id",
    "item_name",
)
# Two ways to rank a customer's rows: by version start time, or by update time.
VERSION_RANKING = ("valid_from", "customer_surrogate_id")
UPDATE_RANKING = ("datetime_updated", "run_tag", "state_id")


def order_ranking(*columns: str) -> tuple[str, ...]:
    """Return the shortest prefix of ``ORDER_RANKING`` that includes all of ``columns``.

    The remaining columns only break ties between rows that are equal on ``columns``, so they need
    not be read or shuffled.
    """
    return ORDER_RANKING[: 1 + max(map(ORDER_RANKING.index, columns))]


def latest_orders(orders: DataFrame, *columns: str, per_run: bool = False) -> DataFrame:
    """Return ``columns`` from the latest row for each non-null ``order_id``, overall or per run."""
    keys = ["order_id", "run_tag"] if per_run else ["order_id"]
    rank_by = order_ranking(*columns)
    valid_df = orders.filter("order_id IS NOT NULL").select("order_id", *rank_by)
    return greatest_per_key(valid_df, keys, rank_by).select(*keys, *columns)


def latest_per_customer(
    versions: DataFrame, rank_by: tuple[str, ...], *columns: str
) -> DataFrame:
    """Return ``customer_id`` and ``columns`` of each customer's top row, for order lookups."""
    required_cols = dict.fromkeys([*rank_by, *columns])
    df = versions.filter("id IS NOT NULL").select(
        F.col("id").alias("customer_id"), *required_cols
    )
    return greatest_per_key(df, ["customer_id"], rank_by).select(
        "customer_id", *columns
    )


def current_customer_states(dimension: DataFrame) -> DataFrame:
    """Return each customer's ``state_id`` from the dimension's current versions."""
    return latest_per_customer(
        dimension.filter("is_current"), VERSION_RANKING, "state_id"
    )


def latest_customer_states(dimension: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Return each customer's latest ``state_id``, including feed rows that are not yet merged."""
    combined = (
        dimension.filter("is_current")
        .select(*customer_feed.columns)
        .union(customer_feed)
    )
    return latest_per_customer(combined, UPDATE_RANKING, "state_id")


def reported_orders(extract: Extract, *columns: str) -> DataFrame:
    """Return each feed order's ``customer_id``, ``columns`` and latest customer ``state_id``."""
    feed = extract.order_feed
    orders = latest_orders(feed, "customer_id", *columns).drop("order_id")
    states = latest_customer_states(extract.dimension, extract.customer_feed)
    return lookup_join(orders, states, ["customer_id"], skewed_like=feed)
