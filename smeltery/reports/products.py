"""Product reports: top sellers by state and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null
from smeltery.functions.text import clean_lower
from smeltery.functions.times import calendar_date, month_start
from smeltery.operators.cooccurrence import pair_lift
from smeltery.operators.ranking import top_per_key
from smeltery.plans.entities import reported_orders
from smeltery.sources.extract import Extract

TOP_ITEMS = 5


def top_items_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most ordered products per state and month, breaking ties by smallest id."""
    group_keys = ["state_id", "order_month"]
    sales = (
        reported_orders(Extract(spark, data_dir), "item_id", "datetime_order_placed")
        .filter(all_not_null(["item_id", "datetime_order_placed"]))
        .groupBy(
            "state_id",
            month_start("datetime_order_placed").alias("order_month"),
            "item_id",
        )
        .agg(F.count("*").alias("num_orders"))
    )
    top_items = top_per_key(
        sales, group_keys, [F.desc("num_orders"), "item_id"], TOP_ITEMS, "item_rank"
    )
    return top_items.select(*group_keys, "item_rank", "item_id", "num_orders")


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of item names ordered by the same customer on the same day, with their lift."""
    basket_items = Extract(spark, data_dir).order_feed.select(
        F.col("customer_id").alias("owner"),
        F.unix_date(calendar_date("datetime_order_placed")).alias("slot"),
        clean_lower("item_name").alias("item"),
    )
    return pair_lift(basket_items.filter(all_not_null(basket_items.columns)))
