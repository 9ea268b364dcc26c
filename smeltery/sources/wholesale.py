"""Map an external shop's TPC-H-style tables to this warehouse's customer and order schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import wall_clock
from smeltery.operators.joins import lookup_join

# The source has no customer history, so every account is timestamped with the shop's opening date.
SHOP_OPENED = "1995-01-01 00:00:00"


def read_wholesale(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the three source tables, keyed by ``wholesale_<table>``."""
    return {
        f"wholesale_{name}": spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("customer", "orders", "nation")
    }


def as_customers(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Map each account to the customer schema, using its nation as the state."""
    states = nation.selectExpr("n_nationkey AS c_nationkey", "n_name AS state_id")
    accounts = customer.select("c_custkey", "c_name", "c_nationkey")
    return lookup_join(accounts, states, ["c_nationkey"]).select(
        F.col("c_custkey").alias("id"),
        F.substring_index("c_name", "#", 1).alias("first_name"),
        F.substring_index("c_name", "#", -1).alias("last_name"),
        "state_id",
        wall_clock(SHOP_OPENED).alias("datetime_created"),
        wall_clock(SHOP_OPENED).alias("datetime_updated"),
    )


def as_orders(orders: DataFrame) -> DataFrame:
    """Map each row to the order schema, assuming same-day delivery. The source has no item data."""
    return orders.selectExpr(
        "CAST(o_orderkey AS string) AS order_id",
        "o_custkey AS customer_id",
        "CAST(NULL AS string) AS item_id",
        "CAST(NULL AS string) AS item_name",
        "o_orderdate AS delivered_on",
        "o_orderdate AS datetime_order_placed",
    )
