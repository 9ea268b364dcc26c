"""Single-pass estimates of distinct buyers, lead time percentiles and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null
from smeltery.functions.times import month_start, whole_seconds
from smeltery.reports.deliveries import PERCENTILES
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import RUN_TAG_SCHEMA
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import Warehouse

BUYER_SKETCHES = TableSpec(
    "buyer_sketches",
    {
        "item_name": "string",
        "order_month": "date",
        "num_rows": "bigint",
        "buyers": "binary",
    }
    | RUN_TAG_SCHEMA,
    partition_by="run_tag",
)

# 2^12 registers: at most 4 KB per sketch, with a standard error of 1.6%.
_REGISTER_BITS = 12
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# With this many counters, estimates overcount by at most 0.1% of the rows and never undercount.
_COUNTERS = 2_000
# Midpoint between the frequency that must be reported (1%) and the one that must not be (0.5%).
HEAVY_HITTER_SHARE = 0.0075
# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def sketch_buyers(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per run, item name and month."""
    return (
        orders.filter(
            all_not_null(["customer_id", "item_name", "datetime_order_placed"])
        )
        .groupBy(
            "run_tag",
            "item_name",
            month_start("datetime_order_placed").alias("order_month"),
        )
        .agg(
            F.count("*").alias("num_rows"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per item name, by month and overall."""
    monthly_keys = ["item_name", "order_month"]
    return sketches.groupingSets([monthly_keys, ["item_name"]], *monthly_keys).agg(
        F.sum("num_rows").alias("num_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return each ``key_value`` whose ``approx_rows`` is at least ``min_share`` of non-null rows."""
    partial_sketches = (
        df.select(F.col(column).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {_COUNTERS})").alias("summary"),
            F.count("*").alias("num_rows"),
        )
    )
    # Without a grouping key, Spark fails on any task that has no sketch to combine.
    merged = partial_sketches.groupBy(F.lit(column).alias("column_name")).agg(
        F.expr(f"approx_top_k_combine(summary, {_COUNTERS})").alias("summary"),
        F.sum("num_rows").alias("num_rows"),
    )
    return (
        merged.selectExpr("*", f"inline(approx_top_k_estimate(summary, {_COUNTERS}))")
        .filter(F.col("count") >= min_share * F.col("num_rows"))
        .selectExpr(
            "column_name", "CAST(item AS string) AS key_value", "count AS approx_rows"
        )
    )


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each run's buyer sketches and estimate product reach from the stored sketches alone."""
    table = Warehouse.temporary(spark).table(BUYER_SKETCHES)
    table.replace(sketch_buyers(Extract(spark, data_dir).order_feed))
    return estimate_reach(table.read())


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of order-to-delivery seconds for each run."""
    seconds = whole_seconds("datetime_order_placed", "delivered_on")
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles = F.percentile_approx(seconds, probabilities, _RANK_ACCURACY)
    return (
        Extract(spark, data_dir)
        .order_feed.filter(seconds.isNotNull())
        .groupBy("run_tag")
        .agg(
            F.count("*").alias("num_rows"),
            *(
                quantiles[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for roughly 1% or more of the order feed."""
    orders = Extract(spark, data_dir).order_feed
    return find_heavy_hitters(orders, "customer_id").union(
        find_heavy_hitters(orders, "item_id")
    )
