"""Control totals that show where rows are dropped or duplicated between layers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.times import calendar_date
from smeltery.operators.joins import lookup_join
from smeltery.sources.extract import Extract


def control_totals(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute each layer's row count per run as if ``orders`` were loaded against ``dimension``.

    Current versions are pre-aggregated by customer and state to avoid building duplicate facts.
    """
    customer_states = (
        dimension.filter("is_current")
        .groupBy(F.col("id").alias("customer_id"), "state_id")
        .agg(F.count("*").alias("versions"))
        .withColumn(
            "is_extra",
            F.row_number().over(Window.partitionBy("customer_id").orderBy("state_id"))
            > 1,
        )
    )
    deliveries = orders.select(
        "run_tag", "customer_id", calendar_date("delivered_on").alias("day")
    )
    mart = (
        lookup_join(deliveries, customer_states, ["customer_id"])
        .groupBy("run_tag", "day", "state_id")
        .agg(
            (F.count("*") - F.count_if("is_extra")).alias("orders"),
            F.sum(F.coalesce("versions", F.lit(1))).alias("facts"),
            F.count_if(F.col("versions").isNull()).alias("unkeyed"),
        )
    )
    return mart.groupBy("run_tag").agg(
        F.sum("orders").alias("bronze_rows"),
        F.sum("facts").alias("fact_rows"),
        F.sum("unkeyed").alias("unkeyed_facts"),
        F.sum(F.when(mart.state_id.isNull(), mart.facts).otherwise(0)).alias(
            "stateless_facts"
        ),
        F.count("*").alias("mart_rows"),
        (F.sum("facts") == F.sum("orders")).alias("is_balanced"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze-to-gold control totals for each order feed run, using the stored dimension."""
    extract = Extract(spark, data_dir)
    return control_totals(extract.order_feed, extract.dimension)
