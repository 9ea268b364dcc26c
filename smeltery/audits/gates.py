"""Validate every run against the standard rule suites without loading any data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.plans.gold import count_sales
from smeltery.quality.gate import QualityGate
from smeltery.sources.extract import Extract
from smeltery.storage.warehouse import Warehouse


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run passes the quality gate and which datasets block publishing.

    The gate logs an error for each rejected run.
    """
    extract = Extract(spark, data_dir)
    gate = QualityGate(Warehouse.temporary(spark))
    results = gate.record(
        {"customer": extract.customer_feed, "orders": extract.order_feed}
    )
    gate.refusals(results)

    def row_count(dataset: str) -> Column:
        return F.zeroifnull(
            F.max(F.when(results.dataset == dataset, results.element_count))
        )

    failed_datasets = F.sort_array(
        F.collect_set(F.when(~results.success, results.dataset))
    )
    return results.groupBy("run_tag").agg(
        row_count("customer").alias("customer_rows"),
        row_count("orders").alias("order_rows"),
        F.array_join(failed_datasets, ",").alias("failed_datasets"),
        F.bool_and("success").alias("passed"),
    )


def dq_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every run of all five datasets and return the rows added to the results table."""
    extract = Extract(spark, data_dir)
    return QualityGate(Warehouse.temporary(spark)).record(
        {
            "customer": extract.customer_feed,
            "orders": extract.order_feed,
            "dim_customer": extract.dimension,
            "fct_orders": extract.facts,
            "sales_mart": count_sales(extract.facts, extract.dimension),
        }
    )
