"""Exact column statistics per batch, used to derive quality rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from smeltery.sources.extract import Extract
from smeltery.sources.schemas import ORDER_SCHEMA


def profile_columns(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Profile ``columns`` in a single scan, returning one row per value of ``by`` and column.

    Returns:
        ``by``, ``column_name``, ``num_rows``, ``null_count``, ``distinct_count``, ``top_count``
        (rows with the most frequent value), ``max_length`` (of string columns) and
        ``repeated_count`` (rows whose value occurs more than once). All counts are exact.
    """
    grouped_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    )
    value_counts = df.groupingSets([[by, name] for name in columns], by, *columns).agg(
        grouped_column.alias("column_name"), F.count("*").alias("_rows")
    )
    is_null = F.coalesce(
        *(F.when(F.col(name).isNotNull(), 1) for name in columns)
    ).isNull()
    non_null_count = F.when(is_null, 0).otherwise(F.col("_rows"))
    lengths = [
        F.length(name) for name in columns if df.schema[name].dataType == StringType()
    ]
    return value_counts.groupBy(by, "column_name").agg(
        F.sum("_rows").alias("num_rows"),
        F.sum(F.col("_rows") - non_null_count).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(non_null_count).alias("top_count"),
        F.max(F.coalesce(*lengths, F.lit(None).cast("int"))).alias("max_length"),
        F.sum(F.when(non_null_count > 1, non_null_count).otherwise(0)).alias(
            "repeated_count"
        ),
    )


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and string length for each order column per run."""
    orders = Extract(spark, data_dir).order_feed
    return profile_columns(orders, list(ORDER_SCHEMA), "run_tag").drop("repeated_count")
