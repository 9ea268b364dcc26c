"""Customer reports: state changes, purchasing behavior and duplicate account detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null
from smeltery.functions.text import clean_lower, clean_upper
from smeltery.functions.times import calendar_date, month_start
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import greatest_per_key
from smeltery.operators.timeline import Timeline, max_fold
from smeltery.plans.entities import CUSTOMERS, latest_orders
from smeltery.sources.extract import Extract
from smeltery.storage.scratch import materialize

SCORE_LEVELS = 5
# Accounts that match on all of these columns in any version are treated as the same person.
MATCH_COLUMNS = ("first_name", "last_name", "state_id")


def customer_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on order recency and frequency. Ties get the same score."""
    buyers = materialize(
        latest_orders(
            Extract(spark, data_dir).order_feed, "customer_id", "datetime_order_placed"
        )
        .filter(all_not_null(["customer_id", "datetime_order_placed"]))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("num_orders"),
            F.min("datetime_order_placed").alias("first_placed"),
            F.max("datetime_order_placed").alias("last_placed"),
        )
    )
    buyer_stats = buyers.withColumn("last_day", calendar_date("last_placed"))
    latest_order_date = F.max("last_day").over(Window.partitionBy())
    recency = _score_by_quantile(buyer_stats, "last_day", "recency_score").withColumn(
        "recency_days", F.datediff(latest_order_date, "last_day")
    )
    return (
        buyer_stats.join(
            F.broadcast(
                _score_by_quantile(buyer_stats, "num_orders", "frequency_score")
            ),
            "num_orders",
        )
        .join(F.broadcast(recency), "last_day")
        .select(*buyers.columns, "recency_days", "frequency_score", "recency_score")
    )


def _score_by_quantile(
    buyers: DataFrame, metric_column: str, score_column: str
) -> DataFrame:
    """Score each distinct value of ``metric_column`` by the fraction of buyers below it.

    Only distinct values are ranked, so the unpartitioned windows stay small: dates are bounded by
    the calendar, and n orders produce fewer than sqrt(2n) distinct order counts.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(metric_column))
    return (
        buyers.groupBy(metric_column)
        .count()
        .withColumns(
            {
                "below": cumulative_count - F.col("count"),
                "buyers": F.sum("count").over(Window.partitionBy()),
            }
        )
        .selectExpr(
            metric_column,
            f"CAST(1 + {SCORE_LEVELS} * below DIV buyers AS int) AS {score_column}",
        )
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each sign-up cohort that orders in each month from sign-up onward."""
    extract = Extract(spark, data_dir)
    cohorts = (
        _union_customer_records(extract, "datetime_created")
        .filter("datetime_created IS NOT NULL")
        .groupBy("id")
        .agg(month_start(F.min("datetime_created")).alias("cohort_month"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    activity = extract.order_feed.select(
        F.col("customer_id").alias("id"),
        month_start("datetime_order_placed").alias("order_month"),
    ).distinct()
    return (
        activity.join(cohorts, "id")
        .filter("order_month >= cohort_month")
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "order_month", "cohort_size", "active_customers")
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between states, ignoring blank states and case or padding changes."""
    extract = Extract(spark, data_dir)
    versions = CUSTOMERS.versions(extract.dimension, extract.customer_feed).select(
        "id", "valid_from", "run_tag", "state_id"
    )
    state_history = (
        greatest_per_key(versions, ["id", "valid_from"], ["run_tag", "state_id"])
        .select("id", "valid_from", clean_upper("state_id").alias("state"))
        .filter("state IS NOT NULL")
    )
    return (
        Timeline(versions, ["id"], ["valid_from"])
        .before(state_history, previous=max_fold(F.struct("valid_from", "state")))
        .filter("previous.state != state")
        .groupBy(
            F.col("previous.state").alias("from_state"),
            F.col("state").alias("to_state"),
        )
        .agg(
            F.count("*").alias("num_moves"),
            F.count_distinct("id").alias("num_customers"),
            F.max("valid_from").alias("last_move"),
        )
    )


def dim_month_end_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per state at the end of each month in which any version starts.

    To avoid exploding each version into one row per month, customers entering or leaving a state
    are aggregated into monthly deltas, which are then accumulated with a running sum.
    """
    dimension = Extract(spark, data_dir).dimension
    # A version is active at the end of each month in the half-open interval [first, last).
    intervals = dimension.select(
        "id",
        "state_id",
        month_start("valid_from").alias("first"),
        month_start("valid_to").alias("last"),
    )
    # After aggregation, each window partition below has at most one row per month.
    month_window = Window.orderBy("month")
    active_versions = F.sum("change").over(month_window.partitionBy("id", "state_id"))
    monthly_deltas = (
        intervals.filter("first < last")
        .selectExpr("id", "state_id", "stack(2, first, 1, last, -1) AS (month, change)")
        .groupBy("id", "state_id", "month")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "arrived",
            _flag_if_positive(active_versions)
            - _flag_if_positive(active_versions - F.col("change")),
        )
        .groupBy("state_id", "month")
        .agg(F.sum("arrived").alias("arrived"))
    )
    counts = monthly_deltas.withColumns(
        {
            "num_customers": F.sum("arrived").over(
                month_window.partitionBy("state_id")
            ),
            "until": F.lead("month").over(month_window.partitionBy("state_id")),
        }
    ).withColumn(
        "reported",
        intervals.select("first").distinct().agg(F.collect_list("first")).scalar(),
    )
    covered_months = F.filter(
        "reported", lambda month: (counts.month <= month) & (month < counts.until)
    )
    return counts.filter("num_customers > 0").select(
        F.explode(covered_months).alias("month_start"), "state_id", "num_customers"
    )


def _flag_if_positive(version_count: Column) -> Column:
    return (version_count > 0).cast("int")


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a group of accounts transitively linked by matching name and state.

    To avoid pairwise edges, each account is linked only to the smallest id with the same match key.
    """
    records = _union_customer_records(Extract(spark, data_dir), *MATCH_COLUMNS)
    normalized = records.select(
        "id", *(clean_lower(name).alias(name) for name in MATCH_COLUMNS)
    ).filter(all_not_null(MATCH_COLUMNS))
    duplicate_keys = (
        normalized.groupBy(*MATCH_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter("first_id < last_id")
    )
    edges = lookup_join(normalized, duplicate_keys, MATCH_COLUMNS, "inner").select(
        "id", "first_id"
    )
    members = connected_components(edges).withColumnRenamed("node", "id")
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        records.select("id")
        .distinct()
        .join(lookup_join(members, groups, ["component"]), "id", "left")
        .selectExpr(
            "id",
            "coalesce(group_id, id) group_id",
            "coalesce(group_size, 1) group_size",
        )
    )


def _union_customer_records(extract: Extract, *columns: str) -> DataFrame:
    """Union ``id`` and ``columns`` from the dimension and the customer feed, dropping null ids."""
    dimension = extract.dimension.select("id", *columns)
    return dimension.union(extract.customer_feed.select("id", *columns)).filter(
        "id IS NOT NULL"
    )
