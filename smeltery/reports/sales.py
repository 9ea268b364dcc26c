"""Views of the sales mart for dashboards: subtotals, trends and restatements."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.times import calendar_date, month_start
from smeltery.operators.joins import lookup_join
from smeltery.plans.entities import (
    latest_orders,
    reported_orders,
    latest_customer_states,
    current_customer_states,
)
from smeltery.sources.extract import Extract
from smeltery.storage.scratch import materialize

BASELINE_WEEKS = 4
# In standard deviations.
DEVIATION_THRESHOLD = 3
# Data coverage starts on the first day that reaches this fraction of typical daily deliveries.
_COVERED_SHARE = 0.25


def count_daily_deliveries(extract: Extract) -> DataFrame:
    """Count deduplicated delivered orders per ``state_id`` and ``deliver_date``."""
    return (
        reported_orders(extract, "delivered_on")
        .filter("delivered_on IS NOT NULL")
        .groupBy("state_id", calendar_date("delivered_on").alias("deliver_date"))
        .agg(F.count("*").alias("num_orders"))
    )


def sales_mart_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily deliveries per state with 7-day sum, 7-day lag, running total and daily share."""
    # Window partitions stay small: there is one row per state and day.
    state_window = Window.partitionBy("state_id").orderBy(F.unix_date("deliver_date"))
    order_sum = F.sum("num_orders")
    return count_daily_deliveries(Extract(spark, data_dir)).withColumns(
        {
            "orders_7d": order_sum.over(state_window.rangeBetween(-6, 0)),
            "orders_week_before": F.coalesce(
                order_sum.over(state_window.rangeBetween(-7, -7)), F.lit(0)
            ),
            "running_orders": order_sum.over(state_window),
            "day_share": F.col("num_orders")
            / order_sum.over(Window.partitionBy("deliver_date")),
        }
    )


def sales_mart_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a state's deliveries deviate from its trailing four-week baseline."""
    return detect_daily_anomalies(
        materialize(count_daily_deliveries(Extract(spark, data_dir)))
    )


def detect_daily_anomalies(daily: DataFrame) -> DataFrame:
    """Return the days whose ``num_orders`` is an outlier against that weekday's trailing mean.

    This catches missing or duplicated exports that pass every quality check. Days with zero
    deliveries are included, up to the last delivery date. The baseline uses only weeks covered by
    the data, ignoring sparse early dates. Days without a baseline are never flagged.
    """
    totals = daily.groupBy("deliver_date").agg(
        F.sum("num_orders").cast("double").alias("orders")
    )
    typical_volume = totals.agg(
        F.sum(totals.orders * totals.orders) / F.sum("orders")
    ).scalar()
    first_covered_date = F.min(F.when(F.col("is_busy"), F.col("deliver_date")))
    start_day, end_day = (
        totals.withColumn("is_busy", F.col("orders") >= _COVERED_SHARE * typical_volume)
        .agg(F.unix_date(first_covered_date), F.unix_date(F.max("deliver_date")))
        .first()
    )
    epoch_day = F.unix_date("deliver_date")
    week_offset = F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS))).alias(
        "weeks_on"
    )
    is_baseline = F.col("weeks_on") > 0

    def sum_orders_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("num_orders")).otherwise(0))

    num_weeks = F.least(F.floor((epoch_day - start_day) / 7), F.lit(BASELINE_WEEKS))
    expected = F.try_divide("earlier_orders", num_weeks)
    # Poisson variance of the count plus that of the baseline mean. Adding 1 smooths low-volume states.
    variance = (expected + 1) * F.try_divide(num_weeks + 1, num_weeks)
    z_score = (F.col("num_orders") - expected) / F.sqrt(variance)
    # Fan each day out to the later dates whose baseline it contributes to.
    target_date = F.date_add("deliver_date", 7 * F.col("weeks_on"))
    return (
        daily.filter(epoch_day >= start_day)
        .select("*", week_offset)
        .groupBy("state_id", target_date.alias("deliver_date"))
        .agg(
            sum_orders_if(~is_baseline).alias("num_orders"),
            sum_orders_if(is_baseline).alias("earlier_orders"),
        )
        .withColumns({"expected_orders": expected, "deviation": z_score})
        .filter((epoch_day <= end_day) & (F.abs("deviation") > DEVIATION_THRESHOLD))
        .drop("earlier_orders")
    )


def sales_mart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and distinct buyers by delivery month and state, with all subtotals.

    Each customer has one state, so buyer counts are additive across states. Buyers are deduplicated
    once per month and once overall, which avoids a distinct aggregate.
    """
    extract = Extract(spark, data_dir)
    buyer_month_keys = ["customer_id", "deliver_month"]
    orders_per_buyer = (
        latest_orders(extract.order_feed, "customer_id", "delivered_on")
        .select("customer_id", month_start("delivered_on").alias("deliver_month"))
        .groupingSets([buyer_month_keys, ["customer_id"]], *buyer_month_keys)
        .agg(
            (F.grouping("deliver_month") == 0).alias("by_month"),
            F.count("*").alias("orders"),
        )
    )
    states = latest_customer_states(extract.dimension, extract.customer_feed)

    period_keys = ["by_month", "deliver_month"]
    by_month = F.col("by_month")
    by_state = F.grouping("state_id") == 0
    grain = (
        F.when(by_month & by_state, "month_state")
        .when(by_month, "month")
        .when(by_state, "state")
        .otherwise("total")
    )
    return (
        orders_per_buyer.join(states, "customer_id", "left")
        .groupingSets(
            [[*period_keys, "state_id"], period_keys], *period_keys, "state_id"
        )
        .agg(
            grain.alias("grain"),
            F.sum("orders").alias("num_orders"),
            F.count("customer_id").alias("num_customers"),
        )
        .select("grain", "deliver_month", "state_id", "num_orders", "num_customers")
    )


def sales_mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order counts by the customer's current state and their state at load time."""
    extract = Extract(spark, data_dir)
    facts = extract.facts.select(
        "customer_surrogate_id",
        "customer_id",
        calendar_date("delivered_on").alias("deliver_date"),
    )
    historical_states = extract.dimension.selectExpr(
        "customer_surrogate_id", "state_id AS state_then"
    )
    current_states = current_customer_states(extract.dimension).withColumnRenamed(
        "state_id", "state_now"
    )
    as_loaded = lookup_join(facts, historical_states, ["customer_surrogate_id"])
    return (
        lookup_join(as_loaded, current_states, ["customer_id"], skewed_like=facts)
        .selectExpr(
            "deliver_date",
            "stack(2, state_then, false, state_now, true) (state_id, now)",
        )
        .groupBy("deliver_date", "state_id")
        .agg(
            F.count_if(~F.col("now")).alias("orders_as_loaded"),
            F.count_if("now").alias("orders_as_current"),
        )
        .withColumn(
            "difference", F.col("orders_as_current") - F.col("orders_as_loaded")
        )
    )
