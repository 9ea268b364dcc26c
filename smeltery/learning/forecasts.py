"""Delivery time estimates and daily delivery volume forecasts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import clean_lower, clean_upper
from smeltery.functions.times import calendar_date, elapsed_seconds
from smeltery.operators.joins import lookup_join
from smeltery.plans.entities import latest_orders, current_customer_states
from smeltery.reports.sales import count_daily_deliveries
from smeltery.sources.extract import Extract
from smeltery.storage.scratch import materialize

ESTIMATE_START_DATE = date(2024, 5, 1)
FORECAST_START_DATE = date(2024, 6, 1)
FORECAST_DAYS = 14

# Each feature's mean is shrunk towards its parent's, with a prior weight of this many orders.
_PRIOR_ORDERS = 10
_SHRINKAGE_PARENTS = {
    "weekday": "usual",
    "state": "usual",
    "kind": "usual",
    "item": "kind",
}


def estimate_delivery_hours(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict delivery hours for orders placed on or after ``cutoff_date``.

    The model is fitted on orders delivered before that date. Product, state and weekday effects
    are multiplicative, so they are summed in log space. This approximates the median, which keeps
    absolute errors small. Rare products are shrunk towards their category (``kind``), and unseen
    feature values have no effect.
    """
    features = {
        "item": F.col("item_id"),
        "kind": clean_lower("item_name"),
        "state": clean_upper("state_id"),
        "weekday": F.weekday(calendar_date("datetime_order_placed")),
    }
    hours = (
        elapsed_seconds("datetime_order_placed", "delivered_on").cast("double") / 3600
    )
    is_new = calendar_date("datetime_order_placed") >= cutoff_date
    is_training = (calendar_date("delivered_on") < cutoff_date) & hours.isNotNull()
    order_features = materialize(
        orders.filter(is_new | is_training)
        .withColumns({**features, "actual_hours": hours, "is_new": is_new})
        .select("order_id", "actual_hours", "is_new", *features)
    )
    totals = _totals_by_feature(order_features.filter("NOT is_new"), list(features))
    (global_mean,) = (
        totals["weekday"].selectExpr("zeroifnull(sum(total) / sum(orders))").first()
    )

    new_orders = order_features.filter("is_new")
    estimates = new_orders.withColumn("usual_level", F.lit(global_mean))
    for feature, parent in _SHRINKAGE_PARENTS.items():
        smoothed_mean = f"""(zeroifnull(total) + {_PRIOR_ORDERS} * {parent}_level)
                    / (zeroifnull(orders) + {_PRIOR_ORDERS})"""
        estimates = (
            lookup_join(estimates, totals[feature], [feature], skewed_like=new_orders)
            .withColumn(f"{feature}_level", F.expr(smoothed_mean))
            .drop("total", "orders")
        )
    log_hours = (
        "item_level + (state_level - usual_level) + (weekday_level - usual_level)"
    )
    return estimates.selectExpr(
        "order_id",
        "actual_hours",
        f"greatest(expm1({log_hours}), 0) AS predicted_hours",
    )


def _totals_by_feature(
    training_data: DataFrame, features: list[str]
) -> dict[str, DataFrame]:
    """Aggregate the ``orders`` count and ``total`` log hours per feature value in a single pass."""
    totals = materialize(
        training_data.groupingSets([[name] for name in features], *features).agg(
            F.sum(F.log1p("actual_hours")).alias("total"), F.count("*").alias("orders")
        )
    )
    # Materialize separately so small tables get small size estimates, whatever the product count.
    return {
        name: materialize(totals.select(name, "total", "orders").dropna())
        for name in features
    }


def forecast_deliveries(
    daily_counts: DataFrame,
    start_date: date,
    num_days: int,
    level_half_life: timedelta = timedelta(days=10),
    profile_half_life: timedelta = timedelta(weeks=6),
) -> DataFrame:
    """Forecast each state's deliveries from its recent level and a weekly seasonality profile.

    The profile is pooled across states, since a low-volume state's own profile is mostly noise.
    The full history is used, with weights that decay exponentially at the given half-lives.

    Args:
        daily_counts: ``num_orders`` per ``state_id`` and ``deliver_date``. Rows on or after
            ``start_date`` are only used to report ``actual_orders``.
    """
    age_days = F.datediff(F.lit(start_date), "deliver_date")
    history = daily_counts.filter(age_days > 0)
    weekday = F.weekday("deliver_date")

    def weighted_orders(half_life: timedelta) -> Column:
        # Decay in whole-week steps so that all weekdays are weighted equally.
        return F.col("num_orders") * F.pow(
            _weekly_decay(half_life), F.floor((age_days - 1) / 7)
        )

    # Add-one smoothing keeps a short history from giving any weekday a zero forecast.
    weekday_orders = [
        1
        + F.zeroifnull(
            F.sum(F.when(weekday == day, weighted_orders(profile_half_life)))
        )
        for day in range(7)
    ]
    profile = history.agg(
        F.array(*(7 * orders / sum(weekday_orders) for orders in weekday_orders))
    )
    decay = _weekly_decay(level_half_life)
    weighted_days = history.agg(
        7 * (1 - F.pow(decay, F.max(age_days) / 7)) / (1 - decay)
    )
    horizon = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=num_days - 1))
    )
    forecast = (
        history.groupBy("state_id")
        .agg(F.sum(weighted_orders(level_half_life)).alias("orders"))
        .withColumn("level", F.col("orders") / weighted_days.scalar())
        .withColumn("deliver_date", F.explode(horizon))
        .withColumn(
            "forecast_orders", F.col("level") * F.get(profile.scalar(), weekday)
        )
    )
    join_key = F.struct("state_id", "deliver_date")
    actuals = daily_counts.select(join_key.alias("cell"), "num_orders")
    return forecast.join(actuals, join_key == actuals.cell, "left").select(
        "state_id",
        "deliver_date",
        F.zeroifnull("num_orders").alias("actual_orders"),
        "forecast_orders",
    )


def _weekly_decay(half_life: timedelta) -> float:
    return 0.5 ** (timedelta(weeks=1) / half_life)


def delivery_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual delivery hours for orders placed since 1 May 2024."""
    extract = Extract(spark, data_dir)
    feed = extract.order_feed
    states = current_customer_states(extract.dimension)
    columns = (
        "customer_id",
        "item_id",
        "item_name",
        "datetime_order_placed",
        "delivered_on",
    )
    orders = lookup_join(
        latest_orders(feed, *columns), states, ["customer_id"], skewed_like=feed
    )
    return estimate_delivery_hours(orders, ESTIMATE_START_DATE)


def sales_mart_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual deliveries per state for the first two weeks of June 2024."""
    daily_counts = materialize(count_daily_deliveries(Extract(spark, data_dir)))
    return forecast_deliveries(daily_counts, FORECAST_START_DATE, FORECAST_DAYS)
