"""Customer segmentation and repeat-purchase models, trained on order dates."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null
from smeltery.functions.times import calendar_date
from smeltery.operators.sets import union_all
from smeltery.sources.extract import Extract
from smeltery.storage.scratch import materialize

NUM_SEGMENTS = 5

SCORING_DAY = date(2024, 6, 1)
HORIZON_DAYS = 30
# Number of periods before the scoring day that supply training examples.
TRAINING_PERIODS = 2


def order_days(orders: DataFrame) -> DataFrame:
    """Return one row per ``customer_id`` and order ``day``, excluding nulls."""
    customer_days = orders.select(
        "customer_id", calendar_date("datetime_order_placed").alias("day")
    )
    return customer_days.filter(all_not_null(customer_days.columns)).distinct()


def segment_buyers(orders: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, scaled active days and recency.

    Buyers with identical features are aggregated into one weighted point, so the cost of each
    iteration depends on the date range rather than the number of buyers.
    """
    activity = materialize(
        order_days(orders)
        .groupBy("customer_id")
        .agg(F.count("*").alias("active_days"), F.max("day").alias("last_day"))
    )
    (latest_day,) = activity.agg(F.max("last_day")).first()
    recency = F.datediff(F.lit(latest_day), "last_day")
    buyers = activity.select(
        "customer_id", "active_days", recency.alias("recency_days")
    )
    log_features = [F.log1p("active_days"), F.log1p("recency_days")]
    stddevs = buyers.agg(*map(F.stddev_pop, log_features)).first()
    if not any(stddevs):
        return buyers.withColumn("segment", F.lit(0))

    features = array_to_vector(
        F.array(
            *(
                value / std if std else F.lit(0.0)
                for value, std in zip(log_features, stddevs)
            )
        )
    )
    points = (
        buyers.groupBy("active_days", "recency_days")
        .count()
        .withColumn("features", features)
    )
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=100, tol=1e-3, seed=0
    ).fit(points)
    predictions = model.transform(buyers.withColumn("features", features))
    return predictions.select(*buyers.columns, F.col("prediction").alias("segment"))


def score_repeat_purchases(
    orders: DataFrame, scoring_day: date, training_periods: int = TRAINING_PERIODS
) -> DataFrame:
    """Score each existing buyer's probability of ordering within 30 days from ``scoring_day``.

    A logistic regression is trained on the same target for each of the preceding
    ``training_periods``, which bounds the training set size. ``bought_again`` is the actual outcome.
    """
    customer_days = materialize(order_days(orders))
    training_data = materialize(
        union_all(
            _build_buyer_features(
                customer_days, scoring_day - timedelta(days=HORIZON_DAYS * lag)
            )
            for lag in range(1, training_periods + 1)
        )
        .groupBy("habits", F.col("bought_again").cast("double").alias("label"))
        .count()
    )
    buyers = _build_buyer_features(customer_days, scoring_day)
    features = array_to_vector(F.col("habits"))
    if training_data.isEmpty():
        scored = buyers.withColumn("score", F.lit(0.5))
    else:
        regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
        model = regression.fit(training_data.withColumn("features", features))
        scored = model.transform(buyers.withColumn("features", features)).withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        )
    return scored.select("customer_id", "recent_days", "bought_again", "score")


def _build_buyer_features(customer_days: DataFrame, cutoff_date: date) -> DataFrame:
    """Build each buyer's features (``habits``) and label (``bought_again``) at ``cutoff_date``."""
    age_days = F.datediff(F.lit(cutoff_date), "day")
    past_age_days = F.when(age_days > 0, age_days)

    def count_active_days(start_date: Column) -> Column:
        return F.count_if((age_days > 0) & (customer_days.day >= start_date))

    recent_days = count_active_days(F.add_months(F.lit(cutoff_date), -2))
    features = [
        count_active_days(F.add_months(F.lit(cutoff_date), -1)),
        recent_days,
        count_active_days(F.add_months(F.lit(cutoff_date), -3)),
        F.min(past_age_days),
        # Cap tenure, which would otherwise drift upwards each month as the data has a fixed start.
        F.least(F.max(past_age_days), F.lit(3 * HORIZON_DAYS)),
    ]
    return (
        customer_days.groupBy("customer_id")
        .agg(
            F.count(past_age_days).alias("past_days"),
            recent_days.alias("recent_days"),
            F.bool_or(age_days.between(1 - HORIZON_DAYS, 0)).alias("bought_again"),
            F.array(*map(F.log1p, features)).alias("habits"),
        )
        .filter("past_days > 0")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments based on order frequency and recency."""
    return segment_buyers(Extract(spark, data_dir).order_feed)


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat-purchase probabilities as of 1 June 2024, with that month's actual outcomes."""
    return score_repeat_purchases(Extract(spark, data_dir).order_feed, SCORING_DAY)
