"""Feed audits: rows that fail quality gates, and drift between runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.json_objects import field_types, deduplicate_fields
from smeltery.functions.keys import all_not_null
from smeltery.functions.times import calendar_date
from smeltery.operators.joins import lookup_join, prefilter_by_keys
from smeltery.operators.skew import ensure_parallelism
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import ORDER_SCHEMA
from smeltery.storage.scratch import materialize

# A null in any of these columns fails a quality gate or produces a null surrogate key.
REQUIRED_CUSTOMER_COLUMNS = ("id", "state_id", "datetime_updated")


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer rows with nulls in required columns, along with those column names."""
    null_cols = (
        F.when(F.col(name).isNull(), name) for name in REQUIRED_CUSTOMER_COLUMNS
    )
    feed = Extract(spark, data_dir).customer_feed
    return feed.filter(~all_not_null(REQUIRED_CUSTOMER_COLUMNS)).withColumn(
        "null_columns", F.concat_ws(",", *null_cols)
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ids that are duplicated within a run.

    One variant indicates exact duplicates; more indicate conflicting rows. Ids are counted first
    so that, when few are duplicated, only their rows need a full comparison.
    """
    feed = Extract(spark, data_dir).order_feed.filter("order_id IS NOT NULL")
    keys = ["run_tag", "order_id"]
    duplicate_keys = materialize(feed.groupBy(*keys).count().filter("count > 1"))
    return (
        prefilter_by_keys(feed, duplicate_keys, keys)
        .groupBy(*feed.columns)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("num_rows"), F.count("*").alias("num_variants"))
        .filter("num_rows > 1")
    )


def dq_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's orders by customer foreign key status: missing, known, later or unknown."""
    extract = Extract(spark, data_dir)
    # An empty run tag sorts before all real run tags.
    existing = extract.dimension.select("id", F.lit("").alias("run_tag"))
    first_seen = (
        existing.union(extract.customer_feed.select("id", "run_tag"))
        .groupBy(F.col("id").alias("customer_id"))
        .agg(F.min("run_tag").alias("known_since"))
    )
    status = (
        F.when(F.col("customer_id").isNull(), "missing")
        .when(F.col("known_since") <= F.col("run_tag"), "known")
        .when(F.col("known_since").isNotNull(), "later")
        .otherwise("unknown")
    )
    return (
        extract.order_feed.groupBy("run_tag", "customer_id")
        .count()
        .join(first_seen, "customer_id", "left")
        .groupBy("run_tag", status.alias("status"))
        .agg(
            F.sum("count").alias("num_rows"),
            F.count("customer_id").alias("num_customers"),
        )
    )


def dq_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order batch with the previous one on volume, completeness and product mix.

    ``item_distance`` is the total variation distance between the runs' product name distributions.
    """
    items = materialize(
        Extract(spark, data_dir)
        .order_feed.groupBy("run_tag", "item_name")
        .agg(F.count("*").alias("rows"), F.count("delivered_on").alias("delivered"))
    )
    # In both windows, a partition has at most one row per run.
    run_window = Window.orderBy("run_tag")
    runs = (
        items.groupBy("run_tag")
        .agg(F.sum("rows").alias("num_rows"))
        .withColumn("previous", F.lag(F.struct("run_tag", "num_rows")).over(run_window))
    )
    last_seen = F.lag(F.struct("run_tag", "rows")).over(
        run_window.partitionBy("item_name")
    )
    prev_rows = F.when(
        F.col("last_seen.run_tag") == F.col("previous.run_tag"), F.col("last_seen.rows")
    ).otherwise(0)

    total = F.col("num_rows")
    prev_total = F.col("previous.num_rows")
    share_diff = F.sum(F.abs(F.col("rows") / total - prev_rows / prev_total))
    missing_share = (prev_total - F.sum(prev_rows)) / prev_total
    return (
        lookup_join(
            items.withColumn("last_seen", last_seen),
            runs,
            ["run_tag"],
            skewed_like=items,
        )
        .groupBy("run_tag", "num_rows", "previous")
        .agg(
            ((total - F.sum("delivered")) / total).alias("undelivered_share"),
            (total / prev_total).alias("row_ratio"),
            F.when(
                prev_total.isNotNull(),
                F.least((share_diff + missing_share) / 2, F.lit(1.0)),
            ).alias("item_distance"),
        )
        .drop("previous")
    )


def dq_bucket_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in each run's order files and whether they are expected."""
    is_expected = F.lit(False)
    for name, data_type in ORDER_SCHEMA.items():
        json_type = "number" if data_type == "bigint" else "string"
        is_expected |= (F.col("field_name") == name) & F.col("json_type").isin(
            json_type, "null"
        )
    lines = ensure_parallelism(
        Extract(spark, data_dir).order_lines.select("run_tag", "line_text")
    )
    # Nearly all lines share a few schemas, so aggregate by schema before exploding the fields.
    schemas = lines.groupBy(
        "run_tag", field_types(lines.line_text).alias("fields")
    ).count()
    return (
        schemas.select("run_tag", "count", F.inline(deduplicate_fields(schemas.fields)))
        .groupBy("run_tag", "field_name", "json_type")
        .agg(F.sum("count").alias("num_lines"))
        .withColumn("is_expected", is_expected)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by feed, run and ``runs_late``: how many earlier runs could have included them."""
    extract = Extract(spark, data_dir)
    last_event_time = F.greatest("datetime_order_placed", "delivered_on")
    return _summarize_lateness(
        "customer_feed", extract.customer_feed, F.col("datetime_updated")
    ).union(_summarize_lateness("order_feed", extract.order_feed, last_event_time))


def _summarize_lateness(
    feed_name: str, feed: DataFrame, event_time: Column
) -> DataFrame:
    daily = feed.groupBy(
        "run_tag", calendar_date(event_time).cast("string").alias("day")
    ).count()
    # The feed's schedule: one tag per run.
    schedule = feed.select("run_tag").distinct().agg(F.collect_list("run_tag")).scalar()
    missed_runs = F.filter(
        "schedule",
        lambda tag: (tag < daily.run_tag) & (F.substring(tag, 1, 10) > daily.day),
    )
    return (
        daily.withColumn("schedule", schedule)
        .withColumn("runs_late", F.when(daily.day.isNotNull(), F.size(missed_runs)))
        .groupBy(F.lit(feed_name).alias("feed"), "run_tag", "runs_late")
        .agg(F.sum("count").alias("num_rows"))
    )
