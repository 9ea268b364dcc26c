"""Audit the integrity of the customer SCD2 history and classify incoming rows against it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null
from smeltery.operators.joins import lookup_join
from smeltery.operators.timeline import Timeline, max_fold, min_fold, total
from smeltery.plans.entities import CUSTOMERS, VERSION_RANKING
from smeltery.sources.extract import Extract
from smeltery.storage.scratch import materialize

# A version that changes none of these columns is redundant.
TRACKED_COLUMNS = ("first_name", "last_name", "state_id")


def dim_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose history has gaps, overlaps, or zero or multiple current versions."""
    dimension = Extract(spark, data_dir).dimension.select(
        "id", *VERSION_RANKING, "valid_to", "is_current"
    )
    return (
        Timeline(dimension, ["id"], VERSION_RANKING)
        .before(dimension, covered_to=max_fold("valid_to"))
        .groupBy("id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_current").alias("current_versions"),
            F.count_if(F.col("valid_from") > F.col("covered_to")).alias("num_gaps"),
            F.count_if(F.col("valid_from") < F.col("covered_to")).alias("num_overlaps"),
        )
        .filter("current_versions != 1 OR num_gaps > 0 OR num_overlaps > 0")
    )


def scd2_collapse_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each version to its span of contiguous versions with identical tracked columns.

    Compacting the dimension would retain only the first version of each span.
    """
    versions = Extract(spark, data_dir).dimension.select(
        "id", *VERSION_RANKING, "valid_to", F.struct(*TRACKED_COLUMNS).alias("content")
    )
    timeline = Timeline(versions, ["id"], VERSION_RANKING)

    continues_span = (F.col("previous.valid_to") == F.col("valid_from")) & (
        F.col("previous.content") == F.col("content")
    )
    with_previous = timeline.before(
        timeline.sliced(versions),
        previous=max_fold(F.struct(*VERSION_RANKING, "valid_to", "content")),
        position=total(F.lit(1)),
    ).withColumns(
        {
            "position": F.zeroifnull("position"),
            "previous_end": F.col("previous.valid_to"),
            "starts_span": ~F.coalesce(continues_span, F.lit(False)),
        }
    )

    # A span ends just before the next one starts, or at the customer's last version.
    starts_span = F.col("starts_span")
    previous_end = F.struct("position", F.col("previous_end").alias("valid_to"))
    version_end = F.struct((F.col("position") + 1).alias("position"), "valid_to")
    with_start = timeline.through(
        with_previous,
        first=max_fold(F.when(starts_span, F.struct("position", *VERSION_RANKING))),
    )
    with_bounds = timeline.after(
        with_start,
        next_span=min_fold(F.when(starts_span, previous_end)),
        last=max_fold(version_end),
    )
    span_end = F.coalesce("next_span", "last", version_end)
    return with_bounds.select(
        "customer_surrogate_id",
        "id",
        F.col("first.customer_surrogate_id").alias("surviving_key"),
        F.col("first.valid_from").alias("span_from"),
        span_end["valid_to"].alias("span_to"),
        (span_end["position"] - F.col("first.position")).alias("span_versions"),
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions that multiple source rows in the same run would each close.

    A plain merge of such a run is ambiguous. Source rows are counted along each customer's
    timeline, which avoids a pairwise join with the versions.
    """
    extract = Extract(spark, data_dir)
    batch_keys = ["id", "run_tag"]
    feed = CUSTOMERS.usable(extract.customer_feed).select(
        *batch_keys, "datetime_updated"
    )
    duplicate_keys = (
        feed.groupBy(*batch_keys).count().filter("count > 1").select(*batch_keys)
    )
    updates = (
        lookup_join(feed, duplicate_keys, batch_keys, "left_semi")
        .groupBy(*feed.columns)
        .count()
    )
    current = extract.dimension.filter("is_current").select(
        "id", "datetime_updated", "customer_surrogate_id"
    )
    combined = materialize(
        lookup_join(current, duplicate_keys, ["id"], "inner").unionByName(
            updates, allowMissingColumns=True
        )
    )
    # Source rows have a null surrogate key, so they sort before a version with the same timestamp
    # and are not counted as closing it.
    is_source_row = F.col("customer_surrogate_id").isNull()
    aggregations = {
        "source_rows": total("count"),
        "distinct_times": total(F.when(is_source_row, 1)),
        "newest_update": max_fold(F.when(is_source_row, F.col("datetime_updated"))),
    }
    return (
        Timeline(combined, batch_keys, ["datetime_updated", "customer_surrogate_id"])
        .after(combined, **aggregations)
        .filter(~is_source_row & (F.col("source_rows") > 1))
        .select("run_tag", "customer_surrogate_id", "id", *aggregations)
    )


def scd2_arrival_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and count each run's customer rows against previously known version timestamps.

    A row is invalid (null key), new (unknown customer), newer or same (relative to the latest known
    timestamp), replay (an earlier, known timestamp) or stale (an earlier, unseen timestamp).
    """
    extract = Extract(spark, data_dir)
    version_cols = ["id", "datetime_updated"]
    feed = extract.customer_feed.select(*version_cols, "run_tag")
    # Stored versions get a null run tag, which sorts before all real run tags.
    all_versions = feed.union(extract.dimension.select("id", "valid_from", F.lit(None)))

    # After grouping, each window partition below has at most one row per run.
    run_window = Window.orderBy("run_tag")
    prior_runs_window = run_window.partitionBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    version_counts = (
        all_versions.groupBy(*version_cols, "run_tag")
        .count()
        .withColumn(
            "is_known", F.row_number().over(run_window.partitionBy(*version_cols)) > 1
        )
        .filter("run_tag IS NOT NULL")
    )
    latest_known = (
        all_versions.groupBy("id", "run_tag")
        .agg(F.max("datetime_updated").alias("latest"))
        .withColumn("latest", F.max("latest").over(prior_runs_window))
    )
    arrival_class = (
        F.when(~all_not_null(version_cols), "invalid")
        .when(F.col("latest").isNull(), "new")
        .when(F.col("datetime_updated") > F.col("latest"), "newer")
        .when(F.col("datetime_updated") == F.col("latest"), "same")
        .when(F.col("is_known"), "replay")
        .otherwise("stale")
    )
    return (
        lookup_join(version_counts, latest_known, ["id", "run_tag"], skewed_like=feed)
        .groupBy("run_tag", arrival_class.alias("arrival_class"))
        .agg(
            F.sum("count").alias("num_rows"),
            F.count_distinct("id").alias("num_customers"),
        )
    )
