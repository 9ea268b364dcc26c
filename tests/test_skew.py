"""Tests that skew-aware joins, windows and rankings are correct and spread hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from smeltery.operators.joins import as_of_join, lookup_join, prefilter_by_keys
from smeltery.operators.ranking import flag_greatest, greatest_per_key
from smeltery.operators.skew import find_hot_keys, ensure_parallelism
from smeltery.operators.timeline import Timeline, max_fold, min_fold, total
from smeltery.storage.scratch import materialize
from tests.support import to_multiset, create_df, get_executed_plan, settings

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}
EVENT_SCHEMA = {"key": "bigint", "at": "bigint", "value": "bigint"}


@pytest.fixture
def lopsided(spark, at_scale):
    """Yield 6,000 rows, half with key 0, with AQE coalescing off so small partitions stay visible."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield spark.range(6_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id AS at")


def largest_share_of_hot_key(df) -> float:
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    partition_counts = Counter(row.task for row in rows if row.key == 0)
    return max(partition_counts.values()) / partition_counts.total()


def generate_skewed_events(seed: int, count: int) -> list[tuple]:
    choice = random.Random(seed).choice
    return [
        (choice([0, 0, 0, None, None, ts]), ts, choice([None, 1, 5, -3]))
        for ts in range(count)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, at_any_scale, how):
    events_df = create_df(spark, EVENT_SCHEMA, generate_skewed_events(1, 200) * 2)
    lookup_rows = [(0, "a"), (0, "b"), (None, "c"), (9, None)]
    lookup_df = create_df(spark, {"key": "int", "name": "string"}, lookup_rows)
    assert to_multiset(lookup_join(events_df, lookup_df, ["key"], how)) == to_multiset(
        events_df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_without_broadcast_above_threshold(
    spark, lopsided
):
    joined_df = lookup_join(
        lopsided, spark.range(100).selectExpr("id AS key", "-id AS name"), ["key"]
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert largest_share_of_hot_key(joined_df) < 0.4


@pytest.mark.parametrize(("count", "is_broadcast"), [(10, True), (10_000, False)])
def test_lookup_join_broadcasts_exploded_table_based_on_row_count(
    spark, count, is_broadcast
):
    lookup_df = spark.range(1).selectExpr(
        f"explode(sequence(id, id + {count - 1})) AS key"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        joined_df = lookup_join(
            spark.range(5).toDF("key"), lookup_df, ["key"], "inner", table_rows=count
        )
        assert to_multiset(joined_df) == to_multiset([(key,) for key in range(5)])
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("from_one_file", [True, False])
def test_lookup_join_distributes_duplicate_rows(spark, lopsided, from_one_file):
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS name")
    duplicates_df = spark.range(6_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(
        materialize(duplicates_df.coalesce(1)) if from_one_file else duplicates_df,
        lookup_df,
        ["key"],
    )
    assert joined_df.columns == ["key", "name"]
    assert largest_share_of_hot_key(joined_df) < 0.5


def test_salting_is_independent_of_row_order_within_partition(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    reordered_df = lopsided.sortWithinPartitions(F.desc("at"))
    original_df, retried_df = (
        df.withColumn("salt", hot_keys.salt(df)) for df in (lopsided, reordered_df)
    )
    assert to_multiset(original_df) == to_multiset(retried_df)


def test_timeline_distributes_hot_key(lopsided):
    numbered_df = Timeline(lopsided, ["key"], ["at"]).through(
        lopsided, number=total(F.lit(1))
    )
    assert largest_share_of_hot_key(numbered_df) < 0.4


def test_salt_bucket_count_scales_with_hot_key_size(spark, at_scale):
    df = spark.range(1_600).selectExpr("if(id < 1000, id DIV 800, id) AS key")
    bucket_counts_df = df.filter("key <= 1000").select(
        "key", find_hot_keys(df, ["key"]).key_pieces
    )
    assert set(to_multiset(bucket_counts_df)) == {(0, 32), (1, 8), (1_000, 1)}


def test_timeline_with_many_shuffle_partitions(spark, at_scale):
    df = materialize(spark.range(20_000).selectExpr("id % 3 AS key", "id AS at"))
    with settings(spark, {"spark.sql.shuffle.partitions": 2_000}):
        numbered_df = Timeline(df, ["key"], ["at"]).through(df, number=total(F.lit(1)))
        assert to_multiset(numbered_df) == to_multiset(
            [(ts % 3, ts, ts // 3 + 1) for ts in range(20_000)]
        )


def test_uniform_distribution_has_no_hot_keys(spark, at_scale):
    assert (
        find_hot_keys(spark.range(6_000).selectExpr("id % 100 AS key"), ["key"]) is None
    )


def test_small_input_is_repartitioned_to_default_parallelism(spark):
    df = ensure_parallelism(spark.range(100, numPartitions=1))
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    df = spark.range(1_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1_000}):
        assert to_multiset(
            prefilter_by_keys(df, spark.range(2), ["id"])
        ) == to_multiset([(0,), (1,)])
        assert prefilter_by_keys(df, spark.range(500), ["id"]) is df


@pytest.mark.parametrize(
    ("method", "reaches"),
    [("before", int.__lt__), ("through", int.__le__), ("after", int.__gt__)],
)
def test_timeline_aggregates_match_python_reference(
    spark, at_any_scale, method, reaches
):
    rows = generate_skewed_events(2, 300)
    expected = []
    for key, ts, value in rows:
        window_values = [
            v for k, t, v in rows if k == key and reaches(t, ts) and v is not None
        ]
        expected.append(
            (
                key,
                ts,
                value,
                *(f(window_values) if window_values else None for f in (sum, max, min)),
            )
        )
    events_df = create_df(spark, EVENT_SCHEMA, rows)
    aggregate = getattr(Timeline(events_df, ["key"], ["at"]), method)
    result_df = aggregate(
        events_df, sum=total("value"), max=max_fold("value"), min=min_fold("value")
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("copies", [0, 200])
def test_as_of_join_matches_latest_effective_version(spark, at_any_scale, copies):
    choice = random.Random(3).choice
    timestamps = [None, *range(40)]
    events = [(choice([0, 0, 1, 2, None]), choice(timestamps)) for _ in range(200)] + [
        (0, 20)
    ] * copies
    versions = [(choice([0, 0, 1, None]), choice(timestamps), i) for i in range(60)]

    def get_version_as_of(key, ts):
        candidates = [
            (t, v) for k, t, v in versions if None not in (k, t, ts) and k == key
        ]
        return max(((t, v) for t, v in candidates if t <= ts), default=None)

    joined_df = as_of_join(
        create_df(spark, KEY_VALUE_SCHEMA, events).toDF("key", "at"),
        create_df(spark, EVENT_SCHEMA, versions).toDF("key", "since", "value"),
        "key",
        at="at",
        since="since",
    )
    assert to_multiset(joined_df) == to_multiset(
        [(key, ts, get_version_as_of(key, ts)) for key, ts in events]
    )


def test_flag_greatest_flags_one_row_per_key_despite_duplicates(spark, at_any_scale):
    lower_ranked_rows = [(0, value) for value in range(9)]
    df = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(0, 9)] * 40 + lower_ranked_rows + [(None, None), (1, None)],
    )
    flagged_df = flag_greatest(df, ["key"], ["value"], "wins")
    assert to_multiset(flagged_df, *KEY_VALUE_SCHEMA) == to_multiset(df)
    assert to_multiset(flagged_df.filter("wins"), *KEY_VALUE_SCHEMA) == to_multiset(
        [(0, 9), (None, None), (1, None)]
    )


def test_strings_rank_by_code_point_with_nulls_lowest(spark):
    rows = [(1, None), (1, ""), (2, "\uffee"), (2, "😀"), (3, "a"), (3, "B")]
    greatest_df = greatest_per_key(
        create_df(spark, {"key": "int", "text": "string"}, rows), ["key"], ["text"]
    )
    assert to_multiset(greatest_df) == to_multiset([(1, ""), (2, "😀"), (3, "a")])
