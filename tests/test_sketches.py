"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from smeltery.sketches.estimates import (
    approx_customer_reach,
    approx_heavy_keys,
    approx_lead_time_quantiles,
    find_heavy_hitters,
)
from smeltery.sketches.membership import approx_resent_orders
from tests.support import query_duckdb, settings


def test_customer_reach_within_error_bounds(spark, any_extract):
    exact_rows = query_duckdb(
        any_extract,
        """SELECT item_name, month, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, date_trunc('month', datetime_order_placed)::DATE AS month
                 FROM order_feed)
           WHERE customer_id IS NOT NULL AND item_name IS NOT NULL AND month IS NOT NULL
           GROUP BY item_name, ROLLUP (month)""",
    )
    estimates = {
        row[:3]: row[3] for row in approx_customer_reach(spark, any_extract).collect()
    }
    assert set(estimates) == {row[:3] for row in exact_rows}
    errors_and_counts = [
        (abs(estimates[row[:3]] - row[3]), row[3]) for row in exact_rows
    ]
    relative_errors = [
        abs_error / count for abs_error, count in errors_and_counts if abs_error > 2
    ]
    assert max(relative_errors, default=0) <= 0.15
    assert sum(error > 0.05 for error in relative_errors) <= 0.05 * len(exact_rows)


def test_lead_time_percentiles_within_error_bounds(spark, any_extract):
    exact_rows = query_duckdb(
        any_extract,
        """SELECT run_tag,
                  list_sort(list((epoch_us(delivered_on) - epoch_us(datetime_order_placed))
                                 // 1000000))
           FROM order_feed WHERE delivered_on >= datetime_order_placed GROUP BY ALL""",
    )
    runs = approx_lead_time_quantiles(spark, any_extract).collect()
    estimates = {run_tag: stats for run_tag, *stats in runs}
    assert len(estimates) == len(exact_rows)
    for run_tag, lead_times in exact_rows:
        count, *percentiles = estimates[run_tag]
        assert count == len(lead_times) and percentiles == sorted(percentiles)
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles):
            min_rank = bisect_left(lead_times, value) + 1
            max_rank = bisect_right(lead_times, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_within_error_bounds(spark, any_extract):
    heavy_hitters = approx_heavy_keys(spark, any_extract).collect()
    for column in ("customer_id", "item_id"):
        exact_counts = dict(
            query_duckdb(
                any_extract,
                f"SELECT {column}::VARCHAR, count(*) FROM order_feed GROUP BY ALL",
            )
        )
        del exact_counts[None]
        total_rows = sum(exact_counts.values())
        estimates = {
            value: count for name, value, count in heavy_hitters if name == column
        }
        assert estimates and estimates.keys() >= {
            v for v, count in exact_counts.items() if count >= 0.01 * total_rows
        }
        for value, count in estimates.items():
            assert (
                abs(count - exact_counts[value])
                <= 0.005 * total_rows
                <= exact_counts[value]
            )


def test_heavy_hitters_with_more_values_than_counters_and_empty_partitions(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(200_000, numPartitions=3).selectExpr(value_expr)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        (heavy_hitter,) = find_heavy_hitters(df, "value").collect()
    assert heavy_hitter.key_value == "-1" and 2_000 <= heavy_hitter.approx_rows <= 2_200


def test_resent_order_detection_has_no_false_negatives_and_few_false_positives(
    spark, any_extract
):
    incoming_ids, loaded_ids = (
        {
            order_id
            for (order_id,) in query_duckdb(
                any_extract, f"SELECT order_id FROM {table}"
            )
        }
        - {None}
        for table in ("order_feed", "fct_orders_prior")
    )
    results = approx_resent_orders(spark, any_extract).collect()
    assert sorted(row.order_id for row in results) == sorted(incoming_ids)
    flagged_ids = {row.order_id for row in results if row.maybe_loaded is not False}
    assert flagged_ids >= incoming_ids & loaded_ids
    assert len(flagged_ids - loaded_ids) <= 0.01 * len(incoming_ids - loaded_ids) + 10
