"""Tests that models give valid output on any input and, with enough data, beat holdout baselines."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from smeltery.learning.buyers import customer_segments, repeat_purchase_scores
from smeltery.learning.forecasts import delivery_time_estimates, sales_mart_forecast
from smeltery.learning.recommendations import item_recommendations, recommend
from tests.messy_shop import generate_messy_tables
from tests.support import (
    to_multiset,
    day,
    query_duckdb,
    order,
    get_executed_plan,
    settings,
    write_extract,
    written_plans,
)

ORDER_DAYS = """(SELECT DISTINCT customer_id, datetime_order_placed::DATE AS day FROM order_feed
                 WHERE customer_id IS NOT NULL AND day IS NOT NULL)"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_segments_are_compact_and_converged(spark, any_extract):
    result_df = customer_segments(spark, any_extract)
    expected_sql = f"""SELECT customer_id, count(*), max(max(day)) OVER () - max(day)
                FROM {ORDER_DAYS} GROUP BY customer_id"""
    assert to_multiset(result_df.drop("segment")) == to_multiset(
        query_duckdb(any_extract, expected_sql)
    )
    customers = result_df.toPandas()
    assert set(customers.segment) <= set(range(5))
    features = np.log1p(customers[["active_days", "recency_days"]])
    features /= features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = (
        (features.values - centroids.loc[customers.segment].values) ** 2
    ).sum(axis=1)
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((features - features.mean()) ** 2).values.sum()
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95


def test_repeat_purchase_scores(spark, any_extract):
    result_df = repeat_purchase_scores(spark, any_extract)
    expected_sql = f"""SELECT customer_id, count(*) FILTER (day BETWEEN '2024-04-01' AND '2024-05-31'),
                       bool_or(day BETWEEN '2024-06-01' AND '2024-06-30')
                FROM {ORDER_DAYS} GROUP BY ALL HAVING min(day) < '2024-06-01'"""
    assert to_multiset(result_df.drop("score")) == to_multiset(
        query_duckdb(any_extract, expected_sql)
    )
    customers = result_df.toPandas()
    assert customers.score.between(0, 1).all()
    if len(customers) >= 500:
        labels = customers.bought_again
        baseline_auc = area_under_roc(customers.recent_days, labels)
        assert area_under_roc(customers.score, labels) >= baseline_auc - 0.02
        assert ((customers.score - labels) ** 2).mean() < labels.var(ddof=0)


def test_delivery_estimates_beat_median_baseline(spark, any_extract):
    hours_expr = """CASE WHEN delivered_on >= datetime_order_placed
                    THEN (epoch_us(delivered_on) - epoch_us(datetime_order_placed)) / 3.6e9 END"""
    hours_sql = f"SELECT order_id, {hours_expr} AS hours FROM latest_orders"
    holdout_hours = dict(
        query_duckdb(
            any_extract, f"{hours_sql} WHERE datetime_order_placed >= '2024-05-01'"
        )
    )
    train_hours = dict(
        query_duckdb(
            any_extract, f"{hours_sql} WHERE delivered_on < '2024-05-01' AND hours >= 0"
        )
    )
    orders = delivery_time_estimates(spark, any_extract).toPandas()
    assert sorted(orders.order_id) == sorted(holdout_hours)
    np.testing.assert_allclose(
        orders.actual_hours, orders.order_id.map(holdout_hours).astype(float)
    )
    assert orders.predicted_hours.between(0, np.inf, inclusive="left").all()
    if len(train_hours) >= 5_000:
        baseline_mae = (
            (orders.actual_hours - np.median(list(train_hours.values()))).abs().mean()
        )
        assert (
            orders.actual_hours - orders.predicted_hours
        ).abs().mean() <= 0.9 * baseline_mae


def test_forecast_beats_seasonal_naive_baseline(spark, any_extract):
    daily_sql = """SELECT state_id, delivered_on::DATE, count(*) FROM reported_orders
               WHERE delivered_on IS NOT NULL GROUP BY ALL"""
    counts = Counter(
        {
            (state, day): count
            for state, day, count in query_duckdb(any_extract, daily_sql)
        }
    )
    cutoff = date(2024, 6, 1)
    history = {key: count for key, count in counts.items() if key[1] < cutoff}
    forecast_keys = {
        (state, cutoff + timedelta(offset))
        for state, _ in history
        for offset in range(14)
    }
    rows = sales_mart_forecast(spark, any_extract).collect()
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [(*key, counts[key]) for key in forecast_keys]
    )
    assert all(0 <= row.forecast_orders < np.inf for row in rows)
    if sum(history.values()) >= 5_000:
        baseline_error = sum(
            abs(
                counts[state, day]
                - counts[state, cutoff + timedelta((day - cutoff).days % 7 - 7)]
            )
            for state, day in forecast_keys
        )
        assert (
            sum(abs(row.actual_orders - row.forecast_orders) for row in rows)
            < baseline_error
        )


def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, any_extract
):
    purchases_sql = """SELECT DISTINCT customer_id, item_id FROM order_feed
                   WHERE customer_id IS NOT NULL AND item_id IS NOT NULL
                     AND datetime_order_placed"""
    history = query_duckdb(any_extract, f"{purchases_sql} < '2024-06-01'")
    holdout = set(query_duckdb(any_extract, f"{purchases_sql} >= '2024-06-01'"))
    purchased = defaultdict(set)
    recommended = defaultdict(list)
    for customer_id, item in history:
        purchased[customer_id].add(item)
    for customer_id, rank, item in sorted(
        item_recommendations(spark, any_extract).collect()
    ):
        recommended[customer_id].append(item)
        assert rank == len(recommended[customer_id]) and customer_id in purchased

    sales = Counter(item for _, item in history)
    best_sellers = sorted(sales, key=lambda item: (-sales[item], item))
    hits = baseline_hits = 0
    for customer_id, items in purchased.items():
        eligible = {
            item
            for item in recommended[customer_id]
            if item in sales and item not in items
        }
        assert (
            len(eligible)
            == len(recommended[customer_id])
            == min(5, len(sales) - len(items))
        )
        hits += sum((customer_id, item) in holdout for item in eligible)
        baseline_items = islice((item for item in best_sellers if item not in items), 5)
        baseline_hits += sum((customer_id, item) in holdout for item in baseline_items)
    if len(purchased) >= 500:
        assert hits >= 1.2 * baseline_hits


def test_recommend_does_not_broadcast_tables_that_are_small_only_on_disk(spark):
    history_df = spark.range(12_000).selectExpr(
        "id DIV 40 AS customer_id", "concat('item ', id % 3000) AS item_id"
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": 300_000}
    with settings(spark, broadcast_conf), written_plans(spark) as plans:
        result_df = recommend(history_df)
        plan_text = "".join([*plans, get_executed_plan(result_df)])
        recommendations = to_multiset(result_df)
    assert not re.search(r"BroadcastHashJoin \[[^]]*(item_id|taste)#", plan_text)
    assert recommendations.total() == 300 * 5
    assert not to_multiset(result_df, "customer_id", "item_id") & to_multiset(
        history_df
    )


@pytest.mark.parametrize(
    ("query", "learned"),
    [
        (repeat_purchase_scores, ["customer_id", "score"]),
        (delivery_time_estimates, ["order_id", "predicted_hours"]),
        (sales_mart_forecast, ["state_id", "deliver_date", "forecast_orders"]),
        (item_recommendations, ["customer_id", "item_rank", "item_id"]),
    ],
)
def test_data_after_cutoff_does_not_leak_into_training(
    spark, messy_extract, tmp_path, query, learned
):
    placed_at = day(5).replace(month=6)
    overrides = {"item_id": "h", "datetime_order_placed": placed_at}
    june_orders = [
        order(f"june-{n}", 10 + n % 3, placed_at + timedelta(n), **overrides)
        for n in range(40)
    ]
    write_extract(tmp_path, generate_messy_tables(seed=1))
    extended_extract = write_extract(tmp_path, {"order_feed": june_orders}, part=1)
    assert to_multiset(query(spark, messy_extract), *learned) <= to_multiset(
        query(spark, extended_extract), *learned
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (customer_segments, 1),
        (repeat_purchase_scores, 1),
        (delivery_time_estimates, 1),
        (sales_mart_forecast, 14),
        (item_recommendations, 0),
    ],
)
def test_models_handle_single_customer_and_product(spark, tmp_path, query, rows):
    timestamps = [day(1), day(1).replace(month=5)]
    orders = [
        order(str(ts), 1, ts, item_id="a", datetime_order_placed=ts)
        for ts in timestamps
    ]
    result = query(spark, write_extract(tmp_path, {"order_feed": orders})).collect()
    assert len(result) == rows and all(np.isfinite(row[-1]) for row in result)
