"""Tests for reports, audits and maintenance jobs on small, hand-verifiable inputs."""

import logging
from datetime import date, timedelta

import pytest

from smeltery.audits.corrections import dim_change_feed
from smeltery.audits.gates import dq_gate
from smeltery.learning import recommendations
from smeltery.learning.forecasts import forecast_deliveries
from smeltery.plans.upkeep import CUSTOMER_VERSIONS, merge_each_run, table_compaction
from smeltery.reports.sales import detect_daily_anomalies
from smeltery.sketches.membership import build_bloom_filter
from smeltery.sources.schemas import SALES_SCHEMA
from tests.support import (
    to_multiset,
    customer,
    day,
    query_duckdb,
    create_df,
    order,
    version,
    write_extract,
)

NEW_YEAR = date(2024, 1, 1)


def make_daily_series(state: str, counts) -> list[tuple]:
    return [
        (NEW_YEAR + timedelta(n), state, count)
        for n, count in enumerate(counts)
        if count
    ]


def test_constant_series_has_no_anomalies_despite_early_outlier_date(spark):
    daily_rows = [(date(1970, 1, 1), "NY", 3), *make_daily_series("NY", [200] * 70)]
    assert (
        detect_daily_anomalies(create_df(spark, SALES_SCHEMA, daily_rows)).collect()
        == []
    )


def test_missing_and_doubled_days_are_anomalies(spark):
    daily_df = create_df(
        spark, SALES_SCHEMA, make_daily_series("NY", [*[200] * 15, 0, 400, 200])
    )
    assert to_multiset(
        detect_daily_anomalies(daily_df),
        "deliver_date",
        "num_orders",
        "expected_orders",
    ) == to_multiset([(date(2024, 1, 16), 0, 200.0), (date(2024, 1, 17), 400, 200.0)])


def test_forecast_weights_full_history(spark):
    daily_df = create_df(
        spark,
        SALES_SCHEMA,
        make_daily_series("NY", [50] * 140) + make_daily_series("CA", [50] * 7),
    )
    forecast_df = forecast_deliveries(
        daily_df, NEW_YEAR + timedelta(140), 1, timedelta(weeks=1)
    )
    forecast_by_state = {
        row.state_id: row.forecast_orders for row in forecast_df.collect()
    }
    assert forecast_by_state == pytest.approx({"NY": 50, "CA": 50 / (2**20 - 1)})


def test_recommend_handles_heavy_buyer_with_bounded_block_size(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_PLACES_PER_BLOCK", 4)
    purchases = [
        (customer_id, f"item {n:02}") for customer_id in (1, 2) for n in range(30)
    ] + [(2, "rare")]
    history_df = create_df(
        spark, {"customer_id": "bigint", "item_id": "string"}, purchases
    )
    assert recommendations.recommend(history_df, tastes=1, refinements=0).collect() == [
        (1, 1, "rare")
    ]


def test_run_merges_only_into_affected_month_partitions(spark, warehouse):
    rows = [
        customer(1, day(1), month="January"),
        customer(2, day(31) + timedelta(1), month="February"),
        customer(1, day(1), "CA", "r2", month="January"),
    ]
    table = warehouse.table(CUSTOMER_VERSIONS)
    merge_each_run(
        table, create_df(spark, CUSTOMER_VERSIONS.columns, rows), ["state_id"]
    )
    assert table.versions() == {"January": 2, "February": 1}
    assert to_multiset(table.read(), "id", "state_id") == to_multiset(
        [(1, "CA"), (2, "NY")]
    )


def test_change_feed_ignores_unchanged_resent_version(spark, tmp_path):
    tables = {
        "dim_customer_prior": [version(1, day(1)), version(2, day(1))],
        "customer_feed": [customer(1, day(1)), customer(2, day(1), "CA")],
    }
    changes_df = dim_change_feed(spark, write_extract(tmp_path, tables))
    assert to_multiset(changes_df, "id", "changed_columns") == to_multiset(
        [(2, "state_id,run_tag")]
    )


def test_quality_gate_reports_failed_datasets_of_rejected_run(spark, tmp_path, caplog):
    feed = [order("a", 1), order("a", 1), order("a", 1, run_tag="r2")]
    with caplog.at_level(logging.WARNING, "smeltery"):
        results_df = dq_gate(spark, write_extract(tmp_path, {"order_feed": feed}))
    assert to_multiset(results_df) == to_multiset(
        [("r1", 0, 2, "orders", False), ("r2", 0, 1, "", True)]
    )
    assert caplog.messages == ["run r1 failed the quality gate: orders"]


def test_bloom_filter_uses_about_two_bytes_per_id(spark):
    ids_df = spark.range(20_000).selectExpr("md5(string(id)) AS order_id")
    assert 8 * build_bloom_filter(ids_df, "order_id").count() < 2.3 * 20_000


def test_compaction_writes_one_file_per_run(spark, test_data):
    extract_path = str(test_data / "sf0.01")
    runs = table_compaction(spark, extract_path).collect()
    counts_sql = "SELECT run_tag, count(*), count(DISTINCT order_id) FROM order_feed GROUP BY run_tag"
    assert to_multiset([run[:3] for run in runs]) == to_multiset(
        query_duckdb(extract_path, counts_sql)
    )
    assert all(
        run.files_before >= 4 and run.bytes_before and run.files_after == 1
        for run in runs
    )
