"""End-to-end tests for the command-line interface."""

from uuid import uuid4

import pytest

from smeltery.cli import main
from smeltery.storage.warehouse import DIM_CUSTOMER, FCT_ORDERS, Warehouse
from smeltery.streaming.ingest import INGESTED_ORDERS, REJECTED_LINES
from smeltery.streaming.orders import LIVE_ORDERS
from tests.support import (
    NOT_NULL,
    to_multiset,
    customer,
    day,
    order,
    write_extract,
    write_suite,
)


@pytest.fixture
def shop(spark, tmp_path) -> Warehouse:
    database = f"cli_{uuid4().hex}"
    return Warehouse(spark, str(tmp_path / "my shop"), database, f"{database}_bi")


@pytest.fixture
def run(spark, shop, capsys):
    warehouse_args = ["--storage", shop.folder.uri, "--database", shop.database]

    def run_command(*args, status=0) -> str:
        assert (
            main([*args, *warehouse_args, "--bi-database", shop.bi_database], spark)
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_demo(run, shop):
    assert "delivery_date" in run("demo", "--customers", "20", "--orders", "300")
    assert sum(row.num_orders for row in shop.read_view().collect()) == 300


def test_warehouse_lifecycle(spark, run, shop, tmp_path):
    feeds = {
        "customer_feed": [
            customer(1, day(5)),
            customer(1, day(2), run_tag="r2"),
            customer(2, day(6), run_tag="r2"),
        ],
        "order_feed": [order("a", 2), order("b", 3), order("c", 1, run_tag="r2")],
    }
    run("setup")
    output = run("catch-up", write_extract(tmp_path / "extract", feeds), status=1)
    assert output == "r1 refused\nr2 loaded\n"
    assert "sales_mart" in run("status")
    assert to_multiset(shop.read_view()) == to_multiset([("NY", None, 1)])
    run("resume", "r2")
    run("report", "dq_references", "--output", str(tmp_path / "report"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "report")), "run_tag", "status"
    ) == to_multiset([("r1", "known"), ("r1", "unknown"), ("r2", "known")])

    assert run("infer-members") == "1\n"
    run("rebuild-history")
    assert to_multiset(shop.table(DIM_CUSTOMER).read(), "id") == to_multiset(
        [(1,), (1,), (2,), (3,)]
    )
    assert "repaired" in run("repair-facts")
    assert (
        shop.table(FCT_ORDERS).read().filter("customer_surrogate_id IS NULL").isEmpty()
    )

    assert run("archive", "--keep", "1") == "r1\n"
    assert "dim_customer/v000001" in run("superseded")
    run("withdraw", "r2", status=1)
    run("compact")
    run(
        "erase",
        write_extract(tmp_path / "requests", {"erasure_requests": [(1, 2, None)]}),
    )
    assert "dim_customer" not in run("superseded") and "NY" in run("view")
    run("teardown")
    assert not spark.catalog.databaseExists(shop.database)


def test_load_applies_policy_and_suite_options(run, tmp_path):
    feeds = {
        "customer_feed": [customer(1, day(1))],
        "order_feed": [order("a", 1), order("b", 9)],
    }
    load_args = [
        "load",
        write_extract(tmp_path / "extract", feeds),
        "--policy",
        "quarantining",
    ]
    suite_dir = write_suite(
        tmp_path / "suites", "orders", (NOT_NULL, {"column": "item_id"})
    )
    run(*load_args, "--suites", suite_dir, status=1)
    assert run(*load_args, "--run-tag", "today") == "today\n"
    assert "unknown_customer" in run("quarantine")
    assert run("replay") == "\n"


def test_incremental_ingest_processes_each_file_once(run, shop, tmp_path):
    # Both lines are synthetic; the second is deliberately truncated.
    for run_tag, text in [("r1", '{"order_id": "a"}\n\n'), ("r2", '{"order_id": "b')]:
        (tmp_path / "bucket" / run_tag).mkdir(parents=True)
        (tmp_path / "bucket" / run_tag / "till.jsonl").write_text(text)
        run("ingest", str(tmp_path / "bucket"))
    assert to_multiset(
        shop.table(INGESTED_ORDERS).read(), "order_id", "run_tag"
    ) == to_multiset([("a", "r1")])
    assert to_multiset(
        shop.table(REJECTED_LINES).read(), "line_text", "run_tag"
    ) == to_multiset([(text, "r2")])


def test_runs_stream_by_name(run, shop, tmp_path):
    feed = [order("a", 1), order("a", 2, run_tag="r2")]
    run(
        "stream",
        "latest-orders",
        write_extract(tmp_path / "extract", {"order_feed": feed}),
    )
    assert to_multiset(
        shop.table(LIVE_ORDERS).read(), "order_id", "customer_id"
    ) == to_multiset([("a", 2)])


def test_queries_are_listed_and_run_by_name(spark, messy_extract, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "dq_unique" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "dq_unique", messy_extract, "--output", output_path], spark) == 0
    )
    assert spark.read.parquet(output_path).filter("order_id = 'hot'").count() == 2
