"""Set up, load and inspect a bronze, silver and gold warehouse for customers and orders."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.type2 import StalePolicy
from smeltery.plans import (
    dimension,
    erasure,
    facts,
    loads,
    quarantine,
    rollback,
    upkeep,
)
from smeltery.plans.layered import LayeredLoad
from smeltery.quality.gate import QualityGateError, raise_first_failure
from smeltery.quality.suite_files import read_suites
from smeltery.queries import all_queries
from smeltery.session import build_session
from smeltery.sources.extract import DATABASE_PREFIX, Extract
from smeltery.sources.order_files import stream_text_lines
from smeltery.sources.schemas import CUSTOMER_FEED_SCHEMA
from smeltery.sources.synthetic import generate_feeds
from smeltery.storage.warehouse import (
    BRONZE_CUSTOMER,
    BRONZE_ORDERS,
    DEFAULT_RETENTION,
    DIM_CUSTOMER,
    FCT_ORDERS,
    Warehouse,
)
from smeltery.streaming.ingest import ingest_order_files
from smeltery.streaming.jobs import StreamJob
from smeltery.streaming.named import STREAMS

log = logging.getLogger(__name__)

POLICIES = {
    "strict": loads.STRICT,
    "reporting": loads.REPORTING,
    "quarantining": loads.QUARANTINING,
    "consolidating": loads.CONSOLIDATING,
}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a run is rejected or the operation is incomplete."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    if options.command is _list_queries:
        _list_queries()
        return 0
    try:
        options.command(spark or build_session(options.spark_ui), options)
    except (
        QualityGateError,
        erasure.IncompleteErasureError,
        rollback.LostHistoryError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create or recreate the databases, tables and BI view. Stored data is preserved."""
    _warehouse(spark, options).create()


def _teardown(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop the view, tables and databases. Stored data is preserved."""
    _warehouse(spark, options).drop()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all rows of an extract's two feeds as one run, and print its tag."""
    feeds = Extract(spark, options.extract).feeds()
    print(
        _build_load_policy(spark, options).run(
            _open_warehouse_with_view(spark, options), feeds, options.run_tag
        )
    )


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each unfinished run tagged in an extract's feeds, and print every run's status."""
    feeds = Extract(spark, options.extract).feeds()
    report = _build_load_policy(spark, options).catch_up(
        _open_warehouse_with_view(spark, options), feeds
    )
    for run_tag, status in report.statuses.items():
        print(run_tag, status)
    raise_first_failure(report.refusals)


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resume a run that stopped after loading the bronze layer."""
    _build_load_policy(spark, options).resume(
        _open_warehouse_with_view(spark, options), options.run_tag
    )


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back a run in all tables, and print the later runs that were corrected as a result."""
    warehouse = _warehouse(spark, options)
    load = _build_load_policy(spark, options)
    print(*rollback.rollback_run(warehouse, load, options.run_tag), sep="\n")


def _view(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the BI view."""
    _warehouse(spark, options).read_view().orderBy("state_id").show(_MAX_DISPLAY_ROWS)


def _demo(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one run of synthetic customers and orders, and show the BI view."""
    warehouse = _warehouse(spark, options).create()
    now = datetime.now(UTC).replace(tzinfo=None)
    loads.STRICT.run(
        warehouse, generate_feeds(spark, now, options.customers, options.orders)
    )
    warehouse.read_view().orderBy("state_id").show(_MAX_DISPLAY_ROWS)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally ingest new order files under BUCKET/<run tag>/."""
    lines = stream_text_lines(spark, options.bucket)
    _follow(ingest_order_files(_warehouse(spark, options), lines), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on an extract's unprocessed files."""
    extract = Extract(spark, options.extract, options.batch_bytes)
    _follow(STREAMS[options.name](_warehouse(spark, options), extract), options)


def _rebuild_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the dimension's history with all bronze customer rows, including late arrivals."""
    warehouse = _warehouse(spark, options)
    dimension.rebuild_history(warehouse, _read_bronze_customers(warehouse))


def _infer_members(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add an inferred dimension member for each unknown customer in orders, and print the count."""
    warehouse = _warehouse(spark, options)
    orders = warehouse.table(BRONZE_ORDERS).read()
    print(
        dimension.infer_members(
            warehouse, orders, _read_bronze_customers(warehouse)
        ).count()
    )


def _repair_facts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rekey facts with a missing or orphaned customer key, and show counts by status."""
    warehouse = _warehouse(spark, options)
    versions = warehouse.table(DIM_CUSTOMER).read()
    customers = _read_bronze_customers(warehouse)
    repaired = facts.repair_facts(warehouse.table(FCT_ORDERS), versions, customers)
    repaired.groupBy("status").count().orderBy("status").show()


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move all but the newest fact partitions to the archive table, and print their tags."""
    warehouse = _warehouse(spark, options)
    live = warehouse.table(FCT_ORDERS)
    archive = warehouse.table(upkeep.FCT_ORDERS_ARCHIVE)
    print(*upkeep.archive_partitions(live, archive, options.keep), sep="\n")


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove the names of the customers in an extract's erasure requests from every table."""
    requests = Extract(spark, options.extract).read("erasure_requests")
    erasure.erase_customers(_warehouse(spark, options), requests)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in the partitioned layer tables, and print the rewritten partitions."""
    warehouse = _warehouse(spark, options)
    for table in warehouse.layer_tables():
        if table.spec.partition_by:
            for partition in upkeep.compact(
                table, warehouse.retention, options.target_bytes
            ):
                print(table.spec.name, partition)


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the progress of the latest runs and which datasets failed validation."""
    runs = upkeep.get_run_status(_warehouse(spark, options))
    runs.orderBy(runs.run_tag.desc()).show(_MAX_DISPLAY_ROWS, truncate=False)


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show quarantined row counts by table and reason for the latest runs."""
    counts = quarantine.count_quarantined_rows(_warehouse(spark, options))
    counts.orderBy(counts.run_tag.desc(), "table_name", "reason").show(
        _MAX_DISPLAY_ROWS
    )


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the quarantined orders whose customer now has a state, and print their runs."""
    print(*quarantine.replay_orders(_warehouse(spark, options)), sep="\n")


def _list_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the directories of superseded table versions, for a cleanup job to expire."""
    for directory in _warehouse(spark, options).superseded():
        print(directory)


def _list_queries() -> None:
    """Print the name and summary of every query."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:30} {_docstring_summary(query)}")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on an extract, and write its result or show its first rows."""
    _write_or_show(all_queries()[options.name](spark, options.extract), options)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a read-only batch query on a loaded warehouse."""
    _warehouse(spark, options).layer_tables()
    _write_or_show(
        all_queries()[options.name](spark, DATABASE_PREFIX + options.database), options
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    retention = timedelta(hours=options.retention_hours)
    return Warehouse(
        spark, options.storage, options.database, options.bi_database, retention
    )


def _open_warehouse_with_view(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    warehouse = _warehouse(spark, options)
    warehouse.create_view()
    return warehouse


def _build_load_policy(spark: SparkSession, options: argparse.Namespace) -> LayeredLoad:
    load = loads.with_stale_policy(POLICIES[options.policy], options.stale)
    custom_suites = read_suites(spark, options.suites) if options.suites else {}
    return replace(load, suites={**load.suites, **custom_suites})


def _read_bronze_customers(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(BRONZE_CUSTOMER).read().select(*CUSTOMER_FEED_SCHEMA)


def _follow(job: StreamJob, options: argparse.Namespace) -> None:
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--storage", required=True, help="folder that holds the tables"
    )
    warehouse.add_argument("--database", default="shop", help="database of the tables")
    warehouse.add_argument("--bi-database", default="bi", help="database of the view")
    warehouse.add_argument(
        "--retention-hours",
        type=float,
        default=DEFAULT_RETENTION / timedelta(hours=1),
        help="how long a job keeps the table versions that it wrote and has replaced",
    )
    policy = argparse.ArgumentParser(add_help=False, parents=[warehouse])
    policy.add_argument(
        "--policy", choices=POLICIES, default="strict", help="for rows that fail"
    )
    policy.add_argument(
        "--stale",
        choices=[choice.value for choice in StalePolicy],
        default=StalePolicy.DROP,
        help="for customer rows that are older than the current version",
    )
    policy.add_argument(
        "--suites", help="folder of suite files that replace the standard ones"
    )
    streaming = argparse.ArgumentParser(add_help=False, parents=[warehouse])
    streaming.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    query = argparse.ArgumentParser(add_help=False)
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument("--output", help="a new folder for the result, as Parquet")

    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = _docstring_summary(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("setup", _setup, warehouse)
    load = add_command("load", _load, policy)
    load.add_argument("extract")
    load.add_argument("--run-tag", help="by default the start time, to the minute")
    add_command("catch-up", _catch_up, policy).add_argument("extract")
    add_command("resume", _resume, policy).add_argument("run_tag")
    add_command("withdraw", _withdraw, policy).add_argument("run_tag")
    add_command("view", _view, warehouse)
    demo = add_command("demo", _demo, warehouse)
    demo.add_argument("--customers", type=int, default=1_000)
    demo.add_argument("--orders", type=int, default=10_000)
    add_command("ingest", _ingest, streaming).add_argument("bucket")
    stream = add_command("stream", _stream, streaming)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("extract")
    stream.add_argument(
        "--batch-bytes", type=int, help="how much to read per micro-batch"
    )
    add_command("status", _status, warehouse)
    add_command("quarantine", _quarantine, warehouse)
    add_command("replay", _replay, warehouse)
    add_command("rebuild-history", _rebuild_history, warehouse)
    add_command("infer-members", _infer_members, warehouse)
    add_command("repair-facts", _repair_facts, warehouse)
    add_command("archive", _archive, warehouse).add_argument(
        "--keep", type=int, required=True
    )
    add_command("erase", _erase, warehouse).add_argument("extract")
    compact = add_command("compact", _compact, warehouse)
    compact.add_argument("--target-bytes", type=int, default=upkeep.TARGET_FILE_BYTES)
    add_command("superseded", _list_superseded, warehouse)
    add_command("teardown", _teardown, warehouse)
    add_command("queries", _list_queries)
    add_command("query", _query, query).add_argument("extract")
    add_command("report", _report, query, warehouse)
    return parser
