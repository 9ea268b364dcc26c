"""The bronze layer: source rows landed unchanged, one partition per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.ranking import flag_greatest
from smeltery.operators.skew import ensure_parallelism
from smeltery.plans.entities import CUSTOMERS, ORDER_RANKING
from smeltery.plans.layered import Layer, Step
from smeltery.plans.publishing import Dataset, PublishBatch, publish, add_audit_columns
from smeltery.quality.gate import QualityGate, QualityGateError
from smeltery.sources import wholesale
from smeltery.sources.extract import Extract
from smeltery.sources.order_files import is_blank, parse_order_lines
from smeltery.sources.schemas import (
    AUDIT_SCHEMA,
    LINE_SCHEMA,
    ORDER_SCHEMA,
    conform_to_schema,
)
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import BRONZE_CUSTOMER, BRONZE_ORDERS, Warehouse

TILL_ORDERS = TableSpec(
    "till_orders",
    {"file_path": "string", "line_no": "bigint"} | ORDER_SCHEMA | AUDIT_SCHEMA,
    "run_tag",
)
BAD_LINES = TableSpec(
    TILL_ORDERS.quarantine.name, LINE_SCHEMA | AUDIT_SCHEMA, "run_tag"
)


def screen_customers(feed: DataFrame) -> DataFrame:
    """Flag customer rows for quarantine if no surrogate key can be derived from them."""
    reason = F.when(feed.id.isNull(), "no_id").when(
        feed.datetime_updated.isNull(), "no_time"
    )
    return feed.withColumn("reason", reason)


def screen_orders(feed: DataFrame) -> DataFrame:
    """Flag all but the top-ranked row per run and order as duplicates. Null ids are not flagged."""
    flagged = flag_greatest(feed, ["run_tag", "order_id"], ORDER_RANKING, "_stays")
    is_duplicate = ~F.col("_stays") & F.col("order_id").isNotNull()
    return flagged.withColumn("reason", F.when(is_duplicate, "repeated")).drop("_stays")


def screen_customer_backlog(feed: DataFrame) -> DataFrame:
    """Apply :func:`screen_customers` and also flag all but the latest row for each version."""
    flagged = flag_greatest(
        feed, ["id", "datetime_updated"], CUSTOMERS.ranking, "_stays"
    )
    reason = F.coalesce("reason", F.when(~F.col("_stays"), "superseded"))
    return screen_customers(flagged).withColumn("reason", reason).drop("_stays")


def screen_order_backlog(feed: DataFrame) -> DataFrame:
    """Flag rows with a null id, and all but each order's latest row across runs, for quarantine."""
    flagged = flag_greatest(feed, ["order_id"], ORDER_RANKING, "_stays")
    reason = F.when(F.col("order_id").isNull(), "no_id").when(
        ~F.col("_stays"), "superseded"
    )
    return flagged.withColumn("reason", reason).drop("_stays")


RAW_FEEDS = Layer(
    Step(BRONZE_CUSTOMER, lambda feed: feed, ["customer_feed"]),
    Step(BRONZE_ORDERS, lambda feed: feed, ["order_feed"]),
)
SCREENED_FEEDS = Layer(
    Step(BRONZE_CUSTOMER, screen_customers, ["customer_feed"], screened=True),
    Step(BRONZE_ORDERS, screen_orders, ["order_feed"], screened=True),
)
SCREENED_BACKLOG = Layer(
    Step(BRONZE_CUSTOMER, screen_customer_backlog, ["customer_feed"], screened=True),
    Step(BRONZE_ORDERS, screen_order_backlog, ["order_feed"], screened=True),
)
WHOLESALE_TABLES = Layer(
    Step(
        BRONZE_CUSTOMER,
        wholesale.as_customers,
        ["wholesale_customer", "wholesale_nation"],
    ),
    Step(BRONZE_ORDERS, wholesale.as_orders, ["wholesale_orders"]),
)


def land_batches(
    gate: QualityGate, table: TableSpec, feed: DataFrame
) -> dict[str, QualityGateError]:
    """Write the runs of one feed that pass the quality gate and return the errors for the rest."""
    failed_runs = gate.check({table.name: feed})
    publish(
        gate.warehouse,
        Dataset(table, feed.filter(~feed.run_tag.isin(list(failed_runs)))),
    )
    return failed_runs


def land_order_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Parse raw lines once, write the valid ones and quarantine malformed ones with their text.

    Both tables are overwritten for every run in ``lines``, so loading corrected files also clears
    that run's quarantine.
    """
    parsed = parse_order_lines(ensure_parallelism(lines.filter(~is_blank("line_text"))))
    flagged = parsed.withColumn("reason", F.when(parsed.verdict == "bad", "malformed"))
    with PublishBatch(warehouse, [BAD_LINES, TILL_ORDERS]) as batch:
        batch.write_screened(TILL_ORDERS, flagged, run_tag=None)
        batch.publish(batch.run_tags)


def bronze_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run with no null ids and return the bronze customer table."""
    warehouse = Warehouse.temporary(spark)
    land_batches(
        QualityGate(warehouse), BRONZE_CUSTOMER, Extract(spark, data_dir).customer_feed
    )
    return warehouse.table(BRONZE_CUSTOMER).read()


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run with no duplicate order ids and return the bronze orders table."""
    warehouse = Warehouse.temporary(spark)
    land_batches(
        QualityGate(warehouse), BRONZE_ORDERS, Extract(spark, data_dir).order_feed
    )
    return warehouse.table(BRONZE_ORDERS).read()


def bronze_orders_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files and return each non-blank line: parsed if ``is_good``, else nulls."""
    warehouse = Warehouse.temporary(spark)
    land_order_files(warehouse, Extract(spark, data_dir).order_lines)
    valid_df = warehouse.table(TILL_ORDERS).read().withColumn("is_good", F.lit(True))
    malformed_df = warehouse.table(BAD_LINES).read().withColumn("is_good", F.lit(False))
    return valid_df.unionByName(malformed_df, allowMissingColumns=True).select(
        "file_path", "line_no", "run_tag", "is_good", *ORDER_SCHEMA
    )


def stamped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order feed with audit columns, as bronze would store it, without writing it."""
    return conform_to_schema(
        add_audit_columns(Extract(spark, data_dir).order_feed), BRONZE_ORDERS.columns
    )
