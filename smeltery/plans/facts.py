"""Order facts: assign customer surrogate keys to orders and repair the keys of stored facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import as_of_join, lookup_join, prune_lookup_table
from smeltery.operators.ranking import greatest_per_key
from smeltery.plans.entities import CUSTOMERS, ORDER_RANKING, latest_per_customer
from smeltery.plans.publishing import new_run_tag, with_run_tag
from smeltery.quality.gate import QualityGate
from smeltery.quality.rules import Rule
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import (
    ORDER_SCHEMA,
    ORDER_FEED_SCHEMA,
    RUN_TAG_SCHEMA,
    SURROGATE_KEY_SCHEMA,
)
from smeltery.storage.scratch import materialize
from smeltery.storage.tables import Table, TableSpec
from smeltery.storage.warehouse import FCT_ORDERS, Warehouse

FACT_COLUMNS = list(ORDER_SCHEMA | SURROGATE_KEY_SCHEMA | RUN_TAG_SCHEMA)

ORDERS_LATEST = TableSpec(
    "orders_latest",
    ORDER_FEED_SCHEMA | {"first_run_tag": "string", "num_rows": "bigint"},
)


def key_orders(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left-join orders to current customer versions. Unmatched orders get a null surrogate key.

    If a customer has two current versions, the join duplicates their orders. The duplicates are
    kept on purpose, so that the uniqueness rule on the fact table catches them.
    """
    current_keys = dimension.filter("is_current").selectExpr(
        "id AS customer_id", "customer_surrogate_id"
    )
    pruned_keys = prune_lookup_table(current_keys, orders, ["customer_id"])
    return lookup_join(
        orders.select(*ORDER_FEED_SCHEMA), pruned_keys, ["customer_id"]
    ).select(*FACT_COLUMNS)


def repair_surrogate_keys(
    facts: DataFrame, dimension: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Replace null or orphaned surrogate keys with the customer's latest key, if there is one.

    Adds ``status`` (kept, repaired or unresolved) and ``is_changed``.
    """
    ranking = ("datetime_updated", "customer_surrogate_id")
    incoming = CUSTOMERS.usable(customer_feed).select(
        "id", "datetime_updated", CUSTOMERS.key_of_incoming()
    )
    candidates = dimension.filter("is_current").select("id", *ranking).union(incoming)
    new_keys = latest_per_customer(candidates, ranking, *SURROGATE_KEY_SCHEMA).toDF(
        "customer_id", "_new_key"
    )
    stored_keys = dimension.select(
        *SURROGATE_KEY_SCHEMA, F.col("customer_surrogate_id").alias("_old_key")
    )

    with_old_key = lookup_join(facts, stored_keys, ["customer_surrogate_id"])
    with_new_key = lookup_join(
        with_old_key, new_keys, ["customer_id"], skewed_like=facts
    )
    resolved_key = F.coalesce("_old_key", "_new_key")
    return with_new_key.withColumns(
        {
            "customer_surrogate_id": resolved_key,
            "is_changed": ~resolved_key.eqNullSafe(F.col("customer_surrogate_id")),
            "status": F.when(F.col("_old_key").isNotNull(), "kept")
            .when(F.col("_new_key").isNotNull(), "repaired")
            .otherwise("unresolved"),
        }
    ).drop("_old_key", "_new_key")


def repair_facts(
    table: Table, dimension: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Apply :func:`repair_surrogate_keys` to a fact table, rewriting only the changed partitions.

    Repairs are computed on the distinct combinations of run, customer and key. Only partitions in
    which a key changes are read in full.

    Returns:
        Every fact with its ``status``.
    """
    key_columns = ["run_tag", "customer_id", *SURROGATE_KEY_SCHEMA]
    # Use a struct for a null-safe join: unlike plain columns, structs match even with null fields.
    join_key = F.struct(*key_columns).alias("_usage")
    stored_facts = table.read_versions(table.versions())
    distinct_keys = materialize(stored_facts.select(*key_columns).distinct()).select(
        "*", join_key
    )
    repairs = materialize(
        repair_surrogate_keys(distinct_keys, dimension, customer_feed)
        .filter("status != 'kept'")
        .selectExpr("_usage", "customer_surrogate_id AS _key", "status", "is_changed")
    )

    def apply_repairs(facts: DataFrame) -> DataFrame:
        resolved_key = F.expr("if(status IS NULL, customer_surrogate_id, _key)")
        return (
            lookup_join(facts.select("*", join_key), repairs, ["_usage"])
            .withColumn("customer_surrogate_id", resolved_key)
            .select(*facts.columns, F.coalesce("status", F.lit("kept")).alias("status"))
        )

    changed_runs = (
        repairs.filter("is_changed").select("_usage.run_tag").distinct().collect()
    )
    table.update(apply_repairs, [row.run_tag for row in changed_runs])
    return apply_repairs(stored_facts)


def publish_latest_orders(warehouse: Warehouse, order_rows: DataFrame) -> None:
    """Publish the latest record for each order, after validating that ``order_id`` is unique."""
    latest = greatest_per_key(
        order_rows.filter("order_id IS NOT NULL"),
        ["order_id"],
        ORDER_RANKING,
        first_run_tag=F.min("run_tag"),
        num_rows=F.count("*"),
    )
    gate = QualityGate(
        warehouse, suites={ORDERS_LATEST.name: [Rule("unique", "order_id")]}
    )
    with warehouse.table(ORDERS_LATEST).draft() as draft:
        gate.require(
            {ORDERS_LATEST.name: with_run_tag(draft.write(latest), new_run_tag())}
        )
        draft.publish()


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order feed with the surrogate keys of the current customer versions."""
    extract = Extract(spark, data_dir)
    return key_orders(extract.order_feed, extract.dimension)


def fct_orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row with its customer's ``valid_from`` and ``state_id`` as of order time."""
    extract = Extract(spark, data_dir)
    orders = extract.order_feed.select(
        "order_id", "customer_id", "datetime_order_placed", "run_tag"
    )
    versions = CUSTOMERS.versions(extract.dimension, extract.customer_feed).selectExpr(
        "id AS customer_id", "valid_from", "run_tag", "state_id"
    )
    matched = as_of_join(
        orders, versions, "customer_id", at="datetime_order_placed", since="valid_from"
    )
    return matched.select(*orders.columns, "version.valid_from", "version.state_id")


def fct_late_customer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored facts for late-arriving customers and return each fact's repair status."""
    extract = Extract(spark, data_dir)
    table = Warehouse.temporary(spark).table(FCT_ORDERS)
    table.replace(extract.facts)
    return repair_facts(table, extract.dimension, extract.customer_feed).select(
        "order_id", "customer_id", "run_tag", "customer_surrogate_id", "status"
    )


def orders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders across the stored facts and the feed, adding their first run and row count."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    publish_latest_orders(
        warehouse, extract.facts.select(*ORDER_FEED_SCHEMA).union(extract.order_feed)
    )
    return warehouse.table(ORDERS_LATEST).read()
