"""The silver layer: merge a run's customers into the dimension and add surrogate keys to orders.

The dimension and facts are both validated before either is published, so a run that fails here
leaves the dimension unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join
from smeltery.operators.type2 import StalePolicy
from smeltery.plans.entities import CUSTOMERS, UPDATE_RANKING
from smeltery.plans.facts import FACT_COLUMNS, key_orders
from smeltery.plans.layered import Layer, Step
from smeltery.sources.schemas import (
    ORDER_FEED_SCHEMA,
    RUN_TAG_SCHEMA,
    SURROGATE_KEY_SCHEMA,
)
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import DIM_CUSTOMER, FCT_ORDERS

RUN_BUYERS = TableSpec(
    "run_buyers",
    {"customer_id": "bigint", "state_id": "string"}
    | SURROGATE_KEY_SCHEMA
    | RUN_TAG_SCHEMA,
    "run_tag",
)


def buyers_as_of_run(
    customers: DataFrame, orders: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return the surrogate key and state of each buyer's latest version as of each run.

    This cannot be derived from the dimension afterwards: later runs may update a version in place.
    """
    version = F.struct(*UPDATE_RANKING, *SURROGATE_KEY_SCHEMA).alias("version")
    # The empty tag sorts before every run.
    current_df = dimension.filter("is_current").select(
        "id", F.lit("").alias("run_tag"), version
    )
    incoming_df = CUSTOMERS.usable(customers).select("*", CUSTOMERS.key_of_incoming())
    purchases = orders.selectExpr("customer_id AS id", "run_tag", "true AS buys")
    versions_per_run = (
        current_df.union(incoming_df.select("id", "run_tag", version))
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("id", "run_tag")
        .agg(F.max("version").alias("version"), F.bool_or("buys").alias("buys"))
    )
    latest_version = F.max("version").over(Window.partitionBy("id").orderBy("run_tag"))
    return (
        versions_per_run.withColumn("version", latest_version)
        .filter("buys AND version IS NOT NULL")
        .selectExpr(
            "id AS customer_id",
            "version.state_id",
            "version.customer_surrogate_id",
            "run_tag",
        )
    )


def screen_facts(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Return exactly one fact per order row, with a ``reason`` if it has no customer or state."""
    reason = F.when(F.col("customer_surrogate_id").isNull(), "unknown_customer").when(
        F.col("state_id").isNull(), "no_state"
    )
    facts = lookup_join(
        orders.select(*ORDER_FEED_SCHEMA), buyers, ["run_tag", "customer_id"]
    )
    return facts.select(*FACT_COLUMNS, reason.alias("reason"))


def build_silver_layer(stale: StalePolicy) -> Layer:
    """Build a single-run silver layer whose facts look up keys in the staged dimension files."""
    compute_changes = partial(CUSTOMERS.changes, stale=stale)
    return Layer(
        Step("customer_changes", compute_changes, [DIM_CUSTOMER, "customer"]),
        Step(DIM_CUSTOMER, CUSTOMERS.apply, [DIM_CUSTOMER, "customer_changes"]),
        Step(FCT_ORDERS, key_orders, ["orders", "dim_customer"]),
    )


SILVER_LAYER = build_silver_layer(StalePolicy.DROP)
# Processes any number of runs with a single dimension rewrite. The dimension is published last, so
# a load that fails before then can be retried from the same dimension version.
SILVER_LAYER_WITH_QUARANTINE = Layer(
    Step(RUN_BUYERS, buyers_as_of_run, ["customer", "orders", DIM_CUSTOMER]),
    Step(FCT_ORDERS, screen_facts, ["orders", "run_buyers"], screened=True),
    Step("customer_changes", CUSTOMERS.backlog_changes, [DIM_CUSTOMER, "customer"]),
    Step(DIM_CUSTOMER, CUSTOMERS.apply, [DIM_CUSTOMER, "customer_changes"]),
)
