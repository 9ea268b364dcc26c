"""Count and replay quarantined rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join
from smeltery.operators.merge import upsert_rows
from smeltery.operators.sets import union_all
from smeltery.plans.dimension import warehouse_with_dimension
from smeltery.plans.entities import UPDATE_RANKING, latest_per_customer
from smeltery.plans.gold import count_sales_as_of_run, read_mart
from smeltery.plans.layered import Layer, Step
from smeltery.plans.loads import QUARANTINING
from smeltery.plans.silver import RUN_BUYERS, screen_facts
from smeltery.quality.gate import QualityGate, raise_first_failure
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import SURROGATE_KEY_SCHEMA
from smeltery.storage.scratch import materialized
from smeltery.storage.warehouse import (
    BRONZE_CUSTOMER,
    BRONZE_ORDERS,
    DIM_CUSTOMER,
    FCT_ORDERS,
    SALES_MART,
    Warehouse,
)

_BUYER_KEYS = ["run_tag", "customer_id"]

# Facts are rebuilt from bronze, and the quarantine table is updated last. Rerunning an interrupted
# replay therefore picks up the same rows without creating duplicates.
_REPLAY_LAYER = Layer(
    Step(
        RUN_BUYERS,
        partial(upsert_rows, keys=_BUYER_KEYS),
        ["known_buyers", "late_buyers"],
    ),
    Step(SALES_MART, count_sales_as_of_run, ["fct_orders", "run_buyers"]),
    Step(FCT_ORDERS, screen_facts, ["orders", "run_buyers"], screened=True),
)


def count_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rows by table, run and reason."""
    return union_all(
        warehouse.table(spec.quarantine)
        .read()
        .groupBy(F.lit(spec.name).alias("table_name"), "run_tag", "reason")
        .agg(F.count("*").alias("num_rows"))
        for spec in (BRONZE_CUSTOMER, BRONZE_ORDERS, FCT_ORDERS)
    )


def replay_orders(warehouse: Warehouse) -> list[str]:
    """Publish the quarantined orders whose customer now has a state, and return their run tags.

    Replayed orders get the customer's current surrogate key and count towards their original run
    in the mart. Other facts keep their keys, and runs with nothing to replay are left unchanged.
    """
    with materialized(warehouse.spark, _find_late_buyers(warehouse)) as late_buyers:
        run_tags = sorted(
            row.run_tag for row in late_buyers.select("run_tag").distinct().collect()
        )
        if run_tags:
            is_replayed = F.col("run_tag").isin(run_tags)
            inputs = {
                "late_buyers": late_buyers,
                "known_buyers": warehouse.table(RUN_BUYERS).read().filter(is_replayed),
                "orders": warehouse.table(BRONZE_ORDERS).read().filter(is_replayed),
            }
            raise_first_failure(
                _REPLAY_LAYER.load(QualityGate(warehouse), inputs, run_tags).refusals
            )
    return run_tags


def _find_late_buyers(warehouse: Warehouse) -> DataFrame:
    quarantined_keys = (
        warehouse.table(FCT_ORDERS.quarantine).read().select(*_BUYER_KEYS).distinct()
    )
    current = warehouse.table(DIM_CUSTOMER).read().filter("is_current")
    versions = latest_per_customer(
        current, UPDATE_RANKING, "state_id", *SURROGATE_KEY_SCHEMA
    )
    return lookup_join(
        quarantined_keys,
        versions.filter("state_id IS NOT NULL"),
        ["customer_id"],
        "inner",
    )


def _build_loaded_warehouse(extract: Extract) -> Warehouse:
    warehouse = warehouse_with_dimension(extract)
    QUARANTINING.catch_up(warehouse, extract.feeds())
    return warehouse


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quarantining load and count the quarantined rows by table, run and reason."""
    return count_quarantined_rows(_build_loaded_warehouse(Extract(spark, data_dir)))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantined orders of late-arriving customers and return the full mart."""
    warehouse = _build_loaded_warehouse(Extract(spark, data_dir))
    replay_orders(warehouse)
    return read_mart(warehouse)
