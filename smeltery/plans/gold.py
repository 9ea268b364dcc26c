"""The gold layer: order counts by run, delivery date and state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import calendar_date
from smeltery.operators.joins import lookup_join, prune_lookup_table
from smeltery.plans.entities import current_customer_states
from smeltery.plans.layered import Layer, Step
from smeltery.plans.publishing import Dataset, publish
from smeltery.quality.gate import QualityGate
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import SALES_SCHEMA
from smeltery.storage.warehouse import SALES_MART, Warehouse


def count_sales(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count facts by run, delivery date and state. Facts of non-current versions get a null state."""
    states = dimension.filter("is_current").select("customer_surrogate_id", "state_id")
    return _count_by_state(
        facts, prune_lookup_table(states, facts, ["customer_surrogate_id"])
    )


def count_sales_as_of_run(facts: DataFrame, run_buyers: DataFrame) -> DataFrame:
    """Count facts by run, delivery date and the customer's state as of that run."""
    return _count_by_state(
        facts, run_buyers.select("run_tag", "customer_id", "state_id")
    )


def _count_by_state(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Count orders by run, delivery date and state, joining on all ``states`` columns but ``state_id``."""
    join_keys = [name for name in states.columns if name != "state_id"]
    deliveries = orders.select(
        *dict.fromkeys(["run_tag", *join_keys]),
        calendar_date("delivered_on").alias("deliver_date")
    )
    return (
        lookup_join(deliveries, states, join_keys)
        .groupBy("run_tag", "deliver_date", "state_id")
        .agg(F.count("*").alias("num_orders"))
    )


SALES_BY_CURRENT_STATE = Layer(
    Step(SALES_MART, count_sales, ["fct_orders", "dim_customer"])
)
SALES_AS_OF_RUN = Layer(
    Step(SALES_MART, count_sales_as_of_run, ["fct_orders", "run_buyers"])
)


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Read the published sales mart for all runs."""
    return warehouse.table(SALES_MART).read().select("run_tag", *SALES_SCHEMA)


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart for the stored facts of all runs, using a report-only gate."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    silver = {"fct_orders": extract.facts, "dim_customer": extract.dimension}
    SALES_BY_CURRENT_STATE.load(QualityGate(warehouse, enforce=False), silver)
    return read_mart(warehouse)


def sales_mart_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the BI view, publish a mart partition for each run in the feed, then read the view."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.create_view()
    sales = _count_by_state(
        extract.order_feed, current_customer_states(extract.dimension)
    )
    publish(warehouse, Dataset(SALES_MART, sales))
    return warehouse.read_view()
