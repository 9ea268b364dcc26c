"""Tests two runs over the wholesale tables against independently computed counts.

The last digit of the customer ID selects the scenario: 0 and 1 change nation, 2 is re-sent with an
older timestamp, 3 is re-sent unchanged, and 9 appears only in the second run.
"""

from hashlib import md5

import pytest
from pyspark.sql import functions as F

from smeltery.functions.times import wall_clock
from smeltery.operators.type2 import StalePolicy
from smeltery.plans.dimension import merge_customer_batch
from smeltery.plans.facts import key_orders
from smeltery.plans.gold import count_sales
from smeltery.plans.publishing import with_run_tag
from smeltery.quality.gate import QualityGate
from smeltery.sources import wholesale
from smeltery.storage.warehouse import DIM_CUSTOMER


@pytest.fixture
def load_both_runs(spark, test_data, warehouse):
    customers_df, orders_df, nations_df = wholesale.read_wholesale(
        spark, str(test_data / "sf0.01")
    ).values()
    last_digit = F.col("id") % 10
    first_batch_df = wholesale.as_customers(customers_df, nations_df).filter(
        last_digit != 9
    )
    next_nation = F.expr("if(c_custkey % 10 < 2, (c_nationkey + 1) % 25, c_nationkey)")
    relocated_df = customers_df.withColumn("c_nationkey", next_nation)
    updated_at = (
        F.when(last_digit == 2, wall_clock("1994-01-01"))
        .when(last_digit == 3, F.col("datetime_updated"))
        .otherwise(wall_clock("1998-01-01"))
    )
    second_batch_df = wholesale.as_customers(relocated_df, nations_df).filter(
        last_digit.isin(0, 1, 2, 3, 9)
    )
    batches = {
        "r1": first_batch_df,
        "r2": second_batch_df.withColumn("datetime_updated", updated_at),
    }

    def load(stale_policy: StalePolicy):
        for run_tag, batch_df in batches.items():
            merge_customer_batch(
                QualityGate(warehouse), with_run_tag(batch_df, run_tag), stale_policy
            )
        dimension_df = warehouse.table(DIM_CUSTOMER).read()
        facts_df = key_orders(
            with_run_tag(wholesale.as_orders(orders_df), "r2"), dimension_df
        )
        return dimension_df, facts_df, count_sales(facts_df, dimension_df)

    return load


def test_dropping_stale_rows_passes_quality_gate(warehouse, load_both_runs):
    dimension_df, facts_df, mart_df = load_both_runs(StalePolicy.DROP)
    assert dimension_df.filter("is_current").count() == 1_500
    assert mart_df.selectExpr("count(*)", "sum(num_orders)").first() == (13_252, 15_000)
    assert (
        QualityGate(warehouse).check({"fct_orders": facts_df, "sales_mart": mart_df})
        == {}
    )


def test_keeping_stale_rows_duplicates_orders_and_fails_quality_gate(
    warehouse, load_both_runs
):
    dimension_df, facts_df, mart_df = load_both_runs(StalePolicy.KEEP)
    assert dimension_df.selectExpr("count(*)", "count_if(is_current)").first() == (
        1_950,
        1_650,
    )
    assert mart_df.selectExpr("count(*)", "sum(num_orders)").first() == (13_252, 16_518)
    assert QualityGate(warehouse).check({"fct_orders": facts_df})["r2"].datasets == [
        "fct_orders"
    ]

    checksum_columns = (
        "id, customer_surrogate_id, state_id, datetime_updated, valid_from, valid_to"
    )
    digests = sorted(
        row[0]
        for row in dimension_df.selectExpr(f"md5(concat({checksum_columns}))").collect()
    )
    assert (
        md5("".join(digests).encode()).hexdigest() == "fa6801d274814ae8f435b0294a8fa526"
    )
