"""Tests for column pruning, pushdown and broadcast joins in physical plans."""

import re
from types import SimpleNamespace

import pytest

from smeltery.plans.dimension import scd2_changes
from smeltery.plans.facts import fct_orders
from smeltery.reports.products import top_items_by_state
from smeltery.reports.sales import sales_mart_restatement, sales_mart_trend
from smeltery.storage.scratch import get_checkpoint_dir
from tests.support import get_executed_plan, settings


@pytest.fixture
def plan(spark, messy_extract):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        yield lambda query: get_executed_plan(query(spark, messy_extract))


def test_orders_join_small_dimension_without_shuffle(plan):
    plan_text = plan(fct_orders)
    assert "Exchange hashpartitioning" not in plan_text
    assert "EqualTo(is_current,true)" in plan_text


@pytest.mark.parametrize("query", [fct_orders, scd2_changes, sales_mart_restatement])
def test_large_dimension_is_not_broadcast(plan, at_scale, query):
    assert "Broadcast" not in plan(query)


def test_report_prunes_unused_columns(plan, at_any_scale):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan(sales_mart_trend)))
    assert "delivered_on" in read_schemas
    assert not re.search("item_id|item_name|first_name|last_name", read_schemas)


def test_top_items_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan(top_items_by_state))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
