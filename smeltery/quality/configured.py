"""Table-driven rules: adding a rule needs no code, and an invalid rule does not block others."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.quality.rules import Rule, Suites, evaluate_suites
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import RULE_SCHEMA

# Rule types that a row of the rules table can fully specify.
CONFIGURABLE_TYPES = ("not_null", "unique")
CHECKED_TABLES = (
    "customer_feed",
    "order_feed",
    "dim_customer_prior",
    "fct_orders_prior",
)


def load_suites(rules: DataFrame, datasets: Mapping[str, DataFrame]) -> Suites:
    """Load the distinct rules with a supported type and an exact column match in ``datasets``.

    The number of rules collected is bounded by the datasets' columns, regardless of table size.
    """
    column_exists = F.lit(False)
    for name, df in datasets.items():
        column_exists |= (rules.dataset == name) & rules.column_name.isin(df.columns)
    valid_df = rules.filter(column_exists & rules.rule_type.isin(*CONFIGURABLE_TYPES))
    suites: dict[str, list[Rule]] = {}
    for dataset, rule_type, column_name in sorted(
        valid_df.select(*RULE_SCHEMA).distinct().collect()
    ):
        suites.setdefault(dataset, []).append(Rule(rule_type, column_name))
    return suites


def evaluate_configured_rules(
    rules: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each row of ``rules`` with its counts over the whole dataset and a ``status``.

    The status is ``passed``, ``failed``, or ``invalid`` if the rule cannot be evaluated.
    """
    count_columns = ["element_count", "unexpected_count"]
    if suites := load_suites(rules, datasets):
        results = evaluate_suites({name: datasets[name] for name in suites}, suites)
        evaluated_df = rules.join(F.broadcast(results), list(RULE_SCHEMA), "left")
    else:
        evaluated_df = rules.withColumns(
            dict.fromkeys(count_columns, F.lit(None).cast("bigint"))
        )
    status = (
        F.when(F.col("unexpected_count") == 0, "passed")
        .when(F.col("unexpected_count") > 0, "failed")
        .otherwise("invalid")
    )
    return evaluated_df.select(*rules.columns, *count_columns, status.alias("status"))


def dq_rule_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each manually maintained quality rule against its whole table."""
    extract = Extract(spark, data_dir)
    tables = {name: extract.read(name) for name in CHECKED_TABLES}
    return evaluate_configured_rules(extract.read("quality_rules"), tables)
