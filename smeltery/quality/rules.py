"""Column-level quality rules, evaluated as aggregations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.sets import union_all


@dataclass(frozen=True)
class Rule:
    """A data quality expectation for a column.

    ``not_null`` flags nulls as unexpected. ``unique`` flags every row whose value occurs more than
    once, ignoring nulls. ``max_length`` flags strings longer than ``bound``.
    The rule passes if the fraction of unexpected rows is at most ``tolerance``.
    """

    rule_type: str
    column_name: str
    bound: int | None = None
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if self.rule_type not in (*_IS_UNEXPECTED, "unique"):
            raise ValueError(f"unknown rule type {self.rule_type!r}")
        if (self.rule_type == "max_length") != (self.bound is not None):
            raise ValueError("max_length, and no other rule type, takes a bound")


Suites = Mapping[str, Sequence[Rule]]

_IS_UNEXPECTED: dict[str, Callable[[Rule], Column]] = {
    "not_null": lambda rule: F.col(rule.column_name).isNull(),
    "max_length": lambda rule: F.length(rule.column_name) > rule.bound,
}

# The warehouse's default rules, keyed by dataset name.
STANDARD_SUITES: Suites = {
    "customer": [Rule("not_null", "id")],
    "orders": [Rule("unique", "order_id")],
    "dim_customer": [Rule("not_null", "id")],
    "fct_orders": [Rule("unique", "order_id")],
    "sales_mart": [Rule("not_null", "state_id")],
}


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate one or more rules for each ``by`` group, or over all of ``df``.

    All row-level rules share a single scan. Each ``unique`` rule shuffles its own column after a
    partial aggregation.

    Returns:
        ``by``, ``rule_type``, ``column_name``, ``element_count``, ``unexpected_count``, ``success``
    """
    row_rules = [rule for rule in rules if rule.rule_type in _IS_UNEXPECTED]
    results = [
        _evaluate_unique(df, rule, by) for rule in rules if rule not in row_rules
    ]
    if row_rules:
        result_structs = [
            _build_result_struct(
                rule, F.count("*"), F.count_if(_IS_UNEXPECTED[rule.rule_type](rule))
            )
            for rule in row_rules
        ]
        evaluated_df = df.groupBy(*by).agg(F.array(*result_structs).alias("verdicts"))
        results.append(evaluated_df.select(*by, F.inline("verdicts")))
    return union_all(results)


def evaluate_suites(
    datasets: Mapping[str, DataFrame], suites: Suites, by: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`evaluate_rules` with each dataset's suite, adding its name as ``dataset``."""
    return union_all(
        evaluate_rules(df, suites[name], by).select(F.lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    )


def _evaluate_unique(df: DataFrame, rule: Rule, by: Sequence[str]) -> DataFrame:
    value_counts = df.groupBy(*by, F.col(rule.column_name).alias("_value")).agg(
        F.count("*").alias("_rows")
    )
    duplicate_count = F.when(
        F.col("_value").isNotNull() & (F.col("_rows") > 1), F.col("_rows")
    )
    result = _build_result_struct(
        rule, F.zeroifnull(F.sum("_rows")), F.zeroifnull(F.sum(duplicate_count))
    )
    return (
        value_counts.groupBy(*by).agg(result.alias("verdict")).select(*by, "verdict.*")
    )


def _build_result_struct(
    rule: Rule, element_count: Column, unexpected_count: Column
) -> Column:
    return F.struct(
        F.lit(rule.rule_type).alias("rule_type"),
        F.lit(rule.column_name).alias("column_name"),
        element_count.alias("element_count"),
        unexpected_count.alias("unexpected_count"),
        (unexpected_count <= element_count * rule.tolerance).alias("success"),
    )
