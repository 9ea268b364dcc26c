"""Infer additional quality rules and their thresholds from historical batches.

Thresholds are based on the median across batches, so that a single bad batch does not loosen them.
The latest batch is held out and used to validate the suggestions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.operators.sets import union_all
from smeltery.quality.profile import profile_columns
from smeltery.quality.rules import STANDARD_SUITES, Rule, Suites
from smeltery.sources.extract import Extract
from smeltery.sources.schemas import RULE_SCHEMA

# A rule whose median violation rate exceeds this does not fit the data and is not suggested.
MAX_BASELINE_SHARE = 0.05
# Margin for sampling noise, in standard errors of a proportion at the median batch size.
STANDARD_ERRORS = 4
# Multiplier applied to the median of the per-batch maximum string lengths.
LENGTH_HEADROOM = 1.5


def suggest_rules(
    datasets: Mapping[str, DataFrame], existing_suites: Suites
) -> DataFrame:
    """Suggest rules that the datasets' past runs support and that are not in ``existing_suites``.

    Returns:
        The rule (``dataset``, ``rule_type``, ``column_name``, ``bound``, ``tolerance``) and its
        backtest results: ``runs_seen``, ``runs_passing`` and ``passes_newest_run``.
    """
    metrics = union_all(
        _compute_rule_metrics(df).withColumn("dataset", F.lit(name))
        for name, df in datasets.items()
    )
    for name, rules in existing_suites.items():
        for rule in rules:
            rule_key = (name, rule.rule_type, rule.column_name)
            metrics = metrics.filter(F.array(*RULE_SCHEMA) != F.lit(list(rule_key)))

    # Each window partition has one row per run.
    rule_window = Window.partitionBy(*RULE_SCHEMA)
    history = metrics.withColumn(
        "is_past", F.col("run_tag") < F.max("run_tag").over(rule_window)
    )
    baseline = history.withColumns(
        {
            "usual": F.median(F.when(history.is_past, history.measured)).over(
                rule_window
            ),
            "usual_rows": F.median(F.when(history.is_past, history.num_rows)).over(
                rule_window
            ),
        }
    )
    is_length = F.col("rule_type") == "max_length"
    margin = STANDARD_ERRORS * F.sqrt(
        baseline.usual * (1 - baseline.usual) / baseline.usual_rows
    )
    threshold = F.when(is_length, F.ceil(baseline.usual * LENGTH_HEADROOM)).otherwise(
        baseline.usual + margin
    )
    within_threshold = F.col("measured") <= F.col("threshold")
    return (
        baseline.filter(
            baseline.usual.isNotNull()
            & (is_length | (baseline.usual <= MAX_BASELINE_SHARE))
        )
        .withColumn("threshold", threshold)
        .groupBy(*RULE_SCHEMA)
        .agg(
            F.max(F.when(is_length, F.col("threshold"))).cast("int").alias("bound"),
            F.max(F.when(is_length, 0.0).otherwise(F.col("threshold"))).alias(
                "tolerance"
            ),
            F.count_if("is_past").alias("runs_seen"),
            F.count_if(F.col("is_past") & within_threshold).alias("runs_passing"),
            F.bool_and(F.col("is_past") | within_threshold).alias("passes_newest_run"),
        )
    )


def adopt_suggestions(suggestions: DataFrame, existing_suites: Suites) -> Suites:
    """Return ``existing_suites`` plus the suggestions that passed on the holdout run."""
    suites = {name: list(rules) for name, rules in existing_suites.items()}
    for row in sorted(suggestions.filter("passes_newest_run").collect()):
        rule = Rule(row.rule_type, row.column_name, row.bound, row.tolerance)
        suites.setdefault(row.dataset, []).append(rule)
    return suites


def _compute_rule_metrics(df: DataFrame) -> DataFrame:
    """Compute each candidate rule's ``measured`` value per run: a violation rate or a length."""
    columns = [name for name in df.columns if name != "run_tag"]
    profile = profile_columns(df, columns, "run_tag")
    # Timestamps are nearly unique by coincidence, so only ID columns are uniqueness candidates.
    is_identifier = profile.column_name.rlike("(^|_)id$")
    return (
        profile.select(
            "run_tag",
            "column_name",
            "num_rows",
            (profile.null_count / profile.num_rows).alias("not_null"),
            F.when(is_identifier, profile.repeated_count / profile.num_rows).alias(
                "unique"
            ),
            profile.max_length.cast("double"),
        )
        .unpivot(["run_tag", "column_name", "num_rows"], None, "rule_type", "measured")
        .dropna()
    )


def dq_suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional rules for the bronze suites from the customer and order feeds."""
    extract = Extract(spark, data_dir)
    feeds = {"customer": extract.customer_feed, "orders": extract.order_feed}
    return suggest_rules(feeds, STANDARD_SUITES)
