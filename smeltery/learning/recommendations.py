"""Product recommendations from a mixture model of customer purchases.

Each mixture component (a "taste") is a probability distribution over all products, fitted by
expectation-maximisation (EM). Each customer is recommended the most probable unpurchased products
of their most probable component. Cost scales with the number of purchases: customers are never
scored against the full catalogue, and no item-item pairs are generated.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null
from smeltery.functions.times import calendar_date
from smeltery.operators.joins import lookup_join, with_join_hint
from smeltery.operators.ranking import top_per_key
from smeltery.operators.timeline import Timeline, total
from smeltery.sources.extract import Extract
from smeltery.storage.scratch import materialize

OFFERS_FROM = date(2024, 6, 1)
OFFERS = 5

_PURCHASE = ["customer_id", "item_id"]
# Smoothing weight of global popularity in each component, so no product has zero probability.
_COMMON_SHARE = 0.2
_PLACES_PER_BLOCK = 4096


class _HistoryStats(NamedTuple):
    """Approximate cardinalities of a purchase history, used to choose join strategies.

    File size is misleading here: repeated ids and weights compress so well that a few megabytes
    on disk can be too large to broadcast once decompressed.
    """

    purchases: int
    customers: int
    items: int


def recommend(
    history: DataFrame, top_k: int = OFFERS, tastes: int = 16, refinements: int = 1
) -> DataFrame:
    """Recommend ``top_k`` unpurchased products per customer, or all that remain if fewer.

    Args:
        history: non-null ``customer_id`` and ``item_id``. Duplicates are ignored.
        tastes: number of mixture components. Each is seeded with the buyers of one best seller.
        refinements: number of EM iterations after the initial fit.
    """
    purchases = materialize(history.select(*_PURCHASE).distinct())
    best_sellers = (
        purchases.groupBy("item_id").count().orderBy(F.desc("count"), "item_id")
    )
    seeds = {
        f"taste_{index}": row.item_id
        for index, row in enumerate(best_sellers.take(tastes))
    }
    if not seeds:
        return purchases.select("customer_id", F.lit(1).alias("item_rank"), "item_id")

    counts = _HistoryStats(
        *purchases.agg(F.count("*"), *map(F.approx_count_distinct, _PURCHASE)).first()
    )
    names = list(seeds)
    is_seed = {name: purchases.item_id == item for name, item in seeds.items()}
    memberships = (
        purchases.filter(purchases.item_id.isin(*seeds.values()))
        .groupBy("customer_id")
        .agg(
            *(
                F.avg(matches.cast("int")).alias(name)
                for name, matches in is_seed.items()
            )
        )
    )
    log_probs = _fit_item_log_probs(purchases, memberships, names, counts)
    for _ in range(refinements):
        memberships = _estimate_memberships(purchases, log_probs, names, counts)
        log_probs = _fit_item_log_probs(purchases, memberships, names, counts)

    probs = F.array(*names)
    assignments = _estimate_memberships(purchases, log_probs, names, counts).select(
        "customer_id",
        "bought",
        (F.array_position(probs, F.array_max(probs)) - 1).alias("taste"),
    )
    rankings = _rank_items(log_probs, names)
    return _top_unpurchased_items(
        assignments, rankings, purchases, top_k, len(names), counts
    )


def _fit_item_log_probs(
    purchases: DataFrame,
    memberships: DataFrame,
    names: list[str],
    counts: _HistoryStats,
) -> DataFrame:
    """Estimate each product's log probability under each component (M-step)."""
    weights = materialize(
        lookup_join(
            purchases, memberships, ["customer_id"], table_rows=counts.customers
        )
        .groupBy("item_id")
        .agg(F.count("*").alias("buyers"), *_map_columns(names, "zeroifnull(sum({}))"))
    )
    totals = weights.agg(*_map_columns(["buyers", *names], "sum({})")).first()

    def normalize(name: str) -> str:
        return f"{name} / {totals[name] or 1}D"

    prior = f"{_COMMON_SHARE}D * {normalize('buyers')}"
    exprs = (
        f"ln({prior} + {1 - _COMMON_SHARE}D * {normalize(name)}) AS {name}"
        for name in names
    )
    return weights.selectExpr("item_id", *exprs)


def _estimate_memberships(
    purchases: DataFrame, log_probs: DataFrame, names: list[str], counts: _HistoryStats
) -> DataFrame:
    """Compute each customer's component posteriors (E-step) and purchase count (``bought``)."""
    return (
        lookup_join(purchases, log_probs, ["item_id"], table_rows=counts.items)
        .groupBy("customer_id")
        .agg(F.count("*").alias("bought"), *_map_columns(names, "sum({})"))
        .withColumn("best", F.array_max(F.array(*names)))
        .select("customer_id", "bought", *_map_columns(names, "exp({} - best)"))
        .withColumn("whole", F.expr(" + ".join(names)))
        .select("customer_id", "bought", *_map_columns(names, "{} / whole"))
    )


def _map_columns(names: list[str], sql_template: str) -> list[Column]:
    """Apply ``sql_template`` to each column in ``names``, preserving the column names."""
    return [F.expr(f"{sql_template.format(name)} AS {name}") for name in names]


def _rank_items(log_probs: DataFrame, names: list[str]) -> DataFrame:
    """Rank products by descending probability within each component, as a 1-based ``place``."""
    scores = log_probs.select(
        "item_id",
        F.posexplode(F.array(*(-F.col(n) for n in names))).alias("taste", "rarity"),
    )
    ranked = Timeline(scores, ["taste"], ["rarity", "item_id"]).through(
        scores, place=total(F.lit(1))
    )
    return ranked.select("taste", "place", "item_id")


def _top_unpurchased_items(
    assignments: DataFrame,
    rankings: DataFrame,
    purchases: DataFrame,
    top_k: int,
    tastes: int,
    counts: _HistoryStats,
) -> DataFrame:
    """Return each customer's ``top_k`` highest-ranked unpurchased products.

    A customer with n purchases only needs the first n + ``top_k`` ranks as candidates. Ranks are
    repartitioned in blocks to avoid skew, since a shared account may have bought nearly everything.
    """
    max_rank = F.col("bought") + top_k
    block_starts = F.explode(F.sequence(F.lit(1), max_rank, F.lit(_PLACES_PER_BLOCK)))
    block_ranks = F.sequence(
        "first", F.least(F.col("first") + (_PLACES_PER_BLOCK - 1), max_rank)
    )
    ranks = materialize(
        assignments.withColumn("first", block_starts)
        .repartition("customer_id", "first")
        .select("customer_id", "taste", F.explode(block_ranks).alias("place"))
    )
    candidates = lookup_join(
        ranks, rankings, ["taste", "place"], "inner", table_rows=tastes * counts.items
    )
    unpurchased = candidates.join(
        with_join_hint(purchases, counts.purchases), _PURCHASE, "left_anti"
    )
    top_items = top_per_key(unpurchased, ["customer_id"], ["place"], top_k, "item_rank")
    return top_items.select("customer_id", "item_rank", "item_id")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer, based on orders placed before 1 June 2024."""
    orders = Extract(spark, data_dir).order_feed
    is_history = all_not_null(_PURCHASE) & (
        calendar_date("datetime_order_placed") < OFFERS_FROM
    )
    return recommend(orders.filter(is_history))
