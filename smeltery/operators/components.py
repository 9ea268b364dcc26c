"""Connected components by randomised contraction.

In each iteration, every node takes the node with the smallest hash among itself and its neighbours
as its representative, which shrinks the graph by a constant factor on average. Even long chains
therefore converge in a logarithmic number of iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join
from smeltery.storage.scratch import materialize, materialized


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    Args:
        input_edges: two columns of non-null node ids. Edge direction, duplicate edges and
            self-loops are ignored.

    Returns:
        One row per node. Each component is labelled with the id of one of its nodes.
    """

    def checkpoint(df: DataFrame) -> DataFrame:
        return scratch.enter_context(materialized(input_edges.sparkSession, df))

    with ExitStack() as scratch:
        edges = checkpoint(_normalize_edges(input_edges.toDF("a", "b")))
        leader_mappings: list[DataFrame] = []
        while not edges.isEmpty():
            leaders = checkpoint(_choose_leaders(edges, seed=len(leader_mappings)))
            leader_mappings.append(leaders)
            contracted_edges = _relabel(
                _relabel(edges, "a", leaders), "b", leaders, like=edges
            )
            edges = checkpoint(_normalize_edges(contracted_edges))

        components = (
            leader_mappings.pop()
            if leader_mappings
            else edges.toDF("node", "component")
        )
        while leader_mappings:
            components = _relabel(leader_mappings.pop(), "component", components)
            if leader_mappings:
                components = checkpoint(components)
        return materialize(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a != b").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        # Edges often point to a group's smallest node, so ranking by raw id in the first
        # iteration collapses those groups immediately.
        return F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)

    candidate = F.when(priority("a") <= priority("b"), edges.a).otherwise(edges.b)
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), candidate.alias("offer")
        )
        .groupBy("node")
        .agg(F.min_by("offer", priority("offer")).alias("component"))
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace each value in ``column`` with its label, leaving unlabelled values unchanged."""
    return (
        lookup_join(df, labels.toDF(column, "_label"), [column], skewed_like=like)
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )
