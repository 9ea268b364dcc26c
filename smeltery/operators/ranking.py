"""Rank-based row selection per key. Nulls rank lowest and strings compare by code point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.skew import find_hot_keys


def _total_order(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[str]
) -> list[str]:
    """Return the non-key columns, ``rank_by`` first, so that only identical rows tie."""
    return [name for name in dict.fromkeys([*rank_by, *df.columns]) if name not in keys]


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by ``rank_by``, along with any extra ``aggregates``.

    Implemented as an aggregation, so each task reduces its rows to one per key before the shuffle.
    """
    sort_cols = _total_order(df, keys, rank_by)
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.struct(*sort_cols)).alias("_greatest"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*keys, "_greatest.*", *aggregates)
        .select(*df.columns, *aggregates)
    )


def flag_greatest(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for exactly one row per key: the greatest by ``rank_by``.

    Hot keys are salted and ranked in two stages: first within each salt bucket, then across the
    top rows of those buckets.
    """
    sort_cols = [F.desc(name) for name in _total_order(df, keys, rank_by) or keys]

    def is_top_row(*partition_cols: str) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_cols))
            == 1
        )

    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(flag_col, is_top_row(*keys))
    return (
        df.withColumn("_heat", hot_keys.salt(df))
        .withColumn("_lost_in", F.when(~is_top_row(*keys, "_heat"), F.col("_heat")))
        .withColumn(
            flag_col, F.col("_lost_in").isNull() & is_top_row(*keys, "_lost_in")
        )
        .drop("_heat", "_lost_in")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit inside each task first, so at most ``limit`` rows per key and task are
    shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
