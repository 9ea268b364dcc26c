"""Set operations on DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
