"""Skew-aware running aggregates over each key's ordered rows.

A plain window sorts all rows of a key in one task. Here a hot key's rows are range-partitioned into
slices. Each slice is windowed independently and then combined with the aggregates of the preceding
slices. Without hot keys, the plan is a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.skew import HotKeys, find_hot_keys

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class Fold(NamedTuple):
    """An aggregate of ``value`` whose partial results over two row ranges can be combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def max_fold(column: Column | str) -> Fold:
    """Build a fold for the non-null maximum. A struct led by a timestamp selects the latest row."""
    return Fold(column, F.max, F.greatest)


def min_fold(column: Column | str) -> Fold:
    """Build a fold for the non-null minimum."""
    return Fold(column, F.min, F.least)


def total(column: Column | str) -> Fold:
    """Build a fold that sums the non-null values."""
    return Fold(
        column, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


class Timeline:
    """Running aggregates over each key's rows, sorted ascending by the ``order`` columns.

    Each aggregation method adds one column per keyword argument. A fold over no rows is null.

    Args:
        like: the DataFrame to sample for hot keys. Any DataFrame with the key and order columns
            gives correct results; one distributed like the aggregated rows gives balanced tasks.
        ties: tie-breaker columns for rows that are equal on ``order``. Such rows always share a
            slice, so these values are not embedded in the query plan and may be large.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        ties: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._order = [*order, *ties]
        self._hot = find_hot_keys(like, keys)
        self._slice = (
            _range_bucket(like, self._hot, [*keys, *order]) if self._hot else None
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice column if there are hot keys, so that several folds can share a shuffle."""
        if self._hot is None or "_slice" in rows.columns:
            return rows
        return rows.withColumn("_slice", self._slice)

    def before(self, rows: DataFrame, **folds: Fold) -> DataFrame:
        """Aggregate over the key's preceding rows, excluding the current row."""
        return self._fold(rows, folds, F.asc, reach=-1)

    def through(self, rows: DataFrame, **folds: Fold) -> DataFrame:
        """Aggregate over the key's rows up to and including the current row."""
        return self._fold(rows, folds, F.asc, reach=Window.currentRow)

    def after(self, rows: DataFrame, **folds: Fold) -> DataFrame:
        """Aggregate over the key's following rows, excluding the current row."""
        return self._fold(rows, folds, F.desc, reach=-1)

    def _fold(
        self,
        rows: DataFrame,
        folds: dict[str, Fold],
        sort_fn: Callable[[str], Column],
        reach: int,
    ) -> DataFrame:
        def aggregate_over(*partition_cols: str) -> dict[str, Column]:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*map(sort_fn, self._order))
                .rowsBetween(Window.unboundedPreceding, reach)
            )
            return {
                name: fold.aggregate(fold.value).over(window)
                for name, fold in folds.items()
            }

        if self._hot is None:
            return rows.withColumns(aggregate_over(*self._keys))

        sliced_df = self.sliced(rows)
        slice_key = F.struct(
            F.struct(*self._keys).alias("key"), F.col("_slice").alias("number")
        )
        preceding_slices = (
            Window.partitionBy("_place.key")
            .orderBy(sort_fn("_place.number"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = [
            fold.aggregate(name).over(preceding_slices).alias(name)
            for name, fold in folds.items()
        ]
        # One row per slice of a hot key: a small multiple of the number of shuffle partitions.
        prefix_df = (
            sliced_df.filter(self._hot.matches)
            .groupBy(slice_key.alias("_place"))
            .agg(
                *(
                    fold.aggregate(fold.value).alias(name)
                    for name, fold in folds.items()
                )
            )
            .select("_place", F.struct(*prefix_aggs).alias("_carried"))
        )
        combined_cols = {
            name: fold.combine(F.col("_carried")[name], F.col(name))
            for name, fold in folds.items()
        }
        return (
            sliced_df.withColumns(aggregate_over(*self._keys, "_slice"))
            .withColumn("_place", slice_key)
            .join(F.broadcast(prefix_df), "_place", "left")
            .withColumns(combined_cols)
            .select(*dict.fromkeys([*rows.columns, *folds]))
        )


def _range_bucket(like: DataFrame, hot_keys: HotKeys, columns: Sequence[str]) -> Column:
    """Return each hot-key row's range bucket, using bounds sampled from such rows; 0 otherwise.

    The bounds are embedded as a literal, so bucketing is consistent across the plan and across
    task retries. Each row's bucket is found by binary search.
    """
    sort_key = F.struct(*columns)
    bounds_df = (
        like.filter(hot_keys.matches)
        .select(sort_key.alias("cut"))
        .sample(fraction=min(1.0, hot_keys.pieces / hot_keys.rows), seed=0)
        .agg(F.collect_set("cut").alias("cuts"))
    )
    bounds_json, num_bounds = bounds_df.select(
        F.to_json("cuts", _MICROSECOND_FORMAT_OPTIONS), F.size("cuts")
    ).first()
    bounds = F.sort_array(
        F.from_json(
            F.lit(bounds_json),
            bounds_df.schema["cuts"].dataType,
            _MICROSECOND_FORMAT_OPTIONS,
        )
    )
    strides = [1 << bit for bit in range(num_bounds.bit_length(), -1, -1)]
    bucket_index = F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda index, stride: F.when(
            F.try_element_at(bounds, index + stride) <= sort_key, index + stride
        ).otherwise(index),
    )
    return F.when(hot_keys.matches, bucket_index).otherwise(0)
