"""Skew detection: find hot keys that have too many rows for a single task.

The result only affects how work is distributed. Operators return the same rows regardless of which
keys are treated as hot, so a cheap estimate is enough.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.smeltery.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Expected sample count for a key at the threshold, which estimates its size to within about 10%.
_SAMPLES_PER_HOT_KEY = 100
_SPLITS_PER_PARTITION = 8
# Per-row overhead of a broadcast hash table, on top of the row's values.
_ROW_OVERHEAD_BYTES = 32


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold.

    Args:
        row_count: approximate number of rows. If given, the uncompressed size must fit too.
            Spark's estimate is based on compressed files and does not grow when rows are exploded.
    """
    size = _estimated_bytes(df)
    if row_count is not None:
        size = max(
            size, row_count * (df._jdf.schema().defaultSize() + _ROW_OVERHEAD_BYTES)
        )
    return size <= broadcast_threshold(df.sparkSession)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input small enough to be read by one task, ahead of expensive per-row work."""
    spark = df.sparkSession
    if _estimated_bytes(df) > spark._jconf.filesMaxPartitionBytes():
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The keys that each have more rows than an average shuffle partition.

    Attributes:
        matches: predicate that is true for rows with a hot key, in any DataFrame.
        key_pieces: number of salt buckets for a row's key; 1 if the key is not hot.
        rows: estimated row count across all hot keys.
        pieces: total number of salt buckets across all hot keys.
    """

    matches: Column
    key_pieces: Column
    rows: int
    pieces: int

    def salt(self, df: DataFrame) -> Column:
        """Return a salt for each row of ``df``: a hash bucket for hot keys, 0 otherwise.

        The salt is deterministic, so a task retried after executor loss sends every row to the
        same partition.
        """
        return F.pmod(F.xxhash64(*_row_identity_columns(df)), self.key_pieces).cast(
            "int"
        )

    def every_salt(self) -> Column:
        """Explode each row into one copy per value that :meth:`salt` can assign to its key."""
        return F.explode(F.sequence(F.lit(0), self.key_pieces - 1))


def _row_identity_columns(df: DataFrame) -> list[Column | str]:
    """Return columns to tell duplicates apart: file and row index, else partition id and values."""
    # After distinct(), a row keeps the metadata of the first duplicate, which can change on retry.
    if "Deduplicate" not in df._jdf.queryExecution().analyzed().toString():
        with suppress(AnalysisException):
            metadata = df.metadataColumn("_metadata")
            if "row_index" in df.select(metadata).schema[0].dataType.names:
                return [metadata["file_name"], metadata["row_index"]]
    return [F.spark_partition_id(), *df.columns]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Sample ``df`` for hot keys, including null keys. Return None if no key is worth splitting.

    The number of keys larger than an average partition cannot exceed the shuffle partition count,
    which bounds what is collected to the driver. Keys with fewer rows than
    ``spark.smeltery.hotKeyRows`` are never split.
    """
    if fits_broadcast(df):
        return None
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    sample_rate = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)

    # Cast so that both sides of a join hash the same, even if their key types differ in width.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    top_counts = (
        df.select(key_hash.alias("key_hash"))
        .sample(fraction=sample_rate, seed=0)
        .rollup("key_hash")
        .count()
        .orderBy(F.desc("count"), "key_hash")
        .take(num_partitions + 1)
    )
    sizes = {row["key_hash"]: row["count"] / sample_rate for row in top_counts}
    partition_size = sizes.pop(None, 0) / num_partitions
    hot_sizes = {
        key: size
        for key, size in sizes.items()
        if size >= max(min_rows, partition_size)
    }
    if not hot_sizes:
        return None

    # Round bucket counts up to powers of two, so the keys form a few groups that are cheap to test.
    key_groups: dict[int, list[int]] = {}
    for key, size in hot_sizes.items():
        num_buckets = 2 ** math.ceil(
            math.log2(_SPLITS_PER_PARTITION * size / partition_size)
        )
        key_groups.setdefault(num_buckets, []).append(key)
    cases = (
        F.when(key_hash.isin(group), num_buckets)
        for num_buckets, group in key_groups.items()
    )
    return HotKeys(
        matches=key_hash.isin(list(hot_sizes)),
        key_pieces=F.coalesce(*cases, F.lit(1)),
        rows=math.ceil(sum(hot_sizes.values())),
        pieces=sum(
            num_buckets * len(group) for num_buckets, group in key_groups.items()
        ),
    )
