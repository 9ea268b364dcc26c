"""Skew-tolerant large-to-small joins for data with hot keys, such as a guest account or null."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.bloom import bit_mask, might_contain, word_index, required_words
from smeltery.functions.keys import all_not_null
from smeltery.operators.skew import broadcast_threshold, find_hot_keys, fits_broadcast
from smeltery.operators.timeline import Timeline, max_fold

# Size of one Bloom filter word when stored as a row of a broadcast hash table.
_BYTES_PER_WORD = 32
# Above this load, the Bloom filter's false positive rate exceeds 1/8.
_MAX_KEYS_PER_WORD = 12


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    skewed_like: DataFrame | None = None,
    table_rows: int | None = None,
) -> DataFrame:
    """Perform ``df.join(lookup_df, on, how)``, spreading the hot keys of ``df`` across tasks.

    The lookup table is broadcast if it is within the broadcast threshold. Otherwise both sides are
    shuffled: the hot keys of ``df`` are salted, and only their lookup rows are replicated.

    Args:
        skewed_like: a DataFrame with the same hot keys as ``df``, used for skew detection. Pass it
            when ``df`` is expensive to compute or is streaming.
        table_rows: estimated row count of ``lookup_df``. Pass it when either side is exploded or
            highly compressed, so that neither is broadcast based on its file size.
    """
    if fits_broadcast(lookup_df, table_rows):
        return df.join(F.broadcast(lookup_df), list(on), how)
    if table_rows is not None:
        lookup_df = lookup_df.hint("merge")
    hot_keys = find_hot_keys(df if skewed_like is None else skewed_like, on)
    if hot_keys is None:
        return df.join(lookup_df, list(on), how)
    return (
        df.withColumn("_salt", hot_keys.salt(df))
        .join(lookup_df.withColumn("_salt", hot_keys.every_salt()), [*on, "_salt"], how)
        .drop("_salt")
    )


def with_join_hint(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the estimated ``row_count`` allows it, otherwise a sort-merge hint."""
    return F.broadcast(df) if fits_broadcast(df, row_count) else df.hint("merge")


def prefilter_by_keys(
    df: DataFrame, filter_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``filter_df`` before a shuffle, using a broadcast semi join.

    This is best effort: ``df`` is returned unchanged if it can itself be broadcast or if the keys
    cannot, so callers must not rely on the filter for correctness.
    """
    keys_df = filter_df.select(*on)
    if fits_broadcast(df) or not fits_broadcast(keys_df):
        return df
    return df.join(F.broadcast(keys_df.distinct()), list(on), "left_semi").select(
        *df.columns
    )


def split_by_bloom_filter(
    df: DataFrame, filter_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """Split ``df`` into rows that might match a key in ``filter_df`` and rows that cannot.

    Neither part is shuffled. Only a Bloom filter of the keys is broadcast, which scales to millions
    of keys of any length. Returns None if the filter is too large to broadcast, or if the key types
    differ and would therefore hash differently.
    """
    max_words = broadcast_threshold(df.sparkSession) // _BYTES_PER_WORD
    if max_words < 1 or df.select(*on).dtypes != filter_df.select(*on).dtypes:
        return None
    key_hash = F.xxhash64(*on)
    (key_count,) = filter_df.agg(F.approx_count_distinct(key_hash)).first()
    if key_count > max_words * _MAX_KEYS_PER_WORD:
        return None
    word_col = word_index(key_hash, min(required_words(key_count), max_words)).alias(
        "_word"
    )
    bloom_df = filter_df.groupBy(word_col).agg(
        F.bit_or(bit_mask(key_hash)).alias("_bits")
    )
    probed_df = df.select("*", word_col).join(F.broadcast(bloom_df), "_word", "left")
    might_match = might_contain("_bits", key_hash)
    return (
        probed_df.filter(might_match).select(*df.columns),
        probed_df.filter(~might_match).select(*df.columns),
    )


def prune_lookup_table(
    lookup_df: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most rows of a large ``lookup_df`` that cannot match ``df``, before :func:`lookup_join`.

    Shuffle volume then scales with the batch rather than the lookup table. ``df`` is scanned twice.
    """
    splits = (
        None if fits_broadcast(lookup_df) else split_by_bloom_filter(lookup_df, df, on)
    )
    return splits[0] if splits else lookup_df


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Add a ``version`` struct to each event: its key's latest version with ``since <= at``.

    Ties on start time are broken by the remaining version columns, in order. Events and versions
    are scanned together in time order instead of range joined, so the cost stays linear even when
    a key has many of both.
    """
    if find_hot_keys(events, [key, at]) is None:
        return _as_of_join_by_timeline(events, versions, key, at, since)
    # Events with the same timestamp cannot be partitioned by time, so resolve each distinct
    # (key, timestamp) once and join the result back.
    event_times = events.select(key, at).filter(all_not_null([key, at])).distinct()
    return lookup_join(
        events,
        _as_of_join_by_timeline(event_times, versions, key, at, since),
        [key, at],
    )


def _as_of_join_by_timeline(
    events: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    value_cols = [name for name in versions.columns if name not in (key, since)]
    version_starts = (
        versions.filter(all_not_null([key, since]))
        .groupBy(key, F.col(since).alias(at))
        .agg(F.max(F.struct(since, *value_cols)).alias("_starting"))
    )
    combined_df = events.unionByName(
        version_starts, allowMissingColumns=True
    ).withColumn("_is_event", F.col("_starting").isNull())
    timestamps = events.select(key, at).union(versions.select(key, since))
    return (
        Timeline(
            timestamps.withColumn("_is_event", F.lit(False)), [key], [at, "_is_event"]
        )
        .before(combined_df, version=max_fold("_starting"))
        .filter("_is_event")
        .select(*events.columns, "version")
    )
