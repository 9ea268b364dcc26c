"""Merge and upsert by key: return the target with matched rows updated and new rows inserted.

Key comparison is not null-safe, so a row with a null in any key column never matches. Source
columns that are not in the target schema are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null
from smeltery.operators.joins import lookup_join
from smeltery.operators.sets import union_all
from smeltery.operators.skew import find_hot_keys, fits_broadcast
from smeltery.storage.scratch import materialize


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row, making the update ambiguous."""


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` without assuming unique keys on either side.

    Target rows with duplicate keys are all retained. The merge is a single full outer join, except
    that rows that would skew it are handled separately: those with null keys, duplicate source
    keys or hot target keys.

    Raises:
        AmbiguousMergeError: if multiple source rows match the same target row.
    """
    keys, has_key = list(keys), all_not_null(keys)
    source = source.select(*target.columns)
    result_dfs = [target.filter(~has_key), source.filter(~has_key)]
    existing_df = target.filter(has_key)
    incoming_df = source.filter(has_key)

    key_counts = incoming_df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    duplicate_keys = materialize(key_counts.filter("_rows > 1"))
    if not duplicate_keys.isEmpty():
        _raise_if_ambiguous(existing_df, duplicate_keys, keys)
        result_dfs.append(lookup_join(incoming_df, duplicate_keys, keys, "left_semi"))
        incoming_df = lookup_join(incoming_df, duplicate_keys, keys, "left_anti")

    if (hot_keys := find_hot_keys(existing_df, keys)) is not None:
        # Safe to broadcast: there are no more hot keys than shuffle partitions, and each has at
        # most one source row.
        hot_target = existing_df.filter(hot_keys.matches)
        hot_source = incoming_df.filter(hot_keys.matches)
        result_dfs.append(
            _apply_updates(hot_target, F.broadcast(hot_source), keys, "left")
        )
        result_dfs.append(
            hot_source.join(hot_target.select(*keys).distinct(), keys, "left_anti")
        )
        existing_df = existing_df.filter(~hot_keys.matches)
        incoming_df = incoming_df.filter(~hot_keys.matches)
    result_dfs.append(_apply_updates(existing_df, incoming_df, keys, "full"))
    return union_all(df.select(*target.columns) for df in result_dfs)


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` with a single join.

    Unlike :func:`merge_rows`, this assumes unique keys on both sides and does not validate them.
    The target is not shuffled if the source keys are small enough to broadcast.
    """
    source_keys = source.select(*keys)
    has_key = all_not_null(keys)
    if fits_broadcast(source_keys):
        unchanged_df = target.join(F.broadcast(source_keys), list(keys), "left_anti")
    else:
        unmatched_df = target.filter(has_key).join(source_keys, list(keys), "left_anti")
        unchanged_df = unmatched_df.unionByName(target.filter(~has_key))
    return source.select(*target.columns).unionByName(unchanged_df)


def _apply_updates(
    target: DataFrame, source: DataFrame, keys: list[str], how: str
) -> DataFrame:
    value_struct = F.struct(*(name for name in target.columns if name not in keys))
    joined_df = target.select(*keys, value_struct.alias("_old")).join(
        source.select(*keys, value_struct.alias("_new")), keys, how
    )
    return joined_df.select(*keys, F.coalesce("_new", "_old").alias("_now")).select(
        *keys, "_now.*"
    )


def _raise_if_ambiguous(
    target: DataFrame, duplicate_keys: DataFrame, keys: list[str]
) -> None:
    conflict = lookup_join(target.select(*keys), duplicate_keys, keys, "inner").first()
    if conflict is not None:
        key = {name: conflict[name] for name in keys}
        raise AmbiguousMergeError(
            f"{conflict['_rows']} source rows match the target row with {key}"
        )
