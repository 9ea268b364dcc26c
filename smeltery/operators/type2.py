"""Type 2 slowly changing dimensions: one row per entity version, with its validity interval."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.keys import all_not_null, version_key
from smeltery.operators.joins import prefilter_by_keys, split_by_bloom_filter
from smeltery.operators.ranking import greatest_per_key
from smeltery.operators.skew import fits_broadcast
from smeltery.operators.timeline import Timeline, min_fold

# Sentinel valid_to for current versions.
OPEN_END = "2099-01-01 12:00:00"

_MAX_LISTED_KEYS = 1_000


class StalePolicy(StrEnum):
    """How to handle an incoming row that is older than its entity's current version."""

    DROP = "drop"
    KEEP = "keep"


@dataclass(frozen=True)
class Type2:
    """Column configuration and maintenance operations for an SCD Type 2 dimension.

    Source rows have the dimension's columns except for the surrogate key, ``is_current``,
    ``valid_from`` and ``valid_to``. A target row with a null ``updated`` is an inferred member: a
    placeholder for an entity that no source had delivered. Any real row supersedes it, however old.

    Attributes:
        natural_key: identifies the entity.
        surrogate_key: identifies a version; derived from the natural key and the version's start.
        updated: the version's update timestamp. Overwritten with the end time when it is closed.
        batch: the batch that inserted or last changed a row; increases over time.
        tie_breakers: columns that rank rows with the same entity, timestamp and batch.
    """

    natural_key: str
    surrogate_key: str
    updated: str
    batch: str
    tie_breakers: tuple[str, ...] = ()

    @property
    def ranking(self) -> tuple[str, ...]:
        """The columns that order an entity's rows from oldest to latest."""
        return (self.updated, self.batch, *self.tie_breakers)

    def key_of_incoming(self) -> Column:
        """Return the surrogate key expression for a source row."""
        return version_key(self.natural_key, self.updated).alias(self.surrogate_key)

    def usable(self, source: DataFrame) -> DataFrame:
        """Filter to the source rows from which a surrogate key can be derived."""
        return source.filter(all_not_null([self.natural_key, self.updated]))

    def changes(
        self,
        target: DataFrame,
        source: DataFrame,
        stale: StalePolicy = StalePolicy.DROP,
    ) -> DataFrame:
        """Compute the change set for one batch, with a ``change_type`` on each row.

        Only each entity's latest row is used. It is ``new`` if the entity has no current version,
        and otherwise ``newer``, ``same`` or ``stale`` relative to the latest current version. The
        current versions that it supersedes are ``closed``. A kept stale row becomes an additional
        current version, or reopens the matching closed version.
        """
        current = self._current(target, source)
        new_versions = self._arrivals(current, source, stale)
        matched = self._with_next(current, new_versions, source)
        closed = matched.filter(self._is_superseded(stale)).withColumns(
            self._closing_values()
        )
        return new_versions.select("change_type", *target.columns).union(
            closed.select(F.lit("closed"), *target.columns)
        )

    def apply(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert a change set on the surrogate key and return the full dimension.

        Materialize ``changes`` first so that its size is known. If its keys can be broadcast, the
        dimension is copied without a shuffle. If a Bloom filter of the keys fits, little more than
        the changed rows is shuffled. Otherwise the current rows are shuffled, along with only the
        keys of the closed rows, which make up most of the dimension.
        """
        key = self.surrogate_key
        # If an incoming version has the same key as a row being closed, it takes precedence.
        updates = changes.select(*target.columns, F.col("is_current").alias("_wins"))

        def dedupe(df: DataFrame) -> DataFrame:
            return greatest_per_key(df, [key], ["_wins"]).drop("_wins")

        keys = changes.select(key)
        if fits_broadcast(keys):
            return dedupe(updates).unionByName(
                target.join(F.broadcast(keys), key, "left_anti")
            )
        if parts := split_by_bloom_filter(target, keys, [key]):
            candidates, unchanged = parts
            false_positives = candidates.join(keys, key, "left_anti")
            return dedupe(updates).unionByName(false_positives).unionByName(unchanged)
        reopened = (
            target.filter("NOT is_current").join(keys, key, "left_semi").select(key)
        )
        reopened_keys = [row[key] for row in reopened.take(_MAX_LISTED_KEYS + 1)]
        is_candidate = F.lit(True)
        if len(reopened_keys) <= _MAX_LISTED_KEYS:
            is_candidate = F.col("is_current") | F.col(key).isin(reopened_keys)
        combined = updates.unionByName(
            target.filter(is_candidate), allowMissingColumns=True
        )
        return dedupe(combined).unionByName(target.filter(~is_candidate))

    def backlog_changes(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Compute the rows to upsert for any number of batches in order, dropping stale rows.

        Applying them is equivalent to applying the :meth:`changes` of each batch in turn, but the
        dimension is rewritten only once. Each entity is first deduplicated to one row per batch,
        which bounds the size of its window partition.
        """
        key = [self.natural_key]
        updated = F.col(self.updated)
        batch_window = Window.partitionBy(*key).orderBy(self.batch)
        current = self._current(target, source)
        high_watermarks = current.groupBy(*key).agg(F.max(updated).alias("_bar"))
        latest = greatest_per_key(self.usable(source), [*key, self.batch], self.ranking)
        accepted = (
            self._open(latest.join(high_watermarks, key, "left"))
            .withColumn("_bar", F.greatest("_bar", F.max(updated).over(batch_window)))
            .filter(updated == F.col("_bar"))
            .withColumns(
                {
                    "_is_first": F.row_number().over(batch_window) == 1,
                    "_next": F.lead(self._as_successor()).over(batch_window),
                }
            )
        )
        matched = self._with_next(current, accepted.filter("_is_first"), source)
        is_superseded = self._is_superseded(StalePolicy.DROP)
        changed = accepted.select(*matched.columns).union(matched.filter(is_superseded))
        updates = changed.withColumns(
            {
                name: F.when(is_superseded, value).otherwise(F.col(name))
                for name, value in self._closing_values().items()
            }
        ).select(*target.columns)
        # If a version appears in several batches, keep its state from the last one.
        return greatest_per_key(
            updates, [self.surrogate_key], [self.batch, "is_current"]
        )

    def versions(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Union target and source versions, dated by ``valid_from``, excluding inferred members."""
        incoming = self.usable(source).withColumnRenamed(self.updated, "valid_from")
        return (
            target.filter(~self._is_placeholder())
            .select(*incoming.columns)
            .unionByName(incoming)
        )

    def history(self, versions: DataFrame) -> DataFrame:
        """Build a contiguous history in which each version ends when its entity's next one starts.

        The result is unaffected by arrival order or duplicates.
        """
        deduplicated = greatest_per_key(
            versions, [self.natural_key, "valid_from"], [self.batch, *self.tie_breakers]
        )
        open_end = F.lit(OPEN_END).cast(versions.schema["valid_from"].dataType)
        return (
            Timeline(versions, [self.natural_key], ["valid_from"])
            .after(deduplicated, _next_start=min_fold("valid_from"))
            .withColumns(
                {
                    self.surrogate_key: version_key(self.natural_key, "valid_from"),
                    self.updated: F.coalesce("_next_start", "valid_from"),
                    "is_current": F.col("_next_start").isNull(),
                    "valid_to": F.coalesce("_next_start", open_end),
                }
            )
            .drop("_next_start")
        )

    def fit(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Rebuild the history in ``target`` with every source version, including late arrivals.

        This is idempotent and independent of batch order. Inferred members are retained because
        facts may reference them, but are closed once their entity has a real version.
        """
        versions = self.versions(target, source)
        rebuilt = self.history(versions).select(*target.columns)
        inferred_members = target.filter(self._is_placeholder())
        if inferred_members.isEmpty():
            return rebuilt
        earliest_starts = versions.groupBy(self.natural_key).agg(
            F.min("valid_from").alias("_since")
        )
        is_pending = F.col("_since").isNull()
        end = F.when(is_pending, F.col("valid_to")).otherwise(
            F.greatest("valid_from", "_since")
        )
        reconciled = inferred_members.join(
            earliest_starts, self.natural_key, "left"
        ).withColumns({"is_current": F.col("is_current") & is_pending, "valid_to": end})
        return rebuilt.unionByName(reconciled.drop("_since"))

    def _is_placeholder(self) -> Column:
        return F.col(self.updated).isNull()

    def _arrivals(
        self, current: DataFrame, source: DataFrame, stale: StalePolicy
    ) -> DataFrame:
        """Return each entity's latest source row as an open version, using a single shuffle."""
        updated = F.col(self.updated)
        watermark = F.col("_bar")
        stored_times = current.select(self.natural_key, updated.alias("_stored"))
        combined = self.usable(source).unionByName(
            stored_times, allowMissingColumns=True
        )
        latest = greatest_per_key(
            combined, [self.natural_key], self.ranking, _bar=F.max("_stored")
        )
        change_type = (
            F.when(watermark.isNull(), "new")
            .when(updated > watermark, "newer")
            .when(updated == watermark, "same")
            .when(
                updated < watermark,
                "stale" if StalePolicy(stale) is StalePolicy.KEEP else None,
            )
        )
        classified = latest.withColumn("change_type", change_type)
        return self._open(classified.filter("change_type IS NOT NULL"))

    def _current(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the current versions a batch may affect, so a small batch shuffles only those."""
        # Joins add the null check anyway. Making it explicit lets all uses share one shuffle.
        current = target.filter(
            F.col("is_current") & F.col(self.natural_key).isNotNull()
        )
        return prefilter_by_keys(current, source, [self.natural_key])

    def _open(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                self.surrogate_key: self.key_of_incoming(),
                "is_current": F.lit(True),
                "valid_from": F.col(self.updated),
                "valid_to": F.lit(OPEN_END).cast(df.schema[self.updated].dataType),
            }
        )

    def _as_successor(self) -> Column:
        return F.struct(self.surrogate_key, self.updated, self.batch)

    def _with_next(
        self, current: DataFrame, updates: DataFrame, source: DataFrame
    ) -> DataFrame:
        """Inner join current versions to their entity's row in ``updates``, added as ``_next``."""
        successors = updates.select(
            self.natural_key, self._as_successor().alias("_next")
        )
        # Updates are a subset of the source, whose size is a better bound than their own estimate.
        if fits_broadcast(source):
            successors = F.broadcast(successors)
        return current.join(successors, self.natural_key)

    def _is_superseded(self, stale: StalePolicy) -> Column:
        """Return a predicate for current versions superseded by the version in ``_next``."""
        successor = F.col("_next")
        has_new_version = F.col("is_current") & (
            successor[self.surrogate_key] != F.col(self.surrogate_key)
        )
        if StalePolicy(stale) is StalePolicy.KEEP:
            return has_new_version & (
                self._is_placeholder() | (F.col(self.updated) < successor[self.updated])
            )
        return has_new_version

    def _closing_values(self) -> dict[str, Column]:
        """Return the column updates that close a row superseded by the version in ``_next``."""
        successor = F.col("_next")
        closed_at = F.when(~self._is_placeholder(), successor[self.updated])
        return {
            "is_current": F.lit(False),
            # An inferred member that starts after its successor gets an empty validity interval.
            "valid_to": F.coalesce(
                closed_at, F.greatest("valid_from", successor[self.updated])
            ),
            self.updated: closed_at,
            self.batch: successor[self.batch],
        }
