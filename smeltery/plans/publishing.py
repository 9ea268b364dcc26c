"""Add audit columns and publish datasets, individually or as a batch."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.plans.suppression import redact_suppressed_names
from smeltery.storage.tables import TableSpec
from smeltery.storage.warehouse import Warehouse

# Runs are tagged with their start time, so that tags sort chronologically.
RUN_TAG_FORMAT = "%Y-%m-%d-%H-%M"


def new_run_tag(start_time: datetime | None = None) -> str:
    """Return the run tag for ``start_time``, which defaults to the current UTC time."""
    return (start_time or datetime.now(UTC)).strftime(RUN_TAG_FORMAT)


def with_run_tag(rows: DataFrame, run_tag: str | None) -> DataFrame:
    """Set ``run_tag`` on all rows. If it is None, keep the existing tags."""
    return rows if run_tag is None else rows.withColumn("run_tag", F.lit(run_tag))


def add_audit_columns(rows: DataFrame, run_tag: str | None = None) -> DataFrame:
    """Add the audit columns: one ``etl_inserted`` timestamp for the whole write, and the run tag."""
    return with_run_tag(rows.withColumn("etl_inserted", F.current_timestamp()), run_tag)


@dataclass(frozen=True)
class Dataset:
    """A DataFrame and its target table.

    Attributes:
        run_tag: the run that all rows belong to. Its partition is overwritten even if ``rows`` is
            empty. None if the rows have their own tags.
        published: whether the rows are already in the table, in which case publishing is a no-op.
    """

    table: TableSpec
    rows: DataFrame
    run_tag: str | None = None
    published: bool = False


def publish(warehouse: Warehouse, dataset: Dataset) -> Dataset:
    """Add audit columns, then upsert the dataset if its table has keys, or overwrite its partitions.

    The names of erased customers are redacted.

    Returns:
        The dataset marked as published, with the rows as they are now stored.
    """
    if dataset.published:
        return dataset
    table = warehouse.table(dataset.table)
    rows = add_audit_columns(
        redact_suppressed_names(warehouse, dataset.rows), dataset.run_tag
    )
    if dataset.table.keys:
        stored_rows = table.merge(rows)
    else:
        stored_rows = table.replace(
            rows, None if dataset.run_tag is None else [dataset.run_tag]
        )
    return replace(dataset, rows=stored_rows, published=True)


class PublishBatch(ExitStack):
    """Stages writes to several tables before publishing any. Unpublished writes are discarded."""

    def __init__(self, warehouse: Warehouse, tables: Sequence[TableSpec]):
        super().__init__()
        self._warehouse = warehouse
        self._drafts = {
            table.name: self.enter_context(warehouse.table(table).draft())
            for table in tables
        }

    @property
    def run_tags(self) -> list[str]:
        """The run tags with at least one staged partition, in ascending order."""
        return sorted(
            {tag for draft in self._drafts.values() for tag in draft.partitions}
        )

    def stored(self, table: TableSpec) -> DataFrame:
        """Read a table. If this batch also writes it, publishing checks for concurrent changes."""
        draft = self._drafts.get(table.name)
        return draft.stored() if draft else self._warehouse.table(table).read()

    def write(
        self, table: TableSpec, rows: DataFrame, run_tag: str | None = None
    ) -> DataFrame:
        """Add audit columns, stage the rows and read them back."""
        return self._drafts[table.name].write(self._prepared(table, rows, run_tag))

    def write_screened(
        self, table: TableSpec, rows: DataFrame, run_tag: str | None
    ) -> DataFrame:
        """Like :meth:`write`, but route rows with a non-null ``reason`` to the quarantine table."""
        draft = self._drafts[table.name]
        quarantine = self._drafts[table.quarantine.name]
        prepared = self._prepared(table, rows, run_tag)
        return draft.write_divided(prepared, F.col("reason").isNull(), quarantine)

    def publish(self, run_tags: Sequence[str]) -> dict[str, DataFrame]:
        """Publish the given runs to each table in order, and return the rows by table name."""
        for draft in self._drafts.values():
            draft.record_runs(run_tags)
        return {name: draft.publish(run_tags) for name, draft in self._drafts.items()}

    def _prepared(
        self, table: TableSpec, rows: DataFrame, run_tag: str | None
    ) -> DataFrame:
        # Names are ingested into run partitions. Unpartitioned tables derive from those, so they
        # need no redaction of their own.
        if table.partition_by:
            rows = redact_suppressed_names(self._warehouse, rows)
        return add_audit_columns(rows, run_tag)
