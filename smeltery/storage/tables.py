"""Versioned external Parquet tables whose readers see either old or new rows, never a mix.

New rows are written to a staging folder, where they can be audited. Publishing renames that folder
to the next version of the table or partition and updates its location in the catalog::

    dim_customer/v000007/
    fct_orders/run_tag=2024-01-16-02-04/v000002/

Earlier versions are retained for in-flight queries until they expire.
"""

from __future__ import annotations

import json
import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from threading import Lock
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from smeltery.operators.merge import merge_rows, upsert_rows
from smeltery.sources.schemas import Columns, conform_to_schema, to_ddl
from smeltery.storage.folders import (
    OWNED_VERSIONS,
    Folder,
    PublishConflictError,
    VersionedFolder,
    WorkFolder,
)
from smeltery.storage.scratch import materialized

log = logging.getLogger(__name__)

T = TypeVar("T")

# Version numbers by partition value. An unpartitioned table has the single key None.
Versions = Mapping[str | None, int]

_CLEARED = "_CLEARED"
_LINEAGE_FILE = "_origin.json"
_MAX_ATTEMPTS = 20


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``partition_by`` names a string column; ``keys`` are the merge keys.

    ``compression`` is the Parquet codec for new files and defaults to the session's codec.
    """

    name: str
    columns: Columns
    partition_by: str | None = None
    keys: tuple[str, ...] = ()
    compression: str | None = None

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    @property
    def quarantine(self) -> TableSpec:
        """The spec of the quarantine table, which holds rejected rows and their ``reason``."""
        columns = {"reason": "string"} | dict(self.columns)
        return TableSpec(f"{self.name}_quarantine", columns, self.partition_by)


@dataclass(frozen=True)
class VersionLineage:
    """Lineage metadata for one version of a table shared by all runs.

    Attributes:
        base: the version it was derived from.
        run_tags: the runs merged into the base version, in order.
        withdrawn: a run that had been merged since ``base`` and was rolled back.
    """

    base: int
    run_tags: list[str]
    withdrawn: str | None = None


def quote_identifier(*parts: str) -> str:
    """Quote each part and join them into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def retry_on_conflict(operation: Callable[[], T]) -> T:
    """Run a read-modify-publish operation, retrying on write conflicts up to the attempt limit."""
    for _ in range(_MAX_ATTEMPTS - 1):
        try:
            return operation()
        except PublishConflictError as conflict:
            log.info("starting over: %s", conflict)
    return operation()


class Table(ABC):
    """A catalog table stored in its own folder under ``root``."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, database: str, root: Folder
    ):
        self.spark = spark
        self.spec = spec
        self.name = quote_identifier(database, spec.name)
        self.folder = root / spec.name

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def drop(self) -> None:
        """Drop the table from the catalog but keep its data, so :meth:`define` can restore it."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    @contextmanager
    def draft(self) -> Iterator[StagedWrite]:
        """Open a staged write. Unpublished data is discarded on context exit."""
        with WorkFolder(self.spark, self.folder.uri, "_draft") as folder:
            yield StagedWrite(self, folder / "rows")

    def replace(
        self, rows: DataFrame, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Overwrite ``partitions`` with ``rows`` and return the published rows.

        Defaults to the partitions present in ``rows``, or the whole table if it is unpartitioned.
        A listed partition with no rows is cleared.
        """
        with self.draft() as staged:
            staged.write(rows)
            return staged.publish(partitions)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame | None],
        partitions: list[str] | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to ``partitions``, or the whole table, and publish the result.

        If a concurrent writer publishes first, ``transform`` is retried on that writer's result,
        but no partition is updated twice. If it returns None, nothing is written.

        Returns:
            The published rows.
        """
        published: dict[str | None, int] = {}

        def try_update() -> None:
            base_versions = {
                partition: version - 1 for partition, version in published.items()
            }
            with self.draft() as staged:
                rows = transform(
                    staged.build_on({**self.versions(partitions), **base_versions})
                )
                if rows is not None:
                    staged.write(rows)
                    try:
                        staged.publish(staged.affected - published.keys())
                    finally:
                        published.update(staged.promoted)

        retry_on_conflict(try_update)
        return self.read_versions(published)

    def merge(self, source: DataFrame) -> DataFrame:
        """Merge ``source`` on the table's keys, updating matched rows and inserting the rest.

        Raises:
            AmbiguousMergeError: if two source rows match one target row. The table is unchanged.
        """
        with materialized(
            self.spark, conform_to_schema(source, self.spec.columns)
        ) as snapshot:
            return self.update(
                lambda target: merge_rows(target, snapshot, self.spec.keys)
            )

    def upsert(
        self, source: DataFrame, partitions: list[str] | None = None
    ) -> DataFrame:
        """Upsert ``source``. Cheaper than :meth:`merge`, but keys must be unique on both sides.

        Args:
            partitions: all partitions that contain the source's keys before or after the upsert.
                Other partitions are neither read nor written.
        """
        return self.update(
            lambda target: upsert_rows(target, source, self.spec.keys), partitions
        )

    def superseded(self) -> list[str]:
        """Return the URIs of superseded versions, which can expire once no query reads them."""
        return [
            uri
            for partition in self.versions()
            for uri in self._home(partition).superseded()
        ]

    def expire(self, retention: timedelta) -> None:
        """Delete the versions that this process wrote and replaced at least ``retention`` ago."""
        OWNED_VERSIONS.expire(self.folder, retention)

    def read_versions(self, versions: Versions) -> DataFrame:
        """Read a snapshot of the given versions, unaffected by later publishes."""
        folders = [
            self._home(partition).at(n) for partition, n in versions.items() if n
        ]
        return self._read_files(folders, self.folder)

    def _read_files(self, folders: list[Folder], base_folder: Folder) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.spec.columns))
        if self.spec.partition_by and folders:
            reader = reader.option("basePath", base_folder.uri)
        return reader.parquet(*(folder.uri for folder in folders))

    def _follow(self, partition: str | None) -> None:
        """Point the catalog at the latest version.

        Recheck after each update in case it overwrote a concurrent writer's newer location.
        """
        registered = 0
        while (latest := self._home(partition).latest()) != registered:
            self._point(partition, self._home(partition).at(latest))
            registered = latest

    @abstractmethod
    def define(self) -> None:
        """Create the catalog table if it does not exist and sync it with storage."""

    @abstractmethod
    def versions(self, partitions: Iterable[str] | None = None) -> Versions:
        """Return the latest stored version of each of ``partitions`` (default: all); 0 if none."""

    @abstractmethod
    def _home(self, partition: str | None) -> VersionedFolder:
        """Return the folder that holds a partition's versions."""

    @abstractmethod
    def _split(self, folder: Folder) -> dict[str | None, Folder]:
        """Map each partition value in a write's output to its folder."""

    @abstractmethod
    def _serve(self, versions: Versions) -> None:
        """Register these versions, or newer ones, in the catalog."""

    @abstractmethod
    def _point(self, partition: str | None, folder: Folder) -> None:
        """Set a partition's location in the catalog."""


class UnpartitionedTable(Table):
    """A table that is fully overwritten on each write."""

    def define(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.spec.columns)}) USING parquet "
            f"LOCATION {quote_literal(self._home(None).at(0).make().uri)}"
        )
        self._follow(None)

    def versions(self, partitions: Iterable[str] | None = None) -> Versions:
        return {None: self._home(None).latest()}

    def origin(self, version: int) -> VersionLineage | None:
        """Return a version's lineage, or None if it has expired or was not written by a load."""
        lineage_json = self._home(None).at(version).read_text(_LINEAGE_FILE)
        return VersionLineage(**json.loads(lineage_json)) if lineage_json else None

    def keeps(self, version: int) -> bool:
        """Return whether a version can still be read."""
        return not version or self._home(None).at(version).exists()

    def _home(self, partition: None) -> VersionedFolder:
        return VersionedFolder(self.folder)

    def _split(self, folder: Folder) -> dict[None, Folder]:
        return {None: folder}

    def _serve(self, versions: Versions) -> None:
        self._follow(None)

    def _point(self, partition: None, folder: Folder) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {quote_literal(folder.uri)}"
        )


class PartitionedTable(Table):
    """A table whose partitions are versioned and overwritten independently."""

    def define(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.spec.columns)}) USING parquet "
            f"PARTITIONED BY ({quote_identifier(self.spec.partition_by)}) "
            f"LOCATION {quote_literal(self.folder.make().uri)}"
        )
        self._serve(self.versions())

    def versions(self, partitions: Iterable[str] | None = None) -> Versions:
        selected = self._split(self.folder) if partitions is None else partitions
        return {partition: self._home(partition).latest() for partition in selected}

    def partitions(self) -> list[str]:
        """List the non-empty partitions in ascending order without reading any data."""
        return sorted(self._filled(self.versions()))

    def file_sizes(self) -> dict[str, tuple[int, int]]:
        """Return the data file count and total bytes of each partition's current version."""
        return {
            value: folder.data_size()
            for value, folder in self._filled(self.versions()).items()
        }

    def stored_files(self, partition: str) -> int:
        """Count a partition's data files across current and superseded versions."""
        partition_folder = self._home(partition)
        return sum(
            partition_folder.at(version).data_size()[0]
            for version in partition_folder.versions()
        )

    def _filled(self, versions: Versions) -> dict[str, Folder]:
        folders = {value: self._home(value).at(n) for value, n in versions.items() if n}
        return {
            value: folder
            for value, folder in folders.items()
            if not (folder / _CLEARED).exists()
        }

    def _home(self, partition: str) -> VersionedFolder:
        escaped = re.sub(
            r"[^\w.\x80-\U0010ffff-]", lambda m: f"%{ord(m[0]):02X}", partition
        )
        return VersionedFolder(self.folder / f"{self.spec.partition_by}={escaped}")

    def _split(self, folder: Folder) -> dict[str, Folder]:
        prefix = f"{self.spec.partition_by}="
        names = [name for name in folder.names() if name.startswith(prefix)]
        if f"{prefix}__HIVE_DEFAULT_PARTITION__" in names:
            raise ValueError(
                f"{self.spec.partition_by} of {self.name} must not be null or empty"
            )
        return {unquote(name.removeprefix(prefix)): folder / name for name in names}

    def _serve(self, versions: Versions) -> None:
        non_empty = self._filled(versions)
        if non_empty:
            self._add(non_empty)
        for partition, version in versions.items():
            if version > 1:
                self._follow(partition)

    def _add(self, folders: Mapping[str, Folder]) -> None:
        clauses = (
            f"{self._clause(value)} LOCATION {quote_literal(folder.uri)}"
            for value, folder in folders.items()
        )
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}")

    def _point(self, partition: str, folder: Folder) -> None:
        if (folder / _CLEARED).exists():
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {self._clause(partition)}"
            )
        else:
            self.spark.sql(
                f"ALTER TABLE {self.name} {self._clause(partition)} "
                f"SET LOCATION {quote_literal(folder.uri)}"
            )

    def _clause(self, partition: str) -> str:
        return f"PARTITION ({quote_identifier(self.spec.partition_by)} = {quote_literal(partition)})"


class StagedWrite:
    """A pending write whose rows can be audited but are invisible to readers until published."""

    def __init__(self, table: Table, staging_folder: Folder):
        self._table = table
        self._files = staging_folder
        self._based_on: Versions | None = None
        self._pinning = Lock()
        self._written: dict[str | None, Folder] = {}
        self.promoted: dict[str | None, int] = {}

    @property
    def affected(self) -> set[str | None]:
        """The partitions that were read or written."""
        return {*self._written, *(self._based_on or ())}

    @property
    def partitions(self) -> list[str]:
        """The partitions with staged rows, in ascending order."""
        return sorted(partition for partition in self._written if partition is not None)

    def stored(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Pin and read the base snapshot. Publishing fails if it has since been superseded."""
        with self._pinning:
            if self._based_on is None:
                self._based_on = self._table.versions(partitions)
        return self._table.read_versions(self._based_on)

    def build_on(self, versions: Versions) -> DataFrame:
        """Like :meth:`stored`, but pin the given versions as the base snapshot."""
        self._based_on = versions
        return self.stored()

    def record_runs(self, run_tags: Iterable[str]) -> None:
        """Record the runs merged into the base version, if the table is unpartitioned."""
        if self._based_on and not self._table.spec.partition_by:
            self.record_origin(VersionLineage(self._based_on[None], list(run_tags)))

    def record_origin(self, lineage: VersionLineage) -> None:
        """Store ``lineage`` with the staged rows so that a single rename publishes both."""
        self._files.write_text(_LINEAGE_FILE, json.dumps(asdict(lineage)))

    def write(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema, stage them in one job and read them back."""
        spec = self._table.spec
        conform_to_schema(rows, spec.columns).write.parquet(
            self._files.uri, partitionBy=spec.partition_by, compression=spec.compression
        )
        return self._hold(self._files)

    def write_divided(
        self, rows: DataFrame, condition: Column, other: StagedWrite
    ) -> DataFrame:
        """Like :meth:`write`, but route rows that fail ``condition`` to ``other`` in the same job.

        Both tables must have the same partition column, and ``condition`` must not be null.
        """
        spec = self._table.spec
        columns = {**spec.columns, **other._table.spec.columns, "stays": "boolean"}
        conform_to_schema(rows.withColumn("stays", condition), columns).write.parquet(
            self._files.uri,
            partitionBy=["stays", spec.partition_by],
            compression=spec.compression,
        )
        other._hold((self._files / "stays=false").make())
        return self._hold((self._files / "stays=true").make())

    def _hold(self, folder: Folder) -> DataFrame:
        self._written = self._table._split(folder)
        return self._table._read_files([folder], folder)

    def publish(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Commit the staged data to the table and return the published rows.

        Args:
            partitions: the partitions to overwrite. Defaults to all that were read or written.
                Ignored for an unpartitioned table.

        Raises:
            PublishConflictError: if the base snapshot was superseded. Only a conflict during the
                renames leaves some partitions ``promoted``, and those are visible to readers.
        """
        if partitions is None or not self._table.spec.partition_by:
            partitions = self.affected
        base_versions = dict.fromkeys(sorted(partitions))
        if self._based_on is not None:
            base_versions = {
                partition: self._based_on.get(partition, 0)
                for partition in base_versions
            }
            if self._table.versions(base_versions) != base_versions:
                raise PublishConflictError(
                    f"{self._table.name} changed after it was read"
                )
        try:
            for partition, base_version in base_versions.items():
                folder = self._written.get(partition) or (self._files / "_empty").touch(
                    _CLEARED
                )
                self.promoted[partition] = self._table._home(partition).promote(
                    folder, base_version
                )
        finally:
            self._table._serve(self.promoted)
        return self._table.read_versions(self.promoted)
