"""Definitions, setup and teardown for the five warehouse tables and the BI view."""

from __future__ import annotations

from datetime import timedelta
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.schemas import (
    AUDIT_SCHEMA,
    CUSTOMER_SCHEMA,
    CUSTOMER_VERSION_SCHEMA,
    ORDER_SCHEMA,
    SALES_SCHEMA,
    SURROGATE_KEY_SCHEMA,
)
from smeltery.storage.folders import OWNED_VERSIONS, Folder, VersionedFolder
from smeltery.storage.scratch import create_scratch_folder
from smeltery.storage.tables import (
    PartitionedTable,
    Table,
    TableSpec,
    UnpartitionedTable,
    quote_identifier,
    quote_literal,
)

# The large tables are mostly UUIDs and MD5 keys. Zstandard compresses hex by half; Snappy cannot.
_HEX_CODEC = "zstd"

BRONZE_CUSTOMER = TableSpec(
    "customer", CUSTOMER_SCHEMA | AUDIT_SCHEMA, partition_by="run_tag"
)
BRONZE_ORDERS = TableSpec(
    "orders",
    ORDER_SCHEMA | AUDIT_SCHEMA,
    partition_by="run_tag",
    compression=_HEX_CODEC,
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    CUSTOMER_VERSION_SCHEMA,
    keys=("customer_surrogate_id",),
    compression=_HEX_CODEC,
)
FCT_ORDERS = TableSpec(
    "fct_orders",
    ORDER_SCHEMA | SURROGATE_KEY_SCHEMA | AUDIT_SCHEMA,
    partition_by="run_tag",
    compression=_HEX_CODEC,
)
SALES_MART = TableSpec(
    "sales_mart", SALES_SCHEMA | AUDIT_SCHEMA, partition_by="run_tag"
)

LAYERS = {
    "bronze": (BRONZE_CUSTOMER, BRONZE_ORDERS),
    "silver": (DIM_CUSTOMER, FCT_ORDERS),
    "gold": (SALES_MART,),
}

DEFAULT_RETENTION = timedelta(hours=6)


class Warehouse:
    """Tables stored under ``storage_path`` and registered in ``database``.

    Storage is the source of truth for published data. Catalog entries that are dropped, or lost
    with an in-memory catalog, are restored from storage when the table or view is next used.

    Args:
        retention: how long :meth:`expire` retains a superseded version for in-flight queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage_path: str,
        database: str,
        bi_database: str = "bi",
        retention: timedelta = DEFAULT_RETENTION,
    ):
        self.spark = spark
        self.folder = Folder(spark, storage_path)
        self.database = database
        self.bi_database = bi_database
        self.retention = retention
        self._view = quote_identifier(bi_database, SALES_MART.name)
        self._has_view = False
        self._defined: dict[str, Table] = {}
        self._defining = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, isolated warehouse whose data is deleted when the application exits."""
        database = f"shop_{uuid4().hex}"
        return cls(spark, create_scratch_folder(spark).uri, database, f"{database}_bi")

    def reopened(self) -> Warehouse:
        """Return a new instance of this warehouse with no cached state, as after a restart."""
        databases = self.database, self.bi_database
        return Warehouse(self.spark, self.folder.uri, *databases, self.retention)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, registering it in the catalog on first use."""
        with self._defining:
            if spec.name not in self._defined:
                if not self._defined:
                    self.create_database()
                table = self._handle(spec)
                table.define()
                self._defined[spec.name] = table
            return self._defined[spec.name]

    def layer_tables(self) -> list[Table]:
        """Return the five tables in layer order, from bronze to gold."""
        return [self.table(spec) for specs in LAYERS.values() for spec in specs]

    def create(self) -> Warehouse:
        """Recreate the five catalog tables and then the view, keeping any stored data."""
        for specs in LAYERS.values():
            for spec in specs:
                self._defined.pop(spec.name, self._handle(spec)).drop()
                self.table(spec)
        self.create_view()
        return self

    def create_database(self) -> None:
        """Create the warehouse database if it does not exist."""
        self._create_database(self.database)

    def create_view(self) -> None:
        """Create or replace the BI view, which always selects the latest sales mart partition."""
        mart_name = self.table(SALES_MART).name
        self._create_database(self.bi_database)
        # A scalar subquery with "=" allows partition pruning; "IN" would be planned as a join.
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._view} AS "
            f"SELECT state_id, deliver_date AS delivery_date, num_orders FROM {mart_name} "
            f"WHERE run_tag = (SELECT max(run_tag) FROM {mart_name})"
        )
        self._has_view = True

    def read_view(self) -> DataFrame:
        """Read the BI view, creating it on first use."""
        if not self._has_view:
            self.create_view()
        return self.spark.table(self._view)

    def expire(self) -> None:
        """Delete all table versions this process wrote and replaced that are past retention."""
        OWNED_VERSIONS.expire(self.folder, self.retention)

    def superseded(self) -> list[str]:
        """Return the URIs of the superseded versions of every table in storage."""
        tables = [
            self.folder / name
            for name in self.folder.names()
            if not name.startswith("_")
        ]
        partitions = [
            table / name for table in tables for name in table.names() if "=" in name
        ]
        versioned_folders = map(VersionedFolder, tables + partitions)
        return sorted(
            uri for folder in versioned_folders for uri in folder.superseded()
        )

    def drop(self) -> None:
        """Drop the view, the tables and then the databases, keeping stored data. Idempotent.

        Fails if a database contains objects that do not belong to this warehouse.
        """
        self.spark.sql(f"DROP VIEW IF EXISTS {self._view}")
        for name in self.folder.names():
            self.spark.sql(
                f"DROP TABLE IF EXISTS {quote_identifier(self.database, name)}"
            )
        self._defined.clear()
        self._has_view = False
        for database in (self.bi_database, self.database):
            self.spark.sql(f"DROP DATABASE IF EXISTS {quote_identifier(database)}")

    def _handle(self, spec: TableSpec) -> Table:
        table_cls = PartitionedTable if spec.partition_by else UnpartitionedTable
        return table_cls(self.spark, spec, self.database, self.folder)

    def _create_database(self, name: str) -> None:
        # DROP DATABASE also deletes the database's location, so use a new, empty folder.
        location = self.folder / "_databases" / uuid4().hex
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(location.uri)}"
        )
