"""Helpers for starting streaming queries and writing their output exactly once.

On restart, Spark replays the last uncommitted micro-batch. Every write is idempotent: it writes the
batch's own partition, upserts whole rows, or recomputes totals from those. No result depends on
processing time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smeltery.sources.schemas import Columns, conform_to_schema, to_ddl
from smeltery.storage.folders import WorkFolder
from smeltery.storage.tables import TableSpec, quote_identifier, quote_literal
from smeltery.storage.warehouse import Warehouse

# These jobs accept arbitrarily late data, so their state is unbounded and must be kept on disk.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a read before every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. It resumes from its checkpoint in the warehouse."""

    warehouse: Warehouse
    name: str
    writer: DataStreamWriter

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query with the given ``DataStreamWriter.trigger`` arguments.

        Uses the RocksDB state store unless the session configures another provider.
        """
        checkpoint = self.warehouse.folder / "_checkpoints" / self.name
        writer = self.writer.option("checkpointLocation", checkpoint.uri).trigger(
            **trigger_options
        )
        conf = self.warehouse.spark.conf
        unset_keys = [key for key in _ROCKSDB_SETTINGS if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _ROCKSDB_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamJob:
    """Build an update-mode job that calls ``process_batch`` with each micro-batch and its ID.

    After each batch, superseded table versions past the warehouse's retention period are expired.
    """

    def process_and_expire(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        warehouse.expire()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_and_expire)
    return StreamJob(warehouse, name, writer)


def append_within_partitions(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch by renaming one staged subfolder into each affected partition."""
    table_folder = warehouse.folder / spec.name
    with WorkFolder(warehouse.spark, table_folder.uri, "_draft") as staging:
        conform_to_schema(df, spec.columns).write.parquet(
            staging.uri, partitionBy=spec.partition_by
        )
        for partition in (name for name in staging.names() if "=" in name):
            target = (
                table_folder / partition
            ).make() / f"batch_id={_format_batch_id(batch_id)}"
            if not target.exists():
                (staging / partition).move_to(target)


def read_appended(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Register the output of :func:`append_within_partitions` as a catalog table and read it."""
    name = quote_identifier(warehouse.database, spec.name)
    warehouse.create_database()
    warehouse.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(spec.columns)}, batch_id string) USING parquet "
        f"PARTITIONED BY ({quote_identifier(spec.partition_by)}, batch_id) "
        f"LOCATION {quote_literal((warehouse.folder / spec.name).make().uri)}"
    )
    warehouse.spark.catalog.recoverPartitions(name)
    return warehouse.spark.table(name)


def batch_table_spec(name: str, columns: Columns) -> TableSpec:
    """Return the spec for a table with one partition per micro-batch."""
    return TableSpec(name, columns | {"batch_id": "string"}, partition_by="batch_id")


def append_batch(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, batch_id: int
) -> DataFrame:
    """Write ``df`` to its batch partition of a :func:`batch_table_spec` table and read it back."""
    return warehouse.table(spec).replace(
        df.withColumn("batch_id", F.lit(_format_batch_id(batch_id)))
    )


def read_earlier_batches(
    warehouse: Warehouse, spec: TableSpec, batch_id: int
) -> DataFrame:
    """Read the micro-batches before ``batch_id``, excluding any earlier attempt at that batch."""
    return (
        warehouse.table(spec)
        .read()
        .filter(F.col("batch_id") < _format_batch_id(batch_id))
    )


def _format_batch_id(batch_id: int) -> str:
    return f"{batch_id:012d}"
