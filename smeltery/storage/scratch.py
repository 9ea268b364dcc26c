"""Intermediate data, stored in the shared checkpoint directory so it survives executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from smeltery.storage.folders import Folder, WorkFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session gets one made for it."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="smeltery-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a scratch folder that is deleted when the application exits."""
    return WorkFolder(spark, get_checkpoint_dir(spark), "smeltery").remove_at_exit()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` and read them back to truncate lineage and get exact size statistics."""
    return _write_and_read(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession), partition_by
    )


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read with ``spark`` and delete the files on context exit."""
    with WorkFolder(spark, get_checkpoint_dir(spark), "smeltery") as folder:
        yield _write_and_read(spark, rows, folder, partition_by)


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: Folder, partition_by: str | None
) -> DataFrame:
    path = (folder / "rows").uri
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
