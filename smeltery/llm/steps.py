"""Checkpointing for the steps of long jobs, so that executor loss only reruns in-flight tasks."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from smeltery.storage.scratch import materialize, materialized

_STEP_SPARK_CONF = {
    # Otherwise Spark keeps a materialized step's shuffle files until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is buffered twice, both times off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back. Files are kept until the application ends."""
    with _use_step_conf(df.sparkSession):
        return materialize(df)


class ScratchSpace(ExitStack):
    """Context manager that deletes its materialized steps from shared storage on exit."""

    def written(self, df: DataFrame) -> DataFrame:
        with _use_step_conf(df.sparkSession):
            return self.enter_context(materialized(df.sparkSession, df))


@contextmanager
def _use_step_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SPARK_CONF}
    try:
        for key, value in _STEP_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
