"""SparkSession setup and helpers for running Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results. A backfill builds the same plans for every run, so it is
# faster to cache generated code, compile it without a per-session class loader, and skip recording
# the Python call site of each column expression.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(web_ui: bool = False) -> SparkSession:
    """Build a tuned session. The deployment sets master, resources, catalog and checkpoint path."""
    settings = RECOMMENDED_SETTINGS | {"spark.ui.enabled": web_ui}
    return SparkSession.builder.appName("smeltery").config(map=settings).getOrCreate()


class BackgroundExecutor(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the calling thread's job group."""

    def __init__(self, spark: SparkSession, threads: int = 1):
        super().__init__(max_workers=threads)
        self._spark = spark

    def start(self, job: Callable[..., T], *args) -> Future[T]:
        return self.submit(inheritable_thread_target(self._spark)(job), *args)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run ``jobs`` concurrently and return their results. Errors are raised after all jobs finish."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with BackgroundExecutor(spark, len(jobs)) as executor:
        futures = [executor.start(job) for job in jobs]
    return [future.result() for future in futures]
