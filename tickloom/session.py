"""Spark session creation and helpers for running concurrent jobs on a shared session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. The jobs generate more classes than the default codegen
# cache holds, and run several aggregations per task, each allocating a full memory page up front.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.buffer.pageSize": "4m",
}


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SPARK_CONF | (conf or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, parallelism: int = 10
) -> list:
    """Apply `func` to each item in a thread pool and return the results in input order.

    A single fit or write is a sequence of Spark jobs that leaves executors idle between steps.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
