"""SparkSession setup for the CLI and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression slows down query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Repetitive text compresses 20x in Parquet, so default-sized splits would be too large for one task.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Listing a table's few dozen partition directories is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, unless overridden by the cluster or the caller."""
    spark = (
        SparkSession.builder.appName("queixario")
        .config(map={**_STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    for key, value in RECOMMENDED_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
