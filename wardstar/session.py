"""Build a Spark session and run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A star schema load compiles several hundred classes, and a stream needs its own in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

CLUSTER_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# In local mode, tables are small but should still be partitioned across all cores.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended configuration, overridden by ``settings``.

    If ``master`` is omitted, spark-submit determines it. Any other configuration set through
    spark-submit takes precedence over the cluster and local defaults.
    """
    options = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("wardstar").config(map=options)
    spark = (builder.master(master) if master else builder).getOrCreate()
    shuffle_settings = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    defaults = (
        LOCAL_SETTINGS | shuffle_settings if is_local(spark) else CLUSTER_SETTINGS
    )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, running all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, so that small tables don't queue behind large ones.

    Results preserve the order of ``items``. The first exception is raised after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Like :func:`map_concurrently`, for jobs that take no arguments."""
    return map_concurrently(spark, lambda job: job(), jobs)
