"""Spark session creation and configuration."""

import contextlib
import math
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_LEAST_TASK_BYTES = 256 << 10
_MOST_TASK_BYTES = 32 << 20

_ONE_MACHINE = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Cap the young generation so it is reused, and leave room for generated classes to avoid full GCs.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:MaxNewSize=768m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    # Recording the Python call site of every column expression makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across micro-batches and loop iterations.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Local files are cheap to open, so even small tables are worth partitioning across cores.
    "spark.sql.files.openCostInBytes": str(512 << 10),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(128 << 10),
    # The local file system already keeps a checksum of every file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # On a local disk, the default manager spawns several processes for each checkpoint file that it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def local_session(
    name: str, cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session using ``cores`` cores (all by default). ``settings`` override the local defaults."""
    cores = cores or os.cpu_count()
    conf = {
        **_ONE_MACHINE,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    return (
        SparkSession.builder.appName(name)
        .master(f"local[{cores}]")
        .config(map=conf)
        .getOrCreate()
    )


def get_or_create_session(name: str) -> SparkSession:
    """Return the active session, or create one from the ``spark-submit`` config, falling back to local mode."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if is_spark_submit or SparkSession.getActiveSession():
        return SparkSession.builder.appName(name).getOrCreate()
    return local_session(name)


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block. A streaming query started inside it keeps them until it stops."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``10MB`` in bytes, or -1 if it is disabled."""
    size = spark.conf.get(key).strip()
    return (
        -1
        if size.startswith("-")
        else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for ``rows``, based on input file sizes. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_task_count(spark: SparkSession, input_bytes: int) -> int:
    """Return a task count of one per core, adjusted to keep the input per task within the size limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, input_bytes // _LEAST_TASK_BYTES
    )
    return max(1, parallelism, math.ceil(input_bytes / _MOST_TASK_BYTES))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
