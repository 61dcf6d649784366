"""Materialize intermediate results on shared storage and estimate sizes to choose execution strategies."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyback.sources.filesystem import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
TASK_BYTES_SETTING = "spark.tallyback.taskInputBytes"

# Rebate lines take 30 to 60 times more space in an aggregation's hash table than in Parquet.
_DEFAULT_TASK_BYTES = 16 << 20
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_task_sizing_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a per-session scratch folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/tallyback-{uuid.uuid4().hex}"
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_create_scratch_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, **options) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "step")
    df.write.options(**options).parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        filesystem, path = hadoop_path(df.sparkSession, _materialized_paths.pop(df))
        filesystem.delete(path, True)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


def _sql_settings(spark: SparkSession):
    """Return the session's JVM ``SQLConf``, which parses sizes such as ``10m`` into bytes."""
    return spark._jsparkSession.sessionState().conf()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, used as the limit on what one task can hold."""
    return _sql_settings(spark).autoBroadcastJoinThreshold()


def get_split_size(spark: SparkSession) -> int:
    """Return the session's maximum file split size in bytes."""
    return _sql_settings(spark).filesMaxPartitionBytes()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the total file size for a plain scan) without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def _task_bytes(spark: SparkSession) -> int:
    return _parse_bytes(
        spark, spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES))
    )


def _parse_bytes(spark: SparkSession, size: str) -> int:
    if size.isdigit():
        return int(size)
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def estimate_shuffle_partitions(scan: DataFrame, weight: int = 1) -> int:
    """Estimate the number of shuffle partitions a table needs, allowing for two hash tables per task.

    Args:
        weight: multiplier for the workload's memory usage per row.
    """
    return math.ceil(
        2 * weight * estimated_bytes(scan) / _task_bytes(scan.sparkSession)
    )


def tune_task_sizes(scan: DataFrame, weight: int = 1) -> None:
    """Scale task count, not task size, with the input. See ``estimate_shuffle_partitions`` for ``weight``.

    The split and advisory partition sizes only decrease, and the shuffle partition count only increases.
    Spark reads these settings when an action runs, so they are not restored. No-op if the input fits one task.
    """
    spark = scan.sparkSession
    max_task_bytes = _task_bytes(scan.sparkSession)
    if estimated_bytes(scan) <= max_task_bytes:
        return
    with _task_sizing_lock:
        if get_split_size(spark) > max_task_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", max_task_bytes)
        if (
            _parse_bytes(spark, spark.conf.get(_ADVISORY_SIZE_SETTING, "64m"))
            > max_task_bytes
        ):
            spark.conf.set(_ADVISORY_SIZE_SETTING, max_task_bytes)
        if int(spark.conf.get(_PARTITIONS_SETTING)) < (
            num_partitions := estimate_shuffle_partitions(scan, weight)
        ):
            spark.conf.set(_PARTITIONS_SETTING, num_partitions)


def repartition_if_small(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    A small table is a single file split, which would leave all cores but one idle. A large table
    already has enough splits and is not shuffled.
    """
    return (
        df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_column
        )
        if is_small(df)
        else df
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently; raise the first failure after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
