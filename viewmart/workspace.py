"""Scratch storage that is accessible to all executors and survives executor loss.

Data is stored in the shared directory configured by `spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from viewmart.files import HadoopDirectory

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

Result = TypeVar("Result")

_temporary_tables: WeakKeyDictionary[DataFrame, tuple[HadoopDirectory, str]] = (
    WeakKeyDictionary()
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewmart-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for the tables and checkpoints of a job run."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics.
    """
    spark = rows.sparkSession
    root = HadoopDirectory(spark, get_shared_root(spark))
    name = root.new_temporary("step-")
    rows.write.mode("append").parquet(root.locate(name))
    table = spark.read.schema(rows.schema).parquet(root.locate(name))
    _temporary_tables[table] = root, name
    return table


def release(table: DataFrame) -> None:
    """Delete the files backing a `materialize` result, which must not be read afterwards.

    This is a no-op for any other DataFrame.
    """
    if table in _temporary_tables:
        root, name = _temporary_tables.pop(table)
        root.remove_if_own(name)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL config defaults without overriding values the user has set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame, keep_partitions: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed.

    Small partitions are coalesced by default. Set `keep_partitions` if downstream steps rely on the
    existing partitioning.
    """
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with session_defaults(rows.sparkSession, {conf_key: str(not keep_partitions)}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Run `action` concurrently for each name so small Spark jobs do not leave cores idle."""
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def parallelism(spark: SparkSession) -> int:
    """Return the partition count to use where Spark cannot choose one adaptively."""
    sc = spark.sparkContext
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return sc.defaultParallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), sc.defaultParallelism)


def get_conf_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session config entries whose keys start with `prefix`, with the prefix removed."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
