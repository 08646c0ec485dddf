"""Spark session setup and helpers for storing intermediate results on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Four concurrent reports generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, every stream start recompiles code and launches new Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression dominates short jobs' runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MIN_CLUSTER_TASKS = 200


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("stakefile")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), or a SQL warehouse subdirectory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        if checkpoint_dir.startswith("file:") and not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when no output path is given."""
    return f"{get_shared_folder(spark)}/stakefile/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that all downstream steps see the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply `defaults` to unset session config keys for the duration of the `with` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for stages AQE cannot size: as configured, or one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    if configured.isdigit():
        return int(configured)
    # An autoscaling cluster may have very few cores at this point, so enforce a minimum.
    return max(
        spark.sparkContext.defaultParallelism,
        1 if _is_local(spark) else _MIN_CLUSTER_TASKS,
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a local relation from a small set of control rows, such as one per report day."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int | None = None
) -> list[Future[T]]:
    """Run independent Spark jobs concurrently and wait for all to finish, even if some fail."""
    with ThreadPoolExecutor(max_workers) as pool:
        return [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]


def gather_results(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order."""
    if len(jobs) == 1:
        return [jobs[0]()]
    return [future.result() for future in run_concurrently(spark, jobs)]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
