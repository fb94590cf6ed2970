"""Scratch storage, lineage truncation and parallelism helpers for jobs that must tolerate executor loss."""

from __future__ import annotations

import functools
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from riverflow.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_RANGE_ROWS = 1_000_000
_MIN_RANGE_ROWS = 50_000

_setup_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It may be left unset only in local mode, which falls back to the system temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@functools.cache
def _scratch_root(spark: SparkSession, parent: str) -> Folder:
    return Folder(spark, parent).temporary_child("riverflow")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder. Its contents are deleted when the application exits."""
    with _setup_lock:
        root = _scratch_root(spark, get_shared_folder(spark))
    return (root / f"{label}-{uuid.uuid4().hex[:12]}").path


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back.

    This truncates lineage and gives the optimizer the table's actual size for choosing a join strategy.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialise`, but also return the aggregate ``metric``, observed during the write."""
    observation = Observation()
    return (
        materialise(df.observe(observation, metric.alias("measure")), label),
        observation.get["measure"],
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint.

    Prefer this to :func:`materialise` for rows with large arrays, because Parquet is read in
    batches of thousands of rows.
    """
    spark = df.sparkSession
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    return df.checkpoint()


def with_concurrent_writers(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Return a new session with the same config, whose tasks write to ``n_partitions`` table partitions concurrently.

    By default, each task sorts all its rows by partition first and spills to disk. ``spark`` is not modified,
    because other jobs may be using it to write.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    # Spark falls back to a sort-based write as soon as this many files are open.
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", n_partitions + 1)
    return session


def target_partition_count(spark: SparkSession) -> int:
    """Return a partition count high enough to use all cores in the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by ``keys`` before a step that is expensive relative to its input size.

    The explicit partition count stops adaptive query execution from coalescing the small partitions.
    """
    return df.repartition(target_partition_count(df.sparkSession), *keys)


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` into balanced partitions of up to roughly ``MAX_RANGE_ROWS`` rows.

    ``df`` is counted and sampled first, so it should be cheap to read.
    """
    n_rows = df.count()
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_RANGE_ROWS
    )
    return df.repartitionByRange(
        max(1, min_partitions, math.ceil(n_rows / MAX_RANGE_ROWS)), *keys
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
