"""Runtime helpers for shared scratch directories, checkpointing and concurrent jobs."""

from __future__ import annotations

import logging
import tempfile
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillsight.errors import SettingsError
from tillsight.sources.files import HadoopPath

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shared_dir_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint and scratch directory, which must be accessible to all executors.

    The path comes from ``spark.checkpoint.dir``. The setting is optional only in local mode,
    which falls back to a temporary directory that is deleted when the JVM exits.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not is_local_mode(spark):
                raise SettingsError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors share."
                )
            shared_dir = (
                HadoopPath(spark, tempfile.gettempdir())
                .new_scratch_folder("tillsight")
                .path
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    return HadoopPath(spark, get_shared_dir(spark)).new_scratch_folder(prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark delete the shuffle files immediately.

    Shuffle files otherwise fill executor disks until the next garbage collection. A DataFrame
    reads the cleanup setting on creation, so it is enabled only while the DataFrame is created.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df_with_cleanup = rows.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(df_with_cleanup)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def timed(step: str) -> Iterator[None]:
    """Log a step's duration, adding ``step`` and ``seconds`` to the log record."""
    start_time = time.monotonic()
    yield
    seconds = time.monotonic() - start_time
    log.info("%s took %.1f s.", step, seconds, extra={"step": step, "seconds": seconds})


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to make use of idle cores.

    Results are returned in input order. Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
