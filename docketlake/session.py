"""Spark session configuration, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from docketlake.sources.filesystem import Folder

T = TypeVar("T")

# Settings that the jobs require, even in an externally created session.
REQUIRED_SETTINGS = {
    # Few joins use hints. Adaptive query execution broadcasts a side that is small at runtime, and
    # otherwise splits skewed partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shared_folder_lock = threading.Lock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("docketlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**STARTUP_SETTINGS, **REQUIRED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def settings_in_force(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder, accessible to all executors, for checkpoints and intermediate tables.

    On a cluster, set it with ``spark.checkpoint.dir``. In local mode only, an unset checkpoint
    directory falls back to a temporary folder, which is removed when the process exits.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="docketlake-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{_scratch_scope.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch paths to a temporary folder that is removed on exit.

    DataFrames materialized inside the context cannot be used after it exits.
    """
    scratch_path = new_scratch_path(spark, "run")
    token = _scratch_scope.set(scratch_path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        Folder(spark, scratch_path).remove()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
