"""Materialize DataFrames as scratch tables in the shared ``spark.checkpoint.dir`` folder.

A scratch table truncates lineage and survives executor loss. Unlike a checkpoint, it supports
column pruning and gives the optimizer accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import atexit
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from kickstand.storage.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, ManagedFolder] = {}
_lock = threading.Lock()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kickstand-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a uniquely named folder under this Spark application's path on shared storage."""
    parent = posixpath.join(
        _get_shared_folder(spark), f"kickstand-{spark.sparkContext.applicationId}"
    )
    return ManagedFolder(spark, parent, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written within this context on exit.

    Tables written outside a scope persist until Python exits, as a caller may still read them.
    """
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write within this context completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_application_folder(spark: SparkSession) -> str:
    """Return the shared folder for files needed for the lifetime of this Spark application."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = create_scratch_folder(spark, "scratch")
        return _application_folders[app_id].path


@atexit.register
def _remove_application_folders() -> None:
    for folder in _application_folders.values():
        # If the JVM has already shut down, cleanup is left to the cluster's checkpoint retention.
        with suppress(Py4JError, OSError):
            folder.remove()


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back."""
    spark = rows.sparkSession
    path = posixpath.join(
        _scope.get() or get_application_folder(spark), uuid.uuid4().hex
    )
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, options: Mapping[str, str] | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the given aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_exprs), options),
        observation.get,
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized, metrics["n_rows"]
