"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import contextlib
import functools
import re
import tempfile
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skyledger import storage
from skyledger.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback for local sessions with no checkpoint directory. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)


@functools.cache
def _get_app_scratch_paths(application_id: str) -> storage.OwnedPaths:
    return storage.OwnedPaths()


def _get_scratch_paths(spark: SparkSession) -> storage.OwnedPaths:
    return _get_app_scratch_paths(spark.sparkContext.applicationId)


def scratch_root(spark: SparkSession) -> str:
    """This application's folder inside the one that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = _local_temp_dir().name
    return storage.join(shared_dir, f"skyledger-{sc.applicationId}")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new scratch directory in shared storage."""
    return _get_scratch_paths(spark).new_folder(scratch_root(spark), label)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directories, invalidating any DataFrames that read from them."""
    _get_scratch_paths(spark).release_all(spark)


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an observation that collects the aggregate ``metrics`` during the first action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new directory at ``path`` and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch and read them back, truncating lineage and giving the planner size statistics."""
    return _write_and_read(rows, scratch_folder(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return the aggregate ``metrics``, collected in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df, label), observation.get


@contextlib.contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and delete the files on exit."""
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    try:
        yield _write_and_read(rows, path)
    finally:
        _get_scratch_paths(spark).release(spark, path)


@contextlib.contextmanager
def cached(rows: DataFrame, *, eager: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    With ``eager``, the cache is populated immediately, which gives the planner size statistics.
    """
    try:
        rows.persist()
        if eager:
            force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()


def eager_shuffle_cleanup(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row by writing to the ``noop`` sink."""
    rows.write.format("noop").mode("append").save()


class IterationCheckpoint:
    """Checkpointed state of an iterative job. Only the latest checkpoint is retained."""

    rows: DataFrame

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def advance(self, rows: DataFrame, /, **metrics: Column) -> dict[str, Any]:
        """Checkpoint ``rows``, which may derive from ``self.rows``, as the new state and return its ``metrics``."""
        spark = rows.sparkSession
        observed_df, observation = observe(rows, **metrics) if metrics else (rows, None)
        previous_path, self._folder = self._folder, scratch_folder(spark, self._label)
        self.rows = _write_and_read(observed_df, self._folder)
        if previous_path:
            _get_scratch_paths(spark).release(spark, previous_path)
        return observation.get if metrics else {}
