"""Helpers for overwriting a previous run's output without losing it on failure."""

import functools
import logging
import posixpath
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from skyledger import storage

log = logging.getLogger(__name__)


@functools.cache
def _get_app_outputs(application_id: str) -> dict[str, int]:
    """Return the mapping of an application's output directories to their write completion times."""
    return {}


def _list_output_files(spark: SparkSession, path: str) -> list[str]:
    """List the entries in ``path``, raising ``FileExistsError`` if any does not look like Spark output."""
    names = storage.list_names(spark, path)
    unexpected = [
        name
        for name in names
        if not name.startswith(("part-", "_", ".spark-staging")) and "=" not in name
    ]
    if unexpected:
        raise FileExistsError(
            f"Will not replace {path}: it holds {unexpected[0]!r}, which is not the output of a job"
        )
    return names


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Replace ``path`` with the output of ``write_fn``, staging the write first if there is existing output.

    Previous output from this application, such as a stream's last snapshot, is then deleted. Output from another run
    is backed up to a sibling directory named ``_replaced-<name>-<id>``.
    """
    path = path.rstrip("/")
    owned_paths = storage.OwnedPaths()
    parent, name = posixpath.split(path)
    completion_times = _get_app_outputs(spark.sparkContext.applicationId)
    if not _list_output_files(spark, path):
        write_fn(path)
    else:
        staging_path = owned_paths.new_folder(parent, f"_draft-{name}")
        try:
            write_fn(staging_path)
            is_own_output = path in completion_times and completion_times[
                path
            ] == storage.finished_at(spark, path)
            make_backup_path = (
                owned_paths.new_folder if is_own_output else storage.unique_path
            )
            storage.rename(spark, path, make_backup_path(parent, f"_replaced-{name}"))
            storage.rename(spark, staging_path, path)
        except BaseException:
            owned_paths.release(spark, staging_path)
            raise
        owned_paths.release_all(spark)
    if (finished_at := storage.finished_at(spark, path)) is not None:
        completion_times[path] = finished_at


def partition_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces only the partitions in ``df``, on commit."""
    _list_output_files(df.sparkSession, path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_summary(spark: SparkSession, output: str, **metrics: Any) -> None:
    """Log a job's key figures and keep them in ``<output>/summary.json``."""
    log.info("%s: %s", output, metrics)
    storage.write_json(spark, storage.join(output, "summary.json"), metrics)
