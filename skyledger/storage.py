"""Small-file utilities built on Spark's Hadoop client, so they support any path Spark can write to."""

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

FINISHED_MARKER = "_SUCCESS"

join = posixpath.join


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``, named ``label`` plus a random suffix."""
    return join(parent, f"{label}-{uuid.uuid4().hex[:16]}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, FINISHED_MARKER))


def finished_at(spark: SparkSession, folder: str) -> int | None:
    """Return when the last Spark write to ``folder`` completed, in epoch milliseconds, or None if it did not."""
    filesystem, marker = _resolve(spark, join(folder, FINISHED_MARKER))
    return (
        filesystem.getFileStatus(marker).getModificationTime()
        if filesystem.exists(marker)
        else None
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` if ``target`` exists or the rename fails."""
    filesystem, target_path = _resolve(spark, target)
    if filesystem.exists(target_path) or not filesystem.rename(
        _resolve(spark, source)[1], target_path
    ):
        raise FileExistsError(f"{target} was created by another writer")


def list_names(
    spark: SparkSession, folder: str, *, folders_only: bool = False
) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(
        entry.getPath().getName()
        for entry in entries
        if not folders_only or entry.isDirectory()
    )


def input_file_count(rows: DataFrame) -> int:
    """Return the number of input files of ``rows``."""
    return len(rows._jdf.inputFiles())


def input_files(rows: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``rows``, reusing Spark's file listing and keeping it in the JVM."""
    spark = rows.sparkSession
    jvm = rows.sparkSession._jvm
    uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("uri")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create or overwrite a small JSON file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def commit_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a new JSON file by writing a temporary file and renaming it."""
    temp_path = unique_path(posixpath.dirname(path), "draft")
    write_json(spark, temp_path, content)
    rename(spark, temp_path, path)


class OwnedPaths:
    """Tracks the files and folders a writer created during this run, which are the only ones it may delete."""

    def __init__(self):
        self._paths: set[str] = set()

    def new_folder(self, parent: str, label: str) -> str:
        folder = unique_path(parent, label)
        self._paths.add(folder)
        return folder

    def commit_json(self, spark: SparkSession, path: str, content: Any) -> None:
        commit_json(spark, path, content)
        self._paths.add(path)

    def release(self, spark: SparkSession, path: str) -> None:
        """Delete ``path`` if it was created through this instance; otherwise do nothing."""
        if path in self._paths:
            self._paths.remove(path)
            filesystem, hadoop_path = _resolve(spark, path)
            filesystem.delete(hadoop_path, True)

    def release_all(self, spark: SparkSession) -> None:
        for path in list(self._paths):
            self.release(spark, path)
