"""Readers for zipped CSV archives, stored as ``<root>/<year>/<name>.zip`` or landed in a ``.parquet`` table.

An archive's data members are those whose name ends in lower-case ``.csv``. Each is UTF-8 CSV (RFC 4180) with its
own header. Ingestion is all-or-nothing per archive: if any part is corrupt, or a member lacks a requested column,
none of its records are returned and its status row gives the reason.
"""

import functools
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger import storage
from skyledger.address import Address
from skyledger.schema import ARCHIVE_HEADERS, FLIGHT_FIELDS
from skyledger.scratch import materialize
from skyledger.session import estimated_bytes, get_conf_bytes, estimate_task_count
from skyledger.sources import unzip
from skyledger.sources.lines import folder_and_name
from skyledger.sources.tables import ARCHIVE_SCHEMA, is_parquet_table

cloudpickle.register_pickle_by_value(unzip)

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class UnpackResult:
    """The records and status rows produced by a single pass over a set of archives."""

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        """Data rows with ``archive_path`` and the requested fields as unquoted strings. Empty values are null."""
        return self.rows.where(F.col("status").isNull()).drop(*unzip.VERDICT.names[1:])

    @property
    def verdicts(self) -> DataFrame:
        """One status row per archive."""
        return self.rows.where(F.col("status").isNotNull()).select(*unzip.VERDICT.names)

    @property
    def skipped(self) -> DataFrame:
        """Rejected archives, with the rejection ``reason`` and ``detail``."""
        return self.verdicts.where(is_rejected()).select(
            "archive_path",
            F.col("status").alias("reason"),
            F.coalesce("error", "missing_headers").alias("detail"),
        )


def is_rejected() -> Column:
    """Return a predicate matching rejected archives. An archive without data members is empty, not rejected."""
    return F.col("status").isin(unzip.UNREADABLE, unzip.MISSING_HEADER)


def content_digest() -> Column:
    """Return an archive's SHA-256 hash, used to detect duplicate deliveries without shuffling their bytes."""
    return F.sha2("zip_bytes", 256)


def _select_archive_columns(files: DataFrame) -> DataFrame:
    return files.select(
        folder_and_name(F.col("_metadata.file_path")).alias("archive_path"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").alias("zip_bytes"),
    )


def _with_empty_files(archives: DataFrame) -> DataFrame:
    """Add rows for zero-length files. Spark lists but does not scan them, which would hide a failed download."""
    paths_df = storage.input_files(archives).select(
        folder_and_name(F.col("uri")).alias("archive_path")
    )
    empty_files_df = paths_df.join(archives, "archive_path", "left_anti").withColumn(
        "zip_bytes", F.lit(b"")
    )
    return archives.unionByName(empty_files_df, allowMissingColumns=True)


def read_archives(
    spark: SparkSession, root: str, years: Sequence[int | str] | None = None
) -> DataFrame:
    """Read ``archive_path``, ``received_at`` and ``zip_bytes`` for each archive, optionally limited to ``years``.

    Years match directory names exactly and do not filter on record dates. Other directories are never opened.
    """
    if is_parquet_table(root):
        archives = spark.read.schema(ARCHIVE_SCHEMA).parquet(root)
        year_filters = [
            F.col("archive_path").startswith(f"{year}/") for year in years or ()
        ]
        return (
            archives.where(functools.reduce(operator.or_, year_filters))
            if year_filters
            else archives
        )
    folders = (
        [str(year) for year in years]
        if years
        else storage.list_names(spark, root, folders_only=True)
    )
    if not folders:
        raise FileNotFoundError(f"{root} has no folders of archives")
    paths = [
        storage.join(root, _GLOB_CHARACTER.sub(r"\\\g<0>", folder))
        for folder in folders
    ]
    return _with_empty_files(
        _select_archive_columns(spark.read.load(paths, format="binaryFile"))
    )


def read_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream new archives with the same schema as ``read_archives``. ``root`` may include ``?maxFilesPerTrigger=n``.

    Files must be complete when they appear under ``root``. Spark skips zero-length files.
    """
    address = Address.parse(root)
    reader = spark.readStream.options(**address.options)
    if is_parquet_table(address.folder):
        return reader.schema(ARCHIVE_SCHEMA).parquet(address.folder)
    return _select_archive_columns(
        reader.load(
            storage.join(address.folder, "*"), "binaryFile", _BINARY_FILE_SCHEMA
        )
    )


def _repartition_if_small(archives: DataFrame) -> DataFrame:
    """Repartition a small input across cores. Large inputs already have enough partitions and are never shuffled."""
    spark = archives.sparkSession
    input_bytes = estimated_bytes(archives)
    cores = spark.sparkContext.defaultParallelism
    is_small = input_bytes < cores * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    if is_small and max(1, storage.input_file_count(archives)) < estimate_task_count(
        spark, input_bytes
    ):
        return archives.repartition(
            estimate_task_count(spark, input_bytes), "archive_path"
        )
    return archives


def unpack_archives(
    archives: DataFrame, fields: Sequence[str], *, numbered: bool = False
) -> DataFrame:
    """Unzip on the executors into records and status rows. Materialize the result and split it with ``UnpackResult``.

    With ``numbered``, the ``record`` column holds each record's zero-based index within its archive.
    """
    headers = {field: ARCHIVE_HEADERS[field] for field in fields}
    return _repartition_if_small(
        archives.select("archive_path", "zip_bytes")
    ).mapInArrow(
        lambda batches: unzip.unpack_batches(batches, headers, numbered),
        from_arrow_schema(unzip.unpacked_schema(headers, numbered)),
    )


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Validate each archive against all nine flight headers and return its status row and content ``digest``."""
    headers = dict(ARCHIVE_HEADERS)
    return (
        _repartition_if_small(archives.select("archive_path", "zip_bytes"))
        .withColumn("digest", content_digest())
        .mapInArrow(
            lambda batches: unzip.inspect_batches(batches, headers),
            from_arrow_schema(unzip.VERDICT).add("digest", "string"),
        )
    )


def read_zipped_csv(
    spark: SparkSession,
    root: str,
    fields: Sequence[str] = FLIGHT_FIELDS,
    *,
    numbered: bool = False,
) -> UnpackResult:
    """Extract ``fields`` from all archives under ``root`` and materialize the result."""
    return UnpackResult(
        materialize(
            unpack_archives(read_archives(spark, root), fields, numbered=numbered),
            "unpacked",
        )
    )


def read_archive_years(
    spark: SparkSession, root: str, fields: Sequence[str], years: Sequence[int | str]
) -> UnpackResult:
    """Extract ``fields`` from the archives in the ``years`` directories and materialize the result."""
    return UnpackResult(
        materialize(
            unpack_archives(read_archives(spark, root, years), fields), "unpacked"
        )
    )
