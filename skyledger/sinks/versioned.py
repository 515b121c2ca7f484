"""Merge-on-read upserts on plain Parquet, for tables updated by a stream or by incremental deliveries.

Parquet has no MERGE, and rewriting a whole table for each micro-batch does not scale. Instead, each write adds a
directory with only the changed rows, followed by a small commit file listing the table's active directories. Readers
load the latest commit and keep the latest row per key. They therefore never see a partial write, and an interrupted
writer resumes from its last commit. Concurrent writers are not supported.
"""

import collections
import math
import posixpath
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import storage

# A micro-batch ID or a delivery name.
WriteId = int | str

# Tiered compaction: this many directories of one generation are merged into one of the next, so that read and
# write amplification both grow logarithmically with the number of writes.
FOLDERS_PER_GENERATION = 8
# Append-only tables have no superseded rows to drop. Compaction only merges small files, so it stops here.
LAST_GENERATION_OF_A_LOG = 3

_VERSION = "_version"


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    keys: list[str] = field(default_factory=list)
    schema: dict | None = None
    generations: dict[str, int] = field(default_factory=dict)
    last_batch: int = -1
    deliveries: list[str] = field(default_factory=list)


class VersionedTable:
    """A table snapshot as of the latest commit at construction, plus any writes made through this instance.

    Files that this instance wrote and later superseded are deleted after ``retention_seconds``, which gives active
    readers time to finish. Files from previous runs are never deleted; ``unused_folders`` lists them.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, retention_seconds: float = 3600
    ):
        self._spark = spark
        self._path = path
        self._retention_seconds = retention_seconds
        self._owned = storage.OwnedPaths()
        self._superseded: collections.deque[tuple[float, str]] = collections.deque()
        names = storage.list_names(spark, storage.join(path, "_commits"))
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._head = (
            _Commit(**storage.read_json(spark, self._commit_path(max(versions))))
            if versions
            else _Commit()
        )

    @property
    def version(self) -> int:
        return self._head.version

    def exists(self) -> bool:
        return self.version > 0

    def deliveries(self) -> list[str]:
        """Return the names of the committed deliveries, in commit order."""
        return list(self._head.deliveries)

    def holds(self, write_id: WriteId) -> bool:
        """Return whether a micro-batch or delivery has already been committed."""
        if isinstance(write_id, str):
            return write_id in self._head.deliveries
        if write_id < self._head.last_batch:
            raise RuntimeError(
                f"{self._path} is at batch {self._head.last_batch} but its stream is at batch {write_id}: "
                "the table belongs to another checkpoint"
            )
        return write_id == self._head.last_batch

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys present in ``among``.

        Like any filter on key columns, this is pushed down to the scan, so a small lookup avoids a large shuffle.
        """
        rows = self.read_with_superseded()
        if among is not None:
            rows = rows.join(among, self._head.keys, "left_semi")
        return (
            _newest(rows, self._head.keys) if len(self._head.generations) > 1 else rows
        ).drop(_VERSION)

    def read_with_superseded(self, since: int = 0) -> DataFrame:
        """Return the rows written after version ``since``, without deduplicating by key."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been committed to {self._path}")
        return self._scan(list(self._head.generations)).filter(F.col(_VERSION) > since)

    def upsert(self, rows: DataFrame, keys: Sequence[str], write_id: WriteId) -> None:
        """Upsert ``rows``, which must be unique on ``keys``. No-op if ``write_id`` is already committed."""
        if self.holds(write_id):
            return
        retained, to_merge, generation = list(self._head.generations.items()), [], 0
        threshold = FOLDERS_PER_GENERATION - 1
        max_generation = math.inf if keys else LAST_GENERATION_OF_A_LOG
        while (
            generation < max_generation
            and [gen for _, gen in retained[-threshold:]] == [generation] * threshold
        ):
            to_merge += [folder for folder, _ in retained[-threshold:]]
            retained, generation = retained[:-threshold], generation + 1
        self._write(
            rows,
            keys,
            write_id,
            kept=dict(retained),
            merged=to_merge,
            generation=generation,
        )

    def append(self, rows: DataFrame, write_id: WriteId) -> None:
        """Append ``rows`` to a table without keys. No-op if ``write_id`` is already committed."""
        self.upsert(rows, (), write_id)

    def replace(self, rows: DataFrame, write_id: WriteId) -> None:
        """Overwrite the table with ``rows``. No-op if ``write_id`` is already committed."""
        if not self.holds(write_id):
            self._write(rows, (), write_id, kept={}, merged=[], generation=0)

    def compact(self) -> None:
        """Compact the table into a single directory with one row per key, so that reads need no shuffle."""
        if len(self._head.generations) > 1:
            generation = max(self._head.generations.values()) + 1
            self._write(
                self.read(),
                self._head.keys,
                None,
                kept={},
                merged=[],
                generation=generation,
            )

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current commit: superseded data and incomplete writes."""
        names = storage.list_names(self._spark, self._path)
        unused = [
            name
            for name in names
            if name.startswith("rows-") and name not in self._head.generations
        ]
        return [storage.join(self._path, name) for name in unused]

    def _commit_path(self, version: int) -> str:
        return storage.join(self._path, "_commits", f"{version:010d}.json")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        paths = [storage.join(self._path, folder) for folder in folders]
        return self._spark.read.schema(StructType.fromJson(self._head.schema)).parquet(
            *paths
        )

    def _write(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        write_id: WriteId | None,
        *,
        kept: dict[str, int],
        merged: list[str],
        generation: int,
    ) -> None:
        version = self._head.version + 1
        rows = rows.withColumn(_VERSION, F.lit(version).cast("bigint"))
        if merged:
            rows = _newest(self._scan(merged).unionByName(rows), keys)
        folder = self._owned.new_folder(self._path, f"rows-{version:010d}")
        (rows.sortWithinPartitions(*keys) if keys else rows).write.parquet(folder)
        self._commit(
            _Commit(
                version=version,
                keys=list(keys),
                schema=rows.schema.jsonValue(),
                generations={**kept, posixpath.basename(folder): generation},
                last_batch=(
                    write_id if isinstance(write_id, int) else self._head.last_batch
                ),
                deliveries=(
                    [*self._head.deliveries, write_id]
                    if isinstance(write_id, str)
                    else self._head.deliveries
                ),
            )
        )

    def _commit(self, head: _Commit) -> None:
        self._owned.commit_json(
            self._spark, self._commit_path(head.version), asdict(head)
        )
        previous, self._head = self._head, head
        now = time.monotonic()
        self._superseded.append((now, self._commit_path(previous.version)))
        for folder in previous.generations.keys() - head.generations.keys():
            self._superseded.append((now, storage.join(self._path, folder)))
        while (
            self._superseded and now - self._superseded[0][0] >= self._retention_seconds
        ):
            self._owned.release(self._spark, self._superseded.popleft()[1])


def job_table(spark: SparkSession, output: str, name: str = "table") -> VersionedTable:
    """Open the versioned table ``name`` under a job's ``output`` directory."""
    return VersionedTable(spark, storage.join(output, name))


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Each key has at most one row per directory, so there is no key skew."""
    if not keys:
        return rows
    latest_version = F.max(_VERSION).over(Window.partitionBy(*keys))
    return (
        rows.withColumn("_newest", latest_version)
        .filter(F.col(_VERSION) == F.col("_newest"))
        .drop("_newest")
    )
