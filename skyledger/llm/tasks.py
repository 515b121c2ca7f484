"""Helpers for running NumPy code in Spark tasks and distributing models to workers."""

import itertools
import os
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger import storage
from skyledger.llm.texts import TextBatch, blocks


class _CloudpickleWrapper:
    """Unpickles as the wrapped value. Needed because broadcasts use plain pickle, which omits class definitions."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a ``value`` of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return storage.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file through Spark if ``path`` has a URI scheme, otherwise from the local filesystem."""
    if urlparse(path).scheme:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()


def map_text_batches(
    func: Callable[[TextBatch], pa.Array], return_type: str, text_col: Column | str
) -> Column:
    """Apply ``func`` to ``text_col`` as an Arrow UDF, one ``TextBatch`` at a time."""

    @F.arrow_udf(return_type)
    def process_blocks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for _, texts in blocks(values)])

    return process_blocks(text_col)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to the rows of each group. The caller must keep groups small.

    Groups share Arrow batches, which is far cheaper than ``applyInArrow`` when most have two or three rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[offset : offset + 64]
            for batch in batches
            for offset in range(0, len(batch), 64)
        )
        sorted_rows = (row for chunk in slices for row in chunk.to_pylist())
        groups = itertools.groupby(sorted_rows, lambda row: [row[key] for key in keys])
        results = (result for _, group in groups for result in func(list(group)))
        while chunk := list(itertools.islice(results, 10_000)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, from_arrow_schema(schema))
    )


class WorkerCache:
    """A per-worker cache of ``compute`` results, keyed by byte string and limited to roughly ``max_bytes``.

    Entries are stored in two generations. When the newer one fills up, older entries that were not reused are evicted.
    """

    _ENTRY_BYTES = 120

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable], max_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._newer, self._older, self._bytes = {}, {}, 0

    def lookup(self, keys: list[bytes]) -> list:
        """Return the value for each key, computing any cache misses. ``keys`` must be distinct."""
        if 2 * self._bytes > self._max_bytes:
            self._newer, self._older, self._bytes = {}, self._newer, 0
        newer, older = self._newer, self._older
        keys_to_add = list(itertools.filterfalse(newer.__contains__, keys))
        keys_to_compute = list(itertools.filterfalse(older.__contains__, keys_to_add))
        newer.update(zip(keys_to_compute, self._compute(keys_to_compute), strict=True))
        newer.update(
            (key, older[key]) for key in filter(older.__contains__, keys_to_add)
        )
        self._bytes += self._ENTRY_BYTES * len(keys_to_add) + 2 * sum(
            map(len, keys_to_add)
        )
        return list(map(newer.__getitem__, keys))
