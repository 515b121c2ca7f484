"""Corpus-wide ``word_contexts`` counts, in a distributed table that scales with the corpus and is never broadcast.

The table is range-partitioned by key into stripes, and the documents that query it are partitioned into shards, both of
bounded size. Each shard sends each stripe a lookup request with the distinct keys it needs, and the responses are
joined back to its texts, so even the most frequent context is shuffled only once per shard. Keys, counts and responses
are shuffled as compressed arrays.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.bit_predictors import Rows, iter_byte_blocks
from skyledger.llm.texts import offsets
from skyledger.llm.word_contexts import (
    HASH_BITS,
    Tally,
    Vocabulary,
    truncate_keys,
    run_starts,
)
from skyledger.scratch import materialize, materialized

SHARD_BYTES = 12 << 20
STRIPE_CONTEXTS = 1 << 19

_KEYS_AT_ONCE = 1 << 20
# Size of the k-minimum-values (KMV) sketch used to estimate the number of distinct contexts.
_LOWEST_HASHES = 256

_COUNTS = "stripe int, keys binary, counts binary"

Item = TypeVar("Item")
Reader = Callable[[pa.Array], Iterator[tuple[Rows, np.ndarray]]]


def choose_partition_count(spark: SparkSession, amount: float, per_piece: int) -> int:
    """Return enough partitions for ``amount`` at ``per_piece`` each, and at least ``spark.sql.shuffle.partitions``."""
    return max(
        math.ceil(amount / per_piece),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _batch_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], size: int
) -> Iterator[list[Item]]:
    """Yield ``items`` in batches, flushing each batch once its total size reaches ``size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_of(item)) >= size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _pack(values: np.ndarray) -> bytes:
    """Split 64-bit ``values`` into byte planes (byte stream split encoding) and compress them with zstd."""
    planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(8, -1), axis=1)
        .view(np.uint64)
        .ravel()
    )


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed))


def unpack_tally(row: dict) -> Tally:
    """Decode a row of packed keys and counts into a ``Tally``."""
    return Tally(_unpack_keys(row["keys"]), _unpack(row["counts"]).view(np.int64))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _count_text_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for blocks in _batch_by_size(
        (data for batch in batches for data in iter_byte_blocks(batch["text"])),
        len,
        SHARD_BYTES,
    ):
        keys, counts = Vocabulary(blocks).tally()
        min_hashes = np.unique(keys[: 256 * _LOWEST_HASHES] >> 8)[:_LOWEST_HASHES].view(
            np.int64
        )
        yield pa.record_batch(
            {
                "keys": [_pack_keys(keys)],
                "counts": [_pack(counts)],
                "lowest": [min_hashes],
            }
        )


def _estimate_distinct_contexts(partial_counts: DataFrame) -> int:
    """Estimate the number of distinct contexts with a KMV sketch. The result is independent of partitioning."""
    sketch = (
        partial_counts.select(F.explode("lowest").alias("hash"))
        .distinct()
        .orderBy("hash")
        .take(_LOWEST_HASHES)
    )
    return (
        len(sketch)
        if len(sketch) < _LOWEST_HASHES
        else (len(sketch) - 1 << HASH_BITS) // sketch[-1].hash
    )


def _sum_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for stripe, rows in itertools.groupby(_rows(batches), lambda row: row["stripe"]):
        total = Tally()
        for tally_batch in _batch_by_size(
            map(unpack_tally, rows), lambda tally: len(tally.keys), _KEYS_AT_ONCE
        ):
            total = Tally.of(*map(np.concatenate, zip(total, *tally_batch)))
        packed = {"keys": [_pack_keys(total.keys)], "counts": [_pack(total.counts)]}
        yield pa.record_batch({"stripe": np.int32([stripe]), **packed})


def _lookup_log_odds(
    batches: Iterator[pa.RecordBatch], leave_out: int
) -> Iterator[pa.RecordBatch]:
    """Look up the log odds for the requests to one stripe. The stripe's counts row, if any, must come first."""
    tally = Tally()
    for is_counts_row, rows in itertools.groupby(
        _rows(batches), lambda row: row["shard"] is None
    ):
        if is_counts_row:
            (tally,) = map(unpack_tally, rows)
            continue
        requests = (
            (row["shard"], row["stripe"], _unpack_keys(row["keys"])) for row in rows
        )
        for request_batch in _batch_by_size(
            requests, lambda request: len(request[-1]), _KEYS_AT_ONCE
        ):
            shards, stripes, keys = zip(*request_batch)
            unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
            responses = np.split(
                tally.log_odds(unique_keys, leave_out)[inverse],
                offsets(list(map(len, keys)))[1:-1],
            )
            yield pa.record_batch(
                {
                    "shard": np.int32(shards),
                    "stripe": np.int32(stripes),
                    "log_odds": list(map(_pack, responses)),
                }
            )


class Striping(NamedTuple):
    """Partitioning scheme that splits ``2 ** slot_bits`` hash slots evenly into ``stripes`` ranges."""

    slot_bits: int
    stripes: int

    def _cut(self, keys: np.ndarray, **columns: np.ndarray) -> dict:
        """Split ``keys`` and ``columns`` into one packed row per non-empty stripe. Keys must be sorted by slot."""
        stripes = (keys >> 8) // ((1 << self.slot_bits) // self.stripes + 1)
        starts = run_starts(stripes)
        packed = {
            name: list(map(_pack, np.split(values, starts[1:])))
            for name, values in columns.items()
        }
        packed_keys = list(map(_pack_keys, np.split(keys, starts[1:])))
        return {
            "stripe": stripes[starts].astype(np.int32),
            "keys": packed_keys,
            **packed,
        }

    def deal_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for keys, counts in map(unpack_tally, _rows(batches)):
            yield pa.record_batch(
                self._cut(truncate_keys(keys, self.slot_bits), counts=counts)
            )

    def questions(self, shard: pa.Table) -> pa.Table:
        requests = self._cut(
            Vocabulary(
                iter_byte_blocks(shard["text"].combine_chunks()), self.slot_bits
            ).keys()
        )
        return pa.table(
            {"shard": pa.repeat(shard["shard"][0], len(requests["stripe"])), **requests}
        )


class Lexicon(NamedTuple):
    """A counts ``table`` with one row per non-empty stripe, and its partitioning scheme."""

    table: DataFrame
    striping: Striping

    def consult(
        self,
        docs: DataFrame,
        n_shards: int,
        func: Callable[[pa.Table, Reader], pa.Table],
        schema: StructType | str,
        *,
        leave_out: int = 0,
    ) -> DataFrame:
        """Apply ``func`` to ``docs`` grouped by ``shard``, an integer below ``n_shards``.

        The caller must keep shards small. ``func`` also receives a reader, which takes all of the shard's texts in any
        order and yields them aligned with their log odds, computed with ``leave_out`` subtracted from each key's count.
        """
        striping = self.striping
        sharded = docs.repartitionById(n_shards, "shard").groupBy("shard")

        def process_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
            log_odds = np.concatenate(
                list(map(_unpack, responses.sort_by("stripe")["log_odds"].to_pylist()))
            )
            return func(
                shard,
                lambda texts: Vocabulary(
                    iter_byte_blocks(texts), striping.slot_bits
                ).laid_out(log_odds),
            )

        responses = (
            sharded.applyInArrow(
                lambda shard: striping.questions(shard),
                "shard int, stripe int, keys binary",
            )
            .unionByName(self.table, allowMissingColumns=True)
            .repartitionById(striping.stripes, "stripe")
            .sortWithinPartitions(F.asc_nulls_first("shard"))
            .mapInArrow(
                functools.partial(_lookup_log_odds, leave_out=leave_out),
                "shard int, stripe int, log_odds binary",
            )
            .repartitionById(n_shards, "shard")
        )
        return sharded.cogroup(responses.groupBy("shard")).applyInArrow(
            process_shard, schema
        )


def train_lexicon(docs: DataFrame, *, spare_bits: int = 8) -> Lexicon:
    """Count the keys in every ``text``, including duplicate rows. A null or blank text contributes only its end byte.

    The number of hash slots scales with the number of distinct contexts, keeping the collision rate at about one in
    ``2 ** spare_bits`` regardless of corpus size.
    """
    key_counts = docs.select("text").mapInArrow(
        _count_text_keys, "keys binary, counts binary, lowest array<long>"
    )
    with materialized(key_counts, "word-tallies") as partial_counts:
        n_contexts = _estimate_distinct_contexts(partial_counts)
        slot_bits = min(max(n_contexts, 1).bit_length() + spare_bits, HASH_BITS)
        striping = Striping(
            slot_bits,
            choose_partition_count(docs.sparkSession, n_contexts, STRIPE_CONTEXTS),
        )
        stripe_counts = partial_counts.drop("lowest").mapInArrow(
            striping.deal_counts, _COUNTS
        )
        totals = stripe_counts.repartitionById(striping.stripes, "stripe").mapInArrow(
            _sum_stripe, _COUNTS
        )
        return Lexicon(materialize(totals, "lexicon"), striping)
