"""Bit predictor that uses the current word's prefix, of any length, as its context.

Each byte's key is its context's hash slot followed by the byte's eight bits. Only observed keys are stored. In sorted
order, bytes that share a slot and a bit prefix are contiguous, so a single range sum gives the count for each bit.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from skyledger.llm.bit_predictors import Rows, build_byte_rows, compute_log_odds
from skyledger.llm.texts import (
    GOLDEN,
    binary_array,
    binary_parts,
    span_prefixes,
    is_space,
    mix64,
    offsets,
    concat_ranges,
)

HASH_BITS = 56

# Words hashed per batch, sized to fit in the CPU cache.
_WORDS_PER_BATCH = 4096
# Word bytes assigned their log odds per batch. Batching avoids a full-size temporary copy.
_BYTES_PER_BATCH = 1 << 15


def truncate_keys(keys: np.ndarray, slot_bits: int) -> np.ndarray:
    """Truncate the context hash in each key to its top ``slot_bits`` bits."""
    return keys >> 64 - slot_bits << 8 | keys & 0xFF


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``. Packing them into the low bits and sorting is faster than ``argsort``."""
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    order = (keys >> 8 + dropped_bits << 8 | keys.astype(np.uint8)) << index_bits
    order |= np.arange(len(keys), dtype=np.uint32)
    order.sort()
    order &= (1 << index_bits) - 1
    order = order.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order


class Tally(NamedTuple):
    """Sorted distinct ``keys`` and their ``counts``."""

    keys: np.ndarray = np.zeros(0, np.uint64)
    counts: np.ndarray = np.zeros(0, np.int64)

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "Tally":
        """Sum ``counts`` by key. ``keys`` need not be sorted."""
        order = argsort_keys(keys)
        starts = run_starts(keys := keys.take(order, mode="clip"))
        keys = keys[starts]
        return cls(keys, np.add.reduceat(counts.take(order, mode="clip"), starts))

    def log_odds(self, keys: np.ndarray, leave_out: int = 0) -> np.ndarray:
        """Return each key's eight per-bit log odds packed into a uint64, with its count reduced by ``leave_out``."""
        prefix_sums = offsets(self.counts)
        result = np.zeros((len(keys), 8), np.int8)
        start = self.keys.searchsorted(keys >> 8 << 8)
        end = self.keys.searchsorted(keys | 0xFF, "right")

        # Fast path: most contexts were only ever followed by the queried byte, so all its bits have the same odds.
        single = np.flatnonzero(end - start == 1)
        single = single[self.keys[start[single]] == keys[single]]
        result[single] = compute_log_odds(self.counts[start[single]] - leave_out, 0)[
            :, None
        ]
        end[single] = start[single]

        remaining = np.flatnonzero(start < end)
        keys = keys[remaining]
        low = prefix_sums[start[remaining]]
        high = prefix_sums[end[remaining]]
        for bit in range(8):
            prefix, total = keys >> 7 - bit, high - low
            middle = prefix_sums[self.keys.searchsorted((prefix | 1) << 7 - bit)]
            is_one = prefix & 1 == 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
            result[remaining, bit] = compute_log_odds(
                high - low - leave_out, total - (high - low)
            )
        return result.view(np.uint64).ravel()


def _compute_context_keys(words: pa.Array, slot_bits: int) -> np.ndarray:
    data, bounds = binary_parts(words)
    starts = np.repeat(bounds[:-1], np.diff(bounds))
    byte_hashes = mix64(
        (np.arange(1, len(data) + 1) - starts << 8 | data).view(np.uint64)
    )
    prefix_sums = np.cumsum(byte_hashes) - byte_hashes
    return truncate_keys(prefix_sums - prefix_sums[starts] << 8 | data, slot_bits)


def _encode_short_words(packed_words: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode words that fit entirely in their ``span_prefixes``, returning word IDs and distinct words."""
    word_ids, unique_words = pd.factorize(
        packed_words * GOLDEN, size_hint=len(packed_words) // 8
    )
    unique_words[word_ids] = packed_words
    word_bytes = unique_words.view(np.uint8).reshape(-1, 8)
    lengths = is_space(word_bytes).argmax(axis=1) + 1
    return word_ids, binary_array(
        word_bytes[np.arange(8) < lengths[:, None]], offsets(lengths)
    )


def _dictionary_encode_words(
    byte_blocks: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the ID of every word, the offsets that split those IDs by block, and the distinct words.

    Words of up to eight bytes are compared as integers, which is several times faster than comparing strings.
    """
    short_masks, packed_words, long_words = [], [], []
    for data in byte_blocks:
        bounds = np.flatnonzero(np.insert(is_space(data), 0, True))
        short_masks.append(is_short := np.diff(bounds) <= 8)
        packed_words.append(
            span_prefixes(data, bounds[:-1], bounds[1:]).compress(is_short)
        )
        long_words.append(binary_array(data, bounds).take(np.flatnonzero(~is_short)))
    is_short = np.concatenate(short_masks)
    long_encoded = pa.concat_arrays(long_words).dictionary_encode()
    word_ids = np.empty(len(is_short), np.int32)
    word_ids[np.flatnonzero(is_short)], short_dict = _encode_short_words(
        np.concatenate(packed_words)
    )
    word_ids[np.flatnonzero(~is_short)] = long_encoded.indices.to_numpy() + len(
        short_dict
    )
    return (
        word_ids,
        offsets(list(map(len, short_masks)))[1:-1],
        pa.concat_arrays([short_dict, long_encoded.dictionary]),
    )


class Vocabulary:
    """Distinct words from ``iter_byte_blocks``, so each is hashed and looked up once. The end byte counts as a word."""

    def __init__(self, byte_blocks: Iterable[np.ndarray], slot_bits: int = HASH_BITS):
        self._readings = list(byte_blocks)
        self._numbers, self._cuts, unique_words = _dictionary_encode_words(
            self._readings
        )
        self._bounds = binary_parts(unique_words)[1]
        # Otherwise Arrow retains its hash table's memory on top of what NumPy allocates for the keys.
        pa.default_memory_pool().release_unused()
        batches = (
            unique_words[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(unique_words), _WORDS_PER_BATCH)
        )
        self._keys = np.concatenate(
            [_compute_context_keys(batch, slot_bits) for batch in batches]
        )

    def keys(self) -> np.ndarray:
        """Return the distinct keys in sorted order."""
        sorted_keys = np.sort(self._keys)
        return sorted_keys[run_starts(sorted_keys)]

    def tally(self) -> Tally:
        """Count the occurrences of each key across all byte blocks."""
        return Tally.of(
            self._keys, np.repeat(np.bincount(self._numbers), np.diff(self._bounds))
        )

    def _by_byte(self, values: np.ndarray) -> np.ndarray:
        order = argsort_keys(self._keys)
        key_ranks = np.zeros(len(self._keys), np.int32)
        buffer = self._keys.take(order, mode="clip")
        key_ranks[1:] = buffer[1:] != buffer[:-1]
        if key_ranks.cumsum(out=key_ranks)[-1] + 1 != len(values):
            raise RuntimeError("The documents changed between two reads")
        for i in range(0, len(order), _BYTES_PER_BATCH):
            buffer[order[i : i + _BYTES_PER_BATCH]] = values.take(
                key_ranks[i : i + _BYTES_PER_BATCH]
            )
        return buffer

    def laid_out(self, log_odds: np.ndarray) -> Iterator[tuple[Rows, np.ndarray]]:
        """Yield the ``build_byte_rows`` result for each byte block, given ``log_odds`` aligned with ``keys()``."""
        byte_odds = self._by_byte(log_odds)
        lengths = np.diff(self._bounds)
        for data, ids in zip(self._readings, np.split(self._numbers, self._cuts)):
            yield build_byte_rows(
                data,
                byte_odds.take(
                    concat_ranges(self._bounds.take(ids), lengths.take(ids))
                ),
            )
