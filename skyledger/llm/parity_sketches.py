"""Shingle sets and their parity sketches.

A sketch is an array of cells. Each shingle is XORed into the cell selected by its hash, so shingles common to two sets
cancel out and every other shingle affects one cell. The Hamming distance between two sketches (the number of cells
that differ) is therefore a lower bound on the size of the sets' symmetric difference.

Sketches use two cell widths. 64-bit cells serve as join keys, since narrower cells would collide in any large corpus.
One-bit cells form the compact sketch used to compare candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.texts import (
    GOLDEN,
    TextBatch,
    binary_array,
    list_array,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
    struct_array,
    segment_sums,
)

_BAND_SKETCH = "struct<spare: int, cells: array<long>>"
SKETCH_TYPE = f"set_key binary, size long, own {_BAND_SKETCH}, below {_BAND_SKETCH}"
SET_TYPE = "set_key binary, shingles binary"

_LEAST_CELLS = 64
_CELLS_PER_DIFFERENCE = 1.2
_BAND_RATIO = 1.6


@dataclass(frozen=True)
class Similarity:
    """Two texts match when the Jaccard similarity of their ``words``-word shingle sets is at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be from 50 to 100 percent"
            )

    def allowed_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between two matching sets whose sizes sum to ``total_size``."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def reach(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of ``size`` and any set that matches it."""
        return size * (100 - self.percent) // self.percent

    def band_tops(self) -> np.ndarray:
        """Return each band's maximum set size. Band 0 is the empty set; matching sets are at most one band apart."""
        max_sizes = [
            0,
            int(
                _LEAST_CELLS
                / _CELLS_PER_DIFFERENCE
                * self.percent
                / max(1, 100 - self.percent)
            ),
        ]
        while max_sizes[-1] < 1 << 31:
            max_sizes.append(
                math.ceil(max_sizes[-1] * max(_BAND_RATIO, 100 / self.percent))
            )
        return np.array(max_sizes)


def shingle_sets(texts: TextBatch, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets into them."""
    hashes, word_bounds = texts.word_hashes()
    lengths = np.diff(word_bounds)
    # Zero-pad each text so that one shorter than the shingle size still produces a single shingle.
    starts = word_bounds[:-1] + (shingle_size - 1) * np.arange(len(texts))
    padded = np.zeros(len(hashes) + (shingle_size - 1) * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for pos in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN + padded[pos : pos + len(rolling_hashes)]
        )
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts, counts)])
    bounds = offsets(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], offsets(
        segment_sums(is_first_occurrence, bounds)
    )


def _set_keys(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    key_halves = np.column_stack(
        (segment_sums(shingles, bounds), segment_sums(mix64(shingles), bounds))
    )
    return binary_array(key_halves.ravel(), 2 * np.arange(len(bounds))).cast(
        pa.binary()
    )


def _band_sketches(
    shingles: np.ndarray, bounds: np.ndarray, bands: np.ndarray, similarity: Similarity
) -> pa.Array:
    """Return each set's sketch for its band in ``bands`` as join keys, with the number of surplus keys in ``spare``.

    Matching sets differ in at most ``reach`` cells, so any ``reach + 1`` cells include one they share. Empty cells are
    the least selective join keys and are emitted only when there are too few non-empty cells.
    """
    sizes = np.diff(bounds) * (bands > 0)
    max_sizes = similarity.band_tops()[bands]
    shingles = shingles[concat_ranges(bounds[:-1], sizes)]
    min_keys = (similarity.reach(np.minimum(sizes, max_sizes)) + 1) * (bands > 0)
    widths = np.maximum(
        _LEAST_CELLS, similarity.reach(max_sizes) * _CELLS_PER_DIFFERENCE
    ).astype(np.int64) * (bands > 0)
    cell_bounds = offsets(widths)
    sketch_ids = segment_ids(cell_bounds)

    cells = np.zeros(len(sketch_ids), np.uint64)
    cell_idx = (shingles >> 33).view(np.int64) * np.repeat(widths, sizes) >> 31
    np.bitwise_xor.at(cells, cell_idx + np.repeat(cell_bounds[:-1], sizes), shingles)

    is_filled = cells != 0
    surplus = segment_sums(is_filled, cell_bounds) - min_keys
    cumulative_empty = offsets(~is_filled)
    is_emitted = is_filled | (
        cumulative_empty[1:] - cumulative_empty[cell_bounds][sketch_ids]
        <= -surplus[sketch_ids]
    )
    cell_positions = (
        np.arange(len(sketch_ids)) - cell_bounds[sketch_ids] + (bands[sketch_ids] << 32)
    )
    join_keys = (cells + mix64(cell_positions.view(np.uint64)))[is_emitted].view(
        np.int64
    )
    keys_by_set = list_array(join_keys, offsets(segment_sums(is_emitted, cell_bounds)))
    return struct_array(spare=surplus.clip(0).astype(np.int32), cells=keys_by_set)


def sketch_texts(texts: TextBatch, similarity: Similarity) -> pa.Array:
    """Return a ``SKETCH_TYPE`` struct per text. ``below`` has cells only if the next lower band could hold a match."""
    shingles, bounds = shingle_sets(texts, similarity.words)
    sizes = np.diff(bounds)
    max_sizes = similarity.band_tops()
    bands = np.searchsorted(max_sizes, sizes)
    lower_bands = (bands - 1).clip(0)
    lower_bands[similarity.percent * sizes > 100 * max_sizes[lower_bands]] = 0
    return struct_array(
        set_key=_set_keys(shingles, bounds),
        size=sizes,
        own=_band_sketches(shingles, bounds, bands, similarity),
        below=_band_sketches(shingles, bounds, lower_bands, similarity),
    )


def pack_sets(texts: TextBatch, similarity: Similarity) -> pa.Array:
    """Return a ``SET_TYPE`` struct per text: a 128-bit key shared by identical sets, and the packed shingle set."""
    shingles, bounds = shingle_sets(texts, similarity.words)
    return struct_array(
        set_key=_set_keys(shingles, bounds),
        shingles=binary_array(shingles, bounds).cast(pa.binary()),
    )


class Candidates:
    """A small group of packed sets, prefiltered by their one-bit sketches and then verified on their shingles."""

    def __init__(self, packed_sets: list[bytes], similarity: Similarity):
        self._similarity = similarity
        self._shingles = np.frombuffer(b"".join(packed_sets), np.uint64)
        self._sizes = np.array([len(packed) // 8 for packed in packed_sets])
        self._bounds = offsets(self._sizes)
        words_per_sketch = len(self._shingles) // (16 * len(packed_sets)) + 1
        sketches = np.zeros(len(packed_sets) * words_per_sketch, np.uint64)
        word_idx = segment_ids(self._bounds) * words_per_sketch + (
            (self._shingles >> 32) * words_per_sketch >> 32
        ).view(np.int64)
        np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (self._shingles & 63))
        self._sketches = sketches.reshape(-1, words_per_sketch)

    def hamming(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return Hamming distances from set ``query_idx`` to ``candidates``, a lower bound on symmetric difference."""
        return np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[query_idx]
        ).sum(axis=1)

    def links(
        self, query_idx: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that match set ``query_idx``, and their exact Jaccard similarities."""
        max_difference = self._similarity.allowed_difference(
            self._sizes + self._sizes[query_idx]
        )
        shortlist = candidates[
            self.hamming(query_idx, candidates) <= max_difference[candidates]
        ]
        if not len(shortlist):
            return shortlist, np.zeros(0)
        query_set = self._shingles[
            self._bounds[query_idx] : self._bounds[query_idx + 1]
        ]
        sizes = self._sizes[shortlist]
        candidate_sets = self._shingles[concat_ranges(self._bounds[shortlist], sizes)]
        intersection = segment_sums(
            query_set.take(np.searchsorted(query_set, candidate_sets), mode="clip")
            == candidate_sets,
            offsets(sizes),
        )
        union = len(query_set) + sizes - intersection
        is_match = 100 * intersection >= self._similarity.percent * union
        return shortlist[is_match], (intersection / union)[is_match]
