"""Text batches stored as contiguous byte arrays, with vectorised NumPy helpers for splitting and hashing words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

# Padding masks: entry n sets all but the first n bytes of a uint64 to 0xFF, which never occurs in UTF-8.
_FILLERS = np.array([(1 << 64) - (1 << 8 * n_bytes) for n_bytes in range(9)], np.uint64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``lengths``, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, given the segment ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    non_empty = bounds[:-1] < bounds[1:]
    non_empty_sums = np.add.reduceat(values, bounds[:-1][non_empty])
    totals = np.zeros(len(non_empty), non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the character range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def lower(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in ``data``."""
    return data + between(data, "A", "Z") * np.uint8(32)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a sliding-window view whose element i is the little-endian uint64 at byte offset i."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def span_prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack the first eight bytes of each span into a uint64, padding shorter spans so they cannot collide."""
    return uint64_windows(np.pad(data, (0, 16)))[starts] | _FILLERS.take(
        ends - starts, mode="clip"
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's full contents."""
    bounds = offsets((ends - starts + 7) >> 3)
    span_idx = segment_ids(bounds)
    chunk_idx = np.arange(len(span_idx)) - bounds[span_idx]
    chunks = span_prefixes(data, starts[span_idx] + 8 * chunk_idx, ends[span_idx])
    return segment_sums(
        mix64(chunks + (chunk_idx + 1).view(np.uint64) * GOLDEN), bounds
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``data``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of ``values``. This is the inverse of ``binary_array``."""
    _, offsets_buffer, data_buffer = values.buffers()
    bounds = np.frombuffer(
        offsets_buffer or bytes(8), np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def span_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the bytes of each span. Spans must be sorted and non-overlapping."""
    spans_and_gaps = binary_array(
        data, np.concatenate(([0], np.column_stack((starts, ends)).ravel()))
    )
    return spans_and_gaps.take(np.arange(1, len(spans_and_gaps), 2))


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class TextBatch:
    """UTF-8 texts concatenated into one buffer. Each is newline-terminated so that words cannot span two texts.

    ``data[bounds[i]:bounds[i + 1]]`` is text i with its trailing newline, and ``values[i]`` is the text without it.
    """

    def __init__(self, values: pa.Array):
        self.values = values.cast(pa.large_binary()).fill_null(b"")
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        self.data, self.bounds = binary_parts(
            pc.binary_join_element_wise(self.values, empty, newline)
        )

    def __len__(self) -> int:
        return len(self.values)

    def group(self, starts: np.ndarray) -> np.ndarray:
        """Return the bounds that group the sorted byte offsets ``starts`` by text."""
        return np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word, splitting on ASCII whitespace."""
        return find_runs(~is_space(self.data))

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ASCII-lowercased word, and the bounds that group the hashes by text."""
        starts, ends = self.words()
        return span_hashes(lower(self.data), starts, ends), self.group(starts)


def blocks(values: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
    """Yield ``(row_slice, batch)`` pairs of roughly ``BLOCK_BYTES`` each, without splitting any text."""
    starts = offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    split_points = [
        0,
        *(np.flatnonzero(np.diff(starts // BLOCK_BYTES)) + 1),
        len(values),
    ]
    for row_slice in map(slice, split_points, split_points[1:]):
        yield row_slice, TextBatch(values[row_slice])
