"""Next-bit predictors, each based on corpus bit counts under one kind of hashed context.

Each text is normalised to its words, with ASCII letters lower-cased and a space after each word, followed by a
terminator byte. A context hashes to a slot, which has one cell per value of the next nibble. Training counts the
occurrences of each cell. For prediction, a cell stores the log odds of its four bits, so one lookup covers a nibble.

These contexts are low-order and use a fixed-size table. See ``lexicon`` for the predictor that grows with the corpus.
"""

import collections
import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import GOLDEN, blocks, is_space, lower, offsets, uint64_windows
from skyledger.scratch import materialize_with_metrics

ROW_BYTES = 128
MAX_LOG_ODDS = 11.9
LOG_ODDS_UNIT = 0.1

_SPACE, _END = b" \n"
_PRIOR_COUNT = 0.3

# Each byte has two keys, which are XORed with the first cell index of its context's slot. The first selects the high
# nibble's cell. The second maps the low nibble to another slot, which depends on the high nibble.
_NIBBLE_KEYS = np.array(
    [
        (high, (high + 1) * 0x9E3779 << 4 | low)
        for high in range(16)
        for low in range(16)
    ],
    np.uint32,
)

# Small enough for a batch to stay in the CPU cache while its cell indices are computed.
_ROWS_PER_BATCH = 64
# Number of cells per stripe. Each stripe's counts are summed by a single task.
_STRIPE_SIZE = 1 << 15


class Context(NamedTuple):
    """A context of the preceding ``order`` bytes (1 to 8), hashed into ``2 ** slot_bits`` slots."""

    order: int
    slot_bits: int


CONTEXTS = (Context(2, 15), Context(3, 16), Context(5, 17))


class Rows(NamedTuple):
    """Text packed into rows of ``ROW_BYTES`` bytes, with a ``live`` mask that is false for padding.

    For each byte, ``history`` holds the preceding eight bytes and ``recalled`` the lexicon's log odds for its bits.
    """

    data: np.ndarray
    history: np.ndarray
    recalled: np.ndarray
    live: np.ndarray

    def pick(self, indices: slice | np.ndarray) -> "Rows":
        return Rows(*(array[indices] for array in self))

    def cells(self, context: Context) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and the two cell indices of each byte, packed into one 64-bit integer."""
        nibble_keys = (
            (_NIBBLE_KEYS & (16 << context.slot_bits) - 1).view(np.uint64).ravel()
        )
        for start in range(0, len(self.data), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            cells = self.history[row_slice] >> 64 - 8 * context.order
            cells *= GOLDEN
            cells >>= 64 - context.slot_bits
            cells *= 16 << 32 | 16
            cells ^= nibble_keys.take(self.data[row_slice], mode="clip")
            yield row_slice, cells


def iter_byte_blocks(values: pa.Array) -> Iterator[np.ndarray]:
    """Yield the normalised, terminated bytes of ``values``, one block of complete texts at a time."""
    for _, texts in blocks(values):
        space_mask = is_space(texts.data)
        extra_space_mask = space_mask & np.insert(space_mask[:-1], 0, True)
        bounds = texts.bounds - texts.group(np.flatnonzero(extra_space_mask))
        data = lower(texts.data) * ~space_mask + space_mask * np.uint8(_SPACE)
        yield np.insert(data[~extra_space_mask], bounds[1:], _END)


def build_byte_rows(
    byte_block: np.ndarray, log_odds: np.ndarray | None = None
) -> tuple[Rows, np.ndarray]:
    """Pack ``byte_block`` and optional lexicon ``log_odds`` into rows. Return the rows and each text's row bounds."""
    lengths = np.diff(np.flatnonzero(byte_block == _END), prepend=-1)
    # Pad so that at least eight terminator bytes precede each text and no context crosses a text boundary.
    bounds = offsets((lengths + 6) // ROW_BYTES + 1)
    spans = np.column_stack((lengths, ROW_BYTES * np.diff(bounds) - lengths))
    mask = np.repeat(np.tile([True, False], len(lengths)), spans.ravel())
    padded = np.full(8 + len(mask), _END, np.uint8)
    lexicon_log_odds = np.zeros(len(mask), np.uint64)
    padded[8:][mask] = byte_block
    if log_odds is not None:
        lexicon_log_odds[mask] = log_odds
    return (
        Rows(
            *(
                array.reshape(-1, ROW_BYTES)
                for array in (
                    padded[8:],
                    uint64_windows(padded)[:-1],
                    lexicon_log_odds,
                    mask,
                )
            )
        ),
        bounds,
    )


def compute_log_odds(bit_counts: np.ndarray, opposite_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log odds of a bit value against its opposite, quantised in steps of ``LOG_ODDS_UNIT``."""
    log_odds = np.log(
        (bit_counts.clip(0) + _PRIOR_COUNT) / (opposite_counts + _PRIOR_COUNT)
    )
    return np.rint(log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS) / LOG_ODDS_UNIT).astype(
        np.int8
    )


def _context_offsets(contexts: Sequence[Context]) -> np.ndarray:
    return offsets([max(_STRIPE_SIZE, 16 << context.slot_bits) for context in contexts])


class Predictors(NamedTuple):
    """A single lookup ``table`` of log odds for all ``contexts``, with four bytes per cell."""

    contexts: Sequence[Context]
    table: np.ndarray

    def log_odds(self, rows: Rows) -> np.ndarray:
        """Return the log odds of each observed bit, shaped predictors x rows x bytes x bits, with the lexicon last."""
        result = np.empty(
            (len(self.contexts) + 1, len(rows.data), 2 * ROW_BYTES), np.uint32
        )
        for context, offset, target in zip(
            self.contexts, _context_offsets(self.contexts), result
        ):
            for row_slice, cells in rows.cells(context):
                self.table[offset:].take(
                    cells.view(np.uint32), out=target[row_slice], mode="clip"
                )
        result[-1] = rows.recalled.view(np.uint32)
        return result.view(np.int8).reshape(len(result), -1, ROW_BYTES, 8)


def _stripes(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield one sparse row per stripe of ``counts``: a bitmap of the non-zero cells, and their counts."""
    for stripe_id, stripe in enumerate(counts.reshape(-1, _STRIPE_SIZE)):
        nonzero = stripe > 0
        yield pa.record_batch(
            {
                "stripe": [stripe_id],
                "occurs": [np.packbits(nonzero).tobytes()],
                "counts": [stripe.compress(nonzero)],
            }
        )


def _count_cells(
    batches: Iterator[pa.RecordBatch], contexts: Sequence[Context]
) -> Iterator[pa.RecordBatch]:
    """Count cell occurrences in a partition, flushing the partial counts before they can overflow."""
    context_offsets = _context_offsets(contexts)
    counts = np.zeros(context_offsets[-1], np.int32)
    pending_bytes = 0
    for batch in batches:
        for byte_block in iter_byte_blocks(batch["text"]):
            if (pending_bytes := pending_bytes + len(byte_block)) >= 1 << 29:
                yield from _stripes(counts)
                counts[:], pending_bytes = 0, len(byte_block)
            rows, _ = build_byte_rows(byte_block)
            for context, offset in zip(contexts, context_offsets):
                for row_slice, cells in rows.cells(context):
                    np.add.at(
                        counts[offset:],
                        cells[rows.live[row_slice]].view(np.uint32).astype(np.intp),
                        np.int32(1),
                    )
    if pending_bytes:
        yield from _stripes(counts)


def _cell_log_odds(counts: np.ndarray, *, leave_out: int) -> bytes:
    """Return the log odds of each cell's four bits, excluding ``leave_out`` occurrences of that cell."""
    nibbles, bit_log_odds = np.arange(16), []
    for level in range(4):
        branch_counts = counts.reshape(-1, 2 << level, 8 >> level).sum(axis=2)
        branch = nibbles >> 3 - level
        bit_log_odds.append(
            compute_log_odds(
                branch_counts[:, branch] - leave_out, branch_counts[:, branch ^ 1]
            )
        )
    return np.stack(bit_log_odds, axis=2).tobytes()


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = collections.defaultdict(lambda: np.zeros(_STRIPE_SIZE, np.int64))
    for batch in batches:
        for stripe_id, bitmap, counts in zip(*batch.columns):
            cells = np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8)).view(bool)
            )
            totals[stripe_id.as_py()][cells] += counts.values.to_numpy()
    for stripe_id, total in totals.items():
        tables = {
            "whole": [_cell_log_odds(total, leave_out=0)],
            "left_out": [_cell_log_odds(total, leave_out=1)],
        }
        yield pa.record_batch({"stripe": [stripe_id], "seen": [total.sum()], **tables})


class BitCounts:
    """Bit counts over the entire ``text`` column of ``docs``, for each of the ``contexts``."""

    def __init__(self, docs: DataFrame, contexts: Sequence[Context] = CONTEXTS):
        count_fn = functools.partial(_count_cells, contexts=contexts)
        partial_counts_df = docs.select("text").mapInArrow(
            count_fn, "stripe long, occurs binary, counts array<int>"
        )
        stripes_df = partial_counts_df.repartition("stripe").mapInArrow(
            _sum_stripes, "stripe long, seen long, whole binary, left_out binary"
        )
        self._stripes, metrics = materialize_with_metrics(
            stripes_df, "bit-counts", seen=F.sum("seen")
        )
        self._contexts = contexts
        self.bytes_read = (metrics["seen"] or 0) // (2 * len(contexts))

    def predictors(self, *, leave_one_out: bool = False) -> Predictors:
        """Build the predictors. With ``leave_one_out``, each training bit is excluded from its own prediction."""
        table = np.zeros(_context_offsets(self._contexts)[-1], np.uint32)
        for stripe_id, log_odds in self._stripes.select(
            "stripe", "left_out" if leave_one_out else "whole"
        ).collect():
            table.reshape(-1, _STRIPE_SIZE)[stripe_id] = np.frombuffer(
                log_odds, np.uint32
            )
        return Predictors(self._contexts, table)
