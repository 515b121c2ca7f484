"""A language model that predicts each bit of a text by online logistic context mixing (Mahoney, 2005).

1. Several predictors estimate the bit's log odds, each under one hashed context: the last few bytes (see
   ``bit_predictors``), or the current word prefix, whose count table grows with the corpus (see ``lexicon``).
2. A mixer computes their weighted sum, with weights gated by the bit's position in its byte and the prefix frequency.
3. An adaptive probability map (APM) refines the sum.

The weights and APM are updated online after every row of bytes, and reset for each text. A score is thus a true
probability, and depends on neither the other texts nor the partitioning. Texts are processed in batches so that NumPy
can vectorise the work.

Log odds always refer to the observed bit. The mixer and APM are odd functions of them, so the probabilities of both
bit values sum to one, and no information about a bit leaks into its own prediction.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.bit_predictors import (
    CONTEXTS,
    LOG_ODDS_UNIT,
    MAX_LOG_ODDS,
    ROW_BYTES,
    BitCounts,
    Context,
    Predictors,
    Rows,
)
from skyledger.llm.frames import carried, with_passthrough_columns
from skyledger.llm.lexicon import (
    SHARD_BYTES,
    Lexicon,
    Reader,
    choose_partition_count,
    train_lexicon,
)
from skyledger.llm.tasks import broadcast_value
from skyledger.llm.texts import offsets, struct_array, segment_sums
from skyledger.scratch import eager_shuffle_cleanup

# A byte's gate depends on the magnitude of the lexicon's log odds for its first bit, which is the same for 0 and 1.
# For ASCII text, the thresholds correspond to about 1, 3, 16 and 200 occurrences of the word prefix.
_GATE_THRESHOLDS = (1, 23, 40, 65)
# Padding uses one extra gate, which selects no weights.
_NUM_GATES = 5

_MAP_BUCKETS = math.ceil(MAX_LOG_ODDS)
_MAX_CHANGE = 0.1

# Limits on the texts and total rows whose predictions are buffered during scoring, regardless of text length.
_TEXTS_PER_BATCH = 64
_MAX_BUFFERED_ROWS = 2048
# Rows of predictions buffered per mixer during tuning.
_LOOKAHEAD_ROWS = 128

# A shard tunes one mixer per this many rows, which is enough for a mixer to converge.
_TUNING_ROWS = 4096
_TUNING_RATE = 0.01


def compute_gates(rows: Rows) -> np.ndarray:
    """Return the gate index of each byte."""
    confidence = np.abs(rows.recalled.astype(np.int8))
    gates = sum(
        (confidence >= threshold).view(np.int8) for threshold in _GATE_THRESHOLDS
    )
    gates[~rows.live] = _NUM_GATES
    return gates


def _one_hot_gates(gates: np.ndarray) -> np.ndarray:
    """One-hot encode ``gates`` as texts x gates x bytes. This layout multiplies twice as fast as a transposed view."""
    return (gates[:, None] == np.arange(_NUM_GATES, dtype=np.int8)[:, None]).astype(
        np.float32
    )


def _gate_and_bucket_offsets(num_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's start offsets in the flattened gate and bucket arrays."""
    text_indices = np.arange(num_texts, dtype=np.int32)[:, None]
    return (_NUM_GATES + 1) * text_indices, _MAP_BUCKETS * text_indices[:, None]


def _clip_in_place(values: np.ndarray, limit: float) -> np.ndarray:
    """Clip ``values`` in place to ``[-limit, limit]``."""
    return values.clip(-limit, limit, out=values)


class Mixer(NamedTuple):
    """Gated weights and adaptive probability map shifts for each text in a batch.

    ``weights`` is predictors x texts x gates x 8 bits. ``shifts`` is texts x buckets of log-odds magnitude.
    """

    weights: np.ndarray
    shifts: np.ndarray

    @classmethod
    def neutral(cls, num_predictors: int) -> "Mixer":
        """Return a single-text mixer that averages the predictors and applies no APM correction."""
        weights = np.full(
            (num_predictors, 1, _NUM_GATES, 8), 1 / num_predictors, np.float32
        )
        return cls(weights, np.zeros((1, _MAP_BUCKETS), np.float32))

    def repeated(self, num_texts: int) -> "Mixer":
        return Mixer(
            self.weights.repeat(num_texts, axis=1),
            self.shifts.repeat(num_texts, axis=0),
        )

    def learn(
        self, log_odds: np.ndarray, gates: np.ndarray, learning_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on one row of each of the first ``len(gates)`` texts. Return the one-hot gates and 1 / p per bit."""
        num_texts = len(gates)
        one_hot = _one_hot_gates(gates)
        weights = self.weights[:, :num_texts]
        shifts = self.shifts[:num_texts]
        inputs = log_odds.astype(np.float32)
        gate_offsets, bucket_offsets = _gate_and_bucket_offsets(num_texts)
        gate_weights = np.zeros(
            (len(weights), num_texts, _NUM_GATES + 1, 8), np.float32
        )
        np.multiply(weights, -LOG_ODDS_UNIT, out=gate_weights[:, :, :_NUM_GATES])
        selected_weights = gate_weights.reshape(len(weights), -1, 8).take(
            gates + gate_offsets, axis=1, mode="clip"
        )
        neg_log_odds = _clip_in_place(
            np.einsum("p...,p...->...", selected_weights, inputs), MAX_LOG_ODDS
        )

        # The selected weights are no longer needed, so reuse their memory while it is still in the CPU cache.
        direction, errors = selected_weights[:2]
        buckets = np.abs(neg_log_odds, out=direction).astype(np.int32)
        buckets = np.add(buckets, bucket_offsets, out=buckets).astype(np.intp)
        _clip_in_place(np.multiply(neg_log_odds, -4, out=direction), 1)
        neg_log_odds -= np.multiply(
            shifts.take(buckets, mode="clip", out=errors), direction, out=errors
        )
        inverse_probs = np.add(
            np.exp(neg_log_odds, out=neg_log_odds), 1, out=neg_log_odds
        )

        inputs *= np.subtract(1, np.divide(1, inverse_probs, out=errors), out=errors)
        weights += _clip_in_place(
            one_hot @ inputs * (learning_rate * LOG_ODDS_UNIT), _MAX_CHANGE
        )
        errors *= direction
        shift_gradient = np.bincount(buckets.ravel(), errors.ravel(), shifts.size)
        shifts += _clip_in_place(
            shift_gradient.reshape(shifts.shape) * learning_rate, _MAX_CHANGE
        )
        return one_hot, inverse_probs

    def advance(
        self, log_odds: np.ndarray, gates: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Run one ``learn`` step and return each text's log loss for that row, in nats."""
        one_hot, inverse_probs = self.learn(log_odds, gates, learning_rate)
        return (one_hot @ np.log(inverse_probs, out=inverse_probs)).sum(
            axis=(1, 2), dtype=np.float64
        )


class Coder(NamedTuple):
    """The broadcast part of a model: the low-order ``predictors`` and the initial ``mixer`` for every text."""

    predictors: Predictors
    mixer: Mixer

    def _nats(
        self, rows: Rows, starts: np.ndarray, lengths: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Return each text's log loss in nats, given its start row and row count. Texts must be sorted longest first."""
        mixer = self.mixer.repeated(len(starts))
        nats = np.zeros(len(starts))
        for first_step in range(
            0, lengths[0], steps_per_chunk := _MAX_BUFFERED_ROWS // len(starts)
        ):
            steps = np.arange(
                first_step, min(first_step + steps_per_chunk, lengths[0])
            )[:, None]
            chunk = rows.pick((starts + steps)[steps < lengths])
            bounds = offsets((steps < lengths).sum(axis=1)).tolist()
            log_odds = self.predictors.log_odds(chunk)
            gates = compute_gates(chunk)
            for start, end in zip(bounds, bounds[1:]):
                nats[: end - start] += mixer.advance(
                    log_odds[:, start:end], gates[start:end], learning_rate
                )
        return nats

    def code_lengths(
        self, rows: Rows, bounds: np.ndarray, learning_rate: float
    ) -> pa.Array:
        """Return each text's normalised length in ``bytes`` and its code length in ``bits``."""
        lengths = np.diff(bounds)
        nats = np.zeros(len(bounds) - 1)
        for batch_indices in np.array_split(
            np.argsort(-lengths), math.ceil(len(lengths) / _TEXTS_PER_BATCH)
        ):
            nats[batch_indices] = self._nats(
                rows, bounds[batch_indices], lengths[batch_indices], learning_rate
            )
        return struct_array(
            bytes=segment_sums(rows.live.sum(axis=1), bounds), bits=nats / math.log(2)
        )


class ContextModel(NamedTuple):
    """A trained model: a fixed-size ``coder`` and a ``lexicon`` kept in shared storage."""

    coder: Coder
    lexicon: Lexicon


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate the texts within each batch, so that a heavily duplicated text does not skew one shard."""
    return (pa.record_batch({"text": batch["text"].unique()}) for batch in batches)


def _fit_mixer(
    texts: DataFrame, num_shards: int, predictors: Predictors, lexicon: Lexicon
) -> Mixer:
    """Fit a mixer on each shard of ``texts`` with a decaying learning rate, and return their byte-weighted mean.

    The rows of each block of texts are visited in random order. Large shards split them across a batch of mixers.
    """
    broadcast = broadcast_value(texts.sparkSession, predictors)
    initial_mixer = Mixer.neutral(len(predictors.contexts) + 1)

    def fit_shard(shard: pa.Table, read_blocks: Reader) -> pa.Table:
        unique_texts = shard.sort_by([("draw", "ascending"), ("text", "ascending")])[
            "text"
        ].unique()
        row_offsets = offsets(
            pc.binary_length(unique_texts).to_numpy() // ROW_BYTES + 1
        )
        num_mixers = min(max(row_offsets[-1] // _TUNING_ROWS, 1), _TEXTS_PER_BATCH)
        mixer = initial_mixer.repeated(num_mixers)
        text_start = 0
        num_bytes = 0
        rng = np.random.default_rng(0)
        for rows, bounds in read_blocks(unique_texts):
            order = rng.permutation(len(rows.data))
            text_end = text_start + len(bounds) - 1
            rates = _TUNING_RATE * (
                1
                - np.linspace(
                    row_offsets[text_start],
                    row_offsets[text_end],
                    len(order),
                    endpoint=False,
                )
                / row_offsets[-1]
            )
            for start in range(0, len(order), num_mixers * _LOOKAHEAD_ROWS):
                chunk = rows.pick(order[start : start + num_mixers * _LOOKAHEAD_ROWS])
                rate = float(rates[start])
                log_odds = broadcast.value.log_odds(chunk)
                gates = compute_gates(chunk)
                for i in range(0, len(gates), num_mixers):
                    mixer.learn(
                        log_odds[:, i : i + num_mixers], gates[i : i + num_mixers], rate
                    )
            text_start = text_end
            num_bytes = num_bytes + rows.live.sum()
        weights = mixer.weights.mean(axis=1)
        shifts = mixer.shifts.mean(axis=0)
        return pa.table(
            {"bytes": [num_bytes], "weights": [weights.ravel()], "shifts": [shifts]}
        )

    sharded_df = texts.mapInArrow(_deduplicate_batches, "text string").withColumns(
        {"shard": F.pmod(F.hash("text"), F.lit(num_shards)), "draw": F.xxhash64("text")}
    )
    mixers_df = lexicon.consult(
        sharded_df,
        num_shards,
        fit_shard,
        "bytes long, weights array<float>, shifts array<float>",
        leave_out=1,
    )
    params_df = mixers_df.select("bytes", F.posexplode(F.concat("weights", "shifts")))
    with eager_shuffle_cleanup(texts.sparkSession):
        means = sorted(
            params_df.groupBy("pos")
            .agg(F.expr("sum(double(col) * bytes) / sum(bytes)"))
            .collect()
        )
    broadcast.destroy()
    if not means:
        return initial_mixer
    arrays = np.split(
        np.float32([mean for _, mean in means]), [initial_mixer.weights.size]
    )
    return Mixer(
        *(
            array.reshape(template.shape)
            for array, template in zip(arrays, initial_mixer)
        )
    )


def train_context_model(
    docs: DataFrame, *, contexts: Sequence[Context] = CONTEXTS
) -> ContextModel:
    """Count the bits of every text under all ``contexts`` and in a lexicon, and fit the initial mixer.

    The counts cover all rows, including duplicates. The tables for ``contexts`` are broadcast at 64 bytes per slot,
    15 MB by default. The mixer is trained on every byte of every distinct text, using leave-one-out counts so that it
    does not overfit to rare contexts. With empty input, every bit has probability 0.5.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession):
        counts = BitCounts(texts, contexts)
        lexicon = train_lexicon(texts)
    num_shards = choose_partition_count(
        docs.sparkSession, counts.bytes_read, SHARD_BYTES
    )
    mixer = _fit_mixer(
        texts, num_shards, counts.predictors(leave_one_out=True), lexicon
    )
    return ContextModel(Coder(counts.predictors(), mixer), lexicon)


def score_texts(
    docs: DataFrame, model: ContextModel, *, learning_rate: float = 0.005
) -> DataFrame:
    """Return ``docs`` with ``score``, the log10 probability of each full text, and its ``bits_per_byte``.

    A null or blank text is scored as the terminator byte alone. Equal texts get equal scores. The texts are shuffled
    once, into shards. Document and partition ids only salt the shard key, to avoid skew from duplicate texts or rows.
    """
    total_bytes = docs.agg(
        F.zeroifnull(F.sum(F.octet_length("text"))) + ROW_BYTES * F.count("*")
    ).first()[0]
    num_shards = choose_partition_count(docs.sparkSession, total_bytes, SHARD_BYTES)
    shard_id = F.pmod(
        F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(num_shards)
    ).cast("int")
    sharded_df = docs.select(carried(docs), "text", shard_id.alias("shard"))
    cost = F.col("cost")
    schema = StructType(
        [
            *sharded_df.schema,
            *StructType.fromDDL("cost struct<bytes: long, bits: double>"),
        ]
    ).toNullable()
    broadcast = broadcast_value(docs.sparkSession, model.coder)
    arrow_schema = to_arrow_schema(schema)

    def score_shard(shard: pa.Table, read_blocks: Reader) -> pa.Table:
        # Sort by length so that the texts in a batch finish together and few steps run on a nearly empty batch.
        order = pc.sort_indices(pc.binary_length(shard["text"]))
        blocks = read_blocks(shard["text"].take(order).combine_chunks())
        costs = pa.chunked_array(
            [broadcast.value.code_lengths(*block, learning_rate) for block in blocks]
        )
        return shard.append_column("cost", costs.take(pc.sort_indices(order))).cast(
            arrow_schema
        )

    return with_passthrough_columns(
        model.lexicon.consult(sharded_df, num_shards, score_shard, schema),
        text=F.col("text"),
        score=cost.bits * -math.log10(2),
        bits_per_byte=cost.bits / cost.bytes,
    )
