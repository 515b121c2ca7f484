"""Exact unigram model with add-one smoothing, used as a baseline for stronger language models.

Each text is tokenized into ASCII-lowercased words plus one end token. Words are compared by 64-bit hash. Counts are
kept in a DataFrame that grows with the corpus. Counts for the most frequent words are broadcast and only the remaining
rare words are looked up with a join, so a frequent word is never a shuffle key.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import carried, row_number, with_passthrough_columns
from skyledger.llm.tasks import map_text_batches, broadcast_value
from skyledger.llm.texts import (
    TextBatch,
    blocks,
    list_array,
    offsets,
    struct_array,
    segment_sums,
)
from skyledger.scratch import materialize, materialize_with_metrics

BROADCAST_WORDS = 1 << 19

_END = 0
_WORDS_PER_BATCH = 1 << 22


class UnigramModel(NamedTuple):
    """Token counts (columns ``token`` and ``seen``), with the total token count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    vocabulary: int


def _tokens(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = texts.word_hashes()
    return np.insert(hashes, bounds[1:], _END).view(np.int64), bounds + np.arange(
        len(bounds)
    )


def _count_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_tokens(tokens: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(tokens), return_counts=True)),
            names=["token", "seen"],
        )

    buffer = []
    for batch in batches:
        for _, texts in blocks(batch["text"]):
            buffer.append(_tokens(texts)[0])
            if sum(map(len, buffer)) >= _WORDS_PER_BATCH:
                yield count_tokens(buffer)
                buffer = []
    if buffer:
        yield count_tokens(buffer)


def train_unigrams(docs: DataFrame) -> UnigramModel:
    """Count tokens across all rows, including duplicates. A null or blank text contributes only its end token."""
    partial_counts = docs.select("text").mapInArrow(
        _count_unigrams, "token long, seen long"
    )
    counts = partial_counts.groupBy("token").agg(F.sum("seen").alias("seen"))
    counts, metrics = materialize_with_metrics(
        counts, "unigrams", tokens=F.sum("seen"), vocabulary=F.count("*")
    )
    return UnigramModel(counts, metrics["tokens"] or 0, metrics["vocabulary"])


class UnigramScorer:
    """Two-stage scorer behind ``score_unigrams``. Only the first stage needs Python workers and the text column."""

    def __init__(self, model: UnigramModel, broadcast_words: int = BROADCAST_WORDS):
        bins = (
            model.counts.groupBy(F.floor(F.log2("seen")).alias("power"))
            .count()
            .orderBy(F.desc("power"))
            .collect()
        )
        over_limit = np.cumsum([row["count"] for row in bins]) > broadcast_words
        self._is_frequent = F.col("seen") >= (
            2 ** (bins[over_limit.argmax()].power + 1) if over_limit.any() else 1
        )
        self._model = model

    def frequent_words(self) -> Column:
        """Return a struct per ``text``: token count, summed log counts of broadcast tokens, and the rare tokens."""
        frequent = self._model.counts.where(self._is_frequent).toArrow()
        lookup_table = pd.Index(frequent["token"].to_numpy()), np.log10(
            np.append(frequent["seen"], 0) + 1
        )
        broadcast_table = broadcast_value(self._model.counts.sparkSession, lookup_table)

        def look_up_tokens(texts: TextBatch) -> pa.Array:
            (tokens, bounds), (token_index, log_counts) = (
                _tokens(texts),
                broadcast_table.value,
            )
            indices = token_index.get_indexer(tokens)
            rare = list_array(
                tokens[indices < 0], offsets(segment_sums(indices < 0, bounds))
            )
            return struct_array(
                tokens=np.diff(bounds),
                log_counts=segment_sums(log_counts[indices], bounds),
                rare=rare,
            )

        return map_text_batches(
            look_up_tokens, "tokens long, log_counts double, rare array<long>", "text"
        )

    def totals(self, lookup_results: DataFrame) -> DataFrame:
        """Compute final scores from ``carried`` (passthrough columns) and ``found`` (``frequent_words`` output)."""
        df = materialize(
            lookup_results.select("carried", row_number(), "found.*"), "looked-up"
        )
        rare_totals = (
            df.select("row", F.explode("rare").alias("token"))
            .join(self._model.counts.where(~self._is_frequent), "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("seen") + 1)).alias("rare_log_counts"),
            )
        )
        df = df.withColumn("rare", F.size("rare")).join(rare_totals, "row", "left")
        log_total = math.log10(self._model.tokens + self._model.vocabulary + 1)
        return with_passthrough_columns(
            df.fillna(0, ["rare_known", "rare_log_counts"]),
            n_tokens=F.col("tokens"),
            n_known=F.expr("tokens - rare + rare_known"),
            base_score=F.expr("log_counts + rare_log_counts")
            - F.col("tokens") * log_total,
        )


def score_unigrams(
    docs: DataFrame, model: UnigramModel, *, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Replace each row's text with ``n_tokens``, ``n_known`` and ``base_score``, the text's log10 probability.

    A token with count c has probability (c + 1) / (total tokens + vocabulary size + 1). ``broadcast_words`` caps the
    number of broadcast counts and does not affect the result. Document IDs are not used.
    """
    scorer = UnigramScorer(model, broadcast_words)
    return scorer.totals(
        docs.select(carried(docs), scorer.frequent_words().alias("found"))
    )
