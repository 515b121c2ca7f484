"""A text quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Features are binary indicators for hashed unigrams and bigrams of words and word shapes. Each is scaled by its
log-count ratio between the classes, and a linear model with hinge loss is fitted on them by dual coordinate descent
(Hsieh et al., 2008).

Spark partitions the examples into shards small enough for a single task. Each shard fits one model per cross-validation
fold, and all models are averaged. The out-of-fold margins are used to calibrate the scores as probabilities.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import bounded_sample
from skyledger.llm.tasks import map_text_batches, broadcast_value
from skyledger.llm.texts import (
    GOLDEN,
    TextBatch,
    binary_array,
    mix64,
    segment_ids,
    span_hashes,
    segment_sums,
)
from skyledger.scratch import materialize, materialize_with_metrics

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

# Target number of features per shard. Each example counts as at least _LEAST_EXAMPLE_WEIGHT features.
SHARD_FEATURES = 4_000_000
_LEAST_EXAMPLE_WEIGHT = 400
_FOLDS = 4
_BIAS_FEATURE = 0.5

# Word shapes map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0". Other bytes are unchanged.
_CHARACTER_KINDS = np.arange(256)
_CHARACTER_KINDS[ord("0") : ord("9") + 1] = ord("0")
_CHARACTER_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_CHARACTER_KINDS[ord("a") : ord("z") + 1] = _CHARACTER_KINDS[128:] = ord("a")


def _hash_word_shapes(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last character classes, length bucket, and whether it repeats the previous word."""
    is_repeat = np.diff(words, prepend=np.uint64(0)) == 0
    is_repeat[np.isin(np.arange(len(words)), texts.group(starts))] = False
    length_buckets = np.frexp(ends - starts)[1]
    shapes = (
        _CHARACTER_KINDS[texts.data[starts]] << 16
        | _CHARACTER_KINDS[texts.data[ends - 1]] << 8
        | length_buckets
    )
    return mix64((2 * shapes + is_repeat).view(np.uint64))


def _extract_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text, and the per-text offsets into them."""
    starts, ends = texts.words()
    words = span_hashes(texts.data, starts, ends)
    bounds = texts.group(starts)
    text_ids, keys = segment_ids(bounds), []
    is_same_text = text_ids[1:] == text_ids[:-1]
    for tokens in words, _hash_word_shapes(texts, starts, ends, words):
        for ngram_text_ids, ngrams in (text_ids, tokens), (
            text_ids[1:][is_same_text],
            mix64(tokens[:-1] * GOLDEN + tokens[1:])[is_same_text],
        ):
            keys.append(
                ngram_text_ids << FEATURE_BITS
                | (ngrams >> 64 - FEATURE_BITS).view(np.int64)
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys & FEATURES - 1, np.searchsorted(
        keys, np.arange(len(bounds)) << FEATURE_BITS
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def log_count_ratios(
    examples: list[np.ndarray], signs: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in positive versus negative examples."""
    counts = np.zeros((2, FEATURES))
    for features, sign in zip(examples, signs):
        counts[int(sign > 0), features] += 1
    # Smooth in proportion to class size so that unseen features get a log ratio of zero.
    totals = counts.sum(axis=1, keepdims=True).clip(1)
    frequencies = counts / totals + 2 * smoothing / totals.sum()
    return np.log(frequencies[1] / frequencies[0])


def fit_linear_svm(
    examples: list[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    Each example is represented by the ``ratios`` of its features, divided by the square root of its feature count.
    Training stops when no projected gradient exceeds ``tolerance``, or after ``max_epochs``.
    """
    vectors = [
        ratios[features] / math.sqrt(max(1, len(features))) for features in examples
    ]
    hessian_diag = [float(vector @ vector) + _BIAS_FEATURE**2 for vector in vectors]
    weights = np.zeros(FEATURES)
    bias = 0.0
    duals = [0.0] * len(examples)
    signs = signs.tolist()
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            gradient = signs[i] * (float(weights[examples[i]] @ vectors[i]) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step, duals[i], max_gradient = (
                    (dual - duals[i]) * signs[i],
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                weights[examples[i]] += step * vectors[i]
                bias += step * _BIAS_FEATURE**2
        if max_gradient <= tolerance:
            break
    return weights, bias


class QualityModel(NamedTuple):
    """A linear model whose ``weights`` already include the log-count ratios."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return (
            segment_sums(self.weights[features], bounds)
            / np.sqrt(np.diff(bounds).clip(1))
            + self.bias
        )


def _fit_shard(shard: pa.Table, cost: float) -> pa.Table:
    """Fit one model per fold and return the averaged model, with each example's out-of-fold margin and label sign."""
    shard = shard.sort_by([("order", "ascending"), ("sign", "ascending")])
    examples = [
        np.frombuffer(packed, np.int32).astype(np.intp)
        for packed in shard["features"].to_pylist()
    ]
    signs = shard["sign"].to_numpy()
    folds = (shard["order"].to_numpy() >> 32) % _FOLDS
    mean_params = np.zeros(FEATURES + 1)
    margins = np.zeros(len(examples))
    for fold in range(_FOLDS):
        train_examples = [examples[i] for i in np.flatnonzero(folds != fold)]
        ratios = log_count_ratios(train_examples, signs[folds != fold])
        weights, bias = fit_linear_svm(
            train_examples, signs[folds != fold], ratios, cost
        )
        model = QualityModel(weights * ratios, bias)
        mean_params += np.append(*model) / _FOLDS
        for i in np.flatnonzero(folds == fold):
            [margins[i]] = model.margins(examples[i], np.array([0, len(examples[i])]))
    return pa.table({"model": [mean_params], "margins": [margins], "signs": [signs]})


def _fit_platt_scaling(margins: np.ndarray, signs: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds (Platt, 1999), using Newton's method."""
    positives = (signs > 0).sum()
    negatives = (signs < 0).sum()
    targets = np.where(
        signs > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack((margins, np.ones(len(margins))))
    prior = np.array([2.0, 0.0])
    params = np.zeros(2)
    for _ in range(30):
        scores = _sigmoid(inputs @ params)
        # Weak L2 regularisation towards the prior keeps the fit stable when there are very few examples.
        gradient = inputs.T @ (scores - targets) + 0.1 * (params - prior)
        params -= np.linalg.solve(
            inputs.T * (scores * (1 - scores)) @ inputs + 0.1 * np.eye(2), gradient
        )
    return params[0], params[1]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 50_000, cost: float = 1.0
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from the text of ``docs``; ``cost`` is the SVM penalty C.

    The model is fitted on the ``max_examples`` labelled ids with the lowest hashes. A label is ignored if its id or
    value is null, or if its id has conflicting labels. Labels and documents are deduplicated. If there are no training
    examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(
        (F.min("quality") + F.max("quality") - 1).cast("long").alias("sign")
    ).filter("sign != 0")
    valid_labels, metrics = materialize_with_metrics(
        valid_labels, "labels", rows=F.count("*")
    )
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, "doc_id", max_examples, metrics["rows"])
    )

    def pack_features(texts: TextBatch) -> pa.Array:
        features, bounds = _extract_features(texts)
        return binary_array(features.astype(np.int32), bounds).cast(pa.binary())

    labelled = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("order", F.xxhash64("text"))
    )
    examples = labelled.select(
        "sign",
        "order",
        map_text_batches(pack_features, "binary", "text").alias("features"),
    )
    total_weight = F.sum(
        F.greatest(F.length("features") / 4, F.lit(_LEAST_EXAMPLE_WEIGHT))
    )
    examples, metrics = materialize_with_metrics(
        examples, "examples", weight=total_weight
    )
    if not metrics["weight"]:
        return QualityModel(np.zeros(FEATURES), 0.0)

    shard_id = F.pmod("order", F.lit(math.ceil(metrics["weight"] / SHARD_FEATURES)))
    shard_models = (
        examples.dropDuplicates(["order", "sign"])
        .groupBy(shard_id)
        .applyInArrow(
            lambda shard: _fit_shard(shard, cost),
            "model array<double>, margins array<double>, signs array<long>",
        )
    )
    shard_models = materialize(shard_models, "quality-shards")
    mean_params = (
        shard_models.select(F.posexplode("model"))
        .groupBy("pos")
        .avg("col")
        .toArrow()
        .sort_by("pos")[1]
        .to_numpy()
    )
    out_of_fold = shard_models.select(
        F.inline(F.arrays_zip("margins", "signs"))
    ).toArrow()
    slope, intercept = _fit_platt_scaling(
        out_of_fold["margins"].to_numpy(), out_of_fold["signs"].to_numpy()
    )
    return QualityModel(slope * mean_params[:-1], slope * mean_params[-1] + intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to ``docs``. Null and blank texts are scored on the bias alone."""
    model_bc = broadcast_value(docs.sparkSession, model)
    return docs.withColumn(
        "score",
        map_text_batches(
            lambda texts: pa.array(
                _sigmoid(model_bc.value.margins(*_extract_features(texts)))
            ),
            "double",
            "text",
        ),
    )
