"""Tests for the quality classifier: solver convergence, held-out accuracy and data leakage."""

import zlib

import numpy as np
import pandas as pd
import pytest

from skyledger.llm import quality, queries
from skyledger.llm.quality import (
    fit_linear_svm,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from skyledger.sources.tables import table_path
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"


def held_out_accuracy(scores: pd.DataFrame, data_dir: str) -> float:
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(table_path(data_dir, "labels"))
    )
    return (held_out.predicted == held_out.quality).mean()


def test_log_count_ratio_sign_matches_feature_class():
    ratios = log_count_ratios([np.array([0, 1]), np.array([0, 2])], np.array([1, -1]))
    assert ratios[:4] == pytest.approx([0, np.log(2), -np.log(2), 0])


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    examples = [rng.choice(8, 4, replace=False) for _ in range(60)]
    signs = np.array(
        [
            1 if (0 in features) != (i % 9 == 0) else -1
            for i, features in enumerate(examples)
        ]
    )
    ratios = log_count_ratios(examples, signs)
    weights, bias = fit_linear_svm(
        examples, signs, ratios, cost=2.0, tolerance=1e-7, max_epochs=20_000
    )

    def loss(params: np.ndarray) -> float:
        margins = [
            params[features] @ ratios[features] / 2 + params[8] * quality._BIAS_FEATURE
            for features in examples
        ]
        return params @ params / 2 + 2.0 * (1 - signs * margins).clip(0).sum()

    fitted_params = np.append(weights[:8], bias / quality._BIAS_FEATURE)
    assert all(
        loss(fitted_params) <= loss(fitted_params + step) + 1e-5
        for step in rng.normal(0, 0.02, (300, 9))
    )


@pytest.mark.parametrize("shard_features", [60_000, quality.SHARD_FEATURES])
def test_held_out_accuracy_meets_threshold(
    spark, medium_data, monkeypatch, shard_features
):
    monkeypatch.setattr(quality, "SHARD_FEATURES", shard_features)
    scores = queries.quality_scores(spark, medium_data).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert held_out_accuracy(scores, medium_data) >= 0.95


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, small_data, tmp_path):
    docs, labels = (
        pd.read_parquet(table_path(small_data, name))
        for name in ("documents", "labels")
    )
    labels.quality ^= labels.doc_id.map(
        lambda doc_id: int(zlib.crc32(b"%d" % doc_id) % 5 == 0)
    )
    labels.to_parquet(table_path(str(tmp_path), "labels"))
    docs.assign(lang="xx", source="other")[::-1].to_parquet(
        table_path(str(tmp_path), "documents")
    )
    assert_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, small_data),
    )


def test_handles_invalid_labels_and_edge_case_documents(spark):
    texts = [
        f"sound prose number {n}" if n % 2 else f"BUY NOW !!! {n}" for n in range(40)
    ]
    labels = [(n, n % 2) for n in range(40)]
    model = train_quality_model(
        documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    invalid_labels = [(None, 1), (40, None), (41, 0), (41, 1), (42, 7), (99, 1)]
    dirty_labels_df = spark.createDataFrame(labels * 2 + invalid_labels, LABEL_SCHEMA)
    dirty_docs_df = documents(
        spark, [*texts * 2, "a", "b", "c", "d"], [*range(40), *range(43), None]
    )
    assert train_quality_model(dirty_docs_df, dirty_labels_df).weights == pytest.approx(
        model.weights
    )

    input_df = documents(
        spark, [*EDGE_CASE_TEXTS, "sound prose " * 200_000, "BUY NOW !!!"]
    )
    scored_df = score_quality(with_conflicting_columns(input_df, "score"), model)
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert scores[-2] > 0.7 and scores[-1] < 0.3


def test_handles_single_class_empty_labels_and_empty_input(spark):
    docs_df = documents(spark, [f"text {n}" for n in range(20)])
    positive_model = train_quality_model(
        docs_df, spark.createDataFrame([(n, 1) for n in range(20)], LABEL_SCHEMA)
    )
    assert all(
        row.score > 0.8 for row in score_quality(docs_df, positive_model).collect()
    )
    untrained_model = train_quality_model(
        docs_df, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
    assert score_quality(documents(spark, []), untrained_model).collect() == []
