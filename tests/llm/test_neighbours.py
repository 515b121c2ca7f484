"""Tests for the random-projection forest against brute-force nearest neighbour search."""

import math

import numpy as np
import pandas as pd
import pytest

from skyledger.llm import neighbours, queries
from skyledger.llm.neighbours import (
    build_index,
    estimate_leaves_for_recall,
    nearest_neighbours,
)
from skyledger.sources.tables import table_path
from tests.helpers import to_multiset, physical_plan
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    result: pd.DataFrame, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate the ranks and scores in ``result`` and return recall@k. IDs are row indices into ``vectors``."""
    assert sorted(set(result.query_id)) == list(query_ids)
    hits = 0
    for query_id, rows in result.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert list(rows["rank"]) == list(range(1, k + 1))
        assert rows.score.to_numpy() == pytest.approx(scores[rows.vec_id], rel=1e-12)
        assert list(zip(-rows.score, rows.vec_id)) == sorted(
            set(zip(-rows.score, rows.vec_id))
        )
        hits += len(set(rows.vec_id) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(query_ids))


def test_query_meets_recall_target(spark, large_data):
    vectors = np.stack(
        pd.read_parquet(table_path(large_data, "embeddings"))
        .sort_values("vec_id")
        .embedding
    )
    result = queries.nearest_embeddings(spark, large_data)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert "20, Partial" in physical_plan(result)
    assert (
        validate_and_compute_recall(
            result.toPandas(), vectors.astype(float), range(0, len(vectors), 20), 20
        )
        >= 0.93
    )


def test_clustered_vectors_with_varying_norms_need_few_leaf_probes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(60, 24))[rng.integers(60, size=12_000)]
    vectors = (centroids + rng.normal(0, 0.2, centroids.shape)) * rng.uniform(
        0.5, 2, (12_000, 1)
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(vectors_df, sample_rows=4000)
    assert index.leaf_sizes.sum() == index.forest.trees * len(vectors)
    num_leaves = estimate_leaves_for_recall(
        index, vectors_df.where("vec_id % 100 = 1").toArrow(), 10, recall=0.96
    )
    assert num_leaves < index.forest.leaves_per_tree / 4
    result = nearest_neighbours(
        index, vectors_df.where("vec_id % 50 = 0"), 10, leaves=num_leaves
    ).toPandas()
    assert (
        validate_and_compute_recall(result, vectors, range(0, len(vectors), 50), 10)
        >= 0.9
    )


def test_ties_among_many_identical_vectors_are_broken_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 64)
    vectors = np.random.default_rng(3).normal(size=(900, 33))
    vectors[::3] = 3 * vectors[0]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id = 6"), 4
    ).orderBy("rank")
    assert [row.vec_id for row in result.collect()] == [0, 3, 9, 12]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [0.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])], VECTOR_SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df, "rank", "score", "leaves")
    expected = [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, 0.0),
    ]
    assert to_multiset(
        nearest_neighbours(build_index(vectors_df), vectors_df, 20)
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(vectors_df), vectors_df, 5).collect() == []
