"""Tests for raking to target proportions and sampling with the fitted probabilities."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.llm import mixing, queries
from skyledger.llm.mixing import fit_mixture, rake, sample_mixture, classify_topic
from tests.helpers import assert_rows, to_multiset
from tests.llm.corpus import documents, with_conflicting_columns

TARGET_PROPORTIONS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"a": 0.5, "b": 0.5},
}
PROFILE_SCHEMA = "doc_id long, text string, source string, n_tokens long"


def compute_token_proportions(df: pd.DataFrame, dimension: str, weight) -> dict:
    tokens = (df.n_tokens * weight).groupby(df[dimension]).sum()
    return (tokens / tokens.sum()).to_dict()


@pytest.fixture(scope="module")
def docs(spark):
    """Return a skewed corpus with one dominant source and a long tail. Language and length depend on the source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 = 6 THEN 'books' ELSE concat('site', id % 5000) END AS source",
        "if(pmod(hash(id), 10) < if(id % 10 = 6, 3, 8), 'en', 'de') AS lang",
        "if(pmod(hash(id, 1), 3) = 0, 'a', 'b') AS topic",
        "if(id % 10 = 6, 300, 50) + id % 97 AS n_tokens",
    )


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    probabilities, residual = rake(
        tokens, [rows, columns], [np.array([50.0, 50]), np.array([50.0, 50])]
    )
    diagonal = 50 * 6**0.5 / (1 + 6**0.5)
    assert tokens * probabilities == pytest.approx(
        [diagonal, 50 - diagonal, 50 - diagonal, diagonal], abs=0.01
    )
    assert residual < 1e-4


@pytest.mark.parametrize("budget", [None, 2_000_000])
def test_sample_matches_target_proportions(docs, budget):
    mixture = fit_mixture(docs, TARGET_PROPORTIONS, token_budget=budget)
    result = (
        sample_mixture(docs, mixture)
        .toPandas()
        .replace({"source": {"site.*": "pool"}}, regex=True)
    )
    expected = {
        **TARGET_PROPORTIONS,
        "source": {"web": 0.5, "books": 0.25, "pool": 0.25},
    }
    for dimension, target in expected.items():
        assert compute_token_proportions(
            result, dimension, result.probability
        ) == pytest.approx(target, abs=0.001)
        assert compute_token_proportions(
            result, dimension, result.sampled
        ) == pytest.approx(target, abs=0.015)
    expected_tokens = (result.n_tokens * result.probability).sum()
    assert mixture.cells.count() == 12 and result.probability.between(0, 1).all()
    if budget:
        assert expected_tokens == pytest.approx(budget, rel=0.001)
    else:
        assert (
            result.probability.max() == 1
            and fit_mixture(
                docs, TARGET_PROPORTIONS, token_budget=1.03 * expected_tokens
            ).gap
            > 0.001
        )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    mixture = fit_mixture(docs, {"source": 0.5})
    assert to_multiset(mixture.cells.select("cell.source")) == to_multiset(
        docs.select("source").distinct()
    )

    def sample_ids(df, seed):
        return to_multiset(
            sample_mixture(df, mixture, seed=seed).where("sampled").select("doc_id")
        )

    assert (
        sample_ids(docs, 1) == sample_ids(docs.repartition(7), 1) != sample_ids(docs, 2)
    )


@pytest.mark.parametrize("hot_tokens", [50_000, 150_000])
def test_long_tail_sources_get_individual_targets(spark, hot_tokens):
    docs = spark.createDataFrame(
        [(0, "", "hot", hot_tokens), *((n, "", f"s{n}", 100) for n in range(1000))],
        PROFILE_SCHEMA,
    )
    result = sample_mixture(docs, fit_mixture(docs, {"source": 0.5})).toPandas()
    assert compute_token_proportions(result, "source", result.probability)[
        "hot"
    ] == pytest.approx(1 / (1 + 10_000 / hot_tokens**0.5))
    assert result[result.source != "hot"].sampled.all()


def test_temperature_scaling_applies_when_all_sources_are_rare(spark):
    docs = spark.createDataFrame(
        [(n, "", f"s{n}", 400 if n % 10 == 0 else 100) for n in range(2000)],
        PROFILE_SCHEMA,
    )
    result = sample_mixture(docs, fit_mixture(docs, {"source": 0.5}))
    assert_rows(
        result.select("n_tokens", "probability").distinct(), [(100, 1.0), (400, 0.5)]
    )


def test_tiny_source_is_fully_sampled_without_shrinking_mixture(spark):
    rows = [
        (1, "", "a", 40_000),
        (2, "", "b", 10_000),
        (3, "", "c", 1),
        (4, "", "d", 0),
    ]
    docs = spark.createDataFrame(rows, PROFILE_SCHEMA)
    result = sample_mixture(docs, fit_mixture(docs, {"source": 0.5}))
    assert_rows(
        result.select("source", "probability"),
        [("a", 0.5), ("b", 1.0), ("c", 1.0), ("d", 1.0)],
    )


def test_distributed_raking_matches_in_memory_raking(docs, as_if_large, monkeypatch):
    docs, targets = docs.replace("site7", None, "source"), {
        "source": 0.5,
        "lang": {"en": 0.7, None: 0.3},
    }

    def fit_probabilities() -> np.ndarray:
        mixture = fit_mixture(docs, targets, token_budget=500_000)
        assert mixture.gap < 1e-4
        return (
            sample_mixture(docs, mixture)
            .toPandas()
            .sort_values("doc_id")
            .probability.to_numpy()
        )

    in_memory = fit_probabilities()
    monkeypatch.setattr(mixing, "IN_MEMORY_CELLS", 0)
    assert in_memory.all() and fit_probabilities() == pytest.approx(in_memory)


def test_handles_edge_case_rows_and_targets(spark):
    rows = [
        (1, "x", "a", 30),
        (1, "x", "a", 30),
        (None, None, "b", 20),
        (2, "", "b", None),
        (3, "y", None, 9),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, PROFILE_SCHEMA), "probability", "draw", "tokens"
    )
    result = sample_mixture(
        docs,
        fit_mixture(docs, {"source": {"a": 1, "b": 1, "absent": 5}}, token_budget=30),
    )
    assert_rows(
        result.select("doc_id", "probability"),
        [(1, 0.25), (1, 0.25), (None, 0.75), (2, 0.75), (3, 0.0)],
    )
    assert result.where("doc_id = 1").distinct().count() == 1 and result.columns == [
        *docs.columns,
        "sampled",
    ]
    with pytest.raises(ValueError, match="positive share"):
        fit_mixture(docs, {"source": {"absent": 1}})


@pytest.mark.parametrize("rows", [[], [(1, "", "a", 0)], [(1, "x", None, 1)]])
def test_keeps_all_rows_when_no_rebalancing_is_needed(spark, rows):
    docs = spark.createDataFrame(rows, PROFILE_SCHEMA)
    assert sample_mixture(docs, fit_mixture(docs, {"source": 0.5})).where(
        "sampled"
    ).count() == len(rows)


def test_classify_topic_returns_first_matching_topic(spark):
    docs = documents(spark, ["x = 1 under the MIT License", "x = 1", "plain", None])
    topics = [
        topic for (topic,) in docs.select(classify_topic(F.col("text"))).collect()
    ]
    assert topics == ["legal", "technical", "general", "general"]


def test_query_applies_temperature_scaling_to_every_dimension(spark, medium_data):
    result = queries.source_mix(spark, medium_data).toPandas()
    assert (
        len(result) == queries.read(spark, medium_data, "documents").count()
        and 0.3 < result.sampled.mean() < 1
    )
    for dimension, exponent in queries.MIX_TARGETS.items():
        scaled_weights = (
            pd.Series(compute_token_proportions(result, dimension, 1)) ** exponent
        )
        expected = (scaled_weights / scaled_weights.sum()).to_dict()
        assert compute_token_proportions(
            result, dimension, result.probability
        ) == pytest.approx(expected, abs=0.001)
