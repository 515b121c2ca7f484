"""Tests for the parity-sketch similarity join against a brute-force all-pairs reference."""

import itertools
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import frames, jaccard_join, queries, queries_sql
from skyledger.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from skyledger.llm.parity_sketches import (
    Candidates,
    Similarity,
    pack_sets,
    sketch_texts,
)
from skyledger.llm.texts import TextBatch
from skyledger.sources.tables import table_path
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    documents,
    random_words,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = ascii_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(
    texts: list, similarity: Similarity
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def reference_clusters(texts: list, similarity: Similarity) -> list[tuple]:
    labels = list(range(len(texts)))
    for pair in reference_similar_pairs(texts, similarity):
        low, high = sorted(labels[doc_id] for doc_id in pair)
        labels = [low if label == high else label for label in labels]
    shingle_counts = [len(shingles(text, similarity.words)) for text in texts]
    return [
        (doc_id, shingle_counts[doc_id], label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        random_words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def hard_texts() -> list:
    """Return many near-duplicates around the threshold, a transitive chain, a shared passage, varied lengths and edge cases."""
    rng = random.Random(7)
    base, chain, passage = (random_words(rng, count) for count in (150, 500, 120))
    texts = [replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(120)]
    texts += [chain[start : start + 200] for start in range(0, 300, 12)]
    texts += [passage + random_words(rng, rng.randint(5, 60)) for _ in range(40)]
    texts += [chain[:length] for length in (*range(1, 30), *range(205, 500, 45))]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\n B ",
        "é",
        "É",
        "la " * 50,
        "la " * 7,
    ]


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(4, 85)])
def test_clusters_match_brute_force_reference(spark, hard_texts, similarity):
    result = near_duplicate_groups(documents(spark, hard_texts), similarity)
    assert to_multiset(result) == to_multiset(
        reference_clusters(hard_texts, similarity)
    )


def test_finds_all_pairs_when_buckets_are_split_across_tasks(
    spark, as_if_large, hard_texts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", 3000)
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 20)
    monkeypatch.setattr(frames, "SIEVE_WORDS", 1)
    docs = documents(spark, hard_texts)
    assert to_multiset(near_duplicate_groups(docs)) == to_multiset(
        reference_clusters(hard_texts, Similarity())
    )

    edges, membership = similar_pairs(docs)
    set_keys = {row.doc_id: row.set_key for row in membership.collect()}
    expected = {
        (*sorted(map(set_keys.get, pair)), score)
        for pair, score in reference_similar_pairs(hard_texts, Similarity()).items()
    }
    assert to_multiset(edges) == to_multiset(
        edge for edge in expected if edge[0] != edge[1]
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_pairs_at_threshold_share_more_cells_than_can_be_pruned(percent):
    rng = random.Random(percent)
    similarity = Similarity(1, percent)
    for size in (*range(1, 700), 5000):
        words = random_words(rng, size * 100 // percent)
        small, large = sketch_texts(
            TextBatch(pa.array([" ".join(words[:size]), " ".join(words)])), similarity
        ).to_pylist()
        shared_cells = max(
            (
                set(small["own"]["cells"]) & set(large[band]["cells"])
                for band in ("own", "below")
            ),
            key=len,
        )
        assert len(shared_cells) > small["own"]["spare"]


def test_hamming_distance_is_close_lower_bound_on_symmetric_difference(hard_texts):
    texts = [text for text in hard_texts if ascii_words(text)]
    candidates = Candidates(
        pack_sets(TextBatch(pa.array(texts)), Similarity())
        .field("shingles")
        .to_pylist(),
        Similarity(),
    )
    lower_bounds = candidates.hamming(0, np.arange(len(texts)))
    exact_distances = np.array(
        [len(shingles(texts[0], 5) ^ shingles(text, 5)) for text in texts]
    )
    assert (lower_bounds <= exact_distances).all() and (
        lower_bounds >= 0.25 * exact_distances
    ).all()


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(8)
    short_a, short_b, long = (random_words(rng, count) for count in (103, 103, 120_000))
    texts = [
        short_a,
        short_a[:88],
        short_b,
        short_b[:87],
        long,
        long[:110_000],
        long[:90_000] + random_words(rng, 30_000),
    ]
    result = near_duplicate_groups(
        documents(spark, map(" ".join, texts)), Similarity(4, 85)
    )
    assert [row.component_id for row in result.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_deduplicates_with_null_or_duplicate_ids_and_conflicting_columns(spark):
    a, b, c = (" ".join(random_words(random.Random(seed), 60)) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (9, a + " x"),
        (None, a + " y"),
        (9, b),
        (None, c),
        (None, c),
        (1, ""),
        (2, ""),
        (3, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, *reversed(list(zip(*rows)))), "component_id", "root"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(5, a), (9, b), (None, c), (1, ""), (2, ""), (3, None)]
    )
    expected = zip((doc_id for doc_id, _ in rows), [5, 5, 5, 5, 9, None, None, 1, 2, 3])
    assert to_multiset(
        near_duplicate_groups(docs).select("doc_id", "component_id")
    ) == to_multiset(expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="50 to 100"):
        Similarity(percent=30)


def test_query_matches_reference_sql(spark, small_data):
    expected = duckdb.read_parquet(table_path(small_data, "documents")).query(
        "documents", queries_sql.NEAR_DUPLICATES
    )
    result = queries.near_duplicates(spark, small_data)
    assert result.columns == expected.columns
    assert to_multiset(result) == to_multiset(expected.fetchall())
