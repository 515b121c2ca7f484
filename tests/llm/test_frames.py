"""Tests for the shared join, filter, cache and hashing utilities."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm import frames, texts
from skyledger.llm.components import connected_components
from skyledger.llm.tasks import WorkerCache
from skyledger.session import session_settings
from tests.helpers import to_multiset
from tests.llm.corpus import ascii_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé\x00 \n ", max_size=40), min_size=1, max_size=8)
)
def test_word_hashes_match_iff_words_match(values):
    hashes, offsets = texts.TextBatch(pa.array(values, pa.string())).word_hashes()
    words = [ascii_words(value) for value in values]
    assert np.diff(offsets).tolist() == list(map(len, words))
    pairs = set(zip(hashes.tolist(), sum(words, [])))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_texts_are_not_split_across_blocks(monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 10)
    values = ["a" * 25, None, "bb", "c" * 9, "", "d"]
    result = [
        (values[row_slice], block.values.to_pylist())
        for row_slice, block in texts.blocks(pa.array(values))
    ]
    assert len(result) == 3
    assert all(
        [(value or "").encode() for value in inputs] == block_values
        for inputs, block_values in result
    )


def test_worker_cache_evicts_unused_entries():
    computed_keys = []
    cache = WorkerCache(
        lambda keys: computed_keys.extend(keys) or map(len, keys), max_bytes=2000
    )
    for i in range(100):
        assert cache.lookup([b"hot", b"%5d" % i]) == [3, 5]
    cache.lookup([b"    0"])
    assert (computed_keys.count(b"hot"), computed_keys.count(b"    0")) == (1, 2)


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 200)
    df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id % 1000)"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        joined_df = frames.join_per_key(
            df, df.groupBy("key").count(), "key", "count", "id"
        )
        result = joined_df.select(
            "id", "key", "count", F.spark_partition_id().alias("task")
        ).toPandas()
    assert sorted(result.id) == list(range(30_000))
    assert (result["count"] == result.groupby("key").id.transform("size")).all()
    assert result.task.value_counts().max() < 4500


@pytest.mark.parametrize("words", [1, frames.SIEVE_WORDS])
def test_bloom_filter_splits_rows_without_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(frames, "SIEVE_WORDS", words)
    df = spark.range(1000).selectExpr(
        "nullif(id, 7) AS id", "'extra' AS word", "'extra' AS bits"
    )
    members_df = df.where("id % 10 = 0 OR id IS NULL")
    bloom_filter = frames.BloomFilter(members_df.select("id"))
    matches = to_multiset(bloom_filter.maybe_listed(df, "id"))
    assert matches + to_multiset(bloom_filter.unlisted(df, "id")) == to_multiset(df)
    assert matches >= to_multiset(members_df) and (
        words == 1 or matches == to_multiset(members_df)
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 200), 100)
    star = [(999, leaf) for leaf in range(300, 400)]
    edges = [*zip(chain, chain[1:]), *star, (1, 2), (2, 3), (3, 1), (3, 1), (5, 5)]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == {2: 1, 3: 1, 999: 300} | dict.fromkeys(
        range(101, 200), 100
    ) | dict.fromkeys(range(301, 400), 300)
