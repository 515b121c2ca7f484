"""Tests for bit counts conditioned on the word prefix, against a pure Python reference."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import lexicon
from skyledger.llm.bit_predictors import iter_byte_blocks
from skyledger.llm.lexicon import train_lexicon, unpack_tally
from skyledger.llm.word_contexts import Vocabulary, argsort_keys
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_words, documents, random_words


def get_bit_contexts(text: str | None) -> list[tuple]:
    """Return ``(context, bit)`` per bit, where the context is the word's preceding bytes and the byte's preceding bits."""
    words = [*(word + b" " for word in ascii_words(text)), b"\n"]
    byte_contexts = [
        (word[:i], f"{byte:08b}") for word in words for i, byte in enumerate(word)
    ]
    return [
        ((prefix, bits[:bit_index]), int(bit))
        for prefix, bits in byte_contexts
        for bit_index, bit in enumerate(bits)
    ]


def reference_log_odds(training_texts: list, texts: list, leave_out: int) -> dict:
    counts = collections.Counter(
        event for text in training_texts for event in get_bit_contexts(text)
    )

    def log_odds(context: tuple, bit: int) -> int:
        return round(
            10
            * math.log(
                (max(counts[context, bit] - leave_out, 0) + 0.3)
                / (counts[context, 1 - bit] + 0.3)
            )
        )

    return {
        text: [log_odds(*event) for event in get_bit_contexts(text)] for text in texts
    }


@pytest.mark.parametrize("leave_out", [0, 1])
def test_log_odds_match_reference_across_stripes_and_shards(
    spark, monkeypatch, leave_out
):
    monkeypatch.setattr(lexicon, "STRIPE_CONTEXTS", 1000)
    monkeypatch.setattr(lexicon, "_KEYS_AT_ONCE", 100)
    rng = random.Random(3)
    words = random_words(rng, 400)
    corpus = [" ".join(rng.choices(words, k=30)) for _ in range(30)]
    training_texts = [*corpus[:20], *corpus[:3], *EDGE_CASE_TEXTS[1::2]]
    texts = [*corpus[15:], *EDGE_CASE_TEXTS]
    model = train_lexicon(documents(spark, training_texts), spare_bits=30)
    assert model.striping.stripes > 3

    def lookup_log_odds(shard: pa.Table, reader: lexicon.Reader) -> pa.Table:
        ((rows, offsets),) = reader(shard["text"].combine_chunks())
        rows_per_doc = (
            rows.pick(row_slice) for row_slice in map(slice, offsets, offsets[1:])
        )
        return pa.table(
            {
                "text": shard["text"],
                "log_odds": [
                    doc.recalled[doc.live].view(np.int8) for doc in rows_per_doc
                ],
            }
        )

    docs = documents(spark, texts).withColumn("shard", F.expr("int(doc_id % 4)"))
    result = model.consult(
        docs,
        5,
        lookup_log_odds,
        "text string, log_odds array<tinyint>",
        leave_out=leave_out,
    )
    assert dict(result.collect()) == reference_log_odds(
        training_texts, texts, leave_out
    )


def test_slot_and_stripe_counts_scale_with_vocabulary_while_stripe_size_stays_bounded(
    spark, monkeypatch
):
    monkeypatch.setattr(lexicon, "STRIPE_CONTEXTS", 20_000)
    stripings = []
    for vocab_size in (500, 20_000):
        words = random_words(random.Random(vocab_size), vocab_size)
        model = train_lexicon(documents(spark, [*words, *["the"] * vocab_size]))
        stripe_sizes = [len(unpack_tally(row).keys) for row in model.table.collect()]
        num_prefixes = len(
            {
                f"{word} "[:end]
                for word in [*words, "the"]
                for end in range(len(word) + 2)
            }
        )
        assert (
            0.99 * num_prefixes < sum(stripe_sizes) <= num_prefixes
            and max(stripe_sizes) < 30_000
        )
        stripings.append(model.striping)
    small, large = stripings
    assert large.slot_bits >= small.slot_bits + 4 and large.stripes > small.stripes


def test_vocabulary_counts_are_independent_of_block_boundaries():
    texts = ["of the " * 200_000, "The end", "x" * 1_500_000, "of"]
    blocks = list(iter_byte_blocks(pa.array(texts)))
    assert len(blocks) > 2
    for actual, expected in zip(
        Vocabulary(blocks).tally(), Vocabulary([np.concatenate(blocks)]).tally()
    ):
        assert (actual == expected).all()


def test_words_with_same_eight_byte_prefix_do_not_collide():
    texts = [
        "abcdef abcdefg abcdefgh abcdefghi abcdefghj",
        "abcdefg abcdef\x00 abcdefgh abcdeé abcdefé",
        "",
    ]
    vocabulary = Vocabulary(iter_byte_blocks(pa.array(texts)))
    ((rows, _),) = vocabulary.laid_out(vocabulary.tally().log_odds(vocabulary.keys()))
    assert rows.recalled[rows.live].view(np.int8).tolist() == sum(
        reference_log_odds(texts, texts, 0).values(), []
    )


@pytest.mark.parametrize("high_bits", [0, 1 << 40, 1 << 63])
def test_argsort_orders_keys_differing_only_in_bits_used_for_index_packing(high_bits):
    keys = np.random.default_rng(0).integers(
        1 << 16, size=5000, dtype=np.uint64
    ) | np.uint64(high_bits)
    assert (argsort_keys(keys) == np.argsort(keys, kind="stable")).all()


def test_rejects_lookup_results_for_different_input():
    with pytest.raises(RuntimeError, match="changed between two reads"):
        next(
            Vocabulary(iter_byte_blocks(pa.array(["ab"]))).laid_out(
                np.zeros(3, np.uint64)
            )
        )
