"""Validate token counts against the reference tokenizer libraries."""

import base64
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries, token_counts
from skyledger.llm.tasks import tokenizer_path
from skyledger.llm.texts import TextBatch
from skyledger.llm.token_counts import LengthTable, count_tokens
from tests.helpers import to_multiset, physical_plan, table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TOKENIZER_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
    "byte_bpe_multi_50k.tiktoken",
]


def load_reference_token_counter(path: str):
    if path.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = token_counts.RANK_FILE_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_for_edge_case_and_long_texts(spark, name):
    path = tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS * 3, "A long text, said again. " * 50_000]
    reference_counter = load_reference_token_counter(path)
    counts_df = count_tokens(documents(spark, texts), path, table_slots=64)
    assert to_multiset(counts_df.drop("text")) == to_multiset(
        enumerate(map(reference_counter, texts))
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_text_preserves_token_count(name):
    path = tokenizer_path(name)
    tokenizer = token_counts._LOADERS[name.rpartition(".")[2]](Path(path).read_bytes())
    reference_counter = load_reference_token_counter(path)
    assert len(tokenizer.cut(TextBatch(pa.array(["one two three"])))[0]) == 3
    fragments = [
        *"aZé1.'▁ \t\n\x0b\x1c\x85  ́中😀",
        " ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.sampled_from(fragments), max_size=14).map("".join))
    def check_token_count(text):
        starts, ends = tokenizer.cut(TextBatch(pa.array([text])))
        assert sum(
            tokenizer.lengths(
                [text.encode()[start:end] for start, end in zip(starts, ends)]
            )
        ) == reference_counter(text)

    check_token_count()


def test_text_is_not_split_when_tokenizer_merges_across_words(spark, tmp_path):
    model = tokenizers.models.BPE(
        {"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")]
    )
    tokenizers.Tokenizer(model).save(path := str(tmp_path / "phrases.json"))
    assert (
        count_tokens(documents(spark, ["a a"]), f"file://{path}").first().n_tokens == 1
    )


def test_length_table_lookup_requires_exact_byte_match():
    table = LengthTable({b"ab": 1, b"sixteen_bytes_16": 5, b"eight_by": 3}, slots=1024)
    texts = TextBatch(
        pa.array(["ab ab\x00 a sixteen_bytes_16 sixteen_bytes_16x eight_by eight_byt"])
    )
    assert table.lookup(texts.data, *texts.words()).tolist() == [
        1,
        -1,
        -1,
        5,
        -1,
        3,
        -1,
    ]


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    path = tokenizer_path(TOKENIZER_FILES[0])
    docs_df = documents(spark, ["a b", "a b", "c"], [1, 1, None])
    counts_df = count_tokens(with_conflicting_columns(docs_df, "n_tokens"), path)
    assert to_multiset(counts_df.select("doc_id", "n_tokens", "row")) == to_multiset(
        [(1, 2, "extra")] * 2 + [(None, 1, "extra")]
    )
    assert count_tokens(documents(spark, []), path).collect() == []
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(docs_df, "vocabulary.txt")


def test_query_counts_tokens_for_every_document_without_shuffle(spark, medium_data):
    reference_counter = load_reference_token_counter(
        tokenizer_path(queries.WORD_TOKENIZER)
    )
    counts_df = queries.token_counts(spark, medium_data)
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n_tokens := reference_counter(row["text"]),
            n_tokens > 2048,
        )
        for row in table_rows(medium_data, "documents")
    ]
    assert "Exchange" not in physical_plan(counts_df)
    assert (
        counts_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert to_multiset(counts_df) == to_multiset(expected)
