"""Tests for SentencePiece encoding and decoding against the reference library."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.piece_models import PieceModel
from skyledger.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from skyledger.llm.tasks import tokenizer_path
from skyledger.llm.texts import TextBatch
from tests.helpers import physical_plan, table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def field(field_number: int, content: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(content)]) + content


def encode_piece_proto(piece: str, score: float = 0.0, kind: int = 1) -> bytes:
    return field(
        1,
        field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, kind]),
    )


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(tokenizer_path(queries.PIECE_TOKENIZER)).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def test_token_ids_match_sentencepiece_for_arbitrary_text(content, library):
    codec = PieceCodec(PieceModel.parse(content))
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, len(library))]
    rng = random.Random(1)
    texts = ["".join(rng.choices(pieces, k=3)) for _ in range(4000)] + [
        " " * count + "a" for count in range(70)
    ]
    assert codec.encode(TextBatch(pa.array(texts))).to_pylist() == library.encode(texts)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.text() | st.text("ae -=▁\n", max_size=40))
    def assert_encoding_matches(text):
        assert codec.encode(TextBatch(pa.array([text]))).to_pylist() == [
            library.encode(text)
        ]

    assert_encoding_matches()


def test_unigram_model_selects_most_likely_segmentation():
    # This synthetic vocabulary has no byte fallback and collapses whitespace, which is the model default.
    rng = random.Random(2)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "▁a",
        "▁ab",
        "abc",
        "cab",
        "bca",
        "▁abca",
        "cx",
    ]
    model_proto = encode_piece_proto("<unk>", kind=2) + b"".join(
        encode_piece_proto(piece, -rng.uniform(1, 9)) for piece in pieces
    )
    codec = PieceCodec(PieceModel.parse(model_proto))
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("aaabbbccc  xé", k=rng.randrange(16))) for _ in range(2000)
    ]
    ids = codec.encode(TextBatch(pa.array(texts)))
    assert ids.to_pylist() == reference.encode(texts)
    assert [text.decode() for text in codec.decode(ids).to_pylist()] == list(
        map(reference.decode, ids.to_pylist())
    )


def test_rejects_model_with_user_defined_pieces(content):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(content + encode_piece_proto("<tool>", kind=4))


def test_edge_case_and_long_texts_round_trip(spark, content, library):
    texts = [*EDGE_CASE_TEXTS * 2, "so long " * 200_000, "unbroken" * 10_000]
    model = PieceModel.parse(content)
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 1] * (len(texts) // 2)), "ids"
    )
    encoded_df = encode_pieces(docs, model).withColumnRenamed("text", "original")
    rows = decode_pieces(encoded_df, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        original = row.original or ""
        assert row.ids == library.encode(original)
        assert row.text == original.replace("▁", " ") and row.round_trip == (
            "▁" not in original
        )
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_decodes_id_sequences_not_produced_by_encoder(spark, content, library):
    hello_id = library.encode("Hello")[0]
    space_byte = 3 + 0x20
    lead_byte = 3 + 0xC3
    in_vocab_ids = [
        [1, hello_id, 2],
        [hello_id, 0, hello_id],
        [0],
        [space_byte, hello_id],
        [hello_id, lead_byte],
        [2],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*in_vocab_ids, None, [], [None, -5, 10**6]]],
        "ids array<int>",
    )
    decoded = [
        row.text
        for row in decode_pieces(
            ids_df.coalesce(1), PieceModel.parse(content)
        ).collect()
    ]
    assert decoded == [
        *map(library.decode, in_vocab_ids),
        "",
        "",
        library.decode([0, 0, 0]),
    ]


def test_query_encodes_each_document_once_without_shuffle(spark, medium_data, library):
    encoded_df = queries.piece_encodings(spark, medium_data)
    assert (
        "Exchange" not in physical_plan(encoded_df)
        and physical_plan(encoded_df).count("by_block(") == 1
    )
    expected = {
        row["doc_id"]: library.encode(row["text"])
        for row in table_rows(medium_data, "documents")
    }
    expected = {doc_id: (ids, len(ids), True) for doc_id, ids in expected.items()}
    assert {row.doc_id: row[1:] for row in encoded_df.collect()} == expected
