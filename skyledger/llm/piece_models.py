"""Parse SentencePiece ``.model`` files for the model type and normalisation rules, which the library doesn't expose."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from skyledger.llm.tasks import read_file

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_ENTRY, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5
_UNIGRAM, _BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    stream = iter(message)

    def read_varint(first_byte: int) -> int:
        return (
            first_byte
            if first_byte < 0x80
            else first_byte & 0x7F | read_varint(next(stream)) << 7
        )

    for first_byte in stream:
        field_number, wire_type = divmod(read_varint(first_byte), 8)
        if wire_type == 0:
            yield field_number, read_varint(next(stream))
        else:
            size = (
                read_varint(next(stream)) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
            yield field_number, bytes(next(stream) for _ in range(size))


class Piece(NamedTuple):
    """A vocabulary entry, with whitespace markers (U+2581) replaced by spaces."""

    text: str
    score: float
    kind: int

    @classmethod
    def parse(cls, entry: bytes) -> "Piece":
        fields = dict(_iter_protobuf_fields(entry))
        (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
        return cls(
            fields[_TEXT].decode().replace(SPACE_MARK, " "),
            score,
            fields.get(_KIND, NORMAL),
        )


class PieceModel(NamedTuple):
    """A parsed unigram or BPE model.

    ``pieces`` is the vocabulary indexed by token id, ``prefix`` is the dummy prefix prepended to each text, and
    ``rewrites`` is true if the model normalises characters or removes extra whitespace.
    """

    content: bytes
    pieces: list[Piece]
    is_bpe: bool
    prefix: bytes
    rewrites: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        fields = list(_iter_protobuf_fields(content))
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value for field_number, value in fields if field_number == spec
                    )
                )
            )
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        pieces = [
            Piece.parse(value)
            for field_number, value in fields
            if field_number == _ENTRY
        ]
        if (
            trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer.get(_WHITESPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_WHITESPACE, True)
            or any(
                piece.kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces
            )
        ):
            raise ValueError(
                "Need a unigram or BPE model with leading space marks and no user-defined pieces"
            )
        return cls(
            content,
            pieces,
            is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
            prefix=b" " if normalizer.get(_ADD_DUMMY_PREFIX, True) else b"",
            rewrites=bool(
                normalizer.get(_CHARACTER_MAP)
                or normalizer.get(_REMOVE_EXTRA_WHITESPACE, True)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        return cls.parse(read_file(spark, path))
