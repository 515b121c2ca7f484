"""SentencePiece encoding and decoding, producing the same token ids as the reference library.

Each word is scanned once by an Aho-Corasick automaton built from the vocabulary. At every position, its output links
list all pieces that end there, and each piece is used to update the best score for that position (Viterbi).

For a unigram model, a path's score is the sum of its piece scores. BPE models use the same search with different
scoring: the BPE encoding is the unique path in which every pair of adjacent pieces re-encodes to that same pair
(Berglund and van der Merwe, 2023). Transitions between such pieces score zero, and all others are disallowed.
"""

import array
import functools
import heapq
import itertools
import math
import operator
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.piece_models import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Piece,
    PieceModel,
)
from skyledger.llm.tasks import WorkerCache, map_text_batches, broadcast_value
from skyledger.llm.texts import (
    TextBatch,
    binary_array,
    binary_parts,
    list_array,
    offsets,
    struct_array,
)

# SentencePiece's penalty for an unknown character (relative to the lowest piece score), and the text it decodes to.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "

_PAIR_CACHE_SIZE = 1 << 18


class Segmenter:
    """Finds the highest-scoring segmentation of a word into pieces."""

    def __init__(self, model: PieceModel):
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece) - 1, 0.0 if model.is_bpe else score)
            )
        self._automaton.make_automaton()
        if model.is_bpe:
            self._unknown_score, self._may_follow = 0.0, functools.lru_cache(
                _PAIR_CACHE_SIZE
            )(self._stay_apart)
        else:
            self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
            self._may_follow = lambda *pair: True

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merges (highest score first, then leftmost) on ``left + right`` yield the same pieces."""
        symbols = [*left, *right]
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
        ]:
            if max(scores) == -math.inf:
                break
            pos = scores.index(max(scores))
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([left, right] if left else [right])

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[str, int, float]]]:
        """Return all matching pieces and out-of-vocabulary characters in ``word``, ordered by end position."""
        matches = self._automaton.iter(word)
        if all(map(self._scores.__contains__, word)):
            return matches
        unknown = (
            (pos, (char, 0, self._unknown_score))
            for pos, char in enumerate(word)
            if char not in self._scores
        )
        return heapq.merge(matches, unknown, key=operator.itemgetter(0))

    def segment(self, word: str) -> list[str]:
        """Split a normalised ``word`` into pieces and unknown characters."""
        best_scores = [0.0] + [-math.inf] * len(word)
        last_pieces = [""] * (len(word) + 1)
        may_follow = self._may_follow
        for pos, (piece, lookback, score) in self._matches(word):
            score += best_scores[pos - lookback]
            if score > best_scores[pos + 1] and may_follow(
                last_pieces[pos - lookback], piece
            ):
                best_scores[pos + 1], last_pieces[pos + 1] = score, piece
        path, pos = [], len(word)
        while pos:
            path.append(last_pieces[pos])
            pos -= len(last_pieces[pos])
        return path[::-1]


def _decode_piece(piece: Piece) -> bytes:
    """Return the bytes that a piece decodes to. Byte pieces have the form ``<0x0A>``."""
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    return {NORMAL: piece.text, UNKNOWN: _UNKNOWN_TEXT}.get(piece.kind, "").encode()


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split because no character or piece spans them."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {
        pair for piece in pieces for pair in itertools.pairwise(piece.encode())
    }:
        is_boundary[pair] = False
    return is_boundary.ravel()


class PieceCodec:
    """Encodes and decodes batches of texts. The automaton and caches are built lazily on each worker."""

    def __init__(self, model: PieceModel):
        self._model = model
        vocab = list(enumerate(model.pieces))
        self._ids = {
            piece.text: token_id for token_id, piece in vocab if piece.kind == NORMAL
        }
        self._byte_ids = {
            _decode_piece(piece)[0]: token_id
            for token_id, piece in vocab
            if piece.kind == BYTE
        }
        self._unknown_id = next(
            token_id for token_id, piece in vocab if piece.kind == UNKNOWN
        )
        self._may_cut = _build_boundary_table(self._ids)
        self._surfaces = pa.array(map(_decode_piece, model.pieces), pa.large_binary())
        self._starts_word = np.array(
            [piece.kind == NORMAL and piece.text[0] == " " for piece in model.pieces]
        )

    @functools.cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model)

    @functools.cached_property
    def _words(self) -> WorkerCache:
        return WorkerCache(functools.partial(map, self._packed_ids))

    @functools.cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model.content)

    def _packed_ids(self, word: bytes) -> bytes:
        ids = array.array("i")
        for piece in self._segmenter.segment(word.decode(errors="replace")):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._unknown_id)
        return ids.tobytes()

    def _normalised(self, texts: pa.Array) -> pa.Array:
        """Normalise ``texts`` and replace whitespace markers with spaces. The library applies any rewrite rules."""
        if self._model.rewrites:
            texts = pa.array(
                map(self._library.normalize, texts.to_pylist()), pa.large_binary()
            )
        else:
            prefix, empty = pa.array([self._model.prefix, b""], pa.large_binary())
            texts = pc.if_else(
                pc.equal(texts, empty),
                texts,
                pc.binary_join_element_wise(prefix, texts, empty),
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def encode(self, texts: TextBatch) -> pa.Array:
        """Return each text's token ids. Texts are split at safe boundaries into words, which are cached per worker."""
        data, bounds = binary_parts(self._normalised(texts.values))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = binary_array(data, word_bounds).dictionary_encode()
        packed = pa.array(
            self._words.lookup(words.dictionary.to_pylist()), pa.large_binary()
        )
        ids, id_bounds = binary_parts(packed.take(words.indices))
        ids = ids.view(np.int32)
        bounds = id_bounds[np.searchsorted(word_bounds, bounds)] // 4
        # Collapse consecutive unknown tokens within a text into one.
        duplicates = np.setdiff1d(
            np.flatnonzero((ids[1:] == self._unknown_id) & (ids[:-1] == ids[1:])) + 1,
            bounds,
        )
        return list_array(
            np.delete(ids, duplicates), bounds - np.searchsorted(duplicates, bounds)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        data, bounds = binary_parts(self._surfaces.take(flat_ids))
        starts = bounds[offsets(pc.list_value_length(ids).fill_null(0).to_numpy())]
        texts = binary_array(data, starts)
        first_nonempty_ids = np.append(flat_ids, self._unknown_id)[
            np.searchsorted(bounds, starts[:-1], side="right") - 1
        ]
        without_prefix = pc.binary_replace_slice(texts, 0, len(self._model.prefix), b"")
        return pc.if_else(self._starts_word[first_nonempty_ids], without_prefix, texts)


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` (the token ids of the full text) and ``round_trip`` (whether they decode back to it) to ``docs``.

    No BOS or EOS token is added, so null or empty text has no ids. ``round_trip`` is false when encoding is lossy due
    to normalisation, an unknown character, or a literal U+2581, which decodes to a space. Ties between paths go to the
    longer final piece. Each row is encoded independently, regardless of its id.
    """
    codec_bc = broadcast_value(docs.sparkSession, PieceCodec(model))

    def encode(texts: TextBatch) -> pa.Array:
        ids = codec_bc.value.encode(texts)
        return struct_array(
            ids=ids, round_trip=pc.equal(codec_bc.value.decode(ids), texts.values)
        )

    encoded = map_text_batches(encode, "ids array<int>, round_trip boolean", "text")
    return docs.withColumns({"ids": encoded.ids, "round_trip": encoded.round_trip})


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``text`` column to ``df`` by decoding its ``ids``.

    Null or empty ``ids`` decode to an empty string, and control pieces produce no output. Null or out-of-range ids are
    treated as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec_bc = broadcast_value(df.sparkSession, PieceCodec(model))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return codec_bc.value.decode(ids).cast(pa.binary())

    return df.withColumn("text", F.make_valid_utf8(decode("ids").cast("string")))
