"""Exact token counting using a two-tier pre-token lookup, without shuffling pre-tokens.

Text is split at whitespace that the tokenizer never merges across, so its token count is the sum over its pre-tokens.
The first tier is a broadcast hash table of token counts for frequent pre-tokens. The second is a per-worker cache in
front of the tokenizer library. Both match on the full pre-token, so they affect performance but never the counts.
"""

import base64
import collections
import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tasks import (
    WorkerCache,
    map_text_batches,
    read_file,
    broadcast_value,
)
from skyledger.llm.texts import (
    GOLDEN,
    TextBatch,
    between,
    blocks,
    span_prefixes,
    mix64,
    span_bytes,
    segment_sums,
)
from skyledger.session import estimated_bytes

# Pre-tokenization regex for byte-level tiktoken vocabularies; rank files do not include it.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_KEY_BYTES = 16
_SAMPLE_TASKS = 6

Spans = tuple[np.ndarray, np.ndarray]


def _whole_text_spans(texts: TextBatch) -> Spans:
    return texts.bounds[:-1], texts.bounds[1:] - 1


def _split_at_single_spaces(texts: TextBatch, *, keep_space: bool) -> Spans:
    """Split at each space that is neither followed by whitespace nor preceded by a space or U+2581."""
    prev_byte = texts.data[:-2]
    curr_byte = texts.data[1:-1]
    next_byte = texts.data[2:]
    # In UTF-8, non-ASCII whitespace starts with 0xC2 or 0xE1 to 0xE3, and U+2581 is E2 96 81.
    starts_word = (
        between(next_byte, "!", "~")
        | between(next_byte, "\xc3", "\xe0")
        | (next_byte > 0xE3)
    )
    splits = (
        np.flatnonzero(
            (curr_byte == ord(" "))
            & starts_word
            & (prev_byte > ord(" "))
            & (prev_byte != 0x81)
        )
        + 1
    )
    starts, ends = _whole_text_spans(texts)
    return np.sort(np.concatenate((starts, splits + (not keep_space)))), np.sort(
        np.concatenate((splits, ends))
    )


class _Tokenizer(NamedTuple):
    """A tokenizer adapter: ``cut`` splits texts into pre-tokens, and ``count`` yields the token count of each."""

    cut: Callable[[TextBatch], Spans]
    count: Callable[[list[str]], Iterator[int]]

    def lengths(self, pretokens: list[bytes]) -> Iterator[int]:
        for start in range(0, len(pretokens), 4096):
            yield from self.count(
                [
                    pretoken.decode(errors="replace")
                    for pretoken in pretokens[start : start + 4096]
                ]
            )


def _choose_splitter(tokenizer: tokenizers.Tokenizer) -> Callable[[TextBatch], Spans]:
    """Choose a whitespace splitter only if the pre-tokenizer also splits there and no added token can span a split."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    pre_tokenizer = tokenizer.pre_tokenizer
    if not pre_tokenizer or any(
        token.lstrip or token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    ):
        return _whole_text_spans
    pretokens = [pretoken for pretoken, _ in pre_tokenizer.pre_tokenize_str("a b\tc")]
    if pretokens == ["a", "b", "c"] and not isinstance(
        tokenizer.normalizer, tokenizers.normalizers.BertNormalizer
    ):
        return TextBatch.words
    if pretokens == ["a", "Ġb", "ĉ", "c"] and not tokenizer.normalizer:
        return functools.partial(_split_at_single_spaces, keep_space=True)
    return _whole_text_spans


def _load_json(content: bytes) -> _Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = functools.partial(tokenizer.encode, add_special_tokens=False)
    return _Tokenizer(
        _choose_splitter(tokenizer), lambda pretokens: map(len, map(encode, pretokens))
    )


def _load_pieces(content: bytes) -> _Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    has_multiword_pieces = any(
        "▁" in model.id_to_piece(piece_id).lstrip("▁") for piece_id in range(len(model))
    )
    # SentencePiece prepends a space to each input, which replaces the one removed by the split.
    can_split_words = model.normalize("a") == "▁a" and not has_multiword_pieces
    splitter = (
        functools.partial(_split_at_single_spaces, keep_space=False)
        if can_split_words
        else _whole_text_spans
    )
    return _Tokenizer(
        splitter, lambda pretokens: map(len, model.encode(pretokens, num_threads=1))
    )


def _load_ranks(content: bytes) -> _Tokenizer:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    splitter = functools.partial(_split_at_single_spaces, keep_space=True)
    return _Tokenizer(
        splitter, lambda pretokens: map(len, map(encoding.encode_ordinary, pretokens))
    )


_LOADERS = {"json": _load_json, "model": _load_pieces, "tiktoken": _load_ranks}


class LengthTable:
    """A hash table mapping pre-tokens of up to 16 bytes to their token counts, using 18 bytes per slot.

    Each pre-token has two candidate slots. Earlier ``entries`` take priority; an entry is dropped if both are occupied.
    """

    def __init__(self, entries: dict[bytes, int], slots: int):
        self._heads, self._tails = np.zeros((2, slots), np.uint64)
        self._lengths = np.full(slots, -1, np.int16)
        pretokens = TextBatch(pa.array(list(entries), pa.large_binary()))
        heads, tails = self._keys(pretokens.data, *_whole_text_spans(pretokens))
        lengths = np.array(list(entries.values()), np.int16)
        pending = np.arange(len(entries))
        for attempt in range(2):
            candidates, first_idx = np.unique(
                self._slots(heads[pending], tails[pending], attempt), return_index=True
            )
            is_free = self._lengths[candidates] < 0
            slot_idx = candidates[is_free]
            entry_idx = pending[first_idx[is_free]]
            self._heads[slot_idx], self._tails[slot_idx], self._lengths[slot_idx] = (
                heads[entry_idx],
                tails[entry_idx],
                lengths[entry_idx],
            )
            pending = np.delete(pending, first_idx[is_free])

    @staticmethod
    def _keys(
        data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return span_prefixes(data, starts, ends), span_prefixes(data, starts + 8, ends)

    def _slots(self, heads: np.ndarray, tails: np.ndarray, attempt: int) -> np.ndarray:
        return (
            (mix64(heads + (tails + attempt) * GOLDEN) >> 32) * len(self._lengths) >> 32
        ).view(np.int64)

    def _probe(self, heads: np.ndarray, tails: np.ndarray, attempt: int) -> np.ndarray:
        slots = self._slots(heads, tails, attempt)
        return np.where(
            (self._heads[slots] == heads) & (self._tails[slots] == tails),
            self._lengths[slots],
            -1,
        )

    def lookup(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each span of ``data``, or -1 if it is not in the table."""
        heads, tails = self._keys(data, starts, ends)
        lengths = self._probe(heads, tails, 0).astype(np.int64)
        miss_idx = np.flatnonzero(lengths < 0)
        lengths[miss_idx] = self._probe(heads[miss_idx], tails[miss_idx], 1)
        lengths[ends - starts > _KEY_BYTES] = -1
        return lengths


class _TokenCounter:
    """A per-worker token counter that checks the broadcast table, then falls back to the worker cache."""

    def __init__(self, loader: Callable[[], _Tokenizer], table: LengthTable):
        self._load, self._table = loader, table

    @functools.cached_property
    def _tokenizer(self) -> _Tokenizer:
        return self._load()

    @functools.cached_property
    def _cache(self) -> WorkerCache:
        return WorkerCache(self._tokenizer.lengths)

    def count(self, texts: TextBatch) -> pa.Array:
        starts, ends = self._tokenizer.cut(texts)
        lengths = self._table.lookup(texts.data, starts, ends)
        miss_idx = np.flatnonzero(lengths < 0)
        misses = span_bytes(
            texts.data, starts[miss_idx], ends[miss_idx]
        ).dictionary_encode()
        lengths[miss_idx] = np.array(self._cache.lookup(misses.dictionary.to_pylist()))[
            misses.indices.to_numpy()
        ]
        return pa.array(segment_sums(lengths, texts.group(starts)))


def _frequent_pretokens(
    sample: DataFrame, loader: Callable[[], _Tokenizer], limit: int
) -> dict[bytes, int]:
    """Return token counts for up to ``limit`` pre-tokens that repeat in ``sample``, most frequent first."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, freqs = loader(), collections.Counter()
        for batch in batches:
            for _, texts in blocks(batch["text"]):
                starts, ends = tokenizer.cut(texts)
                fits_key = ends - starts <= _KEY_BYTES
                values, counts = (
                    span_bytes(texts.data, starts[fits_key], ends[fits_key])
                    .value_counts()
                    .flatten()
                )
                freqs.update(dict(zip(values.to_pylist(), counts.to_numpy().tolist())))
                if len(freqs) > 2 * limit:
                    freqs = collections.Counter(dict(freqs.most_common(limit)))
        frequent = {
            pretoken: count
            for pretoken, count in freqs.most_common(limit // _SAMPLE_TASKS)
            if count > 1
        }
        if frequent:
            columns = [
                list(frequent),
                list(frequent.values()),
                list(tokenizer.lengths(list(frequent))),
            ]
            yield pa.record_batch(columns, names=["pretoken", "seen", "length"])

    candidates = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        find_candidates, "pretoken binary, seen long, length long"
    )
    merged = (
        candidates.toArrow()
        .group_by(["pretoken", "length"])
        .aggregate([("seen", "sum")])
    )
    ranked = merged.sort_by([("seen_sum", "descending")])
    return dict(zip(ranked["pretoken"].to_pylist(), ranked["length"].to_pylist()))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    table_slots: int = 1 << 18,
    sample_bytes: int = 16 << 20,
) -> DataFrame:
    """Add an ``n_tokens`` column that matches the tokenizer library's count for each full text.

    ``tokenizer_file`` is a tokenizers ``.json``, a SentencePiece ``.model`` or a ``.tiktoken`` rank file. No special
    tokens, truncation or padding are applied, and special-token strings in the text follow the library's defaults.
    Tokenizers that can merge across words receive unsplit texts, which is equally exact but slower.

    The broadcast table has ``table_slots`` slots and is populated from a random sample of roughly ``sample_bytes`` of
    stored documents. Null or empty text has zero tokens. Each row is counted independently, regardless of its id.
    """
    spark = docs.sparkSession
    extension = tokenizer_file.rpartition(".")[2]
    if extension not in _LOADERS:
        raise ValueError(
            f"A tokenizer file must end in one of {', '.join(_LOADERS)}: {tokenizer_file}"
        )
    loader = functools.partial(_LOADERS[extension], read_file(spark, tokenizer_file))
    sample = docs.select("text").sample(
        min(1.0, sample_bytes / max(1, estimated_bytes(docs))), seed=0
    )
    counter = broadcast_value(
        spark,
        _TokenCounter(
            loader,
            LengthTable(_frequent_pretokens(sample, loader, table_slots), table_slots),
        ),
    )
    return docs.withColumn(
        "n_tokens",
        map_text_batches(
            lambda texts: counter.value.count(texts), "long", F.col("text")
        ),
    )
