"""Detect secrets in text using regex rules and the likelihood ratio of two character-level Markov models.

One model represents random strings and the other ordinary identifiers and words. Each long run of key characters is
scored by its log-likelihood ratio, which catches keys that no rule matches. A run that looks ordinary as a whole, such
as a path, is searched for random substrings. Both models are trained on labelled samples, which ``label_samples`` can
extract from the corpus itself.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tasks import map_text_batches, broadcast_value
from skyledger.llm.texts import (
    TextBatch,
    between,
    blocks,
    list_array,
    lower,
    offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    span_bytes,
    struct_array,
    segment_sums,
)


class Rule(NamedTuple):
    """A regex rule. A match is a secret if its value (last group, or whole match) is at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
KINDS = (*(rule.kind for rule in RULES), "random")

# Characters used in keys and identifiers. The leading space is the start-of-sequence symbol.
ALPHABET = (
    " " + string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/_-"
)
_UPPERCASE_ALPHABET_SIZE = len(string.digits + string.ascii_uppercase)

# Matches whole words in camelCase, snake_case or CONSTANT_CASE, each with an optional short numeric suffix.
_IDENTIFIER_PATTERN = r"^[_/-]*(([A-Z]?[a-z]{3,}|[A-Z]?[a-z]{1,2}[_/-]|[A-Z]{2,}([_-]|$))[0-9]{0,2}[_/-]*)+$"
_SAMPLE_LENGTH = 12

_BYTE_TO_ALPHABET_INDEX = np.array(
    [max(0, ALPHABET.find(chr(byte))) for byte in range(256)]
)
# Weights for the order-2, order-1, order-0, uniform and repeat-last-character models. The uniform term caps the cost
# of a single character, and the repeat term keeps separator lines and padding from looking random.
_INTERPOLATION_WEIGHTS = (0.5, 0.25, 0.19, 0.04, 0.02)
_PRIOR_COUNT = 30.0

_SECRETS_TYPE = "array<struct<kind: string, start: long, end: long, log_ratio: double, value_start: long>>"

Spans = tuple[np.ndarray, np.ndarray]


def _find_rule_matches(texts: TextBatch, rule: Rule) -> tuple[np.ndarray, Spans]:
    """Return the match starts and value spans for ``rule``. Texts are prefiltered with Arrow's faster regex engine."""
    pattern = re.compile(rule.pattern.encode())
    positions = []
    for text_idx in np.flatnonzero(
        pc.match_substring_regex(texts.values, rule.pattern)
    ):
        matches = pattern.finditer(texts.data, *texts.bounds[text_idx : text_idx + 2])
        positions += [(match.start(), *match.span(pattern.groups)) for match in matches]
    starts, value_starts, ends = np.array(positions, np.int64).reshape(-1, 3).T
    long_enough = ends - value_starts >= rule.min_length
    return starts[long_enough], (value_starts[long_enough], ends[long_enough])


def _contains_letter(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the spans that contain an ASCII letter."""
    return (
        segment_sums(
            between(lower(data[concat_ranges(starts, ends - starts)]), "a", "z"),
            offsets(ends - starts),
        )
        > 0
    )


def _subtract_spans(size: int, spans: Spans, excluded: list[Spans]) -> Spans:
    """Return the parts of ``spans`` outside all ``excluded`` spans. ``spans`` must not overlap or be adjacent."""
    mask = np.zeros(size, bool)
    for (starts, ends), include in [
        (spans, True),
        *((exclusion, False) for exclusion in excluded),
    ]:
        mask[concat_ranges(starts, ends - starts)] = include
    return find_runs(mask)


def _find_candidate_spans(
    texts: TextBatch, min_length: int, excluded: list[Spans]
) -> Spans:
    """Find ``ALPHABET`` runs of at least ``min_length`` that contain a letter and are not inside an excluded span."""
    data = texts.data
    is_letter = between(lower(texts.data), "a", "z")
    is_symbol = (data == ord("+")) | (data == ord("-")) | (data == ord("_"))
    starts, ends = find_runs(is_letter | between(data, "/", "9") | is_symbol)
    starts, ends = (
        starts[ends - starts >= min_length],
        ends[ends - starts >= min_length],
    )
    has_letter = _contains_letter(data, starts, ends)
    starts = starts[has_letter]
    ends = ends[has_letter]
    for excluded_starts, excluded_ends in excluded:
        uncovered = (
            np.append(0, excluded_ends)[
                np.searchsorted(excluded_starts, starts, side="right")
            ]
            < ends
        )
        starts, ends = starts[uncovered], ends[uncovered]
    return starts, ends


def label_samples(docs: DataFrame) -> DataFrame:
    """Extract ``(sample, is_secret)`` rows: rule-matched values as positives, other long identifiers as negatives."""

    def extract_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in blocks(batch["text"]):
                rule_spans = [_find_rule_matches(texts, rule)[1] for rule in RULES]
                candidate_spans = _find_candidate_spans(
                    texts, _SAMPLE_LENGTH, rule_spans
                )
                for spans, is_secret in [
                    *((spans, True) for spans in rule_spans),
                    (candidate_spans, False),
                ]:
                    values = span_bytes(texts.data, *spans).unique().cast(pa.string())
                    values = values.filter(
                        pc.not_equal(
                            pc.match_substring_regex(values, _IDENTIFIER_PATTERN),
                            is_secret,
                        )
                    )
                    yield pa.record_batch(
                        {"sample": values, "is_secret": np.full(len(values), is_secret)}
                    )

    return docs.select("text").mapInArrow(
        extract_samples, "sample string, is_secret boolean"
    )


def _build_markov_chain(counts: np.ndarray) -> np.ndarray:
    """Build second-order log2 transition probabilities from trigram counts, interpolated with lower orders."""
    estimates = [np.full(len(ALPHABET), 1 / len(ALPHABET))]
    for freqs in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        estimates.insert(
            0,
            (freqs + _PRIOR_COUNT * estimates[0])
            / (freqs.sum(axis=-1, keepdims=True) + _PRIOR_COUNT),
        )
    estimates.append(np.eye(len(ALPHABET)))
    return np.log2(
        sum(
            weight * estimate
            for weight, estimate in zip(_INTERPOLATION_WEIGHTS, estimates)
        )
    )


def _steps(chain: np.ndarray, chars: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the log2 transition probability of each character. ``positions`` are offsets within each span."""
    codes = _BYTE_TO_ALPHABET_INDEX[chars]
    return chain[
        np.roll(codes, 2) * (positions > 1), np.roll(codes, 1) * (positions > 0), codes
    ]


def _find_max_sum_segments(
    scores: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of the maximum subarray in each segment of ``scores``, and whether its sum is positive.

    Fixed-point arithmetic keeps each segment's result independent of its neighbours. Ties resolve to the middle one.
    """
    segment_idx = segment_ids(bounds)
    prefix_sums = offsets(np.rint(64 * scores).astype(np.int64))
    # Shift each segment below all earlier ones, so that a single running minimum works for every segment.
    shift = segment_idx * (np.ptp(prefix_sums) + 1)
    running_min = np.minimum.accumulate(prefix_sums[:-1] - shift)
    max_ending_here = prefix_sums[1:] - shift - running_min
    max_sums = np.maximum.reduceat(max_ending_here, bounds[:-1])
    max_idx = np.flatnonzero(max_ending_here == max_sums[segment_idx])
    min_idx = np.flatnonzero(prefix_sums[:-1] - shift == running_min)
    tie_bounds = np.searchsorted(max_idx, bounds)
    last_idx = max_idx[(tie_bounds[:-1] + tie_bounds[1:]) // 2]
    return (
        min_idx[np.searchsorted(min_idx, last_idx, side="right") - 1] - bounds[:-1],
        last_idx + 1 - bounds[:-1],
        max_sums > 0,
    )


class SecretModel(NamedTuple):
    """Second-order Markov chains for ``random`` and ``ordinary`` strings."""

    random: np.ndarray
    ordinary: np.ndarray

    def log_ratios(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each span's log-likelihood ratio of random to ordinary, in bits.

        The random likelihood combines the trained chain with a uniform model, which covers unseen key formats. The
        ordinary likelihood uses the span as written and, for all-uppercase spans, also its lowercase form.
        """
        bounds = offsets(ends - starts)
        chars = data[concat_ranges(starts, ends - starts)]
        positions = concat_ranges(np.zeros_like(starts), ends - starts)

        def log_likelihood(chain: np.ndarray, chars: np.ndarray) -> np.ndarray:
            return segment_sums(_steps(chain, chars, positions), bounds)

        is_uppercase = segment_sums(between(chars, "a", "z"), bounds) == 0
        alphabet_sizes = np.where(is_uppercase, _UPPERCASE_ALPHABET_SIZE, len(ALPHABET))
        lowercase_logp = np.where(
            is_uppercase, log_likelihood(self.ordinary, lower(chars)), -np.inf
        )
        random_logp = np.logaddexp2(
            log_likelihood(self.random, chars),
            (starts - ends) * np.log2(alphabet_sizes),
        )
        return random_logp - np.logaddexp2(
            log_likelihood(self.ordinary, chars), lowercase_logp
        )

    def stretches(
        self, data: np.ndarray, spans: Spans, min_length: int, char_penalty: float
    ) -> Spans:
        """Find the highest-scoring substrings of ``spans`` that are at least ``min_length`` long.

        A character's score is its log-likelihood ratio of uniform to ordinary, minus ``char_penalty``. The ordinary
        chain scores uppercase runs as lowercase. The search repeats on both sides of each span's best substring until
        no positive score remains.
        """
        (starts, ends), matches = spans, [np.zeros((2, 0), np.int64)]
        while (long_enough := ends - starts >= max(min_length, 1)).any():
            starts = starts[long_enough]
            ends = ends[long_enough]
            chars, positions = data[
                concat_ranges(starts, ends - starts)
            ], concat_ranges(np.zeros_like(starts), ends - starts)
            has_lower = between(chars, "a", "z")
            has_lower = (
                has_lower
                | np.roll(has_lower, 1) & (positions > 0)
                | np.roll(has_lower, 2) & (positions > 1)
            )
            ordinary_logp = np.where(
                has_lower,
                *(
                    _steps(self.ordinary, variant, positions)
                    for variant in (chars, lower(chars))
                ),
            )
            scores = (
                -np.log2(np.where(has_lower, len(ALPHABET), _UPPERCASE_ALPHABET_SIZE))
                - ordinary_logp
                - char_penalty
            )
            best_starts, best_ends, is_positive = _find_max_sum_segments(
                scores, offsets(ends - starts)
            )
            best_starts = (starts + best_starts)[is_positive]
            best_ends = (starts + best_ends)[is_positive]
            matches.append(
                np.array([best_starts, best_ends])[
                    :, best_ends - best_starts >= min_length
                ]
            )
            starts = np.append(starts[is_positive], best_ends)
            ends = np.append(best_starts, ends[is_positive])
        return tuple(np.concatenate(matches, axis=1))


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train one chain per ``is_secret`` class from the character trigram counts of distinct ``sample`` values.

    Rows containing a null are ignored. A class with no samples falls back to the uniform chain.
    """
    padded = F.concat(
        F.lit("  "), F.regexp_replace("sample", f"[^{ALPHABET}]", " ")
    ).cast("binary")
    trigrams = (
        samples.select("sample", "is_secret")
        .filter("sample != '' AND is_secret IS NOT NULL")
        .distinct()
        .select("is_secret", padded.alias("padded"))
        .selectExpr("*", "explode(sequence(1, length(padded) - 2)) AS at")
        .groupBy("is_secret", F.expr("substring(padded, at, 3)"))
        .count()
    )
    is_secret, trigram, freqs = trigrams.toArrow().columns
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET), len(ALPHABET)))
    codes = _BYTE_TO_ALPHABET_INDEX[
        np.frombuffer(b"".join(trigram.to_pylist()), np.uint8)
    ].reshape(-1, 3)
    counts[is_secret.to_numpy().astype(int), *codes.T] = freqs.to_numpy()
    return SecretModel(
        random=_build_markov_chain(counts[1]), ordinary=_build_markov_chain(counts[0])
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    min_length: int = 16,
    min_bits: float = 20.0,
    min_bits_per_char: float = 1.0,
) -> DataFrame:
    """Add a ``secrets`` array of findings (``kind``, ``start``, ``end``, ``log_ratio``), sorted by start, then kind.

    Offsets are zero-based code point positions with exclusive ends. Each rule in ``RULES`` reports its leftmost
    non-overlapping matches, regardless of model score. Any other run of at least ``min_length`` key characters that
    contains a letter is reported as ``random`` if its log ratio meets both ``min_bits`` and ``min_bits_per_char``.
    Runs below the threshold are searched for substrings that pass the same test, excluding rule-matched values.

    A rule's span covers the whole match, so an assignment starts at its keyword. ``value_start`` is where the secret
    itself starts, and the log ratio is computed from there. For the other kinds it equals ``start``.

    Null or empty text yields no secrets. Each row is scanned independently, regardless of its id.
    """
    broadcast_model = broadcast_value(docs.sparkSession, model)

    def is_random(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        thresholds = np.maximum(min_bits, min_bits_per_char * (ends - starts))
        return (
            broadcast_model.value.log_ratios(data, starts, ends) >= thresholds
        ) & _contains_letter(data, starts, ends)

    def scan_batch(texts: TextBatch) -> pa.Array:
        match_starts, value_spans = map(
            list, zip(*(_find_rule_matches(texts, rule) for rule in RULES))
        )
        starts, ends = _find_candidate_spans(texts, min_length, value_spans)
        run_mask = is_random(texts.data, starts, ends)
        remaining = _subtract_spans(
            len(texts.data), (starts[~run_mask], ends[~run_mask]), value_spans
        )
        sub_starts, sub_ends = broadcast_model.value.stretches(
            texts.data, remaining, min_length, min_bits_per_char / 2
        )
        sub_mask = is_random(texts.data, sub_starts, sub_ends)
        value_spans.append(
            (
                np.append(starts[run_mask], sub_starts[sub_mask]),
                np.append(ends[run_mask], sub_ends[sub_mask]),
            )
        )

        starts = np.concatenate([*match_starts, value_spans[-1][0]])
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        kinds = np.repeat(KINDS, [len(spans[0]) for spans in value_spans])[order]
        value_starts, ends = np.concatenate(value_spans, axis=1)[:, order]
        bounds = texts.group(starts)
        continuation_offsets = np.flatnonzero(texts.data >> 6 == 2)
        byte_offsets = np.array(
            [texts.bounds[segment_ids(bounds)], starts, value_starts, ends]
        )
        text_start, start, value_start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        secrets = struct_array(
            kind=pa.array(kinds, pa.string()),
            start=start - text_start,
            end=end - text_start,
            log_ratio=broadcast_model.value.log_ratios(texts.data, value_starts, ends),
            value_start=value_start - text_start,
        )
        return list_array(secrets, bounds)

    return docs.withColumn(
        "secrets", map_text_batches(scan_batch, _SECRETS_TYPE, "text")
    )
