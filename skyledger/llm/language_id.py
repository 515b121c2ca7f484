"""Language identification by Bayesian fusion of a document's text, declared language and host.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a naive Bayes model over byte trigrams. The other two factors are estimated from the
corpus itself, by summing the text-only posteriors (soft votes) per declared language and per host. Host priors are
smoothed hierarchically, from host to domain to domain suffix to corpus, so even a host seen once has a useful prior.
Estimates are leave-one-out: no document counts as evidence for itself.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    BloomFilter,
    carried,
    join_per_key,
    row_number,
    with_passthrough_columns,
)
from skyledger.llm.tasks import map_text_batches, broadcast_value
from skyledger.llm.texts import (
    TextBatch,
    between,
    blocks,
    list_array,
    lower,
    segment_ids,
    struct_array,
    segment_sums,
)
from skyledger.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKETS = 1 << 16
# Fraction of a text that may be names, code or other languages. This caps the penalty for a single unseen trigram.
_FOREIGN_FRACTION = 0.05
# Votes are aggregated by full hostname and by its last three, two and one DNS labels.
_DOMAIN_DEPTHS = (3, 2, 1)


def _trigram_buckets(texts: TextBatch) -> np.ndarray:
    """Return the hash bucket of the trigram around each letter, and 0 elsewhere. Non-ASCII bytes count as letters."""
    data = lower(texts.data)
    is_letter = between(data, "a", "z") | (data > 0x7F)
    padded = np.pad(data * is_letter, 1).astype(np.uint32)
    hashed = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    ) >> 16
    return (np.maximum(hashed, 1) * is_letter).astype(np.intp)


class LanguageModel(NamedTuple):
    """Log-likelihood ratios against random bytes, per language and trigram bucket."""

    languages: list[str]
    log_ratios: np.ndarray

    def posteriors(self, texts: TextBatch) -> pa.Array:
        """Return normalized likelihoods per language, with undetermined last. Texts without letters get all zeros."""
        trigrams = _trigram_buckets(texts)
        # Each byte appears in three trigrams, so divide by 3 to avoid overcounting the evidence.
        language_scores = [
            segment_sums(ratios[trigrams], texts.bounds) / 3
            for ratios in self.log_ratios
        ]
        scores = np.column_stack([*language_scores, np.zeros(len(texts))])
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        probs = (
            likelihoods
            * ((segment_sums(trigrams, texts.bounds) > 0) / likelihoods.sum(axis=1))[
                :, None
            ]
        )
        return list_array(probs.ravel(), probs.shape[1] * np.arange(len(texts) + 1))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train a trigram model on every ``text`` with a ``lang`` label. Supports up to ``MAX_LANGUAGES`` languages."""
    labelled = labelled.filter(F.col("lang") != UNDETERMINED).select("lang", "text")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(len(languages) * _BUCKETS, np.int64)
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for rows, texts in blocks(batch["text"]):
                np.add.at(
                    histogram,
                    _trigram_buckets(texts)
                    + (lang_ids[rows] * _BUCKETS)[segment_ids(texts.bounds)],
                    1,
                )
        yield pa.record_batch(
            [np.flatnonzero(histogram), histogram[histogram > 0]],
            names=["cell", "seen"],
        )

    totals = (
        labelled.mapInArrow(count_trigrams, "cell long, seen long")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    counts[:, 0] = 0
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(1)
    log_ratios = np.log(
        (1 - _FOREIGN_FRACTION) * frequencies * _BUCKETS + _FOREIGN_FRACTION
    )
    log_ratios[:, 0] = 0
    return LanguageModel(languages, log_ratios)


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its visible ``text`` and ``declared`` language, and extract ``host`` from the URL."""
    markup_pattern = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|</?[a-z!?][^<>]*>|&#?\w+;"
    lang_patterns = (
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    )
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
            for pattern in lang_patterns
        )
    )
    host = F.regexp_extract(
        "url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])", 1
    )
    features = {
        "text": F.regexp_replace("html", markup_pattern, " "),
        "declared": F.lower(declared),
        "host": F.lower(host),
    }
    return pages.withColumns(features).drop("html")


def _smooth_votes(
    votes: np.ndarray, prior: np.ndarray | float, strength: float
) -> np.ndarray:
    """Return the Dirichlet posterior mean given ``votes`` and a ``prior`` worth ``strength`` pseudo-counts."""
    mass = votes.clip(0) + strength * prior
    return mass / mass.sum(axis=1, keepdims=True)


def fuse_posteriors(
    text_probs: np.ndarray,
    level_votes: list[np.ndarray],
    declared_votes: np.ndarray,
    trust: np.ndarray,
    strength: float,
) -> np.ndarray:
    """Compute each row's posterior from its text-only posterior, ``text_probs``, and group sums of these (votes).

    ``level_votes`` holds the votes at each level of the row's hierarchy, from the corpus down to its host.
    ``declared_votes`` holds the votes of rows with the same declared language, and ``trust`` is the initial weight
    given to that language.
    """
    prior = 1 / text_probs.shape[1]
    corpus_prior = _smooth_votes(level_votes[0] - text_probs, prior, strength)
    for parent, child in itertools.pairwise([*level_votes, text_probs]):
        prior = _smooth_votes(parent - child, prior, strength)
    declared_prior = trust + (1 - trust.sum(axis=1, keepdims=True)) * corpus_prior
    posterior = (
        text_probs
        * prior
        * _smooth_votes(declared_votes - text_probs, declared_prior, strength)
        / corpus_prior
    )
    posterior[~text_probs.any(axis=1), -1] = 1
    return posterior / posterior.sum(axis=1, keepdims=True)


def _sum_votes_by(rows: DataFrame, key: Column, n_classes: int) -> DataFrame:
    votes = F.array(*(F.sum(F.col("votes")[i]) for i in range(n_classes)))
    return rows.groupBy(key).agg(F.count("*").alias("voters"), votes.alias("votes"))


def _aggregate_host_votes(scored: DataFrame, n_classes: int) -> DataFrame:
    """Return each host's vote totals at every level, from its domain suffix down to the full hostname."""
    hosts = materialize(_sum_votes_by(scored, F.col("host"), n_classes), "hosts")
    levels = hosts.select(
        "host", F.col("voters").alias("rows"), F.array("votes").alias("circles")
    )
    for depth in _DOMAIN_DEPTHS:
        zone = F.substring_index("host", ".", -depth).alias("zone")
        levels = join_per_key(
            levels.select("*", zone),
            _sum_votes_by(hosts, zone, n_classes),
            "zone",
            "voters",
            "host",
        )
        levels = levels.select(
            "host", "rows", F.array_prepend("circles", F.col("votes")).alias("circles")
        )
    return levels


def _to_matrix(lists: pa.Array, *shape: int) -> np.ndarray:
    return pc.list_flatten(lists, recursive=True).to_numpy().reshape(len(lists), *shape)


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    *,
    declared: str | None = None,
    host: str | None = None,
    min_confidence: float = 0.8,
    prior_strength: float = 10.0,
    declaration_trust: float = 0.8,
) -> DataFrame:
    """Return every row without its text, adding the predicted ``language``, ``confidence`` and an ``accepted`` flag.

    ``declared`` and ``host`` name optional feature columns, where null means unknown; ``text_language`` is the
    text-only prediction. Each prior has the weight of ``prior_strength`` documents. ``declaration_trust`` is the
    initial weight given to a declared language, which evidence from the corpus can override.

    Texts that are null, have no letters or match none of the model's languages are ``UNDETERMINED``. These and
    predictions below ``min_confidence`` are not accepted. Ties are broken by language order. Ids are ignored, and
    duplicate rows are each counted and get the same prediction.
    """
    model_bc = broadcast_value(rows.sparkSession, model)
    labels = np.array([*model.languages, UNDETERMINED], object)
    n_classes = len(labels)
    scored = rows.select(
        carried(rows),
        F.coalesce(declared or F.lit(""), F.lit("")).alias("declared"),
        F.coalesce(host or F.lit(""), F.lit("")).alias("host"),
        map_text_batches(
            lambda texts: model_bc.value.posteriors(texts), "array<double>", "text"
        ).alias("votes"),
        row_number(),
    )
    sum_exprs = {f"votes_{i}": F.sum(F.col("votes")[i]) for i in range(n_classes)}
    scored, metrics = materialize_with_metrics(scored, "languages", **sum_exprs)
    corpus_votes = np.array([[metrics[name] or 0.0 for name in sum_exprs]])

    @F.arrow_udf("language string, confidence double, text_language string")
    def predict(
        votes: pa.Array,
        host_votes: pa.Array,
        declared_votes: pa.Array,
        declared_langs: pa.Array,
    ) -> pa.Array:
        text_probs = _to_matrix(votes, n_classes)
        levels = _to_matrix(host_votes, -1, n_classes).swapaxes(0, 1)
        trust = declaration_trust * (
            declared_langs.to_numpy(zero_copy_only=False)[:, None] == labels
        )
        posterior = fuse_posteriors(
            text_probs,
            [corpus_votes, *levels],
            _to_matrix(declared_votes, n_classes),
            trust,
            prior_strength,
        )
        return struct_array(
            language=labels[posterior.argmax(axis=1)],
            confidence=posterior.max(axis=1),
            text_language=labels[
                np.where(text_probs.any(axis=1), text_probs.argmax(axis=1), -1)
            ],
        )

    declared_totals = _sum_votes_by(
        scored, F.col("declared"), n_classes
    ).withColumnRenamed("votes", "declaring")
    joined = join_per_key(scored, declared_totals, "declared", "voters", "row")
    joined = join_per_key(
        joined, _aggregate_host_votes(scored, n_classes), "host", "rows", "row"
    )
    prediction = predict("votes", "circles", "declaring", "declared")
    return with_passthrough_columns(
        joined,
        language=prediction.language,
        confidence=prediction.confidence,
        text_language=prediction.text_language,
        accepted=(prediction.language != UNDETERMINED)
        & (prediction.confidence >= min_confidence),
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, **options
) -> DataFrame:
    """Keep the documents accepted by ``identify_languages``, using ``source`` as the host, and update their ``lang``.

    If the model has no languages, all documents are kept. Only documents that are dropped or relabelled are shuffled.
    """
    if not model.languages:
        return docs
    identity = F.struct(
        "doc_id", "lang", "source", F.xxhash64("text").alias("text_hash")
    ).alias("identity")
    predictions = identify_languages(
        docs.select(identity, "source", "text"), model, host="source", **options
    )
    changes = predictions.filter(
        "NOT accepted OR NOT language <=> identity.lang"
    ).groupBy("identity")
    changes = materialize(
        changes.agg(F.min(F.struct("accepted", "language")).alias("verdict")),
        "language-changes",
    )
    bloom = BloomFilter(changes.select("identity.doc_id"))
    candidates = bloom.maybe_listed(docs, "doc_id").select(
        identity, F.struct("*").alias("whole")
    )
    accepted = candidates.join(changes, "identity", "left").filter(
        "verdict IS NULL OR verdict.accepted"
    )
    updated_row = F.col("whole").withField(
        "lang", F.coalesce("verdict.language", "whole.lang")
    )
    return bloom.unlisted(docs, "doc_id").union(
        accepted.select(updated_row.alias("whole")).select("whole.*")
    )
