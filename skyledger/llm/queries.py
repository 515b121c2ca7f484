"""Corpus operators with production settings, each exposed as a full-table query taking ``(spark, data_dir)``.

The data directory contains these tables as ``<name>.parquet``: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Holdout splits use
``frames.fold``, which assigns null ids to fold 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    context_mixing,
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    neighbours,
    quality,
    unigrams,
)
from skyledger.llm.frames import carried, fold
from skyledger.llm.parity_sketches import Similarity
from skyledger.llm.piece_models import PieceModel
from skyledger.llm.pieces import encode_pieces
from skyledger.llm.secret_scan import (
    RULES,
    label_samples,
    scan_secrets,
    train_secret_model,
)
from skyledger.llm.tasks import tokenizer_path
from skyledger.llm.token_counts import count_tokens
from skyledger.scratch import materialize
from skyledger.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
QUALITY_THRESHOLD = 0.3

# Exponents below 1 flatten each marginal distribution, so no single source or language dominates the training data.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context window."""
    return count_tokens(
        _read_texts(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document. ``doc_id`` is the row's id in its ``origin`` table.

    Pages use their markup and URL as extra features. Documents use only their source, as ``lang`` is the training label.
    """
    docs = read(spark, data_dir, "documents")
    pages = language_id.extract_page_features(read(spark, data_dir, "pages"))
    combined = pages.selectExpr(
        "'pages' AS origin", "page_id AS doc_id", "host", "declared", "text"
    ).union(docs.selectExpr("'documents'", "doc_id", "source", "NULL", "text"))
    model = language_id.train_language_model(docs)
    return language_id.identify_languages(
        combined, model, declared="declared", host="host"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard_join.near_duplicate_groups(
        _read_texts(spark, data_dir), Similarity(words=4, percent=85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` fold (one of five)."""
    docs = _read_texts(spark, data_dir)
    held_out = fold("doc_id", 5) == 0
    model = quality.train_quality_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with context-mixing and unigram models trained without the ``held_out`` fold (one of seven)."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", fold("doc_id", 7) == 2)
    train_docs = docs.filter("NOT held_out")
    baseline = unigrams.train_unigrams(train_docs)
    model = context_mixing.train_context_model(train_docs)
    # Look up frequent words before the shuffle, so that no task needs two Python workers at once.
    scorer = unigrams.UnigramScorer(baseline)
    context_scores = context_mixing.score_texts(
        docs.withColumn("found", scorer.frequent_words()), model
    )
    scored = scorer.totals(
        context_scores.select(carried(context_scores.drop("found")), "found")
    )
    train_tokens = F.lit(baseline.tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and return each document's group, retained id and text hash."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", exact_dedup.text_digest()
    )
    return exact_dedup.find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def with_mixing_features(docs: DataFrame) -> DataFrame:
    """Add the ``topic`` and ``n_tokens`` columns used for data mixing."""
    return count_tokens(docs, tokenizer_path(PIECE_TOKENIZER)).withColumn(
        "topic", mixing.classify_topic(F.col("text"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for the largest mixture that meets ``MIX_TARGETS``."""
    docs = with_mixing_features(read(spark, data_dir, "documents"))
    docs = materialize(
        docs.select(
            "doc_id",
            *MIX_TARGETS,
            "n_tokens",
            mixing.default_sampling_key().alias("key"),
        ),
        "profiles",
    )
    return mixing.sample_mixture(
        docs, mixing.fit_mixture(docs, MIX_TARGETS), key=F.col("key")
    ).drop("key")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    encoded = encode_pieces(
        _read_texts(spark, data_dir),
        PieceModel.load(spark, tokenizer_path(PIECE_TOKENIZER)),
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), "round_trip"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of the rule-based findings."""
    docs = _read_texts(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    return scan_secrets(docs, train_secret_model(label_samples(docs))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*(rule.kind for rule in RULES))), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


QUERIES = (
    token_counts,
    languages,
    near_duplicates,
    quality_scores,
    nearest_embeddings,
    language_model_scores,
    exact_duplicates,
    source_mix,
    piece_encodings,
    secret_findings,
)
