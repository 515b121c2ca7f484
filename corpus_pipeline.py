"""Build a balanced, deduplicated and tokenised training corpus from raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage, with no limit on text
length. All stages but the last return the ``documents`` schema. Extra columns are dropped regardless of name, and
every stage accepts an empty table. Rows are never dropped because of a null id or ``n_chars``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    pieces,
    queries,
)
from skyledger.llm.piece_models import PieceModel
from skyledger.llm.tasks import tokenizer_path
from skyledger.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, and correct ``lang`` in the rest.

    The model is trained on rows that have a ``lang``; if there are none, all rows are kept. Null and empty texts are
    dropped, null sources are treated as a single unknown host, and duplicate rows are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language_id.filter_identified_documents(
        docs, language_id.train_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Keep the longest, breaking ties by lowest id.

    Null, empty and blank texts are treated as equal. Identical rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    The document with the lowest id is kept, and identical rows are reduced to one. Null, empty and blank texts never
    match and are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest corpus that meets the target token shares by source, language and topic.

    Every source and language, including null, has its own target; one too small to meet it is kept in full. Null and
    empty texts have zero weight but are sampled like any other, and duplicate rows are kept or dropped together.
    """
    features = queries.with_mixing_features(docs.select(*DOCUMENT_COLUMNS))
    mixture = mixing.fit_mixture(features, queries.MIX_TARGETS)
    return (
        mixing.sample_mixture(features.drop("n_tokens"), mixture)
        .filter("sampled")
        .select(*DOCUMENT_COLUMNS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, and flag whether they decode back to the original.

    All rows are kept. Null and empty texts produce no ids.
    """
    model = PieceModel.load(spark, tokenizer_path(queries.PIECE_TOKENIZER))
    n_pieces = F.size("ids").cast("long").alias("n_pieces")
    return pieces.encode_pieces(docs, model).select(
        "doc_id", "lang", "source", "ids", n_pieces, "round_trip"
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in a data folder, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
