"""Exact deduplication by progressive candidate filtering.

Texts are grouped by length, those that share a length are grouped by prefix hash, and only the remaining candidates
are hashed in full. The first two steps run on a narrow table. The candidate ids go into a ``BloomFilter``, which
filters a second scan of the documents, so no text is shuffled to find out whether it has a duplicate.

Texts are duplicates when they are identical after ``normalise``, which by default removes ASCII whitespace. Null, empty
and blank texts are therefore all duplicates. Each group keeps the row with the most code points, breaking ties by
smallest id, nulls last. If rows tie on both, as identical rows do, exactly one is kept.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    BloomFilter,
    carried,
    join_per_key,
    row_number,
    with_passthrough_columns,
)
from skyledger.scratch import materialize, materialized

WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_BYTES = 256

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return functools.reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text
    )


def _normalised_bytes(normalise: Normaliser) -> Column:
    return normalise(F.coalesce("text", F.lit(""))).cast("binary")


def text_digest(normalise: Normaliser = without_white_space) -> Column:
    """Return the SHA-256 of the normalised ``text`` in UTF-8, as lower-case hex."""
    return F.sha2(_normalised_bytes(normalise), 256)


def _dedup_sort_key() -> Column:
    """Return a sort key that ranks the row to keep first: longest text, then smallest id, nulls last."""
    negative_length = -F.coalesce(F.length("text"), F.lit(0))
    return F.struct(
        negative_length.alias("brevity"), F.isnull("doc_id").alias("nameless"), "doc_id"
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    duplicate_keys_df = df.groupBy(key).count().filter("count > 1")
    return join_per_key(df, duplicate_keys_df, key, "count", "row").drop("count")


def find_duplicate_candidates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> BloomFilter:
    """Return a Bloom filter of the ids of documents that share both length and prefix hash with another."""
    fingerprints_df = docs.select(
        "doc_id", _normalised_bytes(normalise).alias("content")
    ).select(
        "doc_id",
        row_number(),
        F.length("content").alias("length"),
        F.xxhash64(F.length("content"), F.substring("content", 1, PREFIX_BYTES)).alias(
            "prefix_hash"
        ),
    )
    with materialized(fingerprints_df, "outlines") as stored_df:
        return BloomFilter(
            _filter_duplicate_keys(
                _filter_duplicate_keys(stored_df, "length"), "prefix_hash"
            ).select("doc_id")
        )


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Return every row without its text, with its duplicate group's ``keep_id``, ``group_size`` and a ``kept`` flag."""
    bloom_filter = find_duplicate_candidates(docs, normalise)
    unique_df = bloom_filter.unlisted(docs, "doc_id").select(carried(docs))
    candidates_df = bloom_filter.maybe_listed(docs, "doc_id").select(
        carried(docs),
        text_digest(normalise).alias("digest"),
        _dedup_sort_key().alias("preference"),
        row_number(),
    )
    candidates_df = materialize(candidates_df, "digests")
    best_row = F.min(F.struct("preference", "row")).alias("best")
    groups_df = candidates_df.groupBy("digest").agg(
        F.count("*").alias("size"), best_row
    )
    annotated_df = with_passthrough_columns(
        join_per_key(candidates_df, groups_df, "digest", "size", "row"),
        keep_id=F.col("best.preference.doc_id"),
        group_size=F.col("size"),
        kept=F.col("row") == F.col("best.row"),
    )
    return annotated_df.union(
        with_passthrough_columns(
            unique_df,
            keep_id=F.col("carried.doc_id"),
            group_size=F.lit(1).cast("long"),
            kept=F.lit(True),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Deduplicate ``docs`` by normalised text. Map-side partial aggregation avoids skew from large duplicate groups."""
    bloom_filter = find_duplicate_candidates(docs, normalise)
    candidates_df = bloom_filter.maybe_listed(docs, "doc_id").select(
        F.struct("*").alias("whole"),
        text_digest(normalise).alias("digest"),
        _dedup_sort_key().alias("preference"),
    )
    deduplicated_df = candidates_df.groupBy("digest").agg(
        F.min_by("whole", "preference").alias("whole")
    )
    return bloom_filter.unlisted(docs, "doc_id").union(
        deduplicated_df.select("whole.*")
    )
