"""Tests for exact deduplication by progressive refinement."""

import duckdb
import pytest
from pyspark.sql import functions as F

from skyledger.llm import frames, queries, queries_sql
from skyledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_candidates,
)
from skyledger.sources.tables import table_path
from tests.helpers import to_multiset
from tests.llm.corpus import documents, with_conflicting_columns

COMMON_PREFIX = "the same opening " * 40

# Input doc_id and text, followed by the expected keep_id, group_size and kept.
CASES = [
    (1, "a b", 2, 3, False),
    (2, " a\tb\r\n", 2, 3, True),
    (3, "ab", 2, 3, False),
    (4, "Ab", 4, 1, True),
    (5, "a b", 5, 1, True),
    (7, "éé x", 6, 2, False),
    (6, "é éx", 6, 2, True),
    (8, None, 10, 3, False),
    (9, "", 10, 3, False),
    (10, "\x0b\x0c", 10, 3, True),
    (11, COMMON_PREFIX + "one", 11, 1, True),
    (12, COMMON_PREFIX + "two", 12, 1, True),
    (13, "repeated row", 13, 2, True),
    (13, "repeated row", 13, 2, False),
    (13, "the id again, for another text", 13, 1, True),
    (None, "nameless", 14, 2, False),
    (14, "nameless", 14, 2, True),
    (None, "alone without an id", None, 1, True),
    (15, "long " * 400_000, 15, 2, True),
    (16, "long" * 400_000, 15, 2, False),
]


@pytest.fixture
def docs(spark):
    return documents(spark, [case[1] for case in CASES], [case[0] for case in CASES])


@pytest.mark.parametrize("large", [False, True])
def test_groups_duplicates_and_keeps_one_row_per_group(
    docs, as_if_large, monkeypatch, large
):
    if large:
        monkeypatch.setattr(frames, "BROADCAST_KEYS", 1)
        monkeypatch.setattr(frames, "SIEVE_WORDS", 1)
    assert to_multiset(find_exact_duplicates(docs)) == to_multiset(
        (doc_id, *expected) for doc_id, _, *expected in CASES
    )
    assert to_multiset(drop_exact_duplicates(docs)) == to_multiset(
        case[:2] for case in CASES if case[4]
    )


def test_candidates_require_matching_length_and_prefix(spark):
    docs = documents(
        spark,
        [
            "a length of its own",
            "abc",
            "xyz",
            COMMON_PREFIX + "one",
            COMMON_PREFIX + "two",
        ],
    )
    assert to_multiset(
        find_duplicate_candidates(docs).maybe_listed(docs, "doc_id").select("doc_id")
    ) == to_multiset([(3,), (4,)])


def test_supports_custom_normalization(spark):
    assert to_multiset(
        drop_exact_duplicates(documents(spark, ["Ab", "aB", "a b"]), F.lower)
    ) == to_multiset([(0, "Ab"), (2, "a b")])


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a", "a ", "b"]), "kept", "digest", "length"
    )
    result = find_exact_duplicates(docs).select("doc_id", "kept", "row", "`a.b`")
    assert to_multiset(result) == to_multiset(
        (doc_id, doc_id > 0, "extra", "extra") for doc_id in range(3)
    )
    assert to_multiset(drop_exact_duplicates(docs)) == to_multiset(
        docs.filter("doc_id > 0")
    )
    assert (
        find_exact_duplicates(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_data):
    table = duckdb.read_parquet(table_path(medium_data, "documents"))
    expected = table.query("documents", queries_sql.EXACT_DUPLICATES)
    result = queries.exact_duplicates(spark, medium_data)
    assert result.columns == expected.columns
    assert to_multiset(result) == to_multiset(expected.fetchall())
