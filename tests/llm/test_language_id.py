"""Tests for language identification: held-out accuracy and the contribution of each signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import frames, queries
from skyledger.llm.language_id import (
    UNDETERMINED,
    fuse_posteriors,
    identify_languages,
    filter_identified_documents,
    extract_page_features,
    train_language_model,
)
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

# The two training texts have the same length, so the one word they share favors neither language.
ENGLISH = "the weather was fine"
GERMAN = "das wetter ist prima"
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        ("en", f"{ENGLISH} {EITHER}"),
        ("de", f"{GERMAN} {EITHER}"),
        (None, "ignored"),
        ("de", None),
    ]
    return train_language_model(
        spark.createDataFrame(training_rows, "lang string, text string")
    )


def test_accuracy_on_held_out_documents(spark, medium_data):
    docs = queries.read(spark, medium_data, "documents")
    result = identify_languages(
        docs.where("doc_id % 2 = 1"), train_language_model(docs.where("doc_id % 2 = 0"))
    )
    assert (
        result.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
        >= 0.99
    )


@pytest.mark.parametrize("broadcast_keys", [1, frames.BROADCAST_KEYS])
def test_host_domain_tld_and_markup_resolve_ambiguous_text(
    spark, model, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", broadcast_keys)
    background_rows = [(f"site{n}.de", None, GERMAN) for n in range(60)] + [
        (f"site{n}.com", None, ENGLISH) for n in range(60)
    ]
    background_rows += [
        ("www.expats.de", None, ENGLISH),
        ("de.shop.com", None, GERMAN),
        ("en.shop.com", None, ENGLISH),
    ] * 30
    background_rows += [("site0.de", None, GERMAN)] * 30
    cases = [
        ("new.de", None, EITHER, "de"),
        ("new.com", None, EITHER, "en"),
        ("blog.expats.de", None, EITHER, "en"),
        ("de.shop.com", None, EITHER, "de"),
        ("en.shop.com", None, EITHER, "en"),
        (None, "en", EITHER, "en"),
        (None, "de", EITHER, "de"),
        ("site0.de", "de", ENGLISH, "en"),
    ]
    pages = [(*row, None) for row in background_rows] + cases
    pages = spark.createDataFrame(
        pages, "site string, markup string, text string, expected string"
    )
    result = (
        identify_languages(pages, model, declared="markup", host="site")
        .where("expected IS NOT NULL")
        .collect()
    )
    assert len(result) == len(cases)
    assert all(row.language == row.expected and row.confidence > 0.6 for row in result)


def test_fused_posteriors_match_hand_computed_values():
    posterior = np.array([[0.5, 0.5]])
    peer_counts = np.array([[8.0, 0.0]])
    assert fuse_posteriors(
        posterior, [posterior + peer_counts], posterior, np.zeros((1, 2)), strength=2
    ) == pytest.approx(np.array([[0.9, 0.1]]))
    declared_prior = np.array([[0.0, 0.8]])
    assert fuse_posteriors(
        posterior, [posterior], posterior, declared_prior, strength=2
    ) == pytest.approx(np.array([[0.1, 0.9]]))
    # Eight other pages with the same declaration are in the other language, which outweighs the declared-language prior.
    corpus_counts = posterior + np.array([[8.0, 8.0]])
    assert fuse_posteriors(
        posterior, [corpus_counts], posterior + peer_counts, declared_prior, strength=2
    ) == pytest.approx(np.array([[0.82, 0.18]]))


def test_extracts_features_from_html_and_url(spark):
    pages = [
        (
            "HTTPS://me@News.Example.DE.:80/a?b=//c",
            "<HTML id=x LANG='de-AT'><script>a<b</script>eins<!--x--><p>zwei",
        ),
        (
            "//example.org",
            '<meta content="FR" http-equiv="Content-Language"><style>p{}</style>un&nbsp;deux<script>x',
        ),
        ("no address", '<html data-lang="xx" lang="english">1 < 2'),
        (None, None),
    ]
    result = extract_page_features(
        spark.createDataFrame(pages, "url string, html string")
    ).collect()
    assert [(row.host, row.declared, (row.text or "").split()) for row in result] == [
        ("news.example.de", "de", ["eins", "zwei"]),
        ("example.org", "fr", ["un", "deux"]),
        ("", None, ["1", "<", "2"]),
        (None, None, []),
    ]


def test_filter_drops_unidentified_documents_and_corrects_labels(spark, model):
    long_text = f"{GERMAN} " * 1000 + f"{ENGLISH} " * 100_000
    valid_rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, GERMAN, "en"),
        (2, GERMAN, None),
        (3, long_text, "de"),
    ]
    rejected_rows = [
        (1, "12 + 34", "en"),
        (4, None, "en"),
        (5, "", None),
        (None, "совсем другой язык", "en"),
    ]
    docs = spark.createDataFrame(
        valid_rows + rejected_rows, "doc_id long, text string, lang string"
    )
    docs = with_conflicting_columns(
        docs.withColumn("source", F.lit(None).cast("string")), "language", "verdict"
    )
    result = filter_identified_documents(docs, model)
    assert result.columns == docs.columns
    assert to_multiset(result.select("doc_id", "lang")) == to_multiset(
        [(1, "en"), (1, "en"), (None, "de"), (2, "de"), (3, "en")]
    )


def test_handles_edge_cases_conflicting_columns_empty_input_and_untrained_model(
    spark, model
):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, EITHER]), "language", "votes", "host"
    )
    result = (
        identify_languages(docs, model, min_confidence=0.9).orderBy("doc_id").collect()
    )
    assert [(row.language, row.accepted, row.votes) for row in result[:3]] == [
        (UNDETERMINED, False, "extra")
    ] * 3
    assert (result[-1].text_language, result[-1].accepted) == ("de", False)
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = train_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert {
        row.language for row in identify_languages(docs, untrained_model).collect()
    } == {UNDETERMINED}
    assert filter_identified_documents(docs, untrained_model) is docs


def test_query_covers_all_pages_and_documents(spark, medium_data):
    result = queries.languages(spark, medium_data).toPandas()
    row_counts = {
        name: queries.read(spark, medium_data, name).count()
        for name in ("pages", "documents")
    }
    assert result.groupby("origin").doc_id.nunique().to_dict() == row_counts and len(
        result
    ) == sum(row_counts.values())
    declared_rows = result.dropna(subset="declared")
    assert (
        len(declared_rows) > 200
        and (declared_rows.text_language == declared_rows.declared).mean() > 0.9
    )
