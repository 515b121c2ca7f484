"""Tests for the corpus pipeline and its stages, using injected bad records, edge cases and empty input."""

import collections

import pytest

import corpus_pipeline
from skyledger.llm import queries
from skyledger.scratch import materialize
from skyledger.sources.tables import table_path
from tests.helpers import table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_its_injected_records(spark, small_data):
    rows = table_rows(small_data, "documents")
    rows_by_fingerprint = {
        frozenset(row["text"].lower().split()[-40:-20]): row
        for row in rows
        if 2000 < row["n_chars"]
    }
    clean_rows = [
        row | {"text": " ".join(row["text"].split()[:: -2 - n])}
        for n, row in enumerate(rows_by_fingerprint.values())
    ]
    base_row = clean_rows[0]
    injected_by_stage = {
        "language_id": [
            base_row | {"doc_id": 1001, "text": "12 34 56"},
            base_row | {"doc_id": 1002, "text": None},
        ],
        "exact_dedup": [
            base_row | {"doc_id": 1003, "text": base_row["text"].replace(" ", "", 3)}
        ],
        "near_dedup": [
            base_row | {"doc_id": 1004, "text": base_row["text"] + " the end"}
        ],
    }
    docs, stages = spark.createDataFrame(
        sum(injected_by_stage.values(), clean_rows), SCHEMA
    ), dict(corpus_pipeline.STAGES)

    def collect_ids() -> set:
        return {row.doc_id for row in docs.select("doc_id").collect()}

    for name, cases in injected_by_stage.items():
        ids_before, docs = collect_ids(), materialize(
            stages[name](spark, docs, small_data), name
        )
        assert ids_before - collect_ids() == {case["doc_id"] for case in cases}
        assert docs.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
    ids_before, docs = collect_ids(), materialize(
        stages["source_mix"](spark, docs, small_data), "mixed"
    )
    assert set() < collect_ids() < ids_before
    encoded_df = stages["sentencepiece"](spark, docs, small_data).filter("round_trip")
    assert {row.doc_id for row in encoded_df.collect()} == collect_ids()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, small_data, name, stage
):
    langs, sources = ["en", None], ["a", "b", None]
    rows = [
        (n % 5 or None, text, langs[n % 2], sources[n % 3], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows * 2, SCHEMA), "ids", "topic", "sampled", "language"
    )
    result = stage(spark, docs, small_data).collect()
    if name == "sentencepiece":
        assert len(result) == 2 * len(rows)
    else:
        text_counts = collections.Counter(
            row.text for row in result if (row.text or "").strip()
        )
        assert {*text_counts} <= {*EDGE_CASE_TEXTS} and {*text_counts.values()} == {
            1 if name.endswith("dedup") else 2
        }


def test_end_to_end_output_has_no_duplicates(spark, small_data):
    result = corpus_pipeline.run(spark, small_data).collect()
    input_count = queries.read(spark, small_data, "documents").count()
    assert 30 < len(result) == len({tuple(row.ids) for row in result}) < input_count
    assert all(row.round_trip and row.n_pieces == len(row.ids) for row in result)


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
