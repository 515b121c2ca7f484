"""Run every corpus query through the CLI against empty and all-null tables."""

import pytest

from skyledger.llm import queries
from skyledger.llm.__main__ import main
from skyledger.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "null"])
def tables(request, spark, tmp_path_factory) -> tuple[str, int]:
    data_dir = str(tmp_path_factory.mktemp("blank"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([{}] * request.param, schema).coalesce(1).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir, request.param


@pytest.mark.parametrize("name", [query.__name__ for query in queries.QUERIES])
def test_query_handles_empty_and_all_null_tables(spark, tables, output, name):
    data_dir, row_count = tables
    main([name, data_dir, output])
    assert spark.read.parquet(output).count() == row_count * {
        "languages": 2,
        "nearest_embeddings": 0,
    }.get(name, 1)
