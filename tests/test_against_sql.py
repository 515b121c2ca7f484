"""Check that every query with reference SQL returns the same rows and schema as DuckDB."""

import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from skyledger.plans.catalog import named_queries
from skyledger.session import session_settings
from tests.helpers import LARGE_INPUT_CONF, assert_rows, run_sql

QUERIES = named_queries()
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def get_reference_sql(name: str) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, or None if there is none."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for each selected case's dtypes and rows. Four run at a time, since each leaves most cores idle."""

    def run_query(name: str, data_dir: str, conf: dict[str, str]) -> tuple[list, list]:
        session = spark.newSession()
        with session_settings(session, conf):
            result_df = QUERIES[name](session, data_dir)
            return result_df.dtypes, result_df.collect()

    # Initialize foreachBatch up front: PySpark sets it up lazily on first use, which is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in cases:
        name, tables = case["name"], case["tables"]
        conf = LARGE_INPUT_CONF if tables == "odd_data" else {}
        futures[name, tables] = pool.submit(
            run_query, name, request.getfixturevalue(tables), conf
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(request, results, name, tables):
    dtypes, rows = results[name, tables].result()
    expected = run_sql(request.getfixturevalue(tables), get_reference_sql(name))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert dtypes == list(zip(expected.columns, expected_types))
    assert_rows(rows, expected.fetchall())
    assert rows or tables == "empty_data"


@pytest.mark.parametrize("tables", ["empty_data"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_sql_accepts_empty_tables(results, name, tables):
    _, rows = results[name, tables].result()
    assert rows == []
