"""Tests for the catalog queries against their DuckDB reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridmargin.plans.catalog import QUERIES
from gridmargin.plans.sql import load_statements
from tests.comparison import assert_same_rows, collect_dicts, run_sql

SQL_STATEMENTS = load_statements()
PRICE_FILE_QUERIES = ("load_spot_folder", "converged_mtus_from_files")


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. The data is small enough to run queries concurrently."""
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]

    def run_query(data_dir: str, name: str) -> list[dict]:
        return collect_dicts(QUERIES[name](spark, data_dir))

    pool = ThreadPoolExecutor(6)
    yield {
        (data, name): pool.submit(run_query, request.getfixturevalue(data), name)
        for data, name in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_catalog_query():
    assert SQL_STATEMENTS.keys() <= QUERIES.keys()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_query_matches_reference_sql(request, results, data, name):
    expected = run_sql(request.getfixturevalue(data), SQL_STATEMENTS[name])
    assert expected, "the data should give the query something to return"
    assert_same_rows(results[data, name].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in PRICE_FILE_QUERIES]
)
@pytest.mark.parametrize("data", ["empty_data"])
def test_query_returns_no_rows_for_empty_input(results, data, name):
    assert results[data, name].result() == []


@pytest.mark.parametrize("name", PRICE_FILE_QUERIES)
def test_query_fails_without_price_files(spark, empty_data, name):
    with pytest.raises(FileNotFoundError):
        QUERIES[name](spark, empty_data)
