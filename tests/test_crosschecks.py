"""Test that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

import lotclock
from lotclock.catalog import QUERY_PACKAGES, discover_warehouse_queries
from lotclock.crosscheck import get_crosscheck_sql
from tests.support import as_if_large, assert_matches_sql

QUERIES_WITH_CROSSCHECK = [
    query for query in discover_warehouse_queries() if get_crosscheck_sql(query)
]


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def warehouse_name(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, warehouse_name):
    """Return a future per selected query. The data is small enough to run them concurrently."""
    data_dir = request.getfixturevalue(warehouse_name)
    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    def run_crosscheck(query) -> int:
        return assert_matches_sql(query(spark, data_dir), query, data_dir)

    conf_context = (
        as_if_large(spark) if warehouse_name == "awkward_dir" else nullcontext()
    )
    with conf_context, ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_crosscheck, query) for query in selected_queries}


def test_every_sql_file_belongs_to_a_query():
    package_root = Path(lotclock.__file__).parent
    sql_files = [
        file
        for package in QUERY_PACKAGES
        for file in (package_root / package).glob("*.sql")
    ]
    assert {file.stem for file in sql_files} == {
        query.__name__ for query in QUERIES_WITH_CROSSCHECK
    }


@pytest.mark.parametrize(
    "query", QUERIES_WITH_CROSSCHECK, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, warehouse_name, query):
    n_rows = comparisons[query].result()
    assert n_rows > 0 or warehouse_name == "empty_dir"
