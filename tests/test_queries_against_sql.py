"""Verify that each query matches the columns, types and rows of its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from spendmill.queries import discover_queries, sql
from tests.support import assert_same_rows, collect_sorted, run_sql

# With no listings, a refresh timestamps the root with the current time, which SQL cannot match.
CASES = [
    (extract, name)
    for extract in ("sample", "awkward", "empty")
    for name in sql.list_statement_names()
    if (extract, name) != ("empty", "refresh_compartments")
]


@pytest.fixture(scope="module")
def results(request, spark, extracts):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(extract: str, name: str) -> pa.Table:
        return discover_queries()[name](spark, extracts[extract]).toArrow()

    tests = (test for test in request.session.items if test.module is request.module)
    cases = [
        (test.callspec.params["extract"], test.callspec.params["name"])
        for test in tests
    ]
    executor = ThreadPoolExecutor(4)
    yield {case: executor.submit(run_query, *case) for case in cases}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("extract", "name"), CASES)
def test_query_matches_reference_sql(results, extracts, extract, name):
    actual = results[extract, name].result()
    expected = run_sql(extracts[extract], sql.statement(name))

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted(actual), collect_sorted(expected))
    assert len(actual) or extract == "empty"
