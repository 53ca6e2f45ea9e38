"""Tests that each query with a SQL equivalent matches it on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from probelake.queries import discover_queries
from probelake.statements import get_query_sql
from tests.compare import assert_matches_statement

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if "comparisons" in item.fixturenames:
            name = item.callspec.params["name"]
            dataset = item.callspec.params["dataset"]
            args = (spark, QUERIES_WITH_SQL[name], request.getfixturevalue(dataset))
            futures[name, dataset] = pool.submit(assert_matches_statement, *args)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["odd_data", "sample_data", "empty_data"])
def test_query_matches_reference_sql(comparisons, name, dataset):
    rows_compared = comparisons[name, dataset].result()
    assert (
        rows_compared or dataset == "empty_data"
    ), "a comparison of no rows shows nothing"
