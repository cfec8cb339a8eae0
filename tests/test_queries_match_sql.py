"""Check that each query with reference SQL returns the same schema and rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sokolens.queries.catalog import QUERIES, QUERIES_WITH_SQL
from tests.compare import assert_same_table, sql_result


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because a single one leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(running, data_dir, name):
    expected = sql_result(name, data_dir)
    assert expected.num_rows > 0
    assert_same_table(running[name].result(), expected)
